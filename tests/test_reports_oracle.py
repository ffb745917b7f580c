"""Fact-table reports against their SQL statements, on the regular and the odd data."""

from __future__ import annotations

import pytest

from tillroll.plans import reports
from tillroll.plans.sql import statement

from oracle import assert_same

EXACT = [
    "customer_revenue", "revenue_percent_rank", "customer_revenue_deciles", "revenue_pareto_curve",
    "category_revenue_for_year", "top_category_of_year", "category_revenue_by_year", "top_category_per_year",
    "monthly_category_revenue", "top_products_per_category", "product_sales_summary",
    "product_first_last_sale", "orphan_product_lines", "product_dim_conflicts", "duplicate_fact_rows",
    "monthly_revenue", "store_daily_revenue", "channel_revenue_share", "customer_lifetime_summary",
    "inter_purchase_gaps", "cohort_retention_monthly", "repeat_customer_rate_by_month",
    "new_vs_returning_revenue_by_month", "customer_revenue_by_year", "dormant_customers",
    "latest_transactions_summary", "also_bought_products", "category_revenue_restated",
]

ORDERED = ["top_percent_customers", "latest_transaction_per_customer"]


@pytest.mark.parametrize("name", ORDERED)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ordered_report_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(reports, name)(spark, data_dir), data_dir, statement(name), ordered=True)
