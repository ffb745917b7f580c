"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path,
and no customer-sized work in a single partition."""

from __future__ import annotations

import pytest

from tillroll.plans import feeds, mart, merges, reports
from tillroll.plans.sql import statement

from oracle import assert_same


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_year_filter_reaches_the_scan_and_columns_are_pruned(spark, sf001):
    plan = _plan(reports.category_revenue_for_year(spark, sf001))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in plan
    assert "ReadSchema: struct<product_id:bigint,quantity:bigint,price:decimal(18,2),transaction_date:timestamp_ntz>" \
        in plan


def test_product_revenue_is_aggregated_before_the_dimension_join(spark, sf001):
    optimized = _optimized(reports.category_revenue_for_year(spark, sf001))
    join_at = optimized.find("Join Inner")
    assert join_at >= 0
    assert "Aggregate [product_id" in optimized[join_at:]


@pytest.mark.parametrize("name", ["revenue_percent_rank", "customer_revenue_deciles", "revenue_pareto_curve"])
def test_global_orderings_avoid_a_single_partition(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [
    lambda spark, d: reports.customer_lifetime_summary(spark, d),
    lambda spark, d: reports.top_products_per_category(spark, d),
    lambda spark, d: feeds.clean_transactions(spark, d),
    lambda spark, d: merges.customers_upsert(spark, d),
])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cleaning_runs_in_generated_code(spark, sf001):
    df = feeds.clean_transactions(spark, sf001)
    df.collect()
    executed = df._jdf.queryExecution().executedPlan().toString()
    assert "WholeStageCodegen" in executed or "*(" in executed


def test_reports_take_a_database_and_buckets_save_the_shuffle(spark, sf001):
    database = mart.name_tables(spark, sf001, buckets=8)
    revenue = reports.customer_revenue(spark, database)
    assert "Exchange" not in _plan(revenue)
    assert_same(revenue, sf001, statement("customer_revenue"))
    assert_same(reports.category_revenue_by_year(spark, database), sf001, statement("category_revenue_by_year"))
    mart.name_tables(spark, sf001, database, buckets=4)  # replaces the tables
    assert_same(reports.customer_revenue(spark, database), sf001, statement("customer_revenue"))
