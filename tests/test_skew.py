"""Reports on a generated fact table where one customer holds a third of all lines and one
product a fifth, written as several files, checked against the SQL statements.

The sale lines are generated for the test and are not real.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.plans import reports, segmentation
from tillroll.plans.sql import statement

from oracle import assert_same

ROWS = 120_000


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    i = F.col("id")
    tx = spark.range(ROWS).select(
        F.when(i % 3 == 0, F.lit(7100000000)).when(i % 211 == 5, F.lit(None))
        .otherwise(F.lit(7100000001) + (i * 7919) % 4000).cast("bigint").alias("customer_id"),
        F.when(i % 5 == 0, F.lit(20000001)).otherwise(F.lit(20000000) + (i * 31) % 700).cast("bigint")
        .alias("product_id"),
        F.when(i % 97 == 0, F.lit(None)).otherwise(i % 6).cast("bigint").alias("quantity"),
        ((i * 13) % 50000 / 100).cast("decimal(18,2)").alias("price"),
        F.when(i % 101 == 0, F.lit(None)).otherwise(
            F.timestamp_seconds(F.lit(1640995200) + (i * 104729) % (3 * 365 * 86400)))
        .cast("timestamp_ntz").alias("transaction_date"),
        F.when(i % 4 == 0, F.lit(None)).otherwise(F.concat(F.lit("BKK-"), (i % 40).cast("string")))
        .alias("store_code"),
        F.element_at(F.array(F.lit("store"), F.lit("online"), F.lit("phone")), (i % 3 + 1).cast("int"))
        .alias("channel"),
        F.concat(F.lit("R"), (i % 50000).cast("string")).alias("receipt_no"),
    )
    # some lines stored twice, as a re-appended batch would leave them
    tx = tx.unionByName(tx.where(F.col("receipt_no").endswith("7")))
    tx.repartition(8).write.parquet(f"{folder}/txn_history.parquet")
    products = spark.range(700).select(
        (F.lit(20000000) + F.col("id")).alias("product_id"),
        F.concat(F.lit("Product "), F.col("id").cast("string")).alias("product_name"),
        F.element_at(F.array(*[F.lit(c) for c in ["Snacks", "Beverages", "snacks", "Snacks "]]),
                     (F.col("id") % 4 + 1).cast("int")).alias("category"))
    products.unionByName(products.where(F.col("product_id") % 50 == 1)).write.parquet(
        f"{folder}/product_dim.parquet")
    return folder


@pytest.mark.parametrize("name", [
    "customer_revenue", "revenue_percent_rank", "customer_revenue_deciles", "revenue_pareto_curve",
    "top_products_per_category", "category_revenue_by_year", "customer_lifetime_summary",
    "inter_purchase_gaps", "cohort_retention_monthly", "duplicate_fact_rows", "store_daily_revenue",
])
def test_report_on_skewed_lines(spark, skewed, name):
    assert_same(getattr(reports, name)(spark, skewed), skewed, statement(name))


@pytest.mark.parametrize("name", ["rfm_quintile_scores", "segment_migration", "rfm_assign_given_centroids"])
def test_segmentation_on_skewed_lines(spark, skewed, name):
    assert_same(getattr(segmentation, name)(spark, skewed), skewed, statement(name))


def test_top_customers_on_skewed_lines(spark, skewed):
    assert_same(reports.top_percent_customers(spark, skewed), skewed, statement("top_percent_customers"),
                ordered=True)
