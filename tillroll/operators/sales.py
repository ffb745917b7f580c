"""Aggregations over the sale-line fact table.

Every function takes a transactions DataFrame (columns as in the fact table)
and returns a DataFrame. Grouping is by hash aggregation with a map-side
partial step, so a key holding a large share of the rows (the cash-sale
account) is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import as_of_date, calendar_days_between, year_of, year_range_filter
from tillroll.functions.money import REVENUE_TYPE, line_revenue, revenue_sum


def customer_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per customer over all time; null ids form one group."""
    return tx.groupBy("customer_id").agg(revenue_sum().alias("total_revenue"))


def rfm_features(tx: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value per customer (null ids form one group).

    recency: days from the latest purchase date to ``as_of``; frequency: distinct
    purchase dates; monetary: total revenue.
    """
    day = F.to_date("transaction_date")
    agg = tx.groupBy("customer_id").agg(
        F.max(day).alias("last_purchase_date"),
        F.count_distinct(day).alias("frequency"),
        revenue_sum().alias("monetary"),
    )
    return agg.select(
        "customer_id",
        calendar_days_between(as_of_date(as_of), F.col("last_purchase_date")).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    )


def rfm_snapshots(tx: DataFrame, dates: dict[str, object]) -> DataFrame:
    """RFM features per customer as of several dates, in one pass over the fact table.

    For each ``name -> date`` the features use only sales dated before that
    date (recency counted to it): ``<name>_seen`` tells whether the customer
    had such a sale, and ``<name>_recency``, ``<name>_frequency``,
    ``<name>_monetary`` follow ``rfm_features``. Null ids form one group.

    Sales are summed per customer and day first, so days are counted without a distinct count.
    """
    days = tx.groupBy("customer_id", F.to_date("transaction_date").alias("day")).agg(revenue_sum().alias("revenue"))
    aggs = []
    for name, as_of in dates.items():
        before = F.col("day") < as_of_date(as_of)
        aggs += [
            F.max(F.when(before, F.col("day"))).alias(f"{name}_last"),
            F.count_if(before).alias(f"{name}_frequency"),
            F.sum(F.when(before, F.col("revenue"))).cast(REVENUE_TYPE).alias(f"{name}_monetary"),
        ]
    agg = days.groupBy("customer_id").agg(*aggs)
    columns = ["customer_id"]
    for name, as_of in dates.items():
        columns += [
            (F.col(f"{name}_frequency") > 0).alias(f"{name}_seen"),
            calendar_days_between(as_of_date(as_of), F.col(f"{name}_last")).alias(f"{name}_recency"),
            F.col(f"{name}_frequency").cast("bigint").alias(f"{name}_frequency"),
            F.col(f"{name}_monetary"),
        ]
    return agg.select(*columns)


def product_revenue_by(tx: DataFrame, *keys: Column | str) -> DataFrame:
    """Pre-aggregate lines per product and ``keys``: revenue and units.

    Joining this to the product dimension instead of the raw lines keeps the
    join input small: one row per product and key instead of one per line.
    """
    return (tx.where(F.col("product_id").isNotNull())
            .groupBy("product_id", *keys)
            .agg(revenue_sum().alias("revenue"), F.sum("quantity").alias("units")))


def with_categories(per_product: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Attach every listed category of each product (a product listed k times counts k times)."""
    return per_product.join(product_dim.select("product_id", "category"), "product_id")


def category_revenue(tx: DataFrame, product_dim: DataFrame, year: int | None = None,
                     by_year: bool = False) -> DataFrame:
    """Revenue per category, for one calendar year or per year."""
    lines = tx.where(F.col("transaction_date").isNotNull())
    if year is not None:
        lines = lines.where(year_range_filter(F.col("transaction_date"), year))
    keys = [year_of(F.col("transaction_date")).alias("year")] if by_year else []
    per_product = product_revenue_by(lines, *keys)
    joined = with_categories(per_product, product_dim)
    group = (["year"] if by_year else []) + ["category"]
    return joined.groupBy(*group).agg(F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue"))


def rank_within(df: DataFrame, partition: list[str], order: list[Column], name: str) -> DataFrame:
    """``rank()`` within small groups (categories of a year, and similar)."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*partition).orderBy(*order)).cast("int"))


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                  name: str, spread_on: str, spread: int = 16) -> DataFrame:
    """Keep the first ``k`` rows per group in ``order`` with their 1-based position.

    Two steps keep a large group from landing in one task: first the top
    ``k`` within each (group, hash of ``spread_on`` mod ``spread``) slice,
    then the top ``k`` of those at most ``k * spread`` rows per group.
    """
    slice_col = F.pmod(F.xxhash64(F.col(spread_on)), F.lit(spread))
    first = (df.withColumn("__slice", slice_col)
             .withColumn("__n", F.row_number().over(
                 Window.partitionBy(*group, "__slice").orderBy(*order)))
             .where(F.col("__n") <= k)
             .drop("__slice", "__n"))
    return (first.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
            .where(F.col(name) <= k))


__all__ = [
    "customer_revenue", "rfm_features", "rfm_snapshots", "product_revenue_by", "with_categories", "category_revenue",
    "rank_within", "top_per_group", "line_revenue",
]
