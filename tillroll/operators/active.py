"""Distinct customers of any period from one stored summary for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint

#: 2^14 counters: an error below 1 % for most days, and exact for a few hundred customers.
SKETCH_SIZE = 14


def daily_customers(tx: DataFrame) -> DataFrame:
    """One mergeable sketch of the customers of each calendar day that has a sale."""
    return (tx.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
            .groupBy(F.to_date("transaction_date").alias("day"))
            .agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")))


def active_customers(daily: DataFrame, window_days: tuple[int, ...]) -> DataFrame:
    """About how many distinct customers each day's last ``window_days`` days had, from daily sketches.

    Counting a day twice changes nothing in a sketch. So sketches of 2, 4, 8 ... days are merged from
    halves, and every period is the union of two of them that may overlap: a few merges for each
    day, however long the period. Days without a sale are empty and get no row.
    """
    bounds = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = bounds.where("first is not null").select(F.explode(F.expr("sequence(first, last)")).alias("day"))
    span = calendar.join(daily, "day", "left").select("day", F.col("customers").alias("sketch"))
    rows = daily.select("day")
    found = None
    size = 1
    for days in sorted(set(window_days)):
        while size * 2 <= days:
            # A sketch of ``size`` days ends on its day; the one before it ends ``size`` days earlier.
            span = checkpoint(_merged(span, span, size))
            size *= 2
        ended = _merged(span, span, days - size).join(rows, "day", "left_semi")
        one = ended.select("day", F.lit(days).alias("window_days"), F.hll_sketch_estimate("sketch").alias("active_customers"))
        found = one if found is None else found.union(one)
    return found


def _merged(late: DataFrame, early: DataFrame, days: int) -> DataFrame:
    """Each day's sketch merged with the one that ends ``days`` days earlier."""
    earlier = early.select(F.date_add("day", days).alias("day"), F.col("sketch").alias("earlier"))
    return late.join(earlier, "day", "left").select(
        "day", F.coalesce(F.hll_union("sketch", "earlier"), "sketch", "earlier").alias("sketch"))
