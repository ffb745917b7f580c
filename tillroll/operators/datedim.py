"""The date dimension: one row per observed calendar date, numbered in date order.

Only dates that have a sale are added (gaps are not filled). The numbering is
a window over distinct dates, which the calendar bounds (at most a few
thousand rows per decade of history), so it is safe in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import date_to_midnight

def observed_dates(lines: DataFrame, ts: str = "transaction_date") -> DataFrame:
    """Distinct calendar dates of the non-null timestamps in ``lines``."""
    return lines.where(F.col(ts).isNotNull()).select(F.to_date(ts).alias("day_date")).distinct()


def date_rows(dates: DataFrame, ids: str = "date_id") -> DataFrame:
    """Dimension columns from a frame of ``date_id`` and ``day_date``."""
    return dates.select(
        F.col(ids).cast("bigint").alias("date_id"),
        date_to_midnight(F.col("day_date")).alias("date"),
        F.dayofmonth("day_date").cast("bigint").alias("day"),
        F.month("day_date").cast("bigint").alias("month"),
        F.year("day_date").cast("bigint").alias("year"),
    )


def build_date_dimension(lines: DataFrame, ts: str = "transaction_date") -> DataFrame:
    """Number the distinct dates 1..N in ascending order."""
    dates = observed_dates(lines, ts)
    numbered = dates.withColumn("date_id", F.row_number().over(Window.orderBy("day_date")))
    return date_rows(numbered)


def extend_date_dimension(existing: DataFrame | None, file_dates: DataFrame) -> DataFrame:
    """New dimension rows for the dates of ``file_dates`` not yet in ``existing``.

    ``file_dates`` has the dates (``day_date``) found in each ``source_file`` and its ``landed_at``.

    Files are taken in landing order; each file's new dates get the next ids
    in ascending date order. Applying all pending files at once gives the
    same ids as applying them one by one: a date belongs to the first file
    that has it, and ids follow (landing time, file name, date).
    """
    first_file = (file_dates.where(F.col("day_date").isNotNull()).groupBy("day_date")
                  .agg(F.min(F.struct("landed_at", "source_file")).alias("first_file")))
    start = 0
    if existing is not None:
        known = existing.select(F.to_date("date").alias("day_date"))
        first_file = first_file.join(known, "day_date", "left_anti")
        start = existing.agg(F.max("date_id")).first()[0] or 0
    numbered = first_file.withColumn(
        "date_id", F.row_number().over(Window.orderBy("first_file", "day_date")) + F.lit(start))
    return date_rows(numbered)
