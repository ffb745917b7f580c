"""Streams over landed transaction files.

Each function here either is a handler (lines of one micro-batch, each once, to named
outputs) or a reader that combines the outputs of all completed batches into
the current result. ``start_*`` wires a handler to a landing folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import as_of_date, calendar_days_between, ntz_literal
from tillroll.functions.money import REVENUE_TYPE, revenue_sum
from tillroll.operators import cleaning
from tillroll.streaming.batches import BatchContext, compact, read_output, run_landing_stream

TRANSACTION_FEED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    *[T.StructField(c, T.StringType()) for c in
      ["customer_id", "product_id", "quantity", "price", "date", "store_code", "channel", "receipt_no", "remark"]],
])

DEFAULT_ALLOWANCE = _dt.timedelta(days=3)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# --------------------------------------------------------------------------- clean lines with quarantine

def clean_handler(lines: DataFrame, ctx: BatchContext) -> dict[str, DataFrame]:
    """Cleaned lines with a readable date, and the raw text of lines without one (quarantine)."""
    cleaned = cleaning.typed_transaction_lines(lines)
    unreadable = cleaned.where(F.col("transaction_date").isNull()).select("source_file", "line_no")
    return {
        "lines": cleaned.where(F.col("transaction_date").isNotNull()),
        "quarantine": lines.join(unreadable, ["source_file", "line_no"], "left_semi"),
    }


def clean_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All cleaned lines the clean stream has written so far."""
    rows = read_output(spark, out_dir, "lines")
    if rows is None:
        return _empty(spark, ", ".join(f"{c} {t}" for c, t in _CLEAN_TYPES))
    return rows.select(*cleaning.CLEAN_TRANSACTION_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return read_output(spark, out_dir, "quarantine")


_CLEAN_TYPES = [("source_file", "string"), ("line_no", "bigint"), ("customer_id", "bigint"),
                ("product_id", "bigint"), ("quantity", "bigint"), ("price", "decimal(18,2)"),
                ("transaction_date", "timestamp_ntz"), ("store_code", "string"), ("channel", "string"),
                ("receipt_no", "string"), ("remark", "string")]


# --------------------------------------------------------------------------- latest sale per customer

def latest_handler(lines: DataFrame, ctx: BatchContext) -> dict[str, DataFrame]:
    """Per customer of the batch: latest sale time and number of lines."""
    cleaned = cleaning.typed_transaction_lines(lines).where(F.col("customer_id").isNotNull())
    return {"latest": cleaned.groupBy("customer_id").agg(
        F.max("transaction_date").alias("latest_transaction_date"), F.count(F.lit(1)).alias("lines"))}


def combine_latest(rows: DataFrame) -> DataFrame:
    """Per customer: the greatest sale time and the total line count (associative)."""
    return rows.groupBy("customer_id").agg(
        F.max("latest_transaction_date").alias("latest_transaction_date"),
        F.sum("lines").cast("bigint").alias("lines"))


def latest_per_customer(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current latest sale time and line count per customer; an older late line never lowers the latest."""
    deltas = read_output(spark, out_dir, "latest")
    if deltas is None:
        return _empty(spark, "customer_id bigint, latest_transaction_date timestamp_ntz, lines bigint")
    return combine_latest(deltas)


def compact_latest(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the latest-sale deltas written so far into one snapshot."""
    return compact(spark, out_dir, "latest", combine_latest)


# --------------------------------------------------------------------------- RFM features

def rfm_handler(lines: DataFrame, ctx: BatchContext) -> dict[str, DataFrame]:
    """Per customer of the batch: purchase days and revenue (combined across batches by the reader)."""
    cleaned = cleaning.typed_transaction_lines(lines).where(F.col("customer_id").isNotNull())
    return {
        "days": cleaned.where(F.col("transaction_date").isNotNull())
        .select("customer_id", F.to_date("transaction_date").alias("day")).distinct(),
        "money": cleaned.groupBy("customer_id").agg(revenue_sum().alias("monetary")),
    }


def rfm_features(spark: SparkSession, out_dir: str, as_of=None) -> DataFrame:
    """Current recency, frequency and monetary value per customer."""
    days, money = read_output(spark, out_dir, "days"), read_output(spark, out_dir, "money")
    if money is None:
        return _empty(spark, "customer_id bigint, recency bigint, frequency bigint, monetary decimal(38,2)")
    per_day = days.groupBy("customer_id").agg(F.max("day").alias("last_day"),
                                              F.count_distinct("day").alias("frequency"))
    totals = money.groupBy("customer_id").agg(F.sum("monetary").cast(REVENUE_TYPE).alias("monetary"))
    joined = totals.join(per_day, "customer_id", "left")
    return joined.select(
        "customer_id",
        calendar_days_between(as_of_date(as_of), F.col("last_day")).alias("recency"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
        "monetary")


# --------------------------------------------------------------------------- daily store revenue with lateness

def store_revenue_handler(allowance: _dt.timedelta = DEFAULT_ALLOWANCE):
    """Handler closing days after ``allowance``: late lines are counted per day, not added.

    A line is late when its sale time is more than ``allowance`` before the
    greatest sale time of all files that arrived strictly earlier, whether in
    earlier batches or earlier within this batch (landing time, then name).
    Lines are cleaned once and summed once for all outputs.
    """
    def handle(lines: DataFrame, ctx: BatchContext) -> dict[str, DataFrame]:
        # Lines without a date go after caching: before it, the filter would read every date twice.
        cleaned = ctx.keep(cleaning.typed_transaction_lines(lines).select(
            "source_file", "transaction_date", "store_code", "quantity", "price")).where(F.col("transaction_date").isNotNull())
        landed = lines.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
        per_file = ctx.keep(cleaned.groupBy("source_file").agg(F.max("transaction_date").alias("file_max"))
                            .join(landed, "source_file"))
        previous = ctx.earlier("file_max")
        carried = previous.agg(F.max("file_max")).first()[0] if previous is not None else None
        order = Window.orderBy("landed_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
        bounds = per_file.withColumn("before_max", F.max("file_max").over(order))
        if carried is not None:
            bounds = bounds.withColumn("before_max", F.greatest(F.col("before_max"), ntz_literal(carried)))
        limit = F.col("before_max") - F.expr(f"INTERVAL {int(allowance.total_seconds())} SECONDS")
        late = F.coalesce(F.col("transaction_date") < limit, F.lit(False)).alias("late")
        sums = ctx.keep(cleaned.join(bounds.select("source_file", "before_max"), "source_file")
                        .groupBy(late, "store_code", F.to_date("transaction_date").alias("day"))
                        .agg(F.count(F.lit(1)).alias("lines"), revenue_sum().alias("revenue")))
        return {
            "file_max": per_file.select("source_file", "file_max"),
            "revenue": sums.where(~F.col("late")).drop("late"),
            "late": sums.where("late").groupBy("day").agg(F.sum("lines").cast("bigint").alias("late_lines")),
        }
    return handle


def combine_store_revenue(rows: DataFrame) -> DataFrame:
    """Per store and day: total lines and revenue (associative; revenue stays null if all are null)."""
    return rows.groupBy("store_code", "day").agg(F.sum("lines").cast("bigint").alias("lines"),
                                                 F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))


def daily_store_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    deltas = read_output(spark, out_dir, "revenue")
    if deltas is None:
        return _empty(spark, "store_code string, day date, lines bigint, revenue decimal(38,2)")
    return combine_store_revenue(deltas)


def compact_store_revenue(spark: SparkSession, out_dir: str) -> None:
    """Fold the revenue, late-line and file-maximum deltas written so far into snapshots."""
    compact(spark, out_dir, "revenue", combine_store_revenue)
    compact(spark, out_dir, "late", lambda rows: rows.groupBy("day").agg(
        F.sum("late_lines").cast("bigint").alias("late_lines")))
    compact(spark, out_dir, "file_max", lambda rows: rows.groupBy("source_file").agg(
        F.max("file_max").alias("file_max")))


def late_lines_per_day(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Side output: late lines dropped per calendar day."""
    deltas = read_output(spark, out_dir, "late")
    return None if deltas is None else deltas.groupBy("day").agg(F.sum("late_lines").alias("late_lines"))


# --------------------------------------------------------------------------- starting streams

def start(spark: SparkSession, landing: str, out_dir: str, handler, files_per_batch: int | None = None,
          available_now: bool = True, source_format: str = "parquet"):
    """Run ``handler`` over transaction files landing at ``landing``; progress in ``<out_dir>/_checkpoint``."""
    return run_landing_stream(spark, landing, TRANSACTION_FEED_SCHEMA, out_dir, f"{out_dir}/_checkpoint",
                              handler, files_per_batch, available_now, source_format)
