"""Applying landed customer files to the customers table as they arrive.

Each file is one batch, checked exactly as in the daily customer load; a
failing file is reported and changes nothing. Kept lines of passing files
are written as deltas; the table is the latest kept line per customer in
landing order, so re-applying a file or restarting the stream changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import merge, quality
from tillroll.streaming.batches import BatchContext, compact, read_output, run_landing_stream

CUSTOMER_FEED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])


def upsert_handler(lines: DataFrame, ctx: BatchContext) -> dict[str, DataFrame]:
    """Kept lines of the passing files of a micro-batch, and the rejected files with their check."""
    kept, report = quality.customer_batches(lines)
    return {
        "kept": kept.select("customer_id", "name", "email", "source_file", "landed_at"),
        "rejected": report.where(F.col("failed_check").isNotNull()).select("source_file", "failed_check"),
    }


def customers_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The customers table: one row per customer from its last passing file."""
    kept = read_output(spark, out_dir, "kept")
    if kept is None:
        return spark.createDataFrame([], "customer_id bigint, name string, email string, source_file string")
    latest = merge.latest_per_key(kept, "customer_id", ["landed_at", "source_file"], ["name", "email", "source_file"])
    return latest.select("customer_id", "name", "email", "source_file")


def latest_kept(kept: DataFrame) -> DataFrame:
    """The last kept line per customer in landing order (the upsert's state, associative)."""
    return merge.latest_per_key(kept, "customer_id", ["landed_at", "source_file"],
                                ["name", "email", "source_file", "landed_at"])


def compact_customers(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the kept-line deltas written so far into one row per customer."""
    return compact(spark, out_dir, "kept", latest_kept)


def rejected_files(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return read_output(spark, out_dir, "rejected")


def start(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int | None = None,
          available_now: bool = True, source_format: str = "parquet"):
    """Apply customer files landing at ``landing``; progress in ``<out_dir>/_checkpoint``."""
    return run_landing_stream(spark, landing, CUSTOMER_FEED_SCHEMA, out_dir, f"{out_dir}/_checkpoint",
                              upsert_handler, files_per_batch, available_now, source_format)
