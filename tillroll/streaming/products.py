"""Applying landed product files to the product dimension as they arrive.

Each file is one batch, cleaned and checked as in the daily product load; a
file with a repeated id is reported and changes nothing. The dimension is the
stored product rows, with every product of a passing file replaced by its row
from the last passing file that has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import cleaning, merge, quality
from tillroll.streaming.batches import BatchContext, compact, read_output, run_landing_stream

PRODUCT_FEED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
])


def upsert_handler(lines: DataFrame, ctx: BatchContext) -> dict[str, DataFrame]:
    """Cleaned lines of the passing files of a micro-batch, and the rejected files with their check."""
    kept, report = quality.product_batches(cleaning.product_lines(lines))
    return {
        "kept": kept.select("product_id", "product_name", "category", "source_file", "landed_at"),
        "rejected": report.where(F.col("failed_check").isNotNull()).select("source_file", "failed_check"),
    }


def merged_dimension(spark: SparkSession, out_dir: str, base: DataFrame) -> DataFrame:
    """``base`` product rows with every product of a passing file replaced by its latest row."""
    kept = read_output(spark, out_dir, "kept")
    rows = base.select("product_id", "product_name", "category")
    if kept is None:
        return rows
    latest = merge.latest_per_key(kept, "product_id", ["landed_at", "source_file"], ["product_name", "category"])
    untouched = rows.join(latest.select("product_id"), "product_id", "left_anti")
    return untouched.unionByName(latest.select("product_id", "product_name", "category"))


def compact_products(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the kept-line deltas written so far into one row per product."""
    return compact(spark, out_dir, "kept", lambda kept: merge.latest_per_key(
        kept, "product_id", ["landed_at", "source_file"], ["product_name", "category", "source_file", "landed_at"]))


def rejected_files(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return read_output(spark, out_dir, "rejected")


def start(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int | None = None,
          available_now: bool = True, source_format: str = "parquet"):
    """Apply product files landing at ``landing``; progress in ``<out_dir>/_checkpoint``."""
    return run_landing_stream(spark, landing, PRODUCT_FEED_SCHEMA, out_dir, f"{out_dir}/_checkpoint",
                              upsert_handler, files_per_batch, available_now, source_format)
