"""Keyed merges of landed batches: customer and product upserts, customer change history.

Batches are applied with the same exactly-once mechanism as the streams
(``streaming.batches``): files already recorded in the merge's ledger are
skipped, each application writes the kept rows of its passing files as a
delta and records the files last, and rejected files are reported. The
current table is computed from the deltas by landing order, so applying a
file again, or in another run, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import merge, quality
from tillroll.session import job_folder
from tillroll.sources import tables
from tillroll.streaming import batches, customers, products


def apply_batches(spark: SparkSession, feed: DataFrame, folder: str, handler) -> int:
    """Apply the files of ``feed`` not yet applied to the merge kept in ``folder``; return the batch id."""
    done = batches.ledger(spark, folder)
    last = done.agg(F.max("batch_id")).first()[0] if done is not None else None
    batch_id = 0 if last is None else last + 1
    batches.process_batch(feed, batch_id, folder, handler)
    return batch_id


def _report(spark: SparkSession, folder: str, kind: str, rejected) -> None:
    rows = rejected(spark, folder)
    if rows is not None:
        quality.log_batches(rows, kind)


def apply_customer_files(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Apply every landed customers file that the merge has not seen yet."""
    apply_batches(spark, tables.customer_feed(spark, data_dir), folder, customers.upsert_handler)
    _report(spark, folder, "customers", customers.rejected_files)
    return folder


def customers_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The customers table: one row per customer from the last passing file that has it."""
    folder = apply_customer_files(spark, data_dir, table_dir or job_folder(spark, "customers_upsert"))
    return customers.customers_table(spark, folder)


def customers_scd2(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every version of each customer's name and email with its validity interval."""
    folder = apply_customer_files(spark, data_dir, table_dir or job_folder(spark, "customers_scd2"))
    kept = batches.read_output(spark, folder, "kept")
    if kept is None:
        return spark.createDataFrame([], "customer_id bigint, name string, email string, valid_from timestamp_ntz,"
                                         " valid_to timestamp_ntz, is_current boolean")
    return merge.change_versions(kept, "customer_id", ["name", "email"], ["landed_at", "source_file"],
                                 "landed_at").select(
        "customer_id", "name", "email", F.col("valid_from").cast("timestamp_ntz").alias("valid_from"),
        F.col("valid_to").cast("timestamp_ntz").alias("valid_to"), "is_current")


def products_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The product dimension after merging passing product files, later files winning.

    Products never in a passing file keep their stored rows, repeats included.
    """
    folder = table_dir or job_folder(spark, "products_upsert")
    apply_batches(spark, tables.product_feed(spark, data_dir), folder, products.upsert_handler)
    _report(spark, folder, "products", products.rejected_files)
    return products.merged_dimension(spark, folder, tables.products(spark, data_dir))
