"""Warehouse tables and landed feeds, read from a data folder of Parquet files.

Each reader returns a lazy DataFrame; callers select the columns they need,
so Catalyst prunes the Parquet scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import table_path

# Names of the stored tables inside a data folder.
TRANSACTIONS = "txn_history"
PRODUCTS = "product_dim"
CUSTOMER_FEED = "customer_feed"
PRODUCT_FEED = "product_feed"
PRODUCT_ARCHIVE = "product_archive"
TRANSACTION_FEED = "txn_feed"
MEMBER_FORMS = "member_forms"

TRANSACTION_COLUMNS = ["customer_id", "product_id", "quantity", "price", "transaction_date",
                       "store_code", "channel", "receipt_no"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table by name; ``data_dir`` is a folder of Parquet tables or a database of the session's catalog."""
    if "/" not in data_dir and spark.catalog.databaseExists(data_dir):
        return spark.table(f"`{data_dir}`.`{name}`")
    return spark.read.parquet(table_path(data_dir, name))


def save_table(df: DataFrame, database: str, name: str, bucket_by: str | None = None, buckets: int = 64) -> None:
    """Create or replace a named table of the session's catalog.

    With ``bucket_by``, rows are stored in ``buckets`` by that column, and grouping or joining by it
    then needs no shuffle. Large buckets are written by several tasks, but Spark reads each in one:
    choose so many that the column's most frequent value still fits a task, or don't bucket by it.
    """
    if bucket_by:
        df.hint("rebalance", bucket_by).write.mode("overwrite").bucketBy(buckets, bucket_by) \
            .saveAsTable(f"`{database}`.`{name}`")
    else:
        df.write.mode("overwrite").saveAsTable(f"`{database}`.`{name}`")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table: one row per stored sale line, repeats included."""
    df = read_table(spark, data_dir, TRANSACTIONS)
    return df.withColumn("transaction_date", F.col("transaction_date").cast("timestamp_ntz"))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension; a product may be listed more than once."""
    return read_table(spark, data_dir, PRODUCTS)


def customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed customer file lines: source_file, line_no, landed_at and the raw text fields."""
    return read_table(spark, data_dir, CUSTOMER_FEED)


def product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_FEED)


def transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSACTION_FEED)


def merged_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A stored table whose later batches may have more columns than the first."""
    return spark.read.option("mergeSchema", True).parquet(path)
