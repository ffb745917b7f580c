"""Repairing the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import first_of_month
from tillroll.session import job_folder
from tillroll.sources import tables


def fact_table_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the sale rows once each, divided by sale month, and return them.

    Daily batches that were appended twice leave rows equal in every column; one of each stays.
    ``<out_dir>/transactions`` is replaced, and ``<out_dir>/copies_removed`` says how many copies
    each sale month lost. A month with many sales is written by several tasks.
    """
    folder = out_dir or job_folder(spark, "fact_table_repair")
    target = f"{folder}/transactions"
    month = first_of_month(F.col("transaction_date")).cast("date").alias("sale_month")
    stored = tables.transactions(spark, data_dir).select(*tables.TRANSACTION_COLUMNS)
    (stored.distinct().select("*", month).hint("rebalance", "sale_month")
     .write.mode("overwrite").partitionBy("sale_month").parquet(target))
    repaired = spark.read.schema(
        "customer_id bigint, product_id bigint, quantity bigint, price decimal(18,2), transaction_date timestamp_ntz,"
        " store_code string, channel string, receipt_no string, sale_month date").parquet(target)
    counts = stored.select(month, F.lit(1).alias("n")).unionByName(repaired.select("sale_month", F.lit(-1).alias("n")))
    (counts.groupBy("sale_month").agg(F.sum("n").alias("copies_removed")).where(F.col("copies_removed") > 0)
     .write.mode("overwrite").parquet(f"{folder}/copies_removed"))
    return repaired
