"""The sales mart: landed feeds loaded into named warehouse tables, and every sale with its details."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue
from tillroll.operators import datedim, quality
from tillroll.plans import feeds, merges, reports
from tillroll.session import checkpoint
from tillroll.sources import tables

WRITE_MODES = {"append": "append", "replace": "overwrite"}


def sales_mart_build(spark: SparkSession, data_dir: str, database: str | None = None, mode: str = "append") -> DataFrame:
    """Load customers, products, transactions and dates as tables of ``database``; return its ``sales``.

    ``sales`` has one row per sale line with the customer's name, the product's name and category,
    the date's key and the revenue; what is unknown is null. Mode "append" adds this run's rows to
    tables that exist, "replace" puts them in the tables' place. Without a ``database`` a new one
    is made. All checks run before the first table is written.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}")
    quality.require_populated(tables.transaction_feed(spark, data_dir), "date")
    lines = checkpoint(feeds.clean_transactions(spark, data_dir))
    dates = checkpoint(datedim.build_date_dimension(lines))
    quality.require_populated(dates, "date")
    loaded = {"customers": checkpoint(merges.customers_upsert(spark, data_dir)),
              "products": checkpoint(merges.products_upsert(spark, data_dir)),
              "transactions": lines, "date_dim": dates}
    loaded["sales"] = sales_with_details(lines, loaded["customers"], loaded["products"], dates)

    database = database or f"sales_mart_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, rows in loaded.items():
        rows.write.mode(WRITE_MODES[mode]).saveAsTable(f"`{database}`.{name}")
    return spark.table(f"`{database}`.sales")


def name_tables(spark: SparkSession, data_dir: str, database: str | None = None, buckets: int = 64) -> str:
    """Store the sales and products of ``data_dir`` as tables of ``database``, sales bucketed by customer.

    Every report then takes the database's name in the place of a folder. Returns the name; without one, a new
    database is made.
    """
    database = database or f"retail_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    tables.save_table(tables.transactions(spark, data_dir), database, tables.TRANSACTIONS, "customer_id", buckets)
    tables.save_table(tables.products(spark, data_dir), database, tables.PRODUCTS)
    return database


def customer_revenue_by_bucket(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Revenue per customer from the named sales table, bucket by bucket, without a shuffle."""
    return reports.customer_revenue(spark, name_tables(spark, data_dir, database))


def sales_with_details(lines: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Each sale line once, with its customer, product, date key and revenue.

    Of a product listed several times, the row first by category and then by name is taken.
    """
    names = customers.select("customer_id", F.col("name").alias("customer_name"))
    product = (products.groupBy("product_id").agg(F.min(F.struct("category", "product_name")).alias("p"))
               .select("product_id", "p.product_name", "p.category"))
    days = dates.select("date_id", F.to_date("date").alias("day"))
    return (lines.withColumn("day", F.to_date("transaction_date"))
            .join(names, "customer_id", "left").join(product, "product_id", "left").join(days, "day", "left")
            .select(*[F.col(f"`{c}`") for c in lines.columns], "customer_name", "product_name", "category", "date_id",
                    line_revenue().alias("revenue")))
