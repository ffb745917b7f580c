"""The daily load of landed CSV files: customers, products, transactions and the date dimension.

Each feed lands as header CSV files in its own folder. The four loads run in
the order the warehouse needs them; each checks its batches before its first
write, and a rejected batch of one feed does not stop the others. Tables are
appended under ``out_dir``; running the same day again with ``mode="overwrite"``
replaces them instead of repeating the day's rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, quality
from tillroll.plans import feeds
from tillroll.sources import files

log = logging.getLogger(__name__)

CUSTOMER_COLUMNS = ["customer_id", "name", "email"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category"]


@dataclass
class DailyLoad:
    """The tables after one daily load."""
    customers: DataFrame | None
    products: DataFrame | None
    transactions: DataFrame | None
    date_dim: DataFrame | None


def load_landed_day(spark: SparkSession, out_dir: str, customers_path: str | None = None,
                    products_path: str | None = None, transactions_path: str | None = None,
                    mode: str = "append") -> DailyLoad:
    """Run the daily loads for whichever feeds have landed files."""
    customers = products = transactions = date_dim = None
    if customers_path:
        feed = files.read_landed_csv(spark, customers_path, CUSTOMER_COLUMNS)
        customers = feeds.load_customer_batches(spark, feed, out_dir, mode=mode)
    if products_path:
        feed = files.read_landed_csv(spark, products_path, PRODUCT_COLUMNS)
        products = feeds.load_product_batches(spark, feed, out_dir, mode)
    if transactions_path:
        feed = files.read_landed_csv(spark, transactions_path)
        # The date dimension's gates run before the fact load writes anything.
        quality.require_populated(feed, "date")
        quality.require_populated(cleaning.clean_transaction_lines(feed), "transaction_date")
        transactions = feeds.load_transaction_batch(spark, feed, out_dir, mode)
        date_dim = feeds.load_date_dimension(spark, feed, out_dir, mode)
    return DailyLoad(customers, products, transactions, date_dim)
