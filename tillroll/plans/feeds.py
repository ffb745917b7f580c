"""Daily loads of the landed customer, product and transaction feeds.

Each job takes ``(spark, data_dir)`` and reads the feed tables of landed
lines from ``data_dir``. Jobs that load also stage CSV and append to tables;
their targets default to a fresh folder of the run under the session's
warehouse and can be passed explicitly. All gates run before the first write.
Loads append by default, so loading a batch again repeats its rows; with
``mode="overwrite"`` the batch replaces the table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import normalize_date_text
from tillroll.functions.money import REVENUE_TYPE, revenue_sum
from tillroll.functions.numbers import parse_key
from tillroll.operators import cleaning, datedim, quality
from tillroll.session import cached, job_folder
from tillroll.sources import files, tables

log = logging.getLogger(__name__)

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])
PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
])
DATE_DIM_SCHEMA = T.StructType([
    T.StructField("date_id", T.LongType(), False),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("day", T.LongType()),
    T.StructField("month", T.LongType()),
    T.StructField("year", T.LongType()),
])


def _folder(spark: SparkSession, job: str, given: str | None) -> str:
    return given or job_folder(spark, job)


# --------------------------------------------------------------------------- transactions

def normalize_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct landed transaction line with its raw date text and the timestamp read from it."""
    lines = cleaning.distinct_lines(tables.transaction_feed(spark, data_dir))
    return lines.select("source_file", "line_no", "date",
                        normalize_date_text(F.col("date")).alias("transaction_date"))


def unparsed_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report: landed lines whose sale date cannot be read, with the raw text."""
    dates = normalize_transaction_dates(spark, data_dir)
    return dates.where(F.col("transaction_date").isNull()).select("source_file", "line_no", "date")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned transaction lines of every landed file (no line dropped)."""
    return cleaning.clean_transaction_lines(tables.transaction_feed(spark, data_dir))


def transactions_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the landed transaction lines of ``data_dir`` and append them to the transactions table."""
    return load_transaction_batch(spark, tables.transaction_feed(spark, data_dir),
                                  _folder(spark, "transactions_etl", out_dir))


def load_transaction_batch(spark: SparkSession, feed: DataFrame, folder: str, mode: str = "append") -> DataFrame:
    """Clean landed transaction lines, stage them as header CSV and append to ``<folder>/transactions``.

    No line is dropped. Logs how many lines have an unreadable date. The
    append uses the table's types when the table exists; columns that it lacks
    are added to it, null for earlier lines. Returns the table.
    """
    target = f"{folder}/transactions"
    with cached(cleaning.clean_transaction_lines(feed)) as batch:
        audit = Observation("transactions batch")
        # The counts are gathered while the staging file is written: no extra pass.
        files.write_csv(batch.observe(audit, F.count(F.lit(1)).alias("lines"),
                                      F.count_if(F.col("transaction_date").isNull()).alias("unreadable_dates")),
                        f"{folder}/staged/transactions")
        counts = audit.get
        log.info("transactions batch: %d lines, %d with an unreadable date",
                 counts["lines"], counts["unreadable_dates"])
        loaded = batch
        if mode == "append" and files.table_exists(spark, target):
            existing = tables.merged_parquet(spark, target).schema
            known = [F.col(f"`{f.name}`").cast(f.dataType) if f.name in batch.columns
                     else F.lit(None).cast(f.dataType).alias(f.name) for f in existing.fields]
            loaded = batch.select(*known, *[f"`{c}`" for c in batch.columns if c not in existing.names])
        files.load_table(loaded, target, mode)
    return tables.merged_parquet(spark, target)


def load_changing_files(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Load landed transaction files whose columns differ into ``<folder>/transactions``, keeping every column.

    Files with the same header load together, headers in the order of their first landing. A column
    that the table lacks is added to it, null for earlier lines. Returns the table.
    """
    for feed in files.read_changing_csv(spark, path):
        load_transaction_batch(spark, feed, folder)
    return tables.merged_parquet(spark, f"{folder}/transactions")


def load_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed transaction file: lines read, distinct lines and each cleaning action."""
    feed = tables.transaction_feed(spark, data_dir)
    return cleaning.transaction_audit_columns(feed).groupBy("source_file").agg(
        F.sum("copies").alias("rows_read"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("null_date").alias("null_dates"),
        *[F.count_if(c).alias(c) for c in ["null_quantity", "clamped_quantity", "filled_price", "clamped_price"]])


def date_dim_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the date dimension from the cleaned transaction lines of ``data_dir`` and load it."""
    return load_date_dimension(spark, tables.transaction_feed(spark, data_dir),
                               _folder(spark, "date_dim_build", out_dir))


def load_date_dimension(spark: SparkSession, feed: DataFrame, folder: str, mode: str = "append") -> DataFrame:
    """Build the date dimension from a batch of landed lines; stage as CSV and append to ``date_dim``.

    Fails, writing nothing, when the date column is absent or no line has a
    readable date. Logs the number of dates produced.
    """
    quality.require_populated(feed, "date")
    # Lines that landed twice add no date, so they need not be removed.
    dates = feed.select(normalize_date_text(F.col("date")).alias("transaction_date"))
    with cached(datedim.build_date_dimension(dates)) as dimension:
        quality.require_populated(dimension, "date")
        typed = files.load_typed(dimension, DATE_DIM_SCHEMA)
        produced = Observation("date dimension")
        files.write_csv(typed.observe(produced, F.count(F.lit(1)).alias("dates")), f"{folder}/staged/date_dim")
        log.info("date dimension: %d dates", produced.get["dates"])
        files.load_table(typed, f"{folder}/date_dim", mode)
    return spark.read.parquet(f"{folder}/date_dim")


def daily_revenue_with_date_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the cleaned batch per date-dimension key.

    The dimension numbers the dates that have a sale in order, so the days' totals are numbered alike.
    """
    per_day = (clean_transactions(spark, data_dir).where(F.col("transaction_date").isNotNull())
               .groupBy(F.to_date("transaction_date").cast("timestamp_ntz").alias("date"))
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                    revenue_sum().cast(REVENUE_TYPE).alias("revenue")))
    date_id = F.row_number().over(Window.orderBy("date")).cast("bigint").alias("date_id")
    return per_day.select(date_id, "date", "lines", "units", "revenue")


def date_dim_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the date dimension across batches: existing ids never change, new dates get the next ids.

    The dimension table keeps, with its rows, the files already processed; a
    run processes only files not yet recorded, appends only new dates, then
    records the files. Returns the dimension.
    """
    folder = _folder(spark, "date_dim_incremental", out_dir)
    lines = tables.transaction_feed(spark, data_dir).select(
        "source_file", "landed_at", normalize_date_text(F.col("date")).alias("transaction_date"))
    return apply_date_batches(spark, lines, folder)


def apply_date_batches(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Append the new dates of not-yet-processed files to ``<folder>/date_dim``.

    ``lines`` has each sale's ``transaction_date`` with its ``source_file`` and ``landed_at``.
    """
    dim_path, done_path = f"{folder}/date_dim", f"{folder}/date_dim_files"
    existing = spark.read.parquet(dim_path) if files.table_exists(spark, dim_path) else None
    if files.table_exists(spark, done_path):
        lines = lines.join(spark.read.parquet(done_path), "source_file", "left_anti")
    file_dates = lines.select("source_file", "landed_at", F.to_date("transaction_date").alias("day_date")).distinct()
    with cached(file_dates) as file_dates:
        new_rows = files.load_typed(datedim.extend_date_dimension(existing, file_dates), DATE_DIM_SCHEMA)
        files.append_table(new_rows, dim_path)
        files.append_table(file_dates.select("source_file").distinct(), done_path)
    return spark.read.parquet(dim_path)


# --------------------------------------------------------------------------- customers

def customer_required_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed customer lines with a missing id, name or email, naming the first failing column."""
    return quality.customer_required_violations(tables.customer_feed(spark, data_dir))


def invalid_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer lines the email check sees (first per id in each file) and rejects."""
    return quality.invalid_customer_emails(tables.customer_feed(spark, data_dir))


def customers_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line per integer customer id across all files, in landing and line order."""
    feed = tables.customer_feed(spark, data_dir)
    keyed = feed.withColumn("key", parse_key(F.col("customer_id"))).where(F.col("key").isNotNull())
    first = keyed.groupBy("key").agg(F.min_by(
        F.struct("source_file", "line_no", "name", "email"),
        F.struct("landed_at", "source_file", "line_no")).alias("f"))
    return first.select(F.col("key").alias("customer_id"), "f.source_file", "f.line_no", "f.name", "f.email")


def customers_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, de-duplicate and load each landed customers file of ``data_dir`` as one batch."""
    return load_customer_batches(spark, tables.customer_feed(spark, data_dir),
                                 _folder(spark, "customers_etl", out_dir))


def load_customer_batches(spark: SparkSession, feed: DataFrame, folder: str, on_missing: str = "fail",
                          mode: str = "append") -> DataFrame:
    """Validate, de-duplicate and load customer batches (one per landed file).

    Required fields are checked before de-duplication, emails after; a failing
    batch is rejected whole and logged with its file and check; of the others, the
    duplicate lines removed are logged (``customer_load_log`` gives the same as a table). Each passing batch is staged as
    header CSV (replacing its earlier staging) and appended to
    ``<folder>/customers``, where customer_id is required. Returns the table.
    """
    kept, report = quality.customer_batches(feed, on_missing)
    with cached(report) as report:
        quality.log_batches(report, "customers")
        schema = T.StructType([T.StructField("source_file", T.StringType(), False), *CUSTOMERS_SCHEMA.fields])
        with cached(kept.select("source_file", "customer_id", "name", "email")) as rows:
            typed = files.load_typed(rows, schema)
            _stage_batches(typed, f"{folder}/staged/customers")
            files.load_table(typed, f"{folder}/customers", mode)
    return spark.read.parquet(f"{folder}/customers")


def customer_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed customers file: distinct lines with an id, duplicate lines removed and the failed
    check (null when the file passes), as the daily load reports them."""
    _, report = quality.customer_batches(tables.customer_feed(spark, data_dir))
    return report.select("source_file", "landed_at", "lines", "duplicates_removed", "failed_check")


def _stage_batches(df: DataFrame, path: str) -> None:
    """Stage each batch as header CSV in its own folder, replacing only the batches written now.

    Text is written as is. Rows are brought together by batch first, so a batch makes few files.
    """
    (df.hint("rebalance", "source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


# --------------------------------------------------------------------------- products

def product_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids occurring on two or more lines of one landed file (what rejects the file)."""
    lines = cleaning.product_lines(tables.product_feed(spark, data_dir))
    return quality.product_duplicate_ids(lines)


def products_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean each landed products file of ``data_dir``, refuse files with repeated ids, load the rest."""
    return load_product_batches(spark, tables.product_feed(spark, data_dir),
                                _folder(spark, "products_etl", out_dir))


def load_product_batches(spark: SparkSession, feed: DataFrame, folder: str, mode: str = "append") -> DataFrame:
    """Clean product batches, reject those with a repeated id, stage and append the rest to ``products``."""
    lines = cleaning.product_lines(feed)
    kept, report = quality.product_batches(lines)
    quality.log_batches(report, "products")
    schema = T.StructType([T.StructField("source_file", T.StringType(), False), *PRODUCTS_SCHEMA.fields])
    with cached(kept.select("source_file", "product_id", "product_name", "category")) as rows:
        typed = files.load_typed(rows, schema)
        _stage_batches(typed, f"{folder}/staged/products")
        files.load_table(typed, f"{folder}/products", mode)
    return spark.read.parquet(f"{folder}/products")


def product_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed products file: usable lines and the failed check (null when the file passes)."""
    _, report = quality.product_batches(cleaning.product_lines(tables.product_feed(spark, data_dir)))
    return report.select("source_file", "lines", "failed_check")


def product_file_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category that each products file, archived or current, gives each product.

    In each file the last line of a product with a category counts.
    """
    columns = ["source_file", "line_no", "landed_at", "product_id", "category"]
    lines = tables.read_table(spark, data_dir, tables.PRODUCT_ARCHIVE).select(*columns) \
        .unionByName(tables.product_feed(spark, data_dir).select(*columns))
    return (lines.withColumn("product_id", parse_key(F.col("product_id")))
            .where(F.col("product_id").isNotNull() & F.col("category").isNotNull())
            .groupBy("product_id", "source_file")
            .agg(F.min("landed_at").alias("landed_at"), F.max_by("category", "line_no").alias("new_category")))


def product_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose category text differs between one products file and the last one before it.

    Covers the archived files and the current feed in landing order. ``spelling_only`` marks changes
    of case and spaces alone. The window holds one row per file of a product.
    """
    per_file = product_file_categories(spark, data_dir)
    earlier = F.lag("new_category").over(Window.partitionBy("product_id").orderBy("landed_at", "source_file"))
    letters = {c: F.lower(F.replace(F.col(c), F.lit(" "), F.lit(""))) for c in ("old_category", "new_category")}
    return (per_file.withColumn("old_category", earlier).where(F.col("old_category") != F.col("new_category"))
            .select("product_id", "source_file", "old_category", "new_category",
                    (letters["old_category"] == letters["new_category"]).alias("spelling_only")))
