"""Exactly-once loading of landed transaction files into the fact table.

A load table is a folder with two parts:

* ``data/commit_id=<id>/`` -- the cleaned rows written by one run, whole files only;
* ``_ledger/``             -- one row per (commit_id, source_file) a run completed.

A run cleans only files absent from the ledger, writes their rows as a new
commit, and then appends the ledger rows for that commit as a single file.
Readers take rows only of (commit, file) pairs in the ledger, and for each
file only its first commit. A run that stops before its ledger row is written
leaves rows that no reader sees; the next run loads those files again as a
new commit. So each file counts exactly once, whatever was re-landed,
re-run or interrupted.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.session import job_folder
from tillroll.sources import files, tables


def _ledger(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = f"{table_dir}/_ledger"
    return spark.read.parquet(path) if files.table_exists(spark, path) else None


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Each loaded source_file with the commit that loaded it first."""
    ledger = _ledger(spark, table_dir)
    if ledger is None:
        return None
    return ledger.groupBy("source_file").agg(F.min("commit_id").alias("commit_id"))


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fact rows of every completed load, each file once."""
    first = loaded_files(spark, table_dir)
    data = spark.read.option("basePath", f"{table_dir}/data").parquet(f"{table_dir}/data")
    if first is None:
        return data.where(F.lit(False)).drop("commit_id")
    return data.join(first, ["commit_id", "source_file"], "left_semi").drop("commit_id")


def load_files(spark: SparkSession, feed: DataFrame, table_dir: str) -> str | None:
    """Load every file of ``feed`` not yet in the ledger; return the new commit id, or None if none.

    Fails, writing nothing, when the feed lacks a column that cleaning needs.
    """
    missing = [c for c in [*cleaning.LINE_KEY, *cleaning.NUMERIC_FIELDS, "date"] if c not in feed.columns]
    if missing:
        raise ValueError(f"landed sale lines lack column(s) {', '.join(missing)}")
    done = loaded_files(spark, table_dir)
    pending = feed if done is None else feed.join(done.select("source_file"), "source_file", "left_anti")
    cleaned = cleaning.clean_transaction_lines(pending)
    names = pending.select("source_file").distinct()
    if names.limit(1).count() == 0:
        return None
    commit_id = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    cleaned.write.mode("errorifexists").parquet(f"{table_dir}/data/commit_id={commit_id}")
    written = spark.read.parquet(f"{table_dir}/data/commit_id={commit_id}").select("source_file").distinct()
    (written.withColumn("commit_id", F.lit(commit_id)).coalesce(1)
     .write.mode("append").parquet(f"{table_dir}/_ledger"))
    return commit_id


def transaction_files_load_once(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the landed transaction files that the table does not have yet and return its fact rows."""
    folder = table_dir or f"{job_folder(spark, 'transaction_files_load_once')}/transactions"
    load_files(spark, tables.transaction_feed(spark, data_dir), folder)
    return read_loaded(spark, folder).select(*cleaning.CLEAN_TRANSACTION_COLUMNS)
