"""Exactly-once file loads: reruns, re-landed files and a run stopped between rows and ledger."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.plans import loads
from tillroll.sources import tables
from tillroll.plans.sql import statement


def test_rerun_and_relanded_files_add_nothing(spark, sf001, scratch_dir):
    feed = tables.transaction_feed(spark, sf001)
    files = sorted(r[0] for r in feed.select("source_file").distinct().collect())
    first, rest = files[: len(files) // 2], files[len(files) // 2:]
    table = f"{scratch_dir}/transactions"
    loads.load_files(spark, feed.where(F.col("source_file").isin(first)), table)
    # the first file lands again together with the rest
    loads.load_files(spark, feed.where(F.col("source_file").isin(rest + first[:1])), table)
    assert loads.load_files(spark, feed, table) is None
    loaded = loads.read_loaded(spark, table)
    assert loaded.count() == cleaning.distinct_lines(feed).count()
    assert loaded.groupBy("source_file", "line_no").count().where("count > 1").count() == 0


def test_stopped_run_is_invisible_and_redone(spark, sf001, scratch_dir):
    feed = tables.transaction_feed(spark, sf001)
    table = f"{scratch_dir}/transactions"
    # a run that wrote its rows but stopped before recording them in the ledger
    cleaning.clean_transaction_lines(feed).write.parquet(f"{table}/data/commit_id=00000000000000000000-stopped")
    spark.createDataFrame([("x.csv", "0")], "source_file string, commit_id string").limit(0) \
        .write.mode("append").parquet(f"{table}/_ledger")
    assert loads.read_loaded(spark, table).count() == 0
    loads.load_files(spark, feed, table)
    assert loads.read_loaded(spark, table).count() == cleaning.distinct_lines(feed).count()
