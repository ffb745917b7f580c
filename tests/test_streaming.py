"""Streams over landing folders: restarts, re-landed files, interrupted batches and lateness.

The sale lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.streaming import batches, customers, transactions


def _line(file, no, landed, customer, date, price="10.00", quantity="1", store="BKK-001"):
    return (file, no, landed, customer, "20000001", quantity, price, date, store, "store", "R1", None)


def _land(spark, landing, name, rows, schema, stamp):
    df = spark.createDataFrame(rows, schema)
    staging = f"{landing}-staging/{name}"
    df.coalesce(1).write.parquet(staging)
    part = [p for p in os.listdir(staging) if p.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    target = os.path.join(landing, f"{name}.parquet")
    os.replace(os.path.join(staging, part), target)
    os.utime(target, (stamp, stamp))


def test_clean_stream_restarts_and_ignores_relanded_files(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    schema = transactions.TRANSACTION_FEED_SCHEMA
    t0 = time.time() - 100
    day1, day2 = dt.datetime(2025, 1, 2, 5, 30), dt.datetime(2025, 1, 3, 5, 30)
    f1 = [_line("tx_1.csv", 1, day1, "7", "2025-01-01 10:00:00"), _line("tx_1.csv", 2, day1, "8", "junk"),
          _line("tx_1.csv", 2, day1, "8", "junk")]
    f2 = [_line("tx_2.csv", 1, day2, "7", "2568-01-02")]
    _land(spark, landing, "a-tx_1", f1, schema, t0)
    transactions.start(spark, landing, out, transactions.clean_handler).awaitTermination()
    _land(spark, landing, "b-tx_2", f2, schema, t0 + 10)
    _land(spark, landing, "c-tx_1-again", f1, schema, t0 + 20)
    transactions.start(spark, landing, out, transactions.clean_handler).awaitTermination()
    lines = sorted((r["source_file"], r["line_no"], r["transaction_date"])
                   for r in transactions.clean_lines(spark, out).collect())
    assert lines == [("tx_1.csv", 1, dt.datetime(2025, 1, 1, 10)), ("tx_2.csv", 1, dt.datetime(2025, 1, 2))]
    quarantined = [(r["source_file"], r["line_no"], r["date"])
                   for r in transactions.quarantined_lines(spark, out).collect()]
    assert quarantined == [("tx_1.csv", 2, "junk")]


def test_interrupted_batch_is_invisible_until_redone(spark, scratch_dir):
    out = f"{scratch_dir}/out"
    schema = transactions.TRANSACTION_FEED_SCHEMA
    landed = dt.datetime(2025, 1, 2)
    lines = spark.createDataFrame([_line("tx_1.csv", 1, landed, "7", "2025-01-01")], schema)
    batches.process_batch(lines, 0, out, transactions.latest_handler)
    # a retry of batch 1 that wrote its output but stopped before the ledger
    more = spark.createDataFrame([_line("tx_2.csv", 1, landed, "7", "2025-01-05")], schema)
    transactions.latest_handler(more, None)["latest"].write.parquet(f"{out}/latest/batch_id=1")
    assert transactions.latest_per_customer(spark, out).first()["lines"] == 1
    batches.process_batch(more, 1, out, transactions.latest_handler)
    batches.process_batch(more, 1, out, transactions.latest_handler)
    row = transactions.latest_per_customer(spark, out).first()
    assert (row["latest_transaction_date"], row["lines"]) == (dt.datetime(2025, 1, 5), 2)


def test_late_lines_are_dropped_and_counted(spark, scratch_dir):
    out = f"{scratch_dir}/out"
    schema = transactions.TRANSACTION_FEED_SCHEMA
    handler = transactions.store_revenue_handler(dt.timedelta(days=3))
    first = [_line("tx_1.csv", 1, dt.datetime(2025, 1, 10), "7", "2025-01-09 12:00:00")]
    # same batch, later file: 2025-01-06 12:00 is exactly 3 days before, so not late; 01-06 11:59:59 is late
    second = [_line("tx_2.csv", 1, dt.datetime(2025, 1, 11), "7", "2025-01-06 12:00:00"),
              _line("tx_2.csv", 2, dt.datetime(2025, 1, 11), "8", "2025-01-06 11:59:59")]
    batches.process_batch(spark.createDataFrame(first + second, schema), 0, out, handler)
    third = [_line("tx_3.csv", 1, dt.datetime(2025, 1, 12), "9", "2025-01-05 00:00:00")]
    batches.process_batch(spark.createDataFrame(third, schema), 1, out, handler)
    revenue = {(r["store_code"], r["day"]): r["lines"] for r in transactions.daily_store_revenue(spark, out).collect()}
    assert revenue == {("BKK-001", dt.date(2025, 1, 9)): 1, ("BKK-001", dt.date(2025, 1, 6)): 1}
    late = {r["day"]: r["late_lines"] for r in transactions.late_lines_per_day(spark, out).collect()}
    assert late == {dt.date(2025, 1, 6): 1, dt.date(2025, 1, 5): 1}


def test_customer_stream_applies_passing_files_in_order(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    schema = customers.CUSTOMER_FEED_SCHEMA
    t0 = time.time() - 100
    d1, d2, d3 = (dt.datetime(2024, 12, d, 6) for d in (1, 2, 3))
    _land(spark, landing, "1", [("c1.csv", 1, d1, "1", "Ann", "ann@example.com"),
                                ("c1.csv", 2, d1, "2", "Bo", "bo@example.com")], schema, t0)
    _land(spark, landing, "2", [("c2.csv", 1, d2, "1.0", "Ann B", "annb@example.com")], schema, t0 + 10)
    _land(spark, landing, "3", [("c3.csv", 1, d3, "2", "Bo C", "bad-email")], schema, t0 + 20)
    customers.start(spark, landing, out, files_per_batch=1).awaitTermination()
    table = sorted(tuple(r) for r in customers.customers_table(spark, out).collect())
    assert table == [(1, "Ann B", "annb@example.com", "c2.csv"), (2, "Bo", "bo@example.com", "c1.csv")]
    assert [tuple(r) for r in customers.rejected_files(spark, out).collect()] == [("c3.csv", "email format")]


def test_stream_over_landed_csv_files(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    header = "customer_id,product_id,quantity,price,date,store_code,channel,receipt_no,remark\n"
    day1 = "7,20000001,2,10.00,2568-01-01 10:00:00,BKK-001,store,R1,\n8,20000001, 1 ,NA,junk,,online,R2,\n"
    day2 = "7,20000002,1,5.50,2025/1/2,BKK-001,store,R3,\"a remark, with a comma\"\n"
    t0 = time.time() - 100
    for folder, name, text, stamp in [("1", "tx_1.csv", day1, t0), ("2", "tx_2.csv", day2, t0 + 10),
                                      ("3", "tx_1.csv", day1, t0 + 20)]:
        os.makedirs(f"{landing}/{folder}", exist_ok=True)
        path = f"{landing}/{folder}/{name}"
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(header + text)
        os.utime(path, (stamp, stamp))
    transactions.start(spark, f"{landing}/*/", out, transactions.clean_handler, source_format="csv").awaitTermination()
    got = sorted((r["source_file"], r["line_no"], r["customer_id"], r["quantity"], r["price"], r["remark"])
                 for r in transactions.clean_lines(spark, out).collect())
    assert got == [("tx_1.csv", 1, 7, 2, Decimal("10.00"), None),
                   ("tx_2.csv", 1, 7, 1, Decimal("5.50"), "a remark, with a comma")]
    quarantined = [(r["source_file"], r["line_no"], r["quantity"]) for r in
                   transactions.quarantined_lines(spark, out).collect()]
    assert quarantined == [("tx_1.csv", 2, " 1 ")]


def test_compaction_keeps_results_and_later_batches(spark, scratch_dir):
    out = f"{scratch_dir}/out"
    schema = transactions.TRANSACTION_FEED_SCHEMA
    landed = dt.datetime(2025, 1, 2)
    handler = transactions.store_revenue_handler(dt.timedelta(days=3))
    for batch_id, (name, date) in enumerate([("tx_1.csv", "2025-01-01"), ("tx_2.csv", "2025-01-01 10:00:00"),
                                            ("tx_3.csv", "2025-01-02")]):
        lines = spark.createDataFrame([_line(name, 1, landed + dt.timedelta(days=batch_id), "7", date)], schema)
        batches.process_batch(lines, batch_id, out, handler)
    before = sorted(tuple(r) for r in transactions.daily_store_revenue(spark, out).collect())
    transactions.compact_store_revenue(spark, out)
    assert sorted(tuple(r) for r in transactions.daily_store_revenue(spark, out).collect()) == before
    late = [_line("tx_4.csv", 1, landed + dt.timedelta(days=5), "9", "2024-12-20")]
    batches.process_batch(spark.createDataFrame(late, schema), 3, out, handler)
    assert sorted(tuple(r) for r in transactions.daily_store_revenue(spark, out).collect()) == before
    assert [tuple(r) for r in transactions.late_lines_per_day(spark, out).collect()] == [(dt.date(2024, 12, 20), 1)]
    more = [_line("tx_5.csv", 1, landed + dt.timedelta(days=6), "9", "2025-01-02 09:00:00")]
    batches.process_batch(spark.createDataFrame(more, schema), 4, out, handler)
    got = {r["day"]: r["lines"] for r in transactions.daily_store_revenue(spark, out).collect()}
    assert got == {dt.date(2025, 1, 1): 2, dt.date(2025, 1, 2): 2}


def test_store_revenue_cleans_each_line_of_a_batch_once(spark, scratch_dir):
    landed = dt.datetime(2025, 1, 2)
    rows = [_line("tx_1.csv", n, landed, "7", f"2025-01-{n:02d}") for n in range(1, 11)]
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    lines = spark.createDataFrame(rows, transactions.TRANSACTION_FEED_SCHEMA).withColumn("date", counted("date"))
    ctx = batches.BatchContext(spark, f"{scratch_dir}/out", 0)
    outputs = transactions.store_revenue_handler()(lines, ctx)
    assert {name: df.count() for name, df in outputs.items()} == {"file_max": 1, "revenue": 10, "late": 0}
    assert read.value == len(rows)
    for df in ctx.kept:
        df.unpersist()
