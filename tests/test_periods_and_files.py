"""Active customers of any period, products bought together, and files whose columns differ; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pytest

from tillroll.operators import active
from tillroll.plans import feeds
from tillroll.sources import files


def test_active_customers_of_any_period(spark):
    pick = random.Random(4)
    first = dt.datetime(2024, 2, 20, 12)
    rows = [(pick.randint(1, 60), first + dt.timedelta(days=pick.choice([0, 1, 2, 5, 6, 7, 20, 21, 40, 41, 80]))) for _ in range(300)]
    rows += [(None, first), (5, None), rows[0], rows[0]]
    tx = spark.createDataFrame(rows, "customer_id long, transaction_date timestamp_ntz")
    by_day: dict[dt.date, set[int]] = {}
    for customer, moment in rows:
        if customer and moment:
            by_day.setdefault(moment.date(), set()).add(customer)
    windows = (1, 2, 3, 7, 31, 64, 90)
    wanted = {(day, n): len(set().union(*(by_day.get(day - dt.timedelta(i), set()) for i in range(n))))
              for day in by_day for n in windows}
    found = {(r.day, r.window_days): r.active_customers for r in active.active_customers(active.daily_customers(tx), windows).collect()}
    assert found.keys() == wanted.keys()
    assert all(abs(found[key] - n) <= (2 if n < 40 else n / 20) for key, n in wanted.items())
    assert active.active_customers(active.daily_customers(tx.limit(0)), windows).count() == 0


def _land(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(text)


def test_each_file_is_bound_by_its_own_header(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.mkdir(landing)
    _land(landing, "a.csv", 'customer_id,product_id,quantity,price,date,note\n1,2,3,4.50,2025-01-05," a ""b"", c "\n7,8,1,2.00,2568-01-06,""\n')
    _land(landing, "b.csv", "date,till,price,quantity,product_id,customer_id\n2025-01-07,T1,9.00,2,6,5\n")
    table = feeds.load_changing_files(spark, landing, scratch_dir)
    found = {(r.source_file, r.line_no): (r.customer_id, r.product_id, r.quantity, float(r.price), r.transaction_date.day, r.note, r.till)
             for r in table.collect()}
    assert found == {("a.csv", 1): (1, 2, 3, 4.5, 5, ' a "b", c ', None), ("a.csv", 2): (7, 8, 1, 2.0, 6, None, None),
                     ("b.csv", 1): (5, 6, 2, 9.0, 7, None, "T1")}


def test_a_line_that_does_not_fit_its_header_fails(spark, scratch_dir):
    _land(scratch_dir, "a.csv", "x,y\n1,2\n3\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        files.read_changing_csv(spark, scratch_dir)[0].collect()
