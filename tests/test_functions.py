"""Edge cases of the column expressions and of the distributed ranking, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import normalize_date_text
from tillroll.functions.numbers import parse_key, parse_price, parse_whole_number
from tillroll.functions.text import is_valid_email
from tillroll.operators import ranking

DATES = [
    ("2567-03-15 10:20:30", dt.datetime(2024, 3, 15, 10, 20, 30)),
    ("2024/03/15 1:2:3", dt.datetime(2024, 3, 15, 1, 2, 3)),
    ("2567/3/5", dt.datetime(2024, 3, 5)),
    ("๒๕๖๗-๐๓-๐๕", dt.datetime(2024, 3, 5)),
    ("2567-02-29", dt.datetime(2024, 2, 29)),
    ("2568-02-29", None),
    ("2501-01-01", dt.datetime(1958, 1, 1)),
    ("2500-01-01", dt.datetime(2500, 1, 1)),
    ("15/03/2567", None),
    ("2024-03-15T10:20:30", None),
    ("2024-03-15 10:20", None),
    ("2024-03/15", None),
    ("2024-13-01", None),
    (" 2024-03-15", None),
    ("2024-03-15 ", None),
    ("2024-03-15 24:00:00", None),
    ("2024-03-15 10:60:00", None),
    ("2024-03-15 10:00:60", None),
    ("2024-3-1 7:05:09", dt.datetime(2024, 3, 1, 7, 5, 9)),
    ("unknown", None),
    ("", None),
    (None, None),
]


def test_date_text(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(DATES)], "i int, t string")
    got = {r["i"]: r["ts"] for r in df.select("i", normalize_date_text(F.col("t")).alias("ts")).collect()}
    for i, (text, want) in enumerate(DATES):
        assert got[i] == want, text


def test_buddhist_and_gregorian_twins_agree(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(300):
        day = dt.date(1990, 1, 1) + dt.timedelta(days=rng.randrange(0, 15000))
        sep = rng.choice("-/")
        rows.append((f"{day.year}{sep}{day.month}{sep}{day.day}", f"{day.year + 543}{sep}{day.month:02d}{sep}{day.day}"))
    df = spark.createDataFrame(rows, "g string, b string")
    assert df.where(~normalize_date_text(F.col("g")).eqNullSafe(normalize_date_text(F.col("b")))).count() == 0
    assert df.where(normalize_date_text(F.col("g")).isNull()).count() == 0


NUMBERS = [
    (" 12 ", 12, Decimal("12.00")), ("1.0", 1, Decimal("1.00")), ("-3", -3, Decimal("-3.00")), ("2.50", None, Decimal("2.50")),
    ("NA", None, None), ("n/a", None, None), ("Null", None, None), ("", None, None), (None, None, None),
    ("1,299.00", None, None), ("two", None, None), ("7.000", 7, None), ("5.123", None, None),
    ("103", 103, Decimal("103.00")), ("5.", 5, None),
]


def test_numbers(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(NUMBERS)], "i int, t string")
    got = {r["i"]: (r["n"], r["p"]) for r in df.select(
        "i", parse_whole_number(F.col("t")).alias("n"), parse_price(F.col("t")).alias("p")).collect()}
    for i, (text, whole, price) in enumerate(NUMBERS):
        assert got[i] == (whole, price), text


def test_keys(spark):
    df = spark.createDataFrame([("7",), ("7.0",), ("7.5",), (" 7",), ("",), (None,), ("-7",)], "t string")
    assert [r[0] for r in df.select(parse_key(F.col("t"))).collect()] == [7, 7, None, None, None, None, None]


# Made-up addresses, valid and malformed.
@pytest.mark.parametrize("email,valid", [
    ("a@b.c", True), ("a b@c d.e", True), ("a@b.c@d", True), ("UPPER@EXAMPLE.COM", True),
    ("a@@b.c", False), ("x@y@b.c", False), ("@b.c", False), ("a@b", False), ("a@b.", False), ("a@.c", False),
    ("no-at-sign", False), ("a at b.c", False), (None, False),
])
def test_email(spark, email, valid):
    df = spark.createDataFrame([(email,)], "e string")
    assert df.select(is_valid_email(F.col("e"))).first()[0] is valid


def _brute_percent_rank(values):
    n = len(values)
    out = []
    for v in values:
        if v is None:
            higher = sum(1 for w in values if w is not None)
        else:
            higher = sum(1 for w in values if w is not None and w > v)
        out.append(0.0 if n == 1 else higher / (n - 1))
    return out


@pytest.mark.parametrize("values", [
    [Decimal(5)],
    [Decimal(i) for i in range(10)],
    [Decimal(i) for i in range(11)],
    [Decimal(9), Decimal(8), Decimal(8), Decimal(8)] + [Decimal(1)] * 7,
    [Decimal(3)] * 7,
    [Decimal(4), None, Decimal(4), None, Decimal(1)],
])
def test_percent_rank_matches_brute_force(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id bigint, v decimal(38,2)")
    got = {r["id"]: r["rank_percentile"] for r in ranking.percent_rank_desc(df, "v", partitions=3).collect()}
    assert [got[i] for i in range(len(values))] == pytest.approx(_brute_percent_rank(values))


def test_running_totals_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(i, Decimal(rng.randrange(0, 50))) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, v decimal(38,2)")
    ordered, grand = ranking.running_totals(df, [F.col("v").desc(), F.col("id").asc()], {"cum": F.col("v")},
                                            partitions=7)
    expect = sorted(rows, key=lambda r: (-r[1], r[0]))
    running, want = Decimal(0), {}
    for pos, (i, v) in enumerate(expect, start=1):
        running += v
        want[i] = (pos, running)
    got = {r["id"]: (r["position"], r["cum"]) for r in ordered.collect()}
    assert got == want
    assert grand["rows"] == 500


@pytest.mark.parametrize("total", [1, 9, 10, 11, 23, 100])
def test_ntile_sizes(spark, total):
    df = spark.range(1, total + 1).withColumn("b", ranking.ntile_of(F.col("id"), total, 10))
    sizes = [r[1] for r in df.groupBy("b").count().orderBy("b").collect()]
    assert max(sizes) - min(sizes) <= 1
    assert sizes == sorted(sizes, reverse=True)
    assert sum(sizes) == total


def test_distributed_percent_rank_equals_the_window_function(spark, sf001):
    from pyspark.sql import Window

    from tillroll.operators import sales
    from tillroll.sources import tables

    revenue = sales.customer_revenue(tables.transactions(spark, sf001))
    ours = {r["customer_id"]: r["rank_percentile"] for r in ranking.percent_rank_desc(revenue, "total_revenue")
            .collect()}
    plain = revenue.withColumn("p", F.percent_rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_last())))
    assert ours == {r["customer_id"]: r["p"] for r in plain.collect()}


def test_revenue_totals_agree_between_reports(spark, sf001):
    from tillroll.operators import sales
    from tillroll.sources import tables

    tx = tables.transactions(spark, sf001)
    by_customer = sales.customer_revenue(tx).agg(F.sum("total_revenue")).first()[0]
    by_features = sales.rfm_features(tx, dt.date(2025, 1, 1)).agg(F.sum("monetary")).first()[0]
    by_lines = tx.agg(F.sum(F.col("quantity") * F.col("price"))).first()[0]
    assert by_customer == by_features == by_lines


def test_strict_timestamps_fail_on_corrupt_staged_text(spark):
    from tillroll.functions.dates import parse_timestamp_strict

    good = spark.createDataFrame([("2024-02-29 23:59:59",)], "t string")
    assert good.select(parse_timestamp_strict(F.col("t"))).first()[0] == dt.datetime(2024, 2, 29, 23, 59, 59)
    # made-up corrupt staging text
    bad = spark.createDataFrame([("29/02/2024",)], "t string")
    with pytest.raises(Exception):
        bad.select(parse_timestamp_strict(F.col("t"))).collect()


def test_head_by_key_previews_in_key_order(spark):
    from tillroll.plans.reports import head_by_key

    df = spark.createDataFrame([(k, k * 10) for k in [5, 3, 9, 1, 7, 2, 8]], "product_id bigint, v bigint")
    assert [r[0] for r in head_by_key(df, "product_id").collect()] == [1, 2, 3, 5, 7]


def test_global_order_stays_balanced_when_a_third_share_one_value(spark):
    n = 30_000
    df = spark.range(n).withColumn("v", F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 997)
                                   .cast("decimal(38,2)"))
    laid_out = df.repartitionByRange(8, F.col("v").desc(), F.col("id").asc()).withColumn("p", F.spark_partition_id())
    sizes = [r["count"] for r in laid_out.groupBy("p").count().collect()]
    assert max(sizes) < 2.5 * n / 8
    ordered, grand = ranking.running_totals(df, [F.col("v").desc(), F.col("id").asc()], partitions=8)
    assert grand["rows"] == n
    assert ordered.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first() == (1, n, n)
