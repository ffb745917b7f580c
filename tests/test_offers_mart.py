"""Offer reports, the staged summaries and the sales mart: SQL statements, a second solver, write modes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import sales
from tillroll.plans import mart, offers, reports
from tillroll.plans.sql import statement
from tillroll.session import bounded_tasks
from tillroll.sources import files, tables

JOBS = {
    "segment_category_mix": offers.segment_category_mix,
    "staged_sales_summaries": reports.staged_sales_summaries,
    "sales_mart_build": mart.sales_mart_build,
}


def test_propensity_minimises_the_penalised_loss(spark, sf001):
    """Compared with Newton's method in numpy on features taken from the sales before each date."""
    now, past = dt.date(2025, 1, 1), dt.date(2025, 1, 1) - dt.timedelta(days=90)
    tx = tables.transactions(spark, sf001).where("customer_id is not null")

    def features(day):
        rows = sales.rfm_features(tx.where(F.col("transaction_date") < F.lit(day)), day).collect()
        return {r[0]: [np.nan if v is None else float(v) for v in r[1:]] for r in rows}

    train, score = features(past), features(now)
    since = tx.where((F.col("transaction_date") >= F.lit(past)) & (F.col("transaction_date") < F.lit(now)))
    buyers = {r[0] for r in since.select("customer_id").distinct().collect()}
    x, y = np.array(list(train.values())), np.array([c in buyers for c in train], float)
    mean = np.nanmean(x, axis=0)
    x = np.where(np.isnan(x), mean, x)
    std = x.std(axis=0, ddof=1)
    scaled = lambda m: np.column_stack([np.ones(len(m)), (np.where(np.isnan(m), mean, m) - mean) / std])
    a, w, ridge = scaled(x), np.zeros(4), 0.01 * np.diag([0, 1, 1, 1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a / len(a) + ridge, a.T @ (p - y) / len(a) + ridge @ w)
    want = dict(zip(score, 1 / (1 + np.exp(-scaled(np.array(list(score.values()))) @ w))))
    got = {r[0]: r[1] for r in offers.purchase_propensity(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[c] - want[c]) for c in want) < 1e-6


def test_propensity_needs_both_kinds_of_customers(spark, sf001):
    with pytest.raises(ValueError, match="needs both kinds"):
        offers.purchase_propensity(spark, sf001, dt.date(2090, 1, 1))


def test_mart_appends_or_replaces(spark, odd):
    first = mart.sales_mart_build(spark, odd, "mart_modes", "replace").count()
    assert mart.sales_mart_build(spark, odd, "mart_modes", "replace").count() == first
    mart.sales_mart_build(spark, odd, "mart_modes")
    assert spark.table("mart_modes.sales").count() == spark.table("mart_modes.transactions").count() == 2 * first
    with pytest.raises(ValueError, match="mode must be"):
        mart.sales_mart_build(spark, odd, "mart_modes", "merge")


def test_staged_text_that_is_no_timestamp_fails(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 2, 3, "1.50", "soon")], "customer_id long, product_id long, quantity long, "
                                                              "price string, transaction_date string")
    staged = files.write_csv(rows, f"{scratch_dir}/staged")
    with pytest.raises(Exception, match="soon"):
        reports.read_staged_sales(spark, staged).collect()


def test_tasks_grow_in_number_with_the_table_only_within_the_block(spark):
    partitions = lambda: spark.conf.get("spark.sql.shuffle.partitions")
    rows, before = spark.range(1000), partitions()
    with bounded_tasks(rows, each=50):
        assert partitions() == "20"
    with bounded_tasks(rows, each=1000):
        assert partitions() == before
    assert partitions() == before
