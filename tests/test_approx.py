"""Sketch-based reports against exact answers, within the stated error."""

from __future__ import annotations

import math

import pytest

from tillroll.plans import reports

from oracle import sql_rows

REVENUE = """
SELECT customer_id, SUM(quantity * price) AS r FROM txn_history GROUP BY customer_id
"""


def _close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) if exact < 40 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_distinct_customers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, exact = sql_rows(data_dir, """SELECT CAST(transaction_date AS DATE), COUNT(DISTINCT customer_id) FROM txn_history
                                     WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1""")
    got = {r[0]: r[1] for r in reports.approx_daily_distinct_customers(spark, data_dir).collect()}
    assert set(got) == {d for d, _ in exact}
    assert all(_close(got[d], n) for d, n in exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_product_distinct_buyers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, exact = sql_rows(data_dir, """SELECT product_id, COUNT(DISTINCT customer_id) FROM txn_history
                                     WHERE product_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1""")
    got = {r[0]: r[1] for r in reports.approx_product_distinct_buyers(spark, data_dir).collect()}
    assert set(got) == {p for p, _ in exact}
    assert all(_close(got[p], n) for p, n in exact)


def _positions(values, v):
    """1-based positions (ascending) spanned by value ``v``."""
    ordered = sorted(values)
    first = ordered.index(v) + 1
    return first, first + ordered.count(v) - 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_revenue_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = sql_rows(data_dir, REVENUE)
    values = [r for c, r in rows if c is not None and r is not None]
    n = len(values)
    got = [(r["q"], r["value"]) for r in reports.approx_customer_revenue_quantiles(spark, data_dir).orderBy("q").collect()]
    assert [q for q, _ in got] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    assert [v for _, v in got] == sorted(v for _, v in got)
    for q, v in got:
        lo, hi = _positions(values, v)
        target = math.ceil(q * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_store_line_value_median(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = sql_rows(data_dir, "SELECT store_code, quantity * price FROM txn_history WHERE quantity IS NOT NULL")
    groups = {}
    for store, value in rows:
        groups.setdefault(store, []).append(value)
    got = {r["store_code"]: (r["lines"], r["median_value"])
           for r in reports.approx_store_line_value_median(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for store, values in groups.items():
        lines, median = got[store]
        assert lines == len(values)
        lo, hi = _positions(values, median)
        assert lo - 0.01 * lines <= math.ceil(lines / 2) <= hi + 0.01 * lines


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_top_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {r["customer_id"]: (r["total_revenue"], r["rank_percentile"])
             for r in reports.revenue_percent_rank(spark, data_dir).collect()}
    got = {r["customer_id"]: r["total_revenue"] for r in reports.approx_top_percent_customers(spark, data_dir).collect()}
    for cid, (revenue, pct) in exact.items():
        if pct <= 0.09:
            assert cid in got
        if pct > 0.11:
            assert cid not in got
        if cid in got:
            assert got[cid] == revenue
    kept = {exact[c][0] for c in got}
    assert all(c in got for c, (r, _) in exact.items() if r in kept)
