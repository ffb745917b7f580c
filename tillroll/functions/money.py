"""Money expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE_TYPE = "decimal(38,2)"


def line_revenue(quantity: Column | None = None, price: Column | None = None) -> Column:
    """Value of one sale line, quantity times unit price, exact in decimal; null if either is null."""
    q = F.col("quantity") if quantity is None else quantity
    p = F.col("price") if price is None else price
    return (q.cast("decimal(20,0)") * p).cast(REVENUE_TYPE)


def revenue_sum(value: Column | None = None) -> Column:
    """Sum of line revenue; nulls skipped, null when no line has a value."""
    return F.sum(line_revenue() if value is None else value).cast(REVENUE_TYPE)


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, null when the whole is zero or null."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))
