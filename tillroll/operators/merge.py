"""Merging keyed batches: latest-wins upserts and change history (type-2 versions)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per ``key``: the ``values`` of the row greatest in ``order``.

    An aggregation (``max_by``) rather than a window, so a key with very many
    rows is reduced map-side before the shuffle.
    """
    best = rows.groupBy(key).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("__best"))
    return best.select(key, *[F.col(f"__best.{v}").alias(v) for v in values])


def change_versions(rows: DataFrame, key: str, attributes: list[str], order: list[str],
                    valid_from: str) -> DataFrame:
    """Type-2 history: a row opens a version when its attributes differ from the key's current version.

    ``rows`` holds at most one row per key and batch; ``order`` sorts batches.
    Each version is valid from its row's ``valid_from`` until the next
    version's start; the last one is current. Re-applying a batch adds a row
    equal to the current version, which opens nothing.
    """
    w = Window.partitionBy(key).orderBy(*order)
    previous = F.lag(F.struct(*attributes)).over(w)
    changed = previous.isNull() | ~F.struct(*attributes).eqNullSafe(previous)
    versions = rows.withColumn("__opens", changed).where(F.col("__opens"))
    wv = Window.partitionBy(key).orderBy(*order)
    nxt: Column = F.lead(valid_from).over(wv)
    return versions.select(
        key, *attributes,
        F.col(valid_from).alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"))
