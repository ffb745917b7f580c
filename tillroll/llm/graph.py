"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import only_result_stored, stored


def _hang_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours of each node ``u`` on the smallest of them and ``u``.

    With ``larger_only``, the neighbours above ``u`` move; otherwise ``u`` and those below it.
    The minimum is combined map-side before the join, so a node with very many neighbours
    costs a skewed join, which adaptive execution splits, and never one group in memory.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = edges.join(smallest, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .union(smallest.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


@only_result_stored
def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Nodes that have an edge, each with the smallest node of its component: ``node``, ``component``.

    Alternates two steps that hang nodes on their smallest neighbour until every component is a
    star, after a number of steps that grows with the logarithm of its size. Loops and repeated
    edges change nothing; no edges give no rows.
    """
    edges = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = _hang_on_smallest(both, larger_only=True)
        down = up.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        edges = stored(_hang_on_smallest(down, larger_only=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
