"""Search of many query rows in many candidate rows, a block of each at a time.

Candidates are dealt to shards and queries to blocks of bounded size by a hash of their id, and
each (shard, block) pair is one group: nothing grows with the tables but the number of groups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block, ordered by id."""
    table = table.combine_chunks().sort_by("id")
    ids = table["id"].to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False) if len(ids) else np.empty(0)
    return ids, flat.reshape(len(ids), -1) if len(ids) else np.empty((0, 0))


def top_in_blocks(candidates: DataFrame, queries: DataFrame, search: Callable, k: int, score_type: str,
                  shard_rows: int, block_rows: int) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``id`` and ``vector``. ``search(shard ids, shard, query ids, queries, k)`` gives
    arrays (query ids, candidate ids, scores) with at most ``k`` rows for each query; the shards'
    results are merged by score, then smaller id.
    """
    shards = max(1, -(-candidates.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))

    def dealt(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = candidates.select(dealt("id", shards).alias("shard"), everywhere(blocks).alias("block"), "id", "vector")
    right = queries.select(everywhere(shards).alias("shard"), dealt("id", blocks).alias("block"), "id", "vector")
    kind = {"double": pa.float64(), "long": pa.int64()}[score_type]

    def run(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = search(*matrix(shard), *matrix(block), k) if len(shard) and len(block) else ([], [], [])
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], kind)],
                        names=["query_id", "vec_id", "score"])

    best = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")) \
        .applyInArrow(run, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def finite_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector has only finite components."""
    vector = F.col(vector_col).cast("array<double>")
    limit = F.lit(float("inf"))
    return rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("vector").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: F.coalesce((x < limit) & (x > -limit), F.lit(False))))


def best_rows(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each query, by score and then smaller id."""
    order = np.lexsort((ids, -scores, query))
    sorted_query = query[order]
    starts = np.flatnonzero(np.concatenate(([True], sorted_query[1:] != sorted_query[:-1]))) if len(query) else []
    position = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))).astype(int))
    return order[position < k]
