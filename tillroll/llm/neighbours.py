"""Nearest neighbours by cosine with a vantage-point tree for each shard.

Every node of a tree splits its vectors at the median distance from a vantage point. By the triangle
inequality no vector of a branch is nearer to a query than the gap between the query's own distance
and the branch's range of distances; a branch whose gap, times a relaxation factor, exceeds the
query's present k-th distance is skipped. Factor 1 is exact; larger ones skip more and may miss some.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.blocks import best_rows, finite_vectors, top_in_blocks

LEAF = 256


def build_tree(points: np.ndarray, rows: np.ndarray) -> tuple:
    """A leaf (rows,), or a node (vantage row, [(nearest, farthest, subtree), ...])."""
    if len(rows) <= LEAF:
        return (rows,)
    vantage = rows[0]
    away = np.sqrt(np.maximum(0, 2 - 2 * points[rows] @ points[vantage]))
    order = np.argsort(away, kind="stable")
    half = len(rows) // 2
    return vantage, [(away[part].min(), away[part].max(), build_tree(points, rows[part]))
                     for part in (order[:half], order[half:])]


def search_tree(tree: tuple, points: np.ndarray, queries: np.ndarray, k: int, factor: float) -> np.ndarray:
    """Rows of the ``k`` nearest points found for each query (-1 where there are fewer)."""
    near = np.full((len(queries), k), np.inf)
    rows = np.full((len(queries), k), -1)
    todo = [(tree, np.arange(len(queries)), np.zeros(len(queries)))]
    while todo:
        node, asked, gap = todo.pop()
        asked = asked[factor * gap <= near[asked, -1] + 1e-9]
        if not len(asked):
            continue
        if len(node) == 1:
            away = np.sqrt(np.maximum(0, 2 - 2 * queries[asked] @ points[node[0]].T))
            both = np.concatenate((near[asked], away), axis=1)
            which = np.concatenate((rows[asked], np.broadcast_to(node[0], away.shape)), axis=1)
            best = np.argpartition(both, k - 1, axis=1)[:, :k]
            best = np.take_along_axis(best, np.argsort(np.take_along_axis(both, best, 1), axis=1), 1)
            near[asked], rows[asked] = np.take_along_axis(both, best, 1), np.take_along_axis(which, best, 1)
            continue
        away = np.sqrt(np.maximum(0, 2 - 2 * queries[asked] @ points[node[0]]))
        gaps = np.array([np.maximum(0, np.maximum(low - away, away - high)) for low, high, _ in node[1]])
        first = gaps.argmin(axis=0)
        later = [(node[1][side][2], asked[first != side], gaps[side][first != side]) for side in (0, 1)]
        todo += later + [(node[1][side][2], asked[first == side], gaps[side][first == side]) for side in (0, 1)]
    return rows


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
            factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Equal vectors are one point with its k + 1 smallest ids, so ties keep their order.
    _, first, which = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    members = np.argsort(which.ravel(), kind="stable")
    starts = np.searchsorted(which.ravel()[members], np.arange(len(first) + 1))
    unit = vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]
    points = unit[first]
    asked = queries / np.sqrt((queries * queries).sum(axis=1))[:, None]
    found = search_tree(build_tree(points, np.arange(len(points))), points, asked, k + 1, factor)
    query, point = np.nonzero(found >= 0)
    point = found[query, point]
    many = np.minimum(starts[point + 1] - starts[point], k + 1)
    query = np.repeat(query, many)
    row = members[np.repeat(starts[point], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
    other = ids[row] != query_ids[query]
    query, row = query[other], row[other]
    a, b = queries[query], vectors[row]
    score = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1)) / np.sqrt((b * b).sum(axis=1))
    best = best_rows(query, ids[row], score, k)
    return query_ids[query[best]], ids[row[best]], score[best]


def nearest(rows: DataFrame, is_query: Column, k: int = 5, factor: float = 1.1, id_col: str = "vec_id",
            vector_col: str = "embedding", shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """The ``k`` rows nearest to each query row by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Every row but the query's own is a candidate. Rows with a null or zero vector, or one with a null
    or non-finite component, take no part. Vectors must be equally long and ids unique. Ties go to
    the smaller id; with fewer than ``k`` candidates all are returned. ``factor`` 1 finds exactly the
    nearest, larger factors look at fewer branches. Other columns are ignored.
    """
    def pointed(part: DataFrame) -> DataFrame:
        return finite_vectors(part, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))

    return top_in_blocks(pointed(rows), pointed(rows.where(is_query)), partial(_search, factor=factor), k, "double", shard_rows, block_rows)
