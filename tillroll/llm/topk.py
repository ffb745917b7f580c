"""Exact top-k search by inner product with MaxScore.

Each component of a vector is a term and its value the term's weight. To make all weights count
upwards, they are measured from the shard's smallest (or, for a negative query weight, largest)
value; that shifts all scores of a query alike. A term then adds at most its query weight times its
range. Terms whose bounds together stay below the k-th score so far are non-essential: rows are
collected from the postings of the essential terms, and the others are only probed for rows that
can still reach the k-th score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.blocks import best_rows, finite_vectors, top_in_blocks

STEP = 8


def _candidates(postings: np.ndarray, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray,
                own: np.ndarray, k: int) -> np.ndarray:
    """Rows of a shard that can be among the ``k`` best for one query; ``own`` marks the query's row.

    ``terms`` names the postings to read, those with the largest bounds first.
    """
    rest = np.append(np.cumsum(bounds[::-1])[::-1], 0.0)
    rows = np.flatnonzero(~own)
    score = np.zeros(len(rows))
    threshold = -np.inf
    for at in range(0, len(terms), STEP):
        some = slice(at, at + STEP)
        # Essential terms are read whole; later ones only for the rows still in the race.
        lists = postings[terms[some]] if len(rows) == len(own) else postings[terms[some, None], rows]
        score = score + weights[some] @ lists
        if len(rows) <= k:
            break
        leaders = rows[np.argpartition(score, len(score) - k)[-k:]]
        threshold = max(threshold, (weights @ postings[terms[:, None], leaders]).min())
        kept = score + rest[min(at + STEP, len(terms))] >= threshold - 1e-6
        rows, score = rows[kept], score[kept]
    return rows


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = vectors.T
    low, high = values.min(axis=1), values.max(axis=1)
    postings = np.concatenate((values - low[:, None], high[:, None] - values))
    query, row, score = [], [], []
    for n, weights in enumerate(queries):
        bounds = np.abs(weights) * (high - low)
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        rows = _candidates(postings, order + len(low) * (weights[order] < 0), np.abs(weights[order]), bounds[order],
                           ids == query_ids[n], k)
        found = vectors[rows] @ weights
        best = best_rows(np.zeros(len(rows), np.int64), ids[rows], found, k)
        query.append(np.full(len(best), query_ids[n]))
        row.append(ids[rows[best]])
        score.append(found[best].astype(np.int64))
    return np.concatenate(query), np.concatenate(row), np.concatenate(score)


def top_scores(rows: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
               vector_col: str = "embedding", shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """The ``k`` rows with the highest scores for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Term weights are floor(``scale`` * component), scores their integer inner product (exact below
    2^53). Every row but the query's own is a candidate. Rows with a null vector, or one with a null
    or non-finite component, take no part. Vectors must be equally long and ids unique. Ties go to
    the smaller id; with fewer than ``k`` candidates all are returned. Other columns are ignored.
    """
    def weighted(part: DataFrame) -> DataFrame:
        return finite_vectors(part, id_col, vector_col).withColumn(
            "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))

    return top_in_blocks(weighted(rows), weighted(rows.where(is_query)), _search, k, "long", shard_rows, block_rows)
