"""Exact ranked lexical search with ball trees over sparse vectors.

A document is a sparse vector that says for each term how much one mention of it in an item would
add; an item is the vector of its terms' weights, and a score is their inner product in whole
numbers. Documents are searched in shards of bounded size. Halving a shard again and again gives a
tree of balls, each with a centre and a radius. No document of a ball can score more than its centre
does, plus the item's length times the radius, always rounded up. Sparse vectors are far from each
other in some direction, mostly not the item's, so each ball also knows how far it reaches along every
term. For every item, balls are visited from the highest bound down until none can reach the scores
already found; documents in the last balls are scored exactly.

Bounds are closer when both vectors carry the root of a term's weight, which leaves the inner
product as it is: terms that stand everywhere then lengthen neither of them much.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import stored

SHARD_ROWS = 8192
LEAF_ROWS = 32
BLOCK_ITEMS = 500
UNIT = 1_000_000_000
#: Far above the relative error of sums of doubles, far below what decides between documents.
SLACK = 1e-9
_NO_ID = (1 << 63) - 1
_BLANKS = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text: runs of digits, letters and characters beyond ASCII, with A to Z lowered."""
    return (text or "").encode().translate(_BLANKS).split()


@dataclass
class Items:
    """Some items to search for: their ids, and the number and times of each of their terms."""

    ids: list[int | None]
    terms: dict[bytes, int]
    vectors: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: tuple[Row, ...]) -> Items:
        terms: dict[bytes, int] = {}
        vectors = []
        for row in rows:
            times = Counter(terms.setdefault(term, len(terms)) for term in terms_of(row[1]))
            vectors.append((np.array(list(times), np.int64), np.array(list(times.values()), np.int64)))
        return cls([row[0] for row in rows], terms, vectors)


def _counted(terms: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's number of terms, and how often it has those of the items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = pa.list_(pa.int32())
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                times = Counter(map(terms.get, words))
                times.pop(None, None)
                sizes.append(len(words))
                found.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array([list(f) for f in found], numbers),
                 pa.array([list(f.values()) for f in found], numbers)], names=["doc_id", "n", "terms", "tf"])

    return run


class SparseRows:
    """Documents of a shard as rows of (term, value) pairs; none is empty."""

    def __init__(self, terms: np.ndarray, values: np.ndarray, starts: np.ndarray):
        self.terms, self.values, self.starts = terms, values, starts

    def __len__(self) -> int:
        return len(self.starts) - 1

    def only(self, rows: np.ndarray) -> SparseRows:
        sizes = np.diff(self.starts)[rows]
        starts = np.append(0, np.cumsum(sizes))
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return SparseRows(self.terms[at], self.values[at], starts)

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * vector[self.terms], self.starts[:-1])

    def dense(self, row: int, width: int) -> np.ndarray:
        some = slice(self.starts[row], self.starts[row + 1])
        return np.bincount(self.terms[some], self.values[some], width)


class BallTree:
    """Halves of halves of the rows: their ``order``, and per ball its part of it, its halves, centre, radius and reach."""

    def __init__(self, rows: SparseRows, width: int):
        self.order = np.arange(len(rows))
        self.parts: list[tuple[int, int]] = []
        self.halves: list[tuple[int, int] | None] = []
        centres: list[np.ndarray] = []
        radii: list[float] = []
        reaches: list[np.ndarray] = []
        left = [(0, len(rows), rows)]
        while left:
            start, stop, some = left.pop()
            centre = np.bincount(some.terms, some.values, width) / len(some)
            squares = np.add.reduceat(some.values ** 2, some.starts[:-1])
            far = squares + centre @ centre - 2 * some.dot(centre)
            centres.append(centre)
            radii.append(math.sqrt(max(far.max(), 0) + SLACK * (squares.max() + centre @ centre)))
            reach = np.zeros(width)
            np.maximum.at(reach, some.terms, some.values)
            reaches.append(reach)
            self.parts.append((start, stop))
            self.halves.append(None)
            if len(some) <= LEAF_ROWS:
                continue
            one = some.dense(int(far.argmax()), width)
            to_one = some.dot(one)
            other = some.dense(int((squares - 2 * to_one).argmax()), width)
            side = np.argsort(some.dot(other) - to_one, kind="stable")
            self.order[start:stop] = self.order[start:stop][side]
            middle = len(some) // 2
            left.append((start, start + middle, some.only(side[:middle])))
            left.append((start + middle, stop, some.only(side[middle:])))
        self._link()
        self.centres, self.reaches = (np.array(c).T.copy() for c in (centres, reaches))
        self.radii = np.array(radii)

    def _link(self) -> None:
        place = {part: k for k, part in enumerate(self.parts)}
        for k, (start, stop) in enumerate(self.parts):
            if stop - start > LEAF_ROWS:
                middle = start + (stop - start) // 2
                self.halves[k] = place[start, middle], place[middle, stop]

    def bounds(self, terms: np.ndarray, values: np.ndarray) -> list[float]:
        """What no row of each ball can exceed."""
        highest = np.minimum(values @ self.centres[terms] + math.sqrt(values @ values) * self.radii,
                             values @ self.reaches[terms])
        return (highest * (1 + SLACK) + 1).tolist()


class Ranking:
    """The best documents of one item so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.docs = k, np.empty(0, np.int64), np.empty(0, np.int64)
        self.least = 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, docs = np.append(self.scores, scores[good]), np.append(self.docs, docs[good])
            best = np.lexsort((docs, -scores))[:self.k]
            self.scores, self.docs = scores[best], docs[best]
            if len(best) == self.k:
                self.least = int(self.scores[-1])


def search_shard(docs: np.ndarray, rows: SparseRows, weights: np.ndarray, items: Items, found: list[Ranking]) -> int:
    """Add the shard's best documents to each item's ranking; returns how many rows were scored for it."""
    roots = np.sqrt(weights)
    tree = BallTree(SparseRows(rows.terms, rows.values * roots[rows.terms], rows.starts), len(weights))
    docs, rows = docs[tree.order], rows.only(tree.order)
    scored = 0
    asked = np.zeros(len(weights), np.int64)
    for (terms, times), ranking in zip(items.vectors, found):
        bound = tree.bounds(terms, times * roots[terms])
        asked[terms] = times * weights[terms]
        waiting = [(-bound[0], 0)]
        while waiting and -waiting[0][0] >= ranking.least:
            ball = heapq.heappop(waiting)[1]
            if tree.halves[ball]:
                for half in tree.halves[ball]:
                    heapq.heappush(waiting, (-bound[half], half))
                continue
            start, stop = tree.parts[ball]
            some = slice(rows.starts[start], rows.starts[stop])
            scores = np.add.reduceat(rows.values[some] * asked[rows.terms[some]], rows.starts[start:stop] - rows.starts[start])
            ranking.add(scores, docs[start:stop])
            scored += stop - start
        asked[terms] = 0
    return scored


def _searched(items: Items, weights: np.ndarray, n_docs: int, n_terms: int, k: int,
              ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each item's best documents of a partition, a shard at a time."""
    def search(shard: pa.Table, found: list[Ranking]) -> None:
        shard = shard.combine_chunks()
        size, tf = shard["n"].to_numpy(), shard["tf"].combine_chunks()
        tf, starts = tf.flatten().to_numpy().astype(np.int64), np.append(0, np.cumsum(tf.value_lengths().to_numpy()))
        length = np.repeat(100 - 25 + 25 * size * n_docs // n_terms, np.diff(starts))
        rows = SparseRows(shard["terms"].combine_chunks().flatten().to_numpy(), UNIT * tf // (1000 * tf + 12 * length), starts)
        search_shard(shard["doc_id"].to_numpy(), rows, weights, items, found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Ranking(k) for _ in items.ids]
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, len(batch), SHARD_ROWS):
                held.append(batch[at:at + SHARD_ROWS])
                if sum(map(len, held)) >= SHARD_ROWS:
                    search(pa.Table.from_batches(held), found)
                    held = []
        if sum(map(len, held)):
            search(pa.Table.from_batches(held), found)
        many = [len(f.docs) for f in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(found)), many)), pa.array([i for i, n in zip(items.ids, many) for _ in range(n)], pa.int64()),
             *(pa.array(np.concatenate([getattr(f, c) for f in found])) for c in ("docs", "scores"))],
            names=["item", "item_id", "doc_id", "score"])

    return run


def _best(docs: DataFrame, items: Items, k: int) -> DataFrame:
    counted = stored(docs.mapInArrow(_counted(items.terms), "doc_id long, n long, terms array<int>, tf array<int>"))
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    documents = np.zeros(len(items.terms), np.int64)
    for term, many in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        documents[term] = many
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in documents.tolist()], np.int64)
    best = counted.where(F.size("terms") > 0).mapInArrow(
        _searched(items, weights, n_docs, n_terms or 1, k), "item long, item_id long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, item_col: str = "item_id", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    A mention of a term adds its weight, higher the fewer documents have it, times how much the
    document is about it: its number of mentions, levelled off and measured by the document's
    length. All is in whole numbers, so equal documents score alike; the smaller id then comes first,
    null ids last. Only scores above 0 count. Items and documents without a term, null or empty, are in no
    result, and no items or no documents give no rows. Rows with equal ids are ranked on their own. Long texts
    count whole. Both tables need their id and ``text_col``; other columns are ignored.

    Items are searched for in blocks, each with one reading of the documents.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col(text_col).alias("text"))
    rows = items.select(F.col(item_col).cast("long"), F.col(text_col)).toLocalIterator()
    found = [_best(docs, Items.of(block), k) for block in batched(rows, BLOCK_ITEMS)]
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in found:
        result = result.union(block)
    return result
