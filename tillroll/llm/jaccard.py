"""Exact n-gram Jaccard join: which documents share most of their word shingles.

A document is the set of its distinct word shingles (runs of ``words`` consecutive words,
upper-case A-Z lowered, words split at ASCII white space). Two documents link when the Jaccard
similarity of their sets is at least ``percent`` / 100, and linked documents form components.

Candidates come from token-combination prefixes:

1. Shingle occurrences of the whole corpus are counted in a fixed number of counters. A shingle
   whose counter stands far above the mean is *frequent*, every other one is *rare*. Every
   document orders its shingles the same way: rare ones first, by hash.
2. Similar sets can differ in only so many shingles, so a prefix with one more must hold a shared
   one. Rare shingles are indexed singly. A document that is short of rare shingles extends its
   prefix into the frequent ones, which are dealt to classes by hash; there the combination of all
   its shingles of one class is the key, which unrelated documents with a common passage rarely
   share. The number of classes depends on the size band of the set; a set near the upper end of
   its band is also indexed for the next band.
3. Documents under one key are compared with the key's most typical document first. Only documents
   still outside its component are then compared with the others, so a large group of near copies
   costs about one comparison for each copy and no link between different texts is lost.
4. A pair's parity bitmaps give a lower bound on the number of differing shingles; pairs that
   could still link are verified on their full sets.

Exact copies (equal sets) are one vertex throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillroll.llm.graph import connected_components
from tillroll.llm.shared import only_result_stored, stored
from tillroll.session import bound_batches

COUNTERS = 1 << 18
SLICE = 4096
SINGLE_BELOW = 32
PLACES = 64
CHUNK = 1 << 20
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_NUMBERS = np.random.default_rng(20250105).integers(0, 1 << 64, PLACES * 256, np.uint64)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3],
                    dtype=np.uint64)


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of some texts in turn, and how many words each text has.

    A word's hash is the sum of a random number for each of its bytes and their places.
    """
    raw = np.frombuffer(b" ".join(texts).lower(), np.uint8)
    blank = np.concatenate(([True], _BLANK[raw], [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    borders = np.cumsum([0] + [len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, borders))
    if not len(starts):
        return np.empty(0, np.uint64), counts
    firsts = np.cumsum(lengths) - lengths
    letters = raw[~blank[1:-1]]
    places = np.arange(len(letters)) - np.repeat(firsts, lengths)
    numbers = _NUMBERS[(places & (PLACES - 1)) * 256 + letters]
    if lengths.max() > PLACES:
        numbers = numbers * (2 * (places // PLACES) + 1).astype(np.uint64)
    return np.add.reduceat(numbers, firsts), counts


def shingle_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its shingles.

    A text of fewer words is one shingle, an empty or null one none. Texts are hashed about a
    megabyte at a time.
    """
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= CHUNK:
            yield from _sets_of(held, words)
            held, size = [], 0
    yield from _sets_of(held, words)


def _sets_of(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    hashes, counts = _word_hashes(texts)
    whole = _run_hashes(hashes, words) if len(hashes) >= words else hashes
    start = 0
    for count in counts.tolist():
        found = np.sort(whole[start:start + count - words + 1]) if count >= words else \
            _run_hashes(hashes[start:start + count], count)
        start += count
        yield found[np.concatenate((found[:1] == found[:1], found[1:] != found[:-1]))]


def _run_hashes(hashes: np.ndarray, span: int) -> np.ndarray:
    rows = len(hashes) - span + 1 if span else 0
    total = np.full(rows, span, np.uint64)
    for k in range(span):
        total += hashes[k:k + rows] * (_FACTORS[k % 8] + np.uint64(2 * (k // 8)))
    return total


def parity_bits(tokens: np.ndarray) -> bytes:
    """A bitmap of at least two bits a token in which each token flips one bit."""
    if not len(tokens):
        return b""
    size = max(64, 1 << int(2 * len(tokens) - 1).bit_length())
    flips = np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def coarse_parity(tokens: np.ndarray) -> list[int]:
    """A parity bitmap of 256 bits as four numbers, which Spark can compare within a join."""
    flips = np.bincount((tokens & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64).tolist()


def differing_at_least(a: bytes, b: bytes) -> int:
    """A lower bound on how many tokens two sets differ in, from their parity bitmaps."""
    if len(a) > len(b):
        a, b = b, a
    folded = np.bitwise_xor.reduce(np.frombuffer(b, np.uint8).reshape(-1, len(a)), axis=0)
    return int(np.bitwise_count(folded ^ np.frombuffer(a, np.uint8)).sum())


def prefix_keys(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The index keys of one set, and how many rare tokens it has.

    Rare tokens are keys of their own, then come combinations of the frequent ones.
    """
    n = len(tokens)
    if not n:
        return tokens, 0
    common = frequent[_counter(tokens)]
    rare = tokens[~common]
    alone = n - -(-percent * n // 100) + 1
    if len(rare) >= alone:
        return rare[:alone], len(rare)
    missing = (100 - percent) * n // percent + 1 - len(rare)
    rest = tokens[common]
    band = 1 << (n.bit_length() - 1)
    bands = [band, 2 * band] if 100 * n >= percent * 2 * band else [band]
    found = [rare]
    for size in bands:
        classes = _classes(size, percent)
        if not classes:
            found.append(rest[:missing])
            continue
        dealt = ((rest * _FACTORS[3]) >> np.uint64(33)) % np.uint64(classes)
        order = np.argsort(dealt, kind="stable")
        dealt = dealt[order]
        starts = np.flatnonzero(np.concatenate(([True], dealt[1:] != dealt[:-1])))
        sums = np.add.reduceat(rest[order] * _FACTORS[4], starts)
        keys = sums + dealt[starts] * _FACTORS[5] + size * _FACTORS[6:7]
        found.append(keys[:missing])
    return np.unique(np.concatenate(found)), len(rare)


def _counter(tokens: np.ndarray) -> np.ndarray:
    return ((tokens * _FACTORS[2]) >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _classes(band: int, percent: int) -> int:
    """How many classes the frequent tokens of sets of ``band`` to twice as many tokens are dealt to.

    Enough that a set fills more classes than it may have differences (the chance that it does not
    is below one in a billion); 0, meaning single tokens, for small sets and low thresholds.
    """
    most = 2 * band * (100 - percent) / percent + 1
    classes = int(1.25 * most)
    filled = classes * (1 - np.exp(-band / classes)), classes * (1 - np.exp(-2 * band / classes))
    if band < SINGLE_BELOW or filled[0] < 0.6 * most or filled[1] < 1.1 * most:
        return 0
    return classes


def _texts(column: pa.Array) -> Iterator[str | None]:
    return (text.as_py() for text in column)


def _vertex(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def _summaries(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document its set's size, hash and bitmap; per task, the counters of all its shingles."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("vertex", pa.int64()), ("parity", pa.binary()),
                        ("coarse", pa.list_(pa.int64())), ("slice", pa.int32()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen, held = np.zeros(COUNTERS, np.uint32), [], 0
        for batch in batches:
            rows = []
            for doc, tokens in zip(batch.column(0).to_pylist(), shingle_sets(_texts(batch.column(1)), words)):
                seen.append(_counter(tokens))
                held += len(tokens)
                if held > COUNTERS:
                    counts += np.bincount(np.concatenate(seen), minlength=COUNTERS).astype(np.uint32)
                    seen, held = [], 0
                rows.append((doc, len(tokens), _vertex(tokens), parity_bits(tokens), coarse_parity(tokens), None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)],
                                             schema=schema) if rows else pa.RecordBatch.from_pylist([], schema)
        if seen:
            counts += np.bincount(np.concatenate(seen), minlength=COUNTERS).astype(np.uint32)
        used = [k for k in range(COUNTERS // SLICE) if counts[k * SLICE:(k + 1) * SLICE].any()]
        yield pa.RecordBatch.from_pylist(
            [{"slice": k, "counts": counts[k * SLICE:(k + 1) * SLICE].tobytes()} for k in used], schema)

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            totals[k] = totals.get(k, 0) + np.frombuffer(part, np.uint32).astype(np.uint64)
    yield pa.RecordBatch.from_pylist([{"slice": k, "counts": v.tobytes()} for k, v in totals.items()],
                                     pa.schema([("slice", pa.int32()), ("counts", pa.binary())]))


def _frequent(summaries: DataFrame) -> np.ndarray:
    """Which counters stand out: a fixed-size table, whatever the size of the corpus."""
    rows = (summaries.where("slice is not null").select("slice", "counts").repartition("slice")
            .mapInArrow(_add_counts, "slice int, counts binary").collect())
    counts = np.zeros(COUNTERS, np.float64)
    for row in rows:
        counts[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] = np.frombuffer(row["counts"], np.uint64)
    mean = counts.mean()
    return counts > mean + 6 * np.sqrt(mean) + 8


def _postings(words: int, percent: int, frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        for batch in batches:
            keys, rows = [np.empty(0, np.uint64)], []
            for tokens in shingle_sets(_texts(batch.column(0)), words):
                found, rare = prefix_keys(tokens, common, percent)
                keys.append(found)
                rows.append((_vertex(tokens), rare, len(found)))
            vertex, rare, many = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(vertex, many)),
                 pa.array(np.repeat(rare, many).astype(np.int32))], names=["key", "vertex", "rare"])

    return run


def _sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in shingle_sets(_texts(batch.column(1)), words)],
                                           pa.binary())], names=["doc_id", "tokens"])

    return run


@F.arrow_udf(BooleanType())
def _may_link(a: pa.Array, b: pa.Array, na: pa.Array, nb: pa.Array, percent: pa.Array) -> pa.Array:
    return pa.array([(100 + p) * differing_at_least(x, y) <= (100 - p) * (m + n)
                     for x, y, m, n, p in zip(*(c.to_pylist() for c in (a, b, na, nb, percent)))], pa.bool_())


@F.arrow_udf(BooleanType())
def _linked(a: pa.Array, b: pa.Array, percent: pa.Array) -> pa.Array:
    out = []
    for x, y, p in zip(a, b, percent.to_pylist()):
        both = np.concatenate((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)))
        total = len(both)
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        out.append(100 * shared >= p * (total - shared))
    return pa.array(out, pa.bool_())


@only_result_stored
def _verified(pairs: DataFrame, vertices: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the distinct pairs (a, b) of vertices that link, as pairs of their documents."""
    side = lambda s: vertices.select(F.col("vertex").alias(s), F.col("doc_id").alias(f"doc_{s}"),
                                     F.col("n_shingles").alias(f"n_{s}"), F.col("parity").alias(f"parity_{s}"))
    likely = stored(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
        .where(_may_link("parity_a", "parity_b", "n_a", "n_b", F.lit(percent)))
        .select("doc_a", "doc_b"))
    needed = likely.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct()
    sets = stored(_only(docs, needed).mapInArrow(_sets(words), "doc_id long, tokens binary"))
    side = lambda s: sets.select(F.col("doc_id").alias(f"doc_{s}"), F.col("tokens").alias(f"tokens_{s}"))
    return likely.join(side("a"), "doc_a").join(side("b"), "doc_b") \
        .where(_linked("tokens_a", "tokens_b", F.lit(percent))).select("doc_a", "doc_b")


def _only(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a needed id.

    A table of fixed size, a mark for each hash of a needed id, drops most other rows before the
    join moves any text.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(COUNTERS)).cast("int")
    marks = np.zeros(COUNTERS, bool)
    marks[needed.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    @F.arrow_udf(BooleanType())
    def marked(slots: pa.Array) -> pa.Array:
        return pa.array(shared.value[slots.to_numpy()])

    return docs.where(marked(slot)).join(needed, "doc_id", "left_semi").select("doc_id", "text")


@only_result_stored
def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Each document's shingle count and component under "similarity is ``percent`` % or more".

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach from
    the document, itself included. Ids must be unique and not null. Null, empty and blank texts
    have no shingles and link with nothing; a text of fewer than ``words`` words is one shingle,
    its whole sequence. Copies are in one component. An empty table gives no rows. Other columns
    are ignored.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    summaries = stored(docs.mapInArrow(
        _summaries(words),
        "doc_id long, n_shingles long, vertex long, parity binary, coarse array<long>, slice int, counts binary"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(summaries))
    sized = summaries.where("slice is null").select("doc_id", "n_shingles", "vertex", "parity", "coarse")
    vertices = stored(sized.where("n_shingles > 0").groupBy("vertex").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity"),
        F.first("coarse").alias("coarse")))

    postings = docs.select("text").mapInArrow(_postings(words, percent, frequent), "key long, vertex long, rare int")
    # A key's head is its most typical document, the one with the fewest rare shingles.
    heads = postings.groupBy("key").agg(F.min(F.struct("rare", "vertex")).alias("head"), F.min("vertex").alias("least"),
                                        F.max("vertex").alias("last")) \
        .where("least < last").select("key", F.col("head.vertex").alias("head"))
    shared = stored(postings.select("key", "vertex").join(heads.hint("shuffle_hash"), "key").distinct())
    first = _verified(shared.where("vertex <> head").select(F.col("head").alias("a"), F.col("vertex").alias("b")).distinct(),
                      vertices, docs, words, percent)

    grouped = connected_components(first, "doc_a", "doc_b")
    label = stored(vertices.select("vertex", "doc_id", "n_shingles", "coarse")
                   .join(grouped, F.col("doc_id") == F.col("node"), "left")
                       .select("vertex", "n_shingles", "coarse", F.coalesce("component", "doc_id").alias("group")))
    placed = shared.join(label, "vertex").join(
        label.select(F.col("vertex").alias("head"), F.col("group").alias("head_group")), "head")
    placed = stored(placed)
    outside = placed.where("group <> head_group").select(
        "key", F.col("vertex").alias("a"), F.col("group").alias("group_a"), F.col("n_shingles").alias("n_a"),
        F.col("coarse").alias("coarse_a"))
    others = placed.where("vertex <> head").join(outside.select("key").distinct(), "key", "left_semi")
    differing = sum(F.bit_count(F.col("coarse_a")[k].bitwiseXOR(F.col("coarse")[k])) for k in range(4))
    left = (outside.join(others, "key")
            .where(F.col("group_a") != F.col("group"))
            .where((F.col("group") == F.col("head_group")) | (F.col("a") < F.col("vertex")))
            .where(100 * F.least("n_a", "n_shingles") >= percent * F.greatest("n_a", "n_shingles"))
            .where((100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_shingles")))
            .select(F.least("a", "vertex").alias("a"), F.greatest("a", "vertex").alias("b")).distinct())
    second = _verified(left, vertices, docs, words, percent)

    grouped = connected_components(first.union(second), "doc_a", "doc_b")
    named = vertices.join(grouped, F.col("doc_id") == F.col("node"), "left") \
        .select("vertex", F.coalesce("component", "doc_id").alias("component_id"))
    return sized.join(named, "vertex", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
