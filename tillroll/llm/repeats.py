"""Repeated passages by a suffix array: every string of a given length that stands earlier in the corpus.

Two equal strings start with equal suffixes, so sorting suffixes brings them together. Not every
suffix is needed: in each string of ``length`` bytes, the suffix whose leading token (its first
``TOKEN`` bytes) has the smallest hash stands for it, and equal strings choose the same one.
Neighbouring strings mostly share their suffix, so a text has about one for every 30 bytes.

1. Spark samples splitters and deals the suffixes by leading token, then by the text around them, to
   ranges. Each range is sorted token by token, where only suffixes still equal are compared further.
   What equals its predecessor is a repeat. A leading token that stands only once is done with.
2. The first and the last token of a range may go on in its neighbours. Their first suffixes are
   compared across the ranges.
3. Where a leading token stands in different surroundings, copies begin or end. There the strings
   themselves are sorted in the same way.

A token or passage that very many documents share fills several ranges, so no task holds it whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import stored

TOKEN = 32
PART = 1 << 17
RANGE_ROWS = 20_000
_LOCAL = np.uint64((1 << 24) - 1)
_NUMBERS = np.random.default_rng(20250105).integers(0, 1 << 64, 262, np.uint64)
_BYTES, _FACTORS = _NUMBERS[:256], _NUMBERS[256:] | np.uint64(1)
#: A place holds the version of a repeated id (25 bits), the start of the first string (31) and the number of strings (7).
_START, _VERSION = 7, 38
_SUFFIXES = "token long, whole long, doc long, place long"


def _parts(texts: Iterable[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Row, start and bytes of parts of the texts, about ``PART`` bytes at a time; each string is in one part."""
    held, size = [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text) - length + 1, PART):
            held.append((row, start, text[start:start + PART + length - 1]))
            size += len(held[-1][2])
            if size >= PART:
                yield held
                held, size = [], 0
    if held:
        yield held


def suffixes(parts: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    """The chosen suffixes: leading token, part, start of the first string that chose it, number of such strings."""
    raw = b"".join(text for _, _, text in parts)
    sizes = np.array([len(text) for _, _, text in parts])
    token = _BYTES[np.frombuffer(raw, np.uint8)]
    for k in range(TOKEN.bit_length() - 1):
        token = token[:-1 << k] * _FACTORS[k] + token[1 << k:]
    token = (token ^ token >> np.uint64(32)) * _FACTORS[5]
    least = token & ~_LOCAL | np.arange(len(token), dtype=np.uint64)
    reach, strings = 1, length - TOKEN + 1
    while reach < strings:
        step = min(reach, strings - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    chosen = (least & _LOCAL).astype(np.int64)
    part = np.repeat(np.arange(len(parts)), sizes)[:len(chosen)]
    first = np.flatnonzero(np.concatenate(
        ([True], (chosen[1:] != chosen[:-1]) | (part[1:] != part[:-1]))))
    ends = np.cumsum(sizes)
    stop = np.minimum(np.append(first[1:], len(chosen)), ends[part[first]] - length + 1)
    first, stop = first[stop > first], stop[stop > first]
    part = part[first]
    return token[chosen[first]].view(np.int64), part, first - (ends - sizes)[part], stop - first


def _hashes(text: bytes, starts: Iterable[int], stops: Iterable[int]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts, stops)]


def _rows(*columns: np.ndarray | pa.Array, names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[n.split()[0] for n in names.split(", ")])


def _all_suffixes(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All chosen suffixes of documents, with a hash of the text that their strings cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, version = (batch.column(k).to_numpy() for k in (0, 1))
            for parts in _parts((t.as_py() for t in batch.column(2)), length):
                token, part, start, count = suffixes(parts, length)
                cuts = np.searchsorted(part, np.arange(len(parts) + 1))
                stops = (start + count + length - 1).tolist()
                starts = start.tolist()
                whole = [h for k, (_, _, text) in enumerate(parts)
                         for h in _hashes(text, starts[cuts[k]:cuts[k + 1]], stops[cuts[k]:cuts[k + 1]])]
                row, at = (np.array([p[k] for p in parts])[part] for k in (0, 1))
                yield _rows(token, np.array(whole, np.uint64).view(np.int64), doc[row],
                            version[row] << _VERSION | at + start << _START | count, names=_SUFFIXES)

    return run


def _strings(table: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """Every single string of suffixes given with the text that they cover."""
    count = table["place"].to_numpy() & (1 << _START) - 1
    whole = [h for text, n in zip(table["text"], count.tolist())
             for h in _hashes(text.as_py(), range(n), range(length, length + n))]
    nth = np.arange(len(whole)) - np.repeat(np.cumsum(count) - count, count)
    place = np.repeat(table["place"].to_numpy() - count + 1, count) + (nth << _START)
    return (np.repeat(table["token"].to_numpy(), count), np.array(whole, np.uint64).view(np.int64),
            np.repeat(table["doc"].to_numpy(), count), place)


def multikey_order(keys: tuple[np.ndarray, ...]) -> np.ndarray:
    """The order of rows by several keys, where only rows equal in all keys so far are sorted by the next."""
    order = np.argsort(keys[0])
    new = np.concatenate((order[:1] == order[:1], np.diff(keys[0][order]) != 0))
    for key in keys[1:]:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        run = np.cumsum(new[tied])
        order[tied] = order[tied][np.lexsort((key[order[tied]], run))]
        values = key[order[tied]]
        new[tied] |= np.concatenate(([True], np.diff(values) != 0))
    return order


def _compared(length: int, single: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sort one range of suffixes (or their ``single`` strings) and tell how each compares with those before it.

    ``repeated`` equals an earlier one; ``border`` is the first of its kind under the range's first or
    last token; ``mixed`` is the first of its kind under a token with several kinds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(map(len, held)):
            return
        table = pa.Table.from_batches(held)
        keys = _strings(table, length) if single else tuple(table[k].to_numpy() for k in range(4))
        order = multikey_order(keys)
        token, whole, doc, place = (key[order] for key in keys)
        new_token = np.concatenate(([True], np.diff(token) != 0))
        new = new_token | np.concatenate(([True], np.diff(whole) != 0))
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        # A row that is there twice does not repeat itself.
        repeated = (doc != doc[first]) | (place != place[first])
        border = new & ((token == token[0]) | (token == token[-1]))
        kinds = np.add.reduceat(new, np.flatnonzero(new_token), dtype=np.int64)
        mixed = new & ~border & (kinds[np.cumsum(new_token) - 1] > 1)
        state = np.select([repeated, border, mixed], [1, 2, 3], 0).astype(np.int8)
        kept = np.flatnonzero(state)
        for at in range(0, len(kept), 1 << 16):
            some = kept[at:at + (1 << 16)]
            yield _rows(token[some], whole[some], doc[some], place[some], state[some], names=f"{_SUFFIXES}, state byte")

    return run


REPEATED, BORDER, MIXED = 1, 2, 3


def _settled(ranges: DataFrame, length: int, single: bool) -> DataFrame:
    """Compare all ranges, and what stands at their borders across them: ``token``, ``doc``, ``place``, ``state``."""
    found = stored(ranges.mapInArrow(_compared(length, single), f"{_SUFFIXES}, state byte"))
    # Each range has at most one row of a kind here, so a window holds no more rows than there are ranges.
    first = F.min(F.struct("doc", "place")).over(Window.partitionBy("token", "whole"))
    border = found.where(F.col("state") == BORDER).withColumn("again", F.struct("doc", "place") != first)
    state = F.when(F.col("again"), REPEATED)
    if not single:
        several = border.groupBy("token").agg((F.min("whole") < F.max("whole")).alias("several")).where("several")
        border, state = border.join(several, "token", "left"), state.when(F.col("several"), MIXED)
    return found.where(F.col("state") != BORDER).select("token", "doc", "place", "state").union(
        border.select("token", "doc", "place", state.cast("byte")))


def _by_document(places: DataFrame, *columns: str) -> DataFrame:
    return places.groupBy("doc", F.shiftright("place", _VERSION).alias("version")) \
        .agg(F.collect_list(F.struct(*columns)).alias("places"))


def _surroundings(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text covered by suffixes of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, places in zip(batch["doc"].to_pylist(), batch["text"], batch["places"]):
                text = text.as_py()
                token, place = (places.values.field(k).to_numpy() for k in ("token", "place"))
                start = place >> _START & (1 << _VERSION - _START) - 1
                stop = start + (place & (1 << _START) - 1) + length - 1
                yield _rows(token, pa.array([text[a:b] for a, b in zip(start.tolist(), stop.tolist())], pa.binary()),
                            np.full(len(place), doc), place, names="token, text, doc, place")

    return run


def removed_spans(place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the joined spans that repeated strings cover."""
    start = place >> _START & (1 << _VERSION - _START) - 1
    order = np.argsort(start)
    start, stop = start[order], np.maximum.accumulate((start + (place & (1 << _START) - 1) + length - 1)[order])
    gap = np.flatnonzero(start[1:] > stop[:-1])
    return start[np.append(0, gap + 1)], stop[np.append(gap, len(stop) - 1)]


def _kept(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, places in zip(batch["text"], batch["places"]):
                text = text.as_py()
                if places.is_valid:
                    start, stop = (x.tolist() for x in removed_spans(places.values.field("place").to_numpy(), length))
                    spans.append([{"start": a, "stop": b} for a, b in zip(start, stop)])
                    text = b"".join(text[a:b] for a, b in zip([0, *stop], [*start, len(text)]))
                else:
                    spans.append([])
                kept.append(text)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(spans, span),
                                              pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut from each text every byte that a string of ``length`` UTF-8 bytes covers which also starts earlier.

    Returns one row for each input row: ``doc_id``, ``n_bytes`` of the text, the ``removed`` spans of
    bytes (start, and stop exclusive) and the ``kept`` bytes, which may cut a character. Earlier means
    a smaller id, or the same text and an earlier start; strings are judged on the texts as given and
    never cross them. Null texts are empty; texts below ``length`` bytes stay whole. Null ids come
    last. Rows with one id and different texts are documents of their own in a fixed order; a row
    that is there twice counts once and gives the same result twice. Very long texts are read in
    parts, without another result. An empty table gives no rows. Other columns are ignored.
    """
    if not 2 * TOKEN <= length <= TOKEN + 90:
        raise ValueError(f"length must be from {2 * TOKEN} to {TOKEN + 90}")
    text = F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b""))
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"),
        F.shiftrightunsigned(F.xxhash64("text"), _VERSION + 1).alias("version"), "text")
    ordered = keyed.select("doc", "version", "text").mapInArrow(_all_suffixes(length), _SUFFIXES) \
        .repartitionByRange("token", "whole", "doc", "place")
    found = _settled(ordered, length, single=False)

    mixed = _by_document(found.where(F.col("state") == MIXED), "token", "place")
    around = stored(keyed.join(mixed, ["doc", "version"])
                    .select("doc", "text", "places")
                    .mapInArrow(_surroundings(length), "token long, text binary, doc long, place long"))
    ranges = -(-around.count() // RANGE_ROWS)
    strings = _settled(around.repartitionByRange(max(1, ranges), "token", "doc", "place"), length, single=True)

    repeated = _by_document(found.union(strings).where(F.col("state") == REPEATED), "place")
    return keyed.join(repeated, ["doc", "version"], "left") \
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text", "places") \
        .mapInArrow(_kept(length), "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary")
