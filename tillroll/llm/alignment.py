"""Which tokens of two tokenizers belong together: a byte-level BPE and a SentencePiece model.

Both split the same bytes, so each token has a place in them. For every batch of documents,
``pandas.merge_asof`` gives each token's start the token of the other side that covers it, in both
directions; together these are all overlaps. Where two tokens start at the same byte, those before
them end at the same byte: there the text is cut into groups, the smallest stretches that both sides
split into whole tokens. How many documents link a pair of tokens is then counted over the corpus.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import loaded, share

#: How byte-level BPE files of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 18
FREQUENT_PAIRS = 1 << 19
_DOC = 40
_LINKS = "array<struct<a: int, b: int, times: long>>"


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenizerPair:
    """Both tokenizers, loaded from their files in each process."""

    def __init__(self, byte_file: str, piece_file: str):
        self.files = byte_file, piece_file
        with open(byte_file, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError("only plain byte-level vocabularies whose ids follow their merges are supported")
        as_byte = _byte_characters()
        special = {token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(as_byte[c] for c in piece): i for piece, i in vocabulary.items() if i not in special}
        self.bytes = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        size = self.pieces.vocab_size()
        self.piece_text = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                           for i, p in enumerate(map(self.pieces.id_to_piece, range(size)))]
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64), np.array(list(map(len, self.piece_text)))
        for text, i in ranks.items():
            self.lengths[0][i] = len(text)
        self.written = [f"{i}{mark}" for i in range(max(map(len, self.lengths))) for mark in ",|;"]

    def __getstate__(self) -> tuple[str, str]:
        return self.files

    def __setstate__(self, files: tuple[str, str]) -> None:
        self.__init__(*files)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Both sides' ids of a blank and the text; none if the pieces don't give back its bytes."""
        if text:
            pieces = self.pieces.encode(text)
            if b"".join(map(self.piece_text.__getitem__, pieces)) == b" " + text.encode():
                return self.bytes.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int64), np.array(pieces)
        return np.empty(0, np.int64), np.empty(0, np.int64)


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[pd.DataFrame, pd.DataFrame]:
    """For every token start of one side the covering token of the other (``covers``) and its ``start``.

    The starts are sorted numbers that hold the document before the byte, and both sides start
    each document at its first byte, so no token meets one of another document.
    """
    sides = [pd.DataFrame({"at": side}) for side in (a, b)]
    covering = [side.assign(start=side["at"], covers=np.arange(len(side))) for side in sides]
    return pd.merge_asof(sides[0], covering[1], on="at"), pd.merge_asof(sides[1], covering[0], on="at")


def _many_to_many(ids: tuple[np.ndarray, np.ndarray], groups: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Links of groups with several tokens on both sides: group, both ids, and how often they are linked there."""
    (group_a, id_a, times_a), (group_b, id_b, times_b) = (
        (found >> 32, found & 0xFFFFFFFF, times)
        for found, times in (np.unique(g << 32 | i, return_counts=True) for g, i in zip(groups, ids)))
    first = np.searchsorted(group_b, group_a)
    many = np.searchsorted(group_b, group_a, "right") - first
    left = np.repeat(np.arange(len(group_a)), many)
    right = np.arange(len(left)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
    return group_a[left], id_a[left], id_b[right], times_a[left] * times_b[right]


def _aligned(pair: TokenizerPair, encoded: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """The result of some documents, from their ids."""
    ids = [np.concatenate([e[k] for e in encoded]) for k in (0, 1)]
    counts = [np.array([len(e[k]) for e in encoded]) for k in (0, 1)]
    docs = [np.repeat(np.arange(len(encoded)), n) for n in counts]
    starts = []
    for k in (0, 1):
        length = pair.lengths[k][ids[k]]
        end = np.cumsum(length)
        base = np.concatenate(([0], end))[np.cumsum(counts[k]) - counts[k]]
        starts.append(docs[k] << _DOC | end - length - np.repeat(base, counts[k]))
    covered = overlaps(*starts)
    groups = [np.cumsum((side["at"] == side["start"]).to_numpy()) - 1 for side in covered]
    sizes = [np.bincount(g) for g in groups]
    doc_of = docs[0][np.cumsum(sizes[0]) - sizes[0]]

    # An overlap is a link. Groups with one token on a side have no others.
    one_b, one_a = sizes[1][groups[0]] == 1, (sizes[0] == 1)[groups[1]] & (sizes[1] > 1)[groups[1]]
    linked_a = np.concatenate((ids[0][one_b], ids[0][covered[1]["covers"].to_numpy()[one_a]]))
    linked_b = np.concatenate((ids[1][covered[0]["covers"].to_numpy()[one_b]], ids[1][one_a]))
    doc = np.concatenate((docs[0][one_b], docs[1][one_a]))
    several = (sizes[0] > 1) & (sizes[1] > 1)
    inside = several[groups[0]], several[groups[1]]
    group, many_a, many_b, times = _many_to_many(
        tuple(i[s] for i, s in zip(ids, inside)), tuple(g[s] for g, s in zip(groups, inside)))
    width = [len(n) for n in pair.lengths]
    key = lambda d, x, y: (d * width[0] + x) * width[1] + y
    once, seen = np.unique(key(doc, linked_a, linked_b), return_counts=True)
    keys, weights = np.concatenate((once, key(doc_of[group], many_a, many_b))), np.concatenate((seen, times))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], np.diff(keys) != 0)))
    times = np.add.reduceat(weights[order], first) if len(first) else weights
    keys = keys[first]
    cuts = np.searchsorted(keys // (width[0] * width[1]), np.arange(len(encoded) + 1))
    links = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(keys // width[1] % width[0], pa.int32()), pa.array(keys % width[1], pa.int32()),
         pa.array(times, pa.int64())], ["a", "b", "times"]))
    n_links = np.diff(np.concatenate(([0], np.cumsum(times)))[cuts])

    columns = [counts[0], counts[1], np.bincount(doc_of, minlength=len(encoded)), n_links]
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns),
                                       pa.array(_written(pair, ids, groups, sizes, counts), pa.string()), links],
                                      names=["n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def _written(pair: TokenizerPair, ids: list, groups: list, sizes: list, counts: list) -> list[str]:
    """Each document's groups as text: ``a1,a2|b1;a3|b2,b3``."""
    ends = [np.cumsum(size) for size in sizes]
    text = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    for k, others in ((0, ends[1] - sizes[1]), (1, ends[0])):
        number = np.arange(len(ids[k]))
        last = number == (ends[k] - 1)[groups[k]]
        text[number + others[groups[k]]] = 3 * ids[k] + (k + 1) * last
    parts = list(map(pair.written.__getitem__, text.tolist()))
    stops = np.cumsum(counts[0] + counts[1]).tolist()
    return ["".join(parts[a:b])[:-1] for a, b in zip([0, *stops], stops)]


def _chunks(texts: Iterable[str | None], pair: TokenizerPair) -> Iterator[list]:
    held, size = [], 0
    for text in texts:
        held.append(pair.encode(text))
        size += len(text or "")
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def align(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's tokens of both kinds in groups that cover the same bytes.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (byte-level tokens and pieces of the text after a
    blank), ``n_groups``, ``n_links`` (pairs of tokens in one group), ``groups`` as text
    (``a1,a2|b1;a3|b2,b3``) and ``links``, the distinct pairs of ids with their ``times``. Null and
    empty texts, and those whose pieces don't give back their bytes (they hold U+2581), have no
    tokens: zeros and an empty text. Special tokens' strings count as plain text. Rows with
    equal or null ids are documents of their own. Other columns are ignored. The files must be
    readable under their paths on every executor.
    """
    shared = share(docs.sparkSession, TokenizerPair(byte_file, piece_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = loaded(shared)
        for batch in batches:
            at = 0
            for encoded in _chunks((text.as_py() for text in batch["text"]), pair):
                found = _aligned(pair, encoded)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][at:at + len(encoded)], *found.columns],
                                                 names=["doc_id", *found.schema.names])
                at += len(encoded)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links {_LINKS}")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair of ids, and whether no other ``b`` of its ``a`` has more (``best``)."""
    pairs = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count("*").alias("documents"))
    return pairs.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def with_counts(aligned: DataFrame, counts: DataFrame, row_col: str = "row", frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Add to each document ``n_best``, its links that are the best of their ``a``, and ``count_sum``, the sum
    of its links' document counts.

    ``row_col`` holds a number of its own for each row. Both tables should be stored. The most
    frequent pairs, about ``frequent`` at most, make up nearly all links and are broadcast; links of
    all others meet their counts in a shuffle, where none of them is frequent enough to be a hot key.
    """
    total = counts.count()
    least = counts.approxQuantile("documents", [1 - frequent / total], 1e-4)[0] if total > frequent else 0
    links = aligned.select(row_col, F.explode("links").alias("l")).select("l.a", "l.b", row_col, "l.times")
    hot = F.broadcast(counts.where(F.col("documents") > least))
    rest = counts.where(F.col("documents") <= least)
    found = links.join(hot, ["a", "b"]).union(links.join(hot, ["a", "b"], "left_anti").join(rest, ["a", "b"]))
    sums = found.groupBy(row_col).agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                      F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return aligned.join(sums, row_col, "left").na.fill(0, ["n_best", "count_sum"])
