"""Secret scans: fixed formats, and values in a credential context that would be hard to guess.

How hard a value is to guess is the cost of its cheapest segmentation, found by dynamic programming
over its characters: a common word costs its rank, a date the days of a century, a repeat and a
walk along the keyboard little more than their start, and whatever is left ten guesses a character.
How common a word is, the documents themselves say: most values are decided without, and for the few
others the words in them are joined with the counts of all words of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from tillroll.llm.shared import portions, stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "value")
_ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(
    r"""(?ai)(?<![a-z])(?:pwd|pass(?:word|wd|code|phrase)?|credentials?|secret|token|bearer|auth|(?:api|access|private)[_ -]?key)"""
    r"""["']?\x20*([:=]|\bis\b)\x20*["']?([^\s"'<>,;]{6,})""")
_LINK = re.compile(r"(?i)[a-z][a-z0-9+.-]*://")
#: Words as they stand in a sentence or an address, also several joined by a hyphen or a full stop.
_PLAIN = re.compile(r"[^\W\d_]?(?:(?![A-Z])[^\W\d_]|[-.'’!?)_~%+])*")

#: Words common in passwords, the most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "letmein", "monkey", "dragon", "master", "sunshine", "princess",
    "football", "shadow", "secret", "changeme", "default", "example", "test", "user", "root", "guest", "hello",
    "love", "summer", "winter", "spring", "autumn", "computer", "internet", "server", "system", "service",
    "account", "access", "token", "public", "private", "company", "office", "money", "super", "pass", "word",
    "none", "null", "true", "false", "required", "optional", "string", "value", "your", "here", "the", "and",
)
_RANK = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
_LONGEST = 24
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {pair for row in _ROWS for way in (row, row[::-1]) for pair in zip(way, way[1:])}
_DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d")


class _EveryWord:
    """Ranks that take any letters for the most common word, for the least that a value can cost."""

    @staticmethod
    def get(word: str) -> int | None:
        return 1 if word.isalpha() else None


def guess_cost(value: str, ranks: dict[str, int] | _EveryWord = _RANK) -> float:
    """The decimal logarithm of the guesses that the cheapest segmentation of ``value`` needs."""
    low = value.lower()
    n = len(low)
    best = [0.0] + [float("inf")] * n
    repeat = walk = 0
    for i in range(n):
        here = best[i] + log10(2) * (i > 0)

        def reach(end: int, cost: float, here: float = here) -> None:
            best[end] = min(best[end], here + cost)

        best[i + 1] = min(best[i + 1], best[i] + 1)
        for size in range(3, min(_LONGEST, n - i) + 1):
            if rank := ranks.get(low[i:i + size]):
                reach(i + size, log10(rank + 1) + log10(2) * (value[i:i + size] != low[i:i + size]))
        if low[i].isdigit() and (date := _DATE.match(low, i)):
            reach(date.end(), log10(100 if date.end() - i == 4 else 36_525))
        if i >= repeat:
            repeat = i + 1
            while repeat < n and low[repeat] == low[i]:
                repeat += 1
            if repeat - i >= 3:
                reach(repeat, 1 + log10(repeat - i))
        if i >= walk - 1:
            walk = i + 1
            while walk < n and (low[walk - 1], low[walk]) in _NEXT:
                walk += 1
            if walk - i >= 3:
                reach(walk, log10(47) + log10(walk - i))
    return best[n]


def doubtful_parts(joint: str, value: str) -> list[str]:
    """What may be secret in a value that follows a credential word and a ``joint``: a sign or "is".

    Of a link, these are the parts between its signs that are no plain words; plain words after "is" are a sentence.
    """
    if _LINK.match(value):
        return [part for part in re.split(r"[/:?&=@]+", value) if len(part) >= 6 and not _PLAIN.fullmatch(part)]
    return [] if joint.lower() == "is" and _PLAIN.fullmatch(value) else [value]


def _scan_text(text: str | None, min_cost: float) -> dict:
    """The sure secrets of a text, and the values that depend on how common their words are."""
    if not text:
        return {"sure": [], "unsure": []}
    sure = [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    sure += [(*m.span(), 1) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    sure += [(*m.span(), 2) for m in _HEX.finditer(text)]
    unsure = []
    for m in _CONTEXT.finditer(text):
        parts = [part for part in doubtful_parts(m[1], m[2]) if guess_cost(part) >= min_cost]
        if any(guess_cost(part, _EveryWord()) >= min_cost for part in parts):
            sure.append((*m.span(2), 3))
        elif parts:
            unsure.append({"start": m.start(2), "end": m.end(2), "parts": parts})
    return {"sure": [{"start": start, "kind": kind, "end": end} for start, end, kind in sure], "unsure": unsure}


_SPAN = "struct<start:int,kind:int,end:int>"
_FOUND = f"struct<sure:array<{_SPAN}>,unsure:array<struct<start:int,end:int,parts:array<string>>>>"
_ARROW_FOUND = pa.struct([
    ("sure", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
    ("unsure", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("parts", pa.list_(pa.string()))])))])


def _scan(text: Column | str, min_cost: float) -> Column:
    @F.arrow_udf(_FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in portions(batches):
            yield pa.array([_scan_text(x.as_py(), min_cost) for x in texts], _ARROW_FOUND)

    return scan(text)


@F.arrow_udf(ArrayType(StringType()))
def _words_within(parts: pa.Array) -> pa.Array:
    """All runs of 3 letters or more of each part, each of which may be a word."""
    found = []
    for part in parts:
        low = part.as_py().lower()
        found.append(sorted({low[i:i + size] for i in range(len(low)) for size in range(3, min(_LONGEST, len(low) - i) + 1)
                             if low[i:i + size].isalpha()}))
    return pa.array(found, pa.list_(pa.string()))


@F.arrow_udf(DoubleType())
def _cost(parts: pa.Array, words: pa.Array) -> pa.Array:
    costs = []
    for part, known in zip(parts, words):
        ranks = {row["word"]: row["rank"] for row in known.as_py()}
        costs.append(guess_cost(part.as_py(), ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in _RANK.items()}))
    return pa.array(costs, pa.float64())


def word_ranks(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every ``word`` of the documents with its ``rank``: how many words occur as often or more often.

    Values in a credential context don't count, so that a secret does not become a word by being there.
    """
    prose = F.lower(F.regexp_replace(text_col, _CONTEXT.pattern.replace("(?ai)", "(?i)"), " "))
    counts = stored(docs.select(F.explode(F.regexp_extract_all(prose, F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
                    .where(F.length("word") <= _LONGEST).groupBy("word").count())
    # One row for each distinct count: at most the square root of twice the words of the corpus.
    ranks = counts.groupBy("count").agg(F.count("*").alias("words")) \
        .select("count", F.sum("words").over(Window.orderBy(F.desc("count"))).alias("rank"))
    return counts.join(ranks, "count").select("word", "rank")


def _hard_parts(parts: DataFrame, ranks: DataFrame, min_cost: float) -> DataFrame:
    """Those of the distinct ``part`` that are hard to guess although all words are known."""
    within = stored(parts.select("part", F.explode(_words_within("part")).alias("word")))
    known = within.join(ranks, "word").groupBy("part").agg(F.collect_list(F.struct("word", "rank")).alias("words"))
    empty = F.array().cast("array<struct<word:string,rank:bigint>>")
    return parts.join(known, "part", "left").where(_cost("part", F.coalesce("words", empty)) >= min_cost).select("part")


def find_secrets(docs: DataFrame, keep: list[str], text_col: str = "text", min_cost: float = 8.0) -> DataFrame:
    """The columns ``keep`` of all documents, and their ``secrets``: ``start``, ``end``, ``kind``, by start and then kind.

    Places are code points of the whole text, end exclusive. Kinds: ``assign``, a keyword with a value of 6
    characters or more; ``access``, an access key id; ``hex``, 24 or more hexadecimal digits; ``value``, a value in
    a credential context that takes 10 to the ``min_cost`` guesses or more. Spans of different kinds may overlap; a
    repeated secret is listed each time. Null and empty texts have none, repeated rows stay, ids are not
    used, and an empty table gives no rows. A very long text is scanned in one piece.
    """
    scanned = stored(docs.select(F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("row"),
                                 _scan(text_col, min_cost).alias("found")))
    unsure = scanned.where(F.size("found.unsure") > 0)
    parts = stored(unsure.select("row", F.explode("found.unsure").alias("value"))
                   .select("row", F.struct("value.start", F.lit(3).alias("kind"), "value.end").alias("span"),
                           F.explode("value.parts").alias("part")))
    hard = _hard_parts(stored(parts.select("part").distinct()), word_ranks(docs, text_col), min_cost)
    more = parts.join(hard, "part", "left_semi").groupBy("row").agg(F.collect_set("span").alias("more"))
    none = F.array().cast(f"array<{_SPAN}>")
    named = lambda spans: F.transform(F.array_sort(spans), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind")))
    return scanned.where(F.size("found.unsure") == 0).select("kept.*", named("found.sure").alias("secrets")).union(
        unsure.join(more, "row", "left").select(
            "kept.*", named(F.concat("found.sure", F.coalesce("more", none))).alias("secrets")))


def masked(text: str | None, spans: list[dict] | None, mask: str = "[SECRET]") -> str | None:
    """The text with every span replaced; overlapping spans become one mask."""
    parts, done = [], 0
    for span in spans or []:
        if span["start"] >= done:
            parts += [text[done:span["start"]], mask]
        done = max(done, span["end"])
    return "".join(parts) + text[done:] if parts else text


@F.arrow_udf(StringType())
def _mask(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for at in range(0, len(texts), 256):
            yield pa.array([masked(text.as_py(), found.as_py()) for text, found in zip(texts[at:at + 256], spans[at:at + 256])],
                           pa.string())


def mask_secrets(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of all documents, among them the text, with its secrets replaced by a mask; null stays null."""
    found = find_secrets(docs, keep, text_col)
    text = F.when(F.size("secrets") > 0, _mask(text_col, "secrets")).otherwise(F.col(text_col))
    return found.withColumn(text_col, text).select(*keep)
