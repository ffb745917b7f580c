"""Language identification by words, backing off to character n-grams.

A known word scores its log frequency in each language. An unseen word is scored by the longest
character n-grams known for it (with a blank at both ends), then by shorter ones. The scores of a
text's words add up; the language with the largest sum wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tillroll.llm.shared import loaded, portions, share, stored

UNDETERMINED = "und"
LONGEST_GRAM = 4
_WORD = re.compile(r"[^\W\d_]+")
_PIECE = 1 << 20


@dataclass
class LanguageModel:
    """Log frequencies: one row of ``scores`` per word or n-gram, one column per language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray
    seen: "WordRows | None" = field(default=None, repr=False)

    def score(self, word: str) -> np.ndarray:
        """The word's score in each language; zeros if not even one of its letters is known."""
        if word in self.words:
            return self.scores[self.words[word]]
        padded = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            rows = [self.grams[g] for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) in self.grams]
            if rows:
                return self.scores[rows].sum(axis=0) / len(rows)
        return np.zeros(len(self.languages), np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a whole text and its posterior probability (equal priors)."""
        if self.seen is None:
            self.seen = WordRows(self)
        total, letters = np.zeros(len(self.languages)), False
        for start in range(0, len(text or ""), _PIECE):
            part = text[start:start + _PIECE]
            words = _WORD.findall(part.lower())
            letters = letters or any(map(str.isalpha, part))
            total += self.seen.total(words)
        if not letters or not self.languages:
            return UNDETERMINED, 0.0
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


class WordRows(dict):
    """Rows of a table of word scores, filled as words turn up and emptied when full.

    It is full with ``capacity`` words or ``letters`` characters in them: without spaces, a line is one word.
    """

    def __init__(self, model: LanguageModel, capacity: int = 100_000, letters: int = 4_000_000):
        super().__init__()
        self.model, self.letters, self.held = model, letters, 0
        self.table = np.zeros((capacity, max(1, len(model.languages))), np.float32)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.table[row] = self.model.score(word)
        self.held += len(word)
        return row

    def total(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(self.model.languages))
        step = len(self.table) // 4
        for start in range(0, len(words) if self.model.languages else 0, step):
            part = words[start:start + step]
            if len(self) + len(part) > len(self.table) or self.held > self.letters:
                self.clear()
                self.held = 0
            rows = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            out += self.table[rows].sum(axis=0, dtype=np.float64)
        return out


@F.arrow_udf(ArrayType(StringType()))
def _words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in portions(batches):
        yield pa.array([_WORD.findall(x.as_py().lower()) if x.is_valid else [] for x in batch], pa.list_(pa.string()))


def fit(docs: DataFrame, max_documents: int = 2000, max_words: int = 20_000, max_grams: int = 5_000,
        id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn a model from labelled documents; rows without a label or text teach nothing.

    About ``max_documents`` documents of each language are used, chosen by a hash of their id. The
    model keeps the ``max_words`` most frequent words of each language and ``max_grams`` n-grams of
    each length, so its size has a fixed bound. Without any labelled document it knows no language.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return LanguageModel([], {}, {}, np.zeros((1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_documents / n))])
    sample = labelled.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)) < share[F.col(lang_col)] * (1 << 20))
    counts = stored(sample.select(F.col(lang_col).alias("language"), F.explode(_words(text_col)).alias("gram"))
                        .groupBy("language", "gram").count())
    padded = F.concat(F.lit(" "), "gram", F.lit(" "))
    grams = counts.select(
        "language", "count", padded.alias("word"), F.explode(F.array(*map(F.lit, range(1, LONGEST_GRAM + 1)))).alias("n")) \
        .select("language", "n", "count", F.explode(F.expr(
            "transform(sequence(1, length(word) - n + 1), i -> substring(word, i, n))")).alias("gram")) \
        .groupBy("language", "n", "gram").agg(F.sum("count").alias("count"))
    both = counts.select("language", F.lit(0).alias("n"), "gram", "count").unionByName(grams)
    order = Window.partitionBy("language", "n").orderBy(F.desc("count"), "gram")
    kept = both.withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= F.when(F.col("n") == 0, max_words).otherwise(max_grams))
    totals = {(r[0], r[1]): r[2] for r in both.groupBy("language", "n").agg(F.sum("count")).collect()}
    return _model(sorted(sizes), kept.select("language", "n", "gram", "count").toArrow(), totals)


def _model(languages: list[str], kept: pa.Table, totals: dict[tuple[str, int], int]) -> LanguageModel:
    words: dict[str, int] = {}
    grams: dict[str, int] = {}
    kinds: list[int] = []
    found = []
    for lang, n, gram, count in zip(*(c.to_pylist() for c in kept.columns)):
        table = grams if n else words
        if gram not in table:
            table[gram] = len(kinds)
            kinds.append(n)
        found.append((table[gram], languages.index(lang), count))
    total = np.array([[totals.get((lang, n), 0) + 1.0 for lang in languages] for n in range(LONGEST_GRAM + 1)])
    counts = np.full((len(kinds), len(languages)), 0.5)
    if found:
        rows, columns, values = map(np.array, zip(*found))
        counts[rows, columns] += values
    return LanguageModel(languages, words, grams, np.log(counts / total[kinds]).astype(np.float32))


def identify(spark: SparkSession, model: LanguageModel, text: Column | str) -> Column:
    """The language of each whole text: a struct of ``lang`` and ``score`` (0 to 1).

    A null text or one without a letter is "und" with score 0; of equally likely languages the
    first by name wins.
    """
    shared = share(spark, model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in portions(batches):
            found = [loaded(shared).predict(x.as_py()) for x in batch]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])
        loaded(shared).seen = None

    return predict(text)
