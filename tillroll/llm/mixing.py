"""Mixing sources to target weights by entropy balancing.

Of all ways to weigh documents so that each source gets its target number of words, the balanced
one stays closest (in relative entropy, a word being the unit) to taking every document once. Its
dual is convex with one variable for each source, and the solution tilts each document's rate
exponentially by it. Newton steps on the dual run as Spark jobs over a table of sources; the rates
are then rounded to whole copies such that the errors within a source cancel out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import stored


WORD = r"[^\x20\x09-\x0D]+"
BUCKET = 1000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: int = 3) -> DataFrame:
    """Share all words among the sources by weight, none getting more than ``cap`` times its own.

    ``sizes`` has a row for each source: ``source``, ``source_size``. Sources in code point order
    (null last) take the weights in turn. What a source can't take goes to the others by weight
    until none is above its limit. That is the level ``u`` at which the targets min(limit, weight *
    u) add up to all words; it lies between two sources in the order of limit by weight.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    listed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(
        F.row_number().over(turn) - 1, F.lit(len(weights))) + 1).cast("double")) \
        .withColumn("limit", F.lit(float(cap)) * F.col("source_size")) \
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    return listed.withColumn("level", level) \
        .withColumn("u", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)) \
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("weight") * F.col("u"), "limit")).alias("target"))


def balanced_rates(groups: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Add ``rate``: how often each source's documents are taken to reach its target.

    Newton's method on the dual: the source's tilt moves by the missing words over the words taken
    at the present tilt, at most by 2 at once. A source without words or target gets rate 0.
    """
    now = groups.withColumn("tilt", F.when((F.col("source_size") > 0) & (F.col("target") > 0), F.lit(0.0)))
    while True:
        taken = F.col("source_size") * F.exp("tilt")
        step = F.greatest(F.lit(-2.0), F.least(F.lit(2.0), F.col("target") / taken - 1))
        now = stored(now.withColumn("step", F.when(F.col("tilt").isNotNull(), step))
                     .withColumn("tilt", F.col("tilt") + F.col("step")))
        if (now.agg(F.max(F.abs("step"))).first()[0] or 0.0) <= tolerance:
            return now.withColumn("rate", F.coalesce(F.exp("tilt"), F.lit(0.0))).drop("tilt", "step")


def whole_copies(sizes: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Round each document's rate down or up such that the words taken follow the words wanted.

    Documents come largest first; what one takes too much or too little is made up by the next.
    """
    low = np.floor(rates + 1e-9)
    copies = low.copy()
    owed = 0.0
    for k in np.argsort(-sizes, kind="stable"):
        owed += (rates[k] - low[k]) * sizes[k]
        if rates[k] - low[k] > 1e-9 and 2 * owed >= sizes[k] > 0:
            copies[k] += 1
            owed -= sizes[k]
    return copies.astype(np.int64)


def _round_bucket(table: pa.Table) -> pa.Table:
    table = table.sort_by("doc_id")
    copies = whole_copies(table["size"].to_numpy().astype(float), table["rate"].to_numpy())
    return table.select(["source", "doc_id", "size", "source_size", "target"]).append_column("copies", pa.array(copies))


def _rounded(rated: DataFrame) -> DataFrame:
    return rated.select("source", "class", "bucket", "doc_id", "size", "source_size", "target", "rate") \
        .groupBy("source", "class", "bucket").applyInArrow(
            _round_bucket, "source string, doc_id long, size long, source_size long, target double, copies long")


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the words of the whole text, of each document; stored."""
    return stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often to take each document: ``doc_id, size, source_size, target, copies``.

    ``size`` is the number of words in the whole text (null: 0); documents without words are taken
    as their source's rate says but add nothing. A null source is a source of its own. Copies are
    rounded in buckets of about a thousand documents of one source and of similar size, so a source
    of any size is spread over many tasks, and the documents of a bucket can make up for each other.
    Sizes that are rare in a source, such as its longest texts, are rounded first and together; what
    they take too much or too little is spread over its other documents. Ids should be
    unique; equal ones are mixed as separate documents. Reruns give the same copies. An empty table
    gives no rows. Other columns are ignored.
    """
    return mix_counted(word_counts(docs, id_col, text_col, source_col))


def mix_counted(sized: DataFrame) -> DataFrame:
    """The same for a stored table of ``word_counts``."""
    sized = sized.withColumn("class", F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0))
    classes = stored(sized.groupBy("source", "class").agg(F.sum("size").alias("words"), F.count("*").alias("documents")))
    common = F.col("documents") >= BUCKET
    sources = classes.groupBy("source").agg(F.sum("words").alias("source_size"),
                                            F.sum(F.when(common, F.col("words")).otherwise(0)).alias("common_words"))
    rates = stored(balanced_rates(source_targets(stored(sources.select("source", "source_size")))).join(
        sources.select(F.col("source").alias("s"), "common_words"), F.col("source").eqNullSafe(F.col("s"))).drop("s"))
    groups = classes.select(F.col("source").alias("s"), F.col("class").alias("c"), "documents")
    dealt = sized.join(groups, F.col("source").eqNullSafe(F.col("s")) & (F.col("class") == F.col("c"))).drop("s", "c")

    rated = lambda docs, by: docs.join(by.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    rare = stored(_rounded(rated(dealt.where(~common).withColumns({"class": F.lit(-1), "bucket": F.lit(0)}), rates)))
    taken = rare.groupBy(F.col("source").alias("t")).agg(
        F.sum("size").alias("rare_words"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    owed = F.coalesce(F.col("rate") * F.col("rare_words") - F.col("taken"), F.lit(0.0))
    moved = F.when(F.col("common_words") > 0, F.col("rate") + owed / F.col("common_words")).otherwise(F.col("rate"))
    rest = rates.join(taken, F.col("source").eqNullSafe(F.col("t")), "left").withColumn(
        "rate", F.greatest(F.floor("rate").cast("double"), F.least(F.ceil("rate").cast("double"), moved))) \
        .select("source", "source_size", "target", "rate")
    bucket = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / BUCKET))
    others = _rounded(rated(dealt.where(common).withColumn("bucket", bucket), rest))
    return rare.unionByName(others).drop("source")
