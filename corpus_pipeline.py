"""Prepares a corpus of documents for training a language model, stage by stage.

Each stage takes the documents that the stage before kept, as a table with the columns of
``documents``, and returns the ones it keeps, changed as it says. The last one returns piece ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jaccard, language, mixing, pieces, secret_scan
from tillroll.llm.shared import stored
from tillroll.operators.ranking import running_totals
from tillroll.session import bound_batches, drop_shuffles, job_folder, table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or without a letter; label the unlabelled ones.

    Their ``lang`` stays null if no document has a label to learn from.
    """
    bound_batches(spark)
    drop_shuffles(spark)
    found = docs.where(F.col("text").rlike(r"\p{L}")) \
        .select(*COLUMNS, language.identify(spark, language.fit(docs), "text").alias("found"))
    known = F.when(F.col("found.lang") != language.UNDETERMINED, F.col("found.lang"))
    return found.withColumn("lang", F.coalesce("lang", known)).select(*COLUMNS)


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key`` of their own, stored so that it never changes: ids may be repeated or null.

    The key depends on how the rows lie in files; ``content``, a hash of the row, does not, and decides wherever order matters.
    """
    return stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row_key"), F.xxhash64(*COLUMNS).alias("content")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    bound_batches(spark)
    drop_shuffles(spark)
    keyed = _keyed(docs)
    linked = jaccard.jaccard_components(keyed, words=5, percent=80, id_col="row_key") \
        .where("doc_id <> component_id").select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group"))
    members = linked.union(linked.select("group", "group").distinct())
    kept = members.join(keyed.select("row_key", "doc_id", "content"), "row_key").groupBy("group") \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "content", "row_key")).alias("first")).select("first.row_key")
    dropped = members.select("row_key").join(kept, "row_key", "left_anti")
    return keyed.join(dropped, "row_key", "left_anti").select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its secrets masked."""
    bound_batches(spark)
    drop_shuffles(spark)
    return secret_scan.mask_secrets(docs, COLUMNS).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of all words.

    Documents are numbered in the order of their content, so that the same ones give the same mix however they are stored.
    """
    drop_shuffles(spark)
    keyed = _keyed(docs)
    counted = mixing.word_counts(keyed, id_col="row_key").withColumnRenamed("doc_id", "row_key")
    numbered = running_totals(counted.join(keyed.select("row_key", "content"), "row_key"), [F.col("content"), F.col("row_key")])[0]
    numbered = stored(numbered.select("row_key", F.col("position").alias("doc_id"), "source", "size"))
    copies = mixing.mix_counted(numbered.drop("row_key")).where("copies > 0") \
        .select("doc_id", F.expr("explode(sequence(1, int(copies)))").alias("copy")) \
        .join(numbered.select("doc_id", "row_key"), "doc_id").select("row_key", "copy")
    return keyed.join(copies, "row_key").select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document, packed in 32 bits each."""
    bound_batches(spark)
    drop_shuffles(spark)
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", "source", pieces.encode(spark, model_file, "text").alias("ids")) \
        .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored under the warehouse and read again."""
    folder = job_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
