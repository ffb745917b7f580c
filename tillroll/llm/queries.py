"""The operators on the stored tables, each with its production parameters over the whole table.

Every query takes (spark, data folder) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (alignment, chat, html_text, jaccard, language, licenses, mixing, neighbours, pieces, ranked,
                          repeats, secret_scan, topk)
from tillroll.llm.shared import stored
from tillroll.session import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.identify(spark, model, "text").alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def piece_round_trip(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document encoded to piece ids and decoded again, as counts and digests."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    both = pieces.encode_and_decode(spark, model_file, "text").alias("both")
    return _read(spark, data_dir, "documents").select("doc_id", both).select(
        "doc_id", (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens"), F.sha2("both.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("both.decoded").cast("binary"), 256).alias("decoded_sha256"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, the places of license phrases, and the licenses found."""
    # Ids may be repeated or null, so a row is known by its place in its file.
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", F.struct(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")).alias("row"))
    found = licenses.license_spans(docs, id_col="row").withColumnRenamed("doc_id", "row").groupBy("row").agg(
        F.count_if("exact").alias("n_base"), F.min(F.when(F.col("exact"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).alias("last_word"),
        F.collect_set(F.when(F.col("exact"), F.col("label"))).alias("base"), F.collect_set("label").alias("labels"),
        F.max("score").alias("score"))
    sizes = docs.select("row", "doc_id", F.size(licenses.words_of("text")).cast("long").alias("n_words"))
    joined = lambda labels: F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))
    return sizes.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"), joined("base").alias("base_labels"),
        joined("labels").alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of secrets of each fixed format, their digest, and all spans."""
    docs = secret_scan.find_secrets(_read(spark, data_dir, "documents"), keep=["doc_id"]).withColumnRenamed("secrets", "found")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", number("assign"), number("access"), number("hex"),
                       F.sha2(listed(F.filter("found", lambda s: s["kind"] != "value")).cast("binary"), 256).alias("base_sha256"),
                       listed("found").alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return _read(spark, data_dir, "pages").select("page_id", "url", html_text.visible_text("html").alias("text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector its five nearest neighbours among all."""
    return neighbours.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations as canonical turns."""
    return chat.format_turns(_read(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of each document."""
    return mixing.mix(_read(spark, data_dir, "documents")).withColumn("taken", F.col("size") * F.col("copies")) \
        .select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard.jaccard_components(_read(spark, data_dir, "documents"), words=4, percent=85)


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector the twenty others with the highest integer inner product."""
    return topk.top_scores(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked.best_documents(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands earlier in the corpus, and a digest of the rest."""
    return repeats.remove_repeats(_read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How each document's byte-level tokens and pieces cover each other, and how usual its links are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = alignment.align(_read(spark, data_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER),
                            os.path.join(folder, PIECE_MODEL))
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    found = stored(found.select(F.monotonically_increasing_id().alias("row"), "*", digest.alias("groups_sha256"))
                   .drop("groups"))
    return alignment.with_counts(found, stored(alignment.link_counts(found))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
