"""Operators over the whole corpus against brute force; all rows are made up or stored tables."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import jaccard, mixing, neighbours, queries, topk
from tillroll.llm.graph import connected_components
from tillroll.session import checkpoint_dir


def _groups(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    """Every document compared with every other."""
    sets = {}
    for doc, text in texts.items():
        tokens = (text or "").encode().lower().split()
        sets[doc] = {tuple(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])):
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    low, high = sorted((group[a], group[b]))
                    group = {k: low if g == high else g for k, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_near_copies_equal_brute_force(spark, words, percent):
    pick = random.Random(words)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = pick.choices(vocabulary, k=60)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one two", 4: "ONE\ttwo", 5: "one", 6: "a b c d", 7: "A b c d"}
    base = pick.choices(vocabulary, k=150)
    for _ in range(260):  # one large group of near copies, with up to 12 changed words each
        copy = base[:]
        for _ in range(pick.randint(0, 12)):
            copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
        texts[len(texts)] = " ".join(copy)
    for size in (5, 20, 33, 40, 64, 100, 300):  # small groups, some with a common passage
        for _ in range(6):
            words_of = pick.choices(vocabulary, k=size) + passage * pick.randint(0, 1)
            for edits in (0, 0, 1, 3):
                copy = words_of[:]
                for _ in range(edits):
                    copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
                texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, vertex string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.jaccard_components(docs, words, percent).collect()}
    assert found == _groups(texts, words, percent)


def test_near_copies_of_long_texts_reach_python_in_small_batches(spark):
    fresh = spark.newSession()
    docs = fresh.range(0, 400, 1, 2).selectExpr("id AS doc_id", "repeat(concat('w', id, ' '), 20000) AS text")
    assert jaccard.jaccard_components(docs).where("doc_id = component_id").count() == 400
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
    assert sizes.agg(F.max("size")).first()[0] < 8 << 20


def test_near_copies_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.jaccard_components(docs).count() == 0


def test_prefixes_of_frequent_shingles_still_meet():
    pick = np.random.default_rng(3)
    frequent = np.ones(jaccard.COUNTERS, bool)
    for size in (8, 31, 32, 63, 64, 70, 500, 3000):
        for _ in range(20):
            tokens = np.sort(pick.integers(0, 1 << 64, size, np.uint64))
            spare = int(size * 15 / 115)  # drop and add so many that 85 % are just reached
            other = np.sort(np.concatenate((tokens[pick.permutation(size)[spare // 2:]],
                                            pick.integers(0, 1 << 64, spare - spare // 2, np.uint64))))
            shared = len(np.intersect1d(tokens, other))
            if 100 * shared >= 85 * (len(tokens) + len(other) - shared):
                a, b = (jaccard.prefix_keys(t, frequent, 85)[0] for t in (tokens, other))
                assert len(np.intersect1d(a, b))


def test_components(spark):
    chain = [(k, k + 1) for k in range(40)] + [(50, 51), (51, 50), (52, 52), (60, 50)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b").collect())
    assert found == {**{k: 0 for k in range(41)}, 50: 50, 51: 50, 60: 50}


def _vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    return {r.vec_id: np.array(r.embedding, float) for r in rows
            if r.embedding and None not in r.embedding and np.isfinite(np.array(r.embedding, float)).all()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_highest_products_equal_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    vectors = {k: np.floor(64 * v).astype(int) for k, v in _vectors(spark, folder).items()}
    found = defaultdict(list)
    for row in queries.highest_products(spark, folder).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    for query in (k for k in vectors if k % 20 == 0):
        scores = sorted((-int(vectors[query] @ v), k) for k, v in vectors.items() if k != query)[:20]
        assert found.pop(query) == [(k, -s) for s, k in scores]
    assert not found


def test_neighbours_recall_and_scores(spark, sf001, odd):
    for folder in (sf001, odd):
        vectors = {k: v for k, v in _vectors(spark, folder).items() if v.any()}
        found = defaultdict(dict)
        for row in queries.nearest_vectors(spark, folder).collect():
            found[row.query_id][row.vec_id] = row.score
        hits = total = 0
        for query in (k for k in vectors if k % 50 == 0):
            cosine = {k: float(v @ vectors[query] / np.linalg.norm(v) / np.linalg.norm(vectors[query]))
                      for k, v in vectors.items() if k != query}
            best = sorted(cosine, key=lambda k: (-cosine[k], k))[:5]
            hits, total = hits + len(set(best) & set(found[query])), total + len(best)
            assert all(abs(cosine[k] - s) < 1e-12 for k, s in found[query].items())
        assert hits >= 0.95 * total


def test_search_of_many_equal_vectors_in_shards(spark):
    pick = np.random.default_rng(5)
    rows = [(k, [1.0, 2.0] if k % 3 == 0 else [float(x) for x in pick.normal(size=2)], 1) for k in range(900)]
    rows += [(1000, None, 1), (1001, [1.0, None], 1), (1002, [float("nan"), 1.0], 1), (1003, [0.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard int")
    near = neighbours.nearest(table, F.col("vec_id") == 0, factor=1, shard_rows=100)
    assert [(r.rank, r.vec_id) for r in near.orderBy("rank").collect()] == [(k, 3 * k) for k in range(1, 6)]
    high = topk.top_scores(table.where("vec_id in (0, 3, 1003, 1000)"), F.col("vec_id") == 0, shard_rows=1)
    assert [tuple(r) for r in high.orderBy("rank").collect()] == [(0, 1, 3, 5 * 64 * 64), (0, 2, 1003, 0)]
    assert neighbours.nearest(table.where("false"), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mix_reaches_its_targets(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.source_mix(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(docs)
    sizes = {k: len((d.text or "").encode().split()) for k, d in docs.items()}
    own, taken, target = defaultdict(int), defaultdict(int), {}
    for row in found:
        source = docs[row.doc_id].source
        assert row.size == sizes[row.doc_id] and row.taken <= 3 * row.size
        own[source] += row.size
        taken[source] += row.taken
        target[source] = row.target
    order = sorted(own, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    want, left, free = {}, sum(own.values()), set(order)
    while free:  # share, stop those above their limit, share their excess again
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 3 * own[s]}
        for s in over or free:
            want[s] = 3 * own[s] if over else weight[s] * level
        left -= sum(3 * own[s] for s in over)
        free = free - over if over else set()
    for source in order:
        assert target[source] == pytest.approx(want[source])
        assert abs(taken[source] - want[source]) <= max(20, 0.01 * want[source])
    assert {(r.doc_id, r.copies) for r in queries.source_mix(spark, folder).collect()} == {(r.doc_id, r.copies) for r in found}


def test_mix_takes_its_share_of_few_long_documents(spark):
    texts = [("a", "x " * 3000)] * 8 + [("a", "x")] * 7992 + [("b", "x " * 96)] * 100
    docs = spark.createDataFrame([(k, t, s) for k, (s, t) in enumerate(texts)], "doc_id long, text string, source string")
    found = [r for r in mixing.mix(docs).collect() if r.source_size == 8 * 3000 + 7992]
    assert len(found) == 8000
    assert sum(r.size * r.copies for r in found) == pytest.approx(found[0].target, rel=0.01)
    assert 0 < sum(r.copies for r in found if r.size == 3000) < 8


def test_mix_of_empty_and_blank_tables(spark):
    docs = spark.createDataFrame([(1, None, None, 0), (2, "", "a", 0)], "doc_id long, text string, source string, size int")
    assert {(r.doc_id, r.size, r.target) for r in mixing.mix(docs).collect()} == {(1, 0, 0.0), (2, 0, 0.0)}
    assert mixing.mix(docs.where("false")).count() == 0


def test_pipeline(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.keep_languages(spark, docs, odd), odd)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    masked = corpus_pipeline.mask_secrets(spark, kept, odd)
    assert masked.count() == kept.count() and masked.where("text like '%[SECRET]%'").count()
    assert corpus_pipeline.run(spark, odd).where("n_tokens > 2").count()


def test_documents_without_any_language_label_are_kept(spark):
    docs = spark.createDataFrame([(1, "plain words", None, "s", 11), (2, "12 !", None, "s", 4), (3, None, None, "s", None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert [(r.doc_id, r.lang) for r in corpus_pipeline.keep_languages(spark, docs, "").collect()] == [(1, None)]


def test_stages_treat_rows_with_repeated_or_null_ids_as_documents(spark):
    texts = [(7, "a b c d e f"), (7, "g h i j k l"), (None, "m n o p q r"), (None, "A b c d e f"), (3, "a b C d e f")]
    docs = spark.createDataFrame([(k, t, "en", "s", 11) for k, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert sorted(r.text for r in mixed) == sorted(t for _, t in texts)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "m n o p q r"), (3, "a b C d e f"), (7, "g h i j k l")]


def test_the_mix_does_not_depend_on_how_documents_are_stored(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").drop("extra")
    docs = docs.union(docs.limit(20))
    mixes = [sorted((r.doc_id, r.n) for r in corpus_pipeline.mix_sources(spark, docs.repartition(n, "n_chars"), "")
                    .groupBy("doc_id").agg(F.count("*").alias("n")).collect()) for n in (2, 7)]
    assert mixes[0] == mixes[1]


def test_near_copies_leave_only_their_result_stored(spark):
    stored_steps = lambda: set(os.listdir(urlparse(checkpoint_dir(spark)).path))
    docs = spark.createDataFrame([(k, f"one two three four five {k // 2}") for k in range(8)], "doc_id long, text string")
    before = stored_steps()
    found = jaccard.jaccard_components(docs, words=3, percent=80)
    assert len({name for name in stored_steps() - before if name.startswith("step-")}) == 1
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(k, k // 2 * 2) for k in range(8)]
