"""Segmentation: SQL checks for features and fixed-centroid scoring, laws and brute force for k-means."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import kmeans
from tillroll.plans import segmentation
from tillroll.plans.sql import statement

from oracle import assert_same, sql_rows


@pytest.mark.parametrize("name", ["rfm_features", "rfm_quintile_scores", "rfm_assign_given_centroids"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(segmentation, name)(spark, data_dir), data_dir, statement(name))


def _features_matrix(data_dir):
    _, rows = sql_rows(data_dir, statement("rfm_features"))
    x = np.array([[np.nan if v is None else float(v) for v in r[1:]] for r in rows])
    means = np.nanmean(x, axis=0)
    x = np.where(np.isnan(x), means, x)
    stds = x.std(axis=0, ddof=1)
    return x, means, stds


def _brute_lloyd(z, centres, max_rounds=100):
    labels_prev = None
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        labels = d.argmin(axis=1)
        moved = np.array([z[labels == k].mean(axis=0) if (labels == k).any() else centres[k]
                          for k in range(len(centres))])
        centres = moved
        if labels_prev is not None and (labels == labels_prev).all():
            break
        labels_prev = labels
    return centres, np.bincount(labels, minlength=len(centres)), rounds


def test_lloyd_matches_brute_force(spark, sf001):
    x, means, stds = _features_matrix(sf001)
    z = (x - means) / stds
    init = (np.array(kmeans.DEFAULT_CENTROIDS) - means) / stds
    centres, sizes, rounds = _brute_lloyd(z, init)
    got = segmentation.kmeans_lloyd_fixed_init(spark, sf001).orderBy("rfm_cluster").collect()
    assert [r["size"] for r in got] == list(sizes)
    assert got[0]["rounds"] == rounds
    for r, c in zip(got, centres * stds + means):
        assert np.allclose([r["center_recency"], r["center_frequency"], r["center_monetary"]], c, rtol=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_kmeans_fit_laws(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = segmentation.kmeans_fit(spark, data_dir).orderBy("rfm_cluster").collect()
    x, means, stds = _features_matrix(data_dir)
    assert [r["rfm_cluster"] for r in report] == [1, 2, 3, 4]
    assert all(r["size"] > 0 for r in report)
    assert sum(r["size"] for r in report) == len(x)
    monetary = [r["center_monetary"] for r in report]
    assert monetary == sorted(monetary)
    centres = np.array([[r["center_recency"], r["center_frequency"], r["center_monetary"]] for r in report])
    z, cz = (x - means) / stds, (centres - means) / stds
    d = ((z[:, None, :] - cz[None, :, :]) ** 2).sum(axis=2)
    own = d.argmin(axis=1)
    assert np.bincount(own, minlength=4).tolist() == [r["size"] for r in report]
    for k in range(4):
        assert np.allclose(x[own == k].mean(axis=0), centres[k], rtol=1e-6)


def test_segmentation_is_repeatable_and_predict_agrees(spark, sf001, scratch_dir):
    first = {r[0]: r[1] for r in segmentation.rfm_segmentation(spark, sf001, out_dir=scratch_dir)
             .select("customer_id", "rfm_cluster").collect()}
    second = {r[0]: r[1] for r in segmentation.rfm_segmentation(spark, sf001).select("customer_id", "rfm_cluster")
              .collect()}
    assert first == second
    assert set(first.values()) == {1, 2, 3, 4}
    predicted = {r[0]: r[1] for r in segmentation.kmeans_predict(spark, sf001, models_dir=f"{scratch_dir}/models")
                 .select("customer_id", "rfm_cluster").collect()}
    assert predicted == first


def test_model_roundtrip_scores_identically(spark, sf001):
    rows = segmentation.model_roundtrip(spark, sf001).collect()
    assert rows and all(r["cluster_before"] == r["cluster_after"] for r in rows)


def _separated_groups(spark):
    rng = random.Random(7)
    centres = [(5, 40, 9000), (30, 20, 4000), (120, 8, 1200), (400, 2, 100)]
    rows, truth = [], {}
    cid = 0
    for group, (r, f, m) in enumerate(centres):
        for _ in range(25):
            cid += 1
            jitter = lambda v: v * (1 + rng.uniform(-0.05, 0.05))
            rows.append((cid, int(round(jitter(r))), int(round(jitter(f))), round(jitter(m), 2)))
            truth[cid] = group
    df = spark.createDataFrame(rows, "customer_id bigint, recency bigint, frequency bigint, monetary double")
    return df.withColumn("monetary", F.col("monetary").cast("decimal(38,2)")), truth


def test_kmeans_recovers_separated_groups(spark, scratch_dir):
    features, truth = _separated_groups(spark)
    segmenter = kmeans.train_segmenter(features, 4, 42)
    labels = {r["customer_id"]: r["rfm_cluster"] for r in segmenter.assign(features).collect()}
    groups = {}
    for cid, label in labels.items():
        groups.setdefault(label, set()).add(truth[cid])
    assert sorted(len(v) for v in groups.values()) == [1, 1, 1, 1]
    assert sorted(sum(1 for v in labels.values() if v == k) for k in range(1, 5)) == [25, 25, 25, 25]
    kmeans.save_segmenter(segmenter, f"{scratch_dir}/m", spark)
    again = kmeans.load_segmenter(spark, f"{scratch_dir}/m")
    assert {r["customer_id"]: r["rfm_cluster"] for r in again.assign(features).collect()} == labels


def test_kmeans_needs_four_distinct_points(spark):
    # The null row imputes to the column means (6, 2, 10), a point already present: three distinct points.
    rows = [(1, 5, 2, 10.0), (2, 6, 2, 10.0), (3, 7, 2, 10.0), (4, 6, 2, 10.0), (5, None, 2, 10.0)]
    df = spark.createDataFrame(rows, "customer_id bigint, recency bigint, frequency bigint, monetary double")
    with pytest.raises(ValueError):
        kmeans.train_segmenter(df, 4, 42)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_segment_migration_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(segmentation.segment_migration(spark, data_dir), data_dir, statement("segment_migration"))


def test_k_sweep_reports_each_k(spark, sf001):
    rows = segmentation.kmeans_k_sweep(spark, sf001).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(2, 9))
    x, _, _ = _features_matrix(sf001)
    for r in rows:
        assert r["within_cluster_sse"] >= 0 and 1 <= r["smallest_cluster"] <= r["largest_cluster"] <= len(x)
    assert rows[-1]["within_cluster_sse"] < rows[0]["within_cluster_sse"]


def test_prediction_uses_the_stored_model(spark, sf001, scratch_dir):
    segmentation.kmeans_fit(spark, sf001, models_dir=scratch_dir)
    path = segmentation.model_path(spark, segmentation.MODEL_NAME, scratch_dir)
    stored = kmeans.load_segmenter(spark, path)
    swapped = kmeans.Segmenter(stored.scaling, stored.centres[::-1])
    before = segmentation.kmeans_predict(spark, sf001, models_dir=scratch_dir)
    kmeans.save_segmenter(swapped, path, spark)
    after = segmentation.kmeans_predict(spark, sf001, models_dir=scratch_dir)
    pairs = before.select("customer_id", F.col(kmeans.CLUSTER).alias("old")).join(after, "customer_id") \
        .select("old", kmeans.CLUSTER).distinct()
    assert all(old + new == 5 for old, new in pairs.collect())


def test_training_that_cannot_settle_fails(spark, sf001):
    features = segmentation.features_table(spark, sf001)
    with pytest.raises(ValueError, match="rounds"):
        kmeans.train_segmenter(features, 4, 42, max_rounds=1)


def test_training_does_not_depend_on_the_layout(spark, sf001):
    features = segmentation.features_table(spark, sf001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    labels = []
    try:
        for parts in (2, 7, 32):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            laid_out = features.repartition(parts, "recency")
            segments = kmeans.train_segmenter(laid_out).assign(laid_out)
            labels.append(sorted(map(tuple, segments.select("customer_id", kmeans.CLUSTER).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert labels[0] == labels[1] == labels[2]


def test_starts_are_distinct_points_and_differ_by_seed(spark):
    features, _ = _separated_groups(spark)
    points = features.selectExpr("xxhash64(customer_id) draw", "double(recency) z_recency", "double(frequency) z_frequency")
    z = ["z_recency", "z_frequency"]
    sets = kmeans.drawn_starts(points, z, 4, 2, 42)
    there = set(map(tuple, points.select(*z).collect()))
    assert all(len(set(centres)) == 4 and set(centres) <= there for centres in sets)
    assert sets[0] != sets[1] and sets != kmeans.drawn_starts(points, z, 4, 2, 43)
    assert sets == kmeans.drawn_starts(points.repartition(13), z, 4, 2, 42)


def test_refining_several_sets_of_centres_reads_each_point_once(spark):
    points = spark.createDataFrame([(float(x),) for x in (0, 1, 2, 10, 11, 12)], "z double")
    passes = []

    class Watched:
        def select(self, *columns):
            passes.append(points.select(*columns))
            return passes[-1]

    found = kmeans.refine(Watched(), ["z"], [[(0.0,), (1.0,)], [(2.0,), (12.0,)]], 20)
    assert [(sorted(one.centres), one.sizes, one.error, one.settled) for one in found] == [([(1.0,), (11.0,)], [3, 3], 4.0, True)] * 2
    assert {rows.count() for rows in passes} == {6}
