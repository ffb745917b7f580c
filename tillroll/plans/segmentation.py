"""RFM features, k-means segmentation and segment reports.

Features are computed per customer from the fact table and materialised
(replacing the ``rfm_features`` table, which also cuts the lineage before the
iterative training). Models are stored by name in a models folder and scored
with native expressions.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import kmeans, ranking, sales
from tillroll.operators.kmeans import CLUSTER, DEFAULT_CENTROIDS, FEATURES
from tillroll.session import bounded_tasks, job_folder, warehouse_dir
from tillroll.sources import files, tables

log = logging.getLogger(__name__)

# The reporting date of the packaged segmentation jobs, fixed so reruns agree.
REPORT_DATE = _dt.date(2025, 1, 1)
MODEL_NAME = "rfm_kmeans"
SEED = 42


def model_path(spark: SparkSession, name: str, models_dir: str | None = None) -> str:
    """Where the model called ``name`` is stored (default: ``models`` under the warehouse)."""
    return f"{(models_dir or warehouse_dir(spark) + '/models').rstrip('/')}/{name}"


def features_table(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, table: str | None = None) -> DataFrame:
    """Compute RFM features, replace the ``rfm_features`` table and return it as stored."""
    lines = tables.transactions(spark, data_dir)
    target = table or f"{job_folder(spark, 'rfm_features')}/rfm_features"
    with bounded_tasks(lines):
        files.replace_table(sales.rfm_features(lines, as_of), target)
    return spark.read.parquet(target)


def rfm_features(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, table: str | None = None) -> DataFrame:
    """Recency, frequency and monetary value per customer, stored as the ``rfm_features`` table."""
    return features_table(spark, data_dir, as_of, table)


def rfm_assign_given_centroids(spark: SparkSession, data_dir: str, centroids=DEFAULT_CENTROIDS,
                               as_of=REPORT_DATE) -> DataFrame:
    """Each customer's nearest given centroid after imputation and standardisation."""
    features = features_table(spark, data_dir, as_of)
    return kmeans.assign_to_centroids(features, list(centroids)).select(
        "customer_id", *FEATURES, CLUSTER)


def segment_profile(spark: SparkSession, data_dir: str, centroids=DEFAULT_CENTROIDS,
                    as_of=REPORT_DATE) -> DataFrame:
    """Average features and customer count per segment of the given centroids, in segment order."""
    return kmeans.profile(rfm_assign_given_centroids(spark, data_dir, centroids, as_of))


def segment_migration(spark: SparkSession, data_dir: str, first=_dt.date(2024, 1, 1),
                      second=_dt.date(2025, 1, 1), centroids=DEFAULT_CENTROIDS) -> DataFrame:
    """How named customers move between the given segments from one reference date to the next.

    Each snapshot uses only sales before its date, with recency counted to
    that date and its own feature scaling. Both snapshots come from one pass
    over the fact table and one stored table, and both labels are computed
    on the same row of each customer, so no join is needed.
    """
    snapshots = {"start": first, "end": second}
    target = f"{job_folder(spark, 'segment_migration')}/rfm_snapshots"
    lines = tables.transactions(spark, data_dir)
    with bounded_tasks(lines):
        files.replace_table(sales.rfm_snapshots(lines, snapshots), target)
    labelled = spark.read.parquet(target)
    for name, label in [("start", "cluster_from"), ("end", "cluster_to")]:
        columns = [f"{name}_{c}" for c in FEATURES]
        seen = labelled.where(F.col(f"{name}_seen"))
        z_exprs, nearest, z_cols = kmeans.centroid_label(seen, list(centroids), columns)
        labelled = (labelled.select("*", *z_exprs)
                    .withColumn(label, F.when(F.col(f"{name}_seen"), nearest))
                    .drop(*z_cols))
    return (labelled.where(F.col("customer_id").isNotNull() & F.col("end_seen"))
            .groupBy("cluster_from", "cluster_to").agg(F.count(F.lit(1)).alias("customers")))


def kmeans_lloyd_fixed_init(spark: SparkSession, data_dir: str, centroids=DEFAULT_CENTROIDS,
                            as_of=REPORT_DATE, max_rounds: int = 100) -> DataFrame:
    """Refine the given centroids by assign-and-average rounds until labels stop changing."""
    features = features_table(spark, data_dir, as_of)
    centres, sizes, rounds, _ = kmeans.lloyd(features, list(centroids), max_rounds)
    rows = [(k, float(c[0]), float(c[1]), float(c[2]), int(n), rounds)
            for k, (c, n) in enumerate(zip(centres, sizes), start=1)]
    return spark.createDataFrame(
        rows, f"{CLUSTER} int, center_recency double, center_frequency double, center_monetary double, "
              "size bigint, rounds int")


def train(spark: SparkSession, features: DataFrame, name: str = MODEL_NAME, k: int = 4,
          models_dir: str | None = None) -> kmeans.Segmenter:
    """Train the segmentation model and store it by name, replacing any earlier model."""
    segmenter = kmeans.train_segmenter(features, k, SEED)
    kmeans.save_segmenter(segmenter, model_path(spark, name, models_dir), spark)
    return segmenter


def kmeans_fit(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, k: int = 4,
               models_dir: str | None = None) -> DataFrame:
    """Train a k-cluster model on RFM features, store it, and report its clusters in original units."""
    features = features_table(spark, data_dir, as_of)
    segmenter = train(spark, features, MODEL_NAME, k, models_dir)
    return kmeans.cluster_report(segmenter, segmenter.assign(features))


def kmeans_predict(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, models_dir: str | None = None,
                   segments_table: str | None = None) -> DataFrame:
    """Label each customer with the nearest cluster of the stored model; replace ``rfm_segments``.

    The model is the one that ``kmeans_fit`` stored by name; only if there is
    none yet, it is trained and stored first.
    """
    run = job_folder(spark, "kmeans_predict")
    features = features_table(spark, data_dir, as_of, f"{run}/rfm_features")
    if not files.table_exists(spark, f"{model_path(spark, MODEL_NAME, models_dir)}/segments"):
        train(spark, features, MODEL_NAME, 4, models_dir)
    segmenter = kmeans.load_segmenter(spark, model_path(spark, MODEL_NAME, models_dir))
    segments = segmenter.assign(features).select("customer_id", *FEATURES, CLUSTER)
    target = segments_table or f"{run}/rfm_segments"
    files.replace_table(segments, target)
    return spark.read.parquet(target)


def model_roundtrip(spark: SparkSession, data_dir: str, as_of=REPORT_DATE,
                    models_dir: str | None = None) -> DataFrame:
    """Store a trained model by name, replacing the old one, then score from a reloaded copy.

    The model is saved twice under one name (the second save replaces the
    first), loaded in a new session and used there to score the stored
    features; both labelings are returned side by side.
    """
    run = job_folder(spark, "model_roundtrip")
    folder = models_dir or f"{run}/models"
    features_path = f"{run}/rfm_features"
    features = features_table(spark, data_dir, as_of, features_path)
    segmenter = kmeans.train_segmenter(features, 4, SEED)
    path = model_path(spark, MODEL_NAME, folder)
    kmeans.save_segmenter(segmenter, path, spark)
    kmeans.save_segmenter(segmenter, path, spark)
    fresh = spark.newSession()
    loaded = kmeans.load_segmenter(fresh, path)
    rescored = loaded.assign(fresh.read.parquet(features_path)).select(
        "customer_id", F.col(CLUSTER).alias("cluster_after"))
    files.replace_table(rescored, f"{run}/scored_after")
    before = segmenter.assign(features).select("customer_id", F.col(CLUSTER).alias("cluster_before"))
    after = spark.read.parquet(f"{run}/scored_after")
    return before.join(after, before["customer_id"].eqNullSafe(after["customer_id"])).select(
        before["customer_id"], "cluster_before", "cluster_after")


def rfm_segmentation(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, k: int = 4,
                     out_dir: str | None = None) -> DataFrame:
    """Features, training, assignment and profile, end to end.

    Replaces ``rfm_features``, stores the model by name, replaces
    ``rfm_segments`` and stores the per-cluster profile as ``segment_profile``.
    Returns the segments.
    """
    folder = out_dir or job_folder(spark, "rfm_segmentation")
    features = features_table(spark, data_dir, as_of, f"{folder}/rfm_features")
    train(spark, features, MODEL_NAME, k, f"{folder}/models")
    segmenter = kmeans.load_segmenter(spark, model_path(spark, MODEL_NAME, f"{folder}/models"))
    files.replace_table(segmenter.assign(features).select("customer_id", *FEATURES, CLUSTER),
                        f"{folder}/rfm_segments")
    segments = spark.read.parquet(f"{folder}/rfm_segments")
    files.replace_table(kmeans.profile(segments), f"{folder}/segment_profile")
    for row in spark.read.parquet(f"{folder}/segment_profile").orderBy(CLUSTER).collect():
        log.info("segment %s: %s customers", row[CLUSTER], row["customer_count"])
    return segments


def kmeans_k_sweep(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, k_values=range(2, 9)) -> DataFrame:
    """Within-cluster squared error (standardised units) per k, to choose the number of segments."""
    features = features_table(spark, data_dir, as_of)
    kmeans.require_distinct_points(features, max(k_values))
    training = kmeans.training_input(features).persist()
    rows = []
    for k in k_values:
        model = kmeans.kmeans_pipeline(k, SEED).fit(training)
        summary = model.stages[-1].summary
        sizes = summary.clusterSizes
        rows.append((int(k), float(summary.trainingCost), int(min(sizes)), int(max(sizes))))
    training.unpersist()
    return spark.createDataFrame(rows, "k int, within_cluster_sse double, smallest_cluster bigint, "
                                       "largest_cluster bigint")


def rfm_quintile_scores(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Score named customers 1..5 on recency, frequency and monetary value by quintiles."""
    features = features_table(spark, data_dir, as_of).where(F.col("customer_id").isNotNull())
    orders = {
        "r_score": [F.col("recency").desc_nulls_first(), F.col("customer_id").asc()],
        "f_score": [F.col("frequency").asc_nulls_first(), F.col("customer_id").asc()],
        "m_score": [F.col("monetary").asc_nulls_first(), F.col("customer_id").asc()],
    }
    # Each score needs its own global order; the scores ride along from one
    # ordering to the next, so no join is needed to bring them together.
    scored = features.select("customer_id", "recency", "frequency", "monetary")
    for name, order in orders.items():
        ordered, grand = ranking.running_totals(scored, order)
        scored = ordered.withColumn(name, ranking.ntile_of(F.col("position"), grand["rows"], 5)).drop("position")
    return scored.select("customer_id", "r_score", "f_score", "m_score",
                         F.concat_ws("", "r_score", "f_score", "m_score").alias("rfm_code"))
