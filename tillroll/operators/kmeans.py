"""Customer segmentation by k-means on recency, frequency and monetary value.

Features are mean-imputed and standardised (zero mean, unit sample standard
deviation) so that money does not dominate the distance. Training draws several
sets of start centres by a hash of the feature values, refines all of them in
the same passes and goes on with the one of least squared error, so a model does
not depend on how rows are laid out. Assignment to centres is a native expression over a handful
of literal coordinates, so training and scoring stay in whole-stage code generation.

Only small, bounded things reach the driver: per-feature means and deviations
(three numbers each) and centres (k rows).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import cached

FEATURES = ["recency", "frequency", "monetary"]
CLUSTER = "rfm_cluster"
TRIAL_ROUNDS = 8

# Default segment centres in original units (recency days, purchase days, revenue), numbered 1..4.
DEFAULT_CENTROIDS = [(30.0, 60.0, 50000.0), (120.0, 20.0, 10000.0), (400.0, 6.0, 2000.0), (800.0, 2.0, 300.0)]


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean (also the value imputed for nulls) and sample standard deviation."""
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def standardize_point(self, point) -> tuple[float, ...]:
        return tuple((float(v) - m) / s if s else 0.0 for v, m, s in zip(point, self.means, self.stds))

    def original_point(self, z) -> tuple[float, ...]:
        return tuple(m + v * s for v, m, s in zip(z, self.means, self.stds))

    @property
    def used(self) -> list[int]:
        """Features with a non-zero deviation; the others carry no distance and are left out."""
        return [i for i, s in enumerate(self.stds) if s and not math.isnan(s)]


def fit_scaling(features: DataFrame, columns: list[str] = FEATURES) -> Scaling:
    """Means of each column (nulls skipped), then sample deviations of the mean-imputed columns."""
    means_row = features.agg(*[F.avg(c).alias(c) for c in columns]).first()
    means = tuple(float(means_row[c]) if means_row[c] is not None else 0.0 for c in columns)
    imputed = [F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in zip(columns, means)]
    stds_row = features.agg(*[F.stddev_samp(e).alias(c) for e, c in zip(imputed, columns)]).first()
    stds = tuple(float(stds_row[c]) if stds_row[c] is not None else 0.0 for c in columns)
    return Scaling(means, stds)


def standardized(features: DataFrame, scaling: Scaling, columns: list[str] = FEATURES) -> list[Column]:
    """Standardised, imputed feature expressions (``z_<name>``) for the features in use."""
    out = []
    for i in scaling.used:
        c, m, s = columns[i], scaling.means[i], scaling.stds[i]
        out.append(((F.coalesce(F.col(c).cast("double"), F.lit(m)) - F.lit(m)) / F.lit(s)).alias(f"z_{c}"))
    return out


def _distances(z_columns: list[str], centroids_z: list[tuple[float, ...]]) -> Column:
    """The squared Euclidean distances to all centres, in order."""
    return F.array(*[sum(((F.col(z) - F.lit(float(c))) ** 2 for z, c in zip(z_columns, centre)), F.lit(0.0))
                     for centre in centroids_z])


def nearest(z_columns: list[str], centroids_z: list[tuple[float, ...]]) -> Column:
    """1-based number of the nearest centre, ties to the smaller number."""
    distances = _distances(z_columns, centroids_z)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def centroid_label(features: DataFrame, centroids: list[tuple[float, ...]], columns: list[str],
                   scaling: Scaling | None = None) -> tuple[list[Column], Column, list[str]]:
    """Expressions labelling rows of ``features`` (columns ``columns``) with the nearest centroid.

    Returns the standardised columns to add, the label over them, and their
    names (to drop afterwards). Scaling is fitted on ``features`` unless given.
    """
    scaling = scaling or fit_scaling(features, columns)
    used = scaling.used
    z_cols = [f"z_{columns[i]}" for i in used]
    centres = [tuple(scaling.standardize_point(c)[i] for i in used) for c in centroids]
    return standardized(features, scaling, columns), nearest(z_cols, centres), z_cols


def assign_to_centroids(features: DataFrame, centroids: list[tuple[float, ...]],
                        scaling: Scaling | None = None, columns: list[str] = FEATURES) -> DataFrame:
    """Label each row with the nearest of ``centroids`` (original units) after imputation and scaling."""
    z_exprs, label, z_cols = centroid_label(features, centroids, columns, scaling)
    return features.select("*", *z_exprs).withColumn(CLUSTER, label).drop(*z_cols)


@dataclass
class Refined:
    """Centres (standardised) that assign-and-average rounds led to, with their members and squared error."""
    centres: list[tuple[float, ...]]
    sizes: list[int]
    error: float = math.inf
    rounds: int = 0
    settled: bool = False


def refine(points: DataFrame, z_columns: list[str], starts: list[list[tuple[float, ...]]], max_rounds: int) -> list[Refined]:
    """Refine sets of centres by assign-and-average rounds until no label changes.

    Each round is one pass over ``points`` for all sets that still move: it labels rows by
    the current and the previous centres, counts changed labels and sums
    members per new label. Rows are summed by their labels in all sets at once, of which there
    are few, so no row is repeated for each set. Centres are literals, so the plan does not grow
    from round to round. An empty cluster keeps its centre.
    """
    found = [Refined(list(centres), [0] * len(centres)) for centres in starts]
    previous: list[list[tuple[float, ...]] | None] = [None] * len(found)
    for _ in range(max_rounds):
        moving = [s for s, one in enumerate(found) if not one.settled]
        if not moving:
            break
        labels, sums = [], []
        for s in moving:
            old = nearest(z_columns, previous[s]) if previous[s] is not None else F.lit(-1)
            labels += [nearest(z_columns, found[s].centres).alias(f"k{s}"), old.alias(f"old{s}"),
                       F.array_min(_distances(z_columns, found[s].centres)).alias(f"d{s}")]
            sums += [F.count_if(F.col(f"k{s}") != F.col(f"old{s}")).alias(f"changed{s}"), F.sum(f"d{s}").alias(f"error{s}")]
        keys = [f"k{s}" for s in moving]
        rows = (points.select(*z_columns, *labels).groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("n"), *sums, *[F.sum(z).alias(z) for z in z_columns])
                .collect())
        rows.sort(key=lambda r: [r[k] for k in keys])
        for s in moving:
            one = found[s]
            previous[s] = one.centres
            members = [[r for r in rows if r[f"k{s}"] == k] for k in range(1, len(one.centres) + 1)]
            one.sizes = [sum(r["n"] for r in own) for own in members]
            one.centres = [tuple(math.fsum(r[z] for r in own) / n for z in z_columns) if n else centre
                           for own, n, centre in zip(members, one.sizes, one.centres)]
            one.error = math.fsum(r[f"error{s}"] for r in rows)
            one.rounds += 1
            one.settled = not any(r[f"changed{s}"] for r in rows)
    return found


def lloyd(features: DataFrame, initial: list[tuple[float, ...]], max_rounds: int = 100,
          columns: list[str] = FEATURES) -> tuple[list[tuple[float, ...]], list[int], int, Scaling]:
    """Refine ``initial`` centres (original units) until no label changes.

    Returns centres in original units, sizes, rounds performed and the scaling used.
    """
    scaling = fit_scaling(features, columns)
    used = scaling.used
    start = [tuple(scaling.standardize_point(c)[i] for i in used) for c in initial]
    # Every round reads the points; a lost cached block is recomputed from the stored feature table.
    with cached(features.select(*standardized(features, scaling, columns))) as points:
        found, = refine(points, [f"z_{columns[i]}" for i in used], [start], max_rounds)
    return [_to_original(c, scaling, used) for c in found.centres], found.sizes, found.rounds, scaling


def _to_original(z_point, scaling: Scaling, used: list[int]) -> tuple[float, ...]:
    full = [0.0] * len(scaling.means)
    for i, v in zip(used, z_point):
        full[i] = v
    return scaling.original_point(full)


# --------------------------------------------------------------------------- one MLlib model for each k

def kmeans_pipeline(k: int = 4, seed: int = 42, max_iter: int = 100) -> Pipeline:
    """Impute means, assemble, standardise with sample deviation, k-means (Euclidean)."""
    imputed = [f"{c}_imputed" for c in FEATURES]
    return Pipeline(stages=[
        Imputer(strategy="mean", inputCols=FEATURES, outputCols=imputed),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features", predictionCol="prediction"),
    ])


def training_input(features: DataFrame) -> DataFrame:
    """Features with doubles, laid out by the session's partition count so a seeded fit is repeatable."""
    parts = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (features.select("customer_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])
            .repartition(parts, "customer_id")
            .sortWithinPartitions(F.col("customer_id").asc_nulls_first()))


def require_distinct_points(features: DataFrame, k: int) -> None:
    """Fail when the (imputed) feature points have fewer than ``k`` distinct values."""
    scaling = fit_scaling(features)
    imputed = [F.coalesce(F.col(c).cast("double"), F.lit(m)).alias(c) for c, m in zip(FEATURES, scaling.means)]
    distinct = features.select(*imputed).distinct().limit(k).count()
    if distinct < k:
        raise ValueError(f"k-means needs at least {k} distinct feature points, found {distinct}")


# --------------------------------------------------------------------------- training

@dataclass(frozen=True)
class Segmenter:
    """A fitted model as plain numbers: imputation means, scaling and centres numbered 1..k."""
    scaling: Scaling
    centres: list[tuple[float, ...]]  # original units, index 0 is cluster 1

    def assign(self, features: DataFrame) -> DataFrame:
        return assign_to_centroids(features, self.centres, self.scaling)


def drawn_starts(points: DataFrame, z_columns: list[str], k: int, starts: int, seed: int) -> list[list[tuple[float, ...]]]:
    """``starts`` sets of ``k`` start centres, each centre one of the distinct ``points``.

    A point is drawn with a chance that grows with its squared distance to the
    centres drawn before it. Chance is a hash of the point's ``draw`` column, so the same
    points give the same centres however they are laid out. Takes ``k`` passes for all sets together.
    """
    found: list[list[tuple[float, ...]]] = [[] for _ in range(starts)]
    for turn in range(k):
        first = []
        for s, centres in enumerate(found):
            number = F.pmod(F.xxhash64("draw", F.lit(seed), F.lit(s), F.lit(turn)), F.lit(1 << 52))
            # The least of such waiting times belongs to each point with a chance in proportion to its weight.
            wait = -F.log((number + 1) / F.lit(float(1 << 52)))
            weight = F.array_min(_distances(z_columns, centres)) if centres else F.lit(1.0)
            first.append(F.min(F.when(weight > 0, F.struct((wait / weight).alias("wait"), "draw", *z_columns))).alias(f"s{s}"))
        row = points.agg(*first).first()
        for s, centres in enumerate(found):
            if row[f"s{s}"] is None:
                raise ValueError(f"k-means needs at least {k} distinct feature points, found {turn}")
            centres.append(tuple(row[f"s{s}"][z] for z in z_columns))
    return found


def train_segmenter(features: DataFrame, k: int = 4, seed: int = 42, max_rounds: int = 1000, starts: int = 4) -> Segmenter:
    """A k-means model from the best of several sets of start centres, refined until no label changes.

    After ``TRIAL_ROUNDS`` rounds the set with the least squared error goes on alone.
    Every centre is exactly the mean of its members
    and every member nearest to its own centre. Clusters are numbered 1..k by ascending centre monetary value.
    The same rows give the same model in any layout and partition count.
    Fails rather than return a model with an empty cluster or one that still moves.
    """
    scaling = fit_scaling(features)
    z_columns = [f"z_{FEATURES[i]}" for i in scaling.used]
    if not z_columns:
        raise ValueError(f"k-means needs at least {k} distinct feature points")
    # Feature values, not customers, take part in the draw; money is exact as text.
    draw = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in FEATURES]).alias("draw")
    with cached(features.select(draw, *standardized(features, scaling, FEATURES))) as points:
        tried = refine(points, z_columns, drawn_starts(points, z_columns, k, starts, seed), min(TRIAL_ROUNDS, max_rounds))
        # Runs that end in the same clusters may differ in the last digits of their error.
        chosen = min(tried, key=lambda one: (0 in one.sizes, float(f"{one.error:.9e}")))
        best, = refine(points, z_columns, [chosen.centres], max_rounds)
    if not best.settled:
        raise ValueError(f"k-means still changes labels after {max_rounds} rounds")
    if 0 in best.sizes:
        raise ValueError(f"k-means found {sum(n > 0 for n in best.sizes)} non-empty clusters instead of {k}")
    centres = [_to_original(c, scaling, scaling.used) for c in best.centres]
    return Segmenter(scaling, sorted(centres, key=lambda c: (c[2], c[0], c[1])))


def save_segmenter(segmenter: Segmenter, path: str, spark) -> str:
    """Store a segmentation model under ``path``, replacing any earlier one.

    ``segments`` holds one row per cluster with its centre and the feature scaling.
    """
    rows = []
    for number, centre in enumerate(segmenter.centres, start=1):
        rows.append((number, *[float(v) for v in centre], *segmenter.scaling.means, *segmenter.scaling.stds))
    columns = [CLUSTER, *[f"center_{c}" for c in FEATURES], *[f"mean_{c}" for c in FEATURES],
               *[f"std_{c}" for c in FEATURES]]
    spark.createDataFrame(rows, columns).coalesce(1).write.mode("overwrite").parquet(f"{path}/segments")
    return path


def load_segmenter(spark, path: str) -> Segmenter:
    """Read a stored segmentation model (k rows)."""
    rows = spark.read.parquet(f"{path}/segments").orderBy(CLUSTER).collect()
    first = rows[0]
    scaling = Scaling(tuple(first[f"mean_{c}"] for c in FEATURES), tuple(first[f"std_{c}"] for c in FEATURES))
    centres = [tuple(r[f"center_{c}"] for c in FEATURES) for r in rows]
    return Segmenter(scaling, centres)


def profile(segments: DataFrame) -> DataFrame:
    """Average recency, frequency and monetary value (nulls skipped) and size per cluster, in order."""
    return (segments.groupBy(CLUSTER)
            .agg(F.avg("recency").alias("avg_recency"), F.avg("frequency").alias("avg_frequency"),
                 F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
                 F.count(F.lit(1)).alias("customer_count"))
            .orderBy(CLUSTER))


def cluster_report(segmenter: Segmenter, labelled: DataFrame) -> DataFrame:
    """One row per cluster: centre as the mean of its members' imputed features, and size."""
    imputed = [F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in zip(FEATURES, segmenter.scaling.means)]
    return (labelled.groupBy(CLUSTER)
            .agg(*[F.avg(e).alias(f"center_{c}") for e, c in zip(imputed, FEATURES)],
                 F.count(F.lit(1)).alias("size"))
            .orderBy(CLUSTER))
