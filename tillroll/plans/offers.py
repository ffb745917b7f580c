"""Reports for targeted offers: what each segment buys, and who is likely to buy soon."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import REVENUE_TYPE, revenue_sum, share
from tillroll.operators import kmeans, sales
from tillroll.operators.kmeans import CLUSTER, DEFAULT_CENTROIDS, FEATURES
from tillroll.plans.segmentation import REPORT_DATE, rfm_assign_given_centroids
from tillroll.session import bounded_tasks, checkpoint
from tillroll.sources import tables

# Weight of the squared model weights beside the mean log loss.
PENALTY = 0.005


def segment_category_mix(spark: SparkSession, data_dir: str, centroids=DEFAULT_CENTROIDS,
                         as_of=REPORT_DATE) -> DataFrame:
    """Revenue per customer segment and product category, against the whole customer base.

    ``share`` is the category's part of the segment's revenue, ``lift`` that share over the
    category's share of all segments' revenue; both are null where the divisor is 0. A product
    listed several times counts each time. Sales are summed per customer and product before any
    join, and per customer and category before they meet the segments, so that an account with very many
    sales is few rows there and buyers are counted without a distinct count.
    """
    segments = (rfm_assign_given_centroids(spark, data_dir, centroids, as_of)
                .where(F.col("customer_id").isNotNull()).select("customer_id", CLUSTER))
    lines = tables.transactions(spark, data_dir).where(F.col("customer_id").isNotNull())
    bought = lines.groupBy("customer_id", "product_id").agg(revenue_sum().alias("revenue"))
    listed = tables.products(spark, data_dir).groupBy("product_id", "category").agg(F.count("*").alias("times"))
    per_buyer = (bought.join(listed, "product_id").groupBy("customer_id", "category")
                 .agg(F.sum((F.col("revenue") * F.col("times").cast("decimal(10,0)")).cast(REVENUE_TYPE)).alias("revenue")))
    with bounded_tasks(lines):
        mix = checkpoint(per_buyer.join(segments, "customer_id").groupBy(CLUSTER, "category").agg(
            F.count("*").alias("buyers"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue")))
    total = lambda *keys: F.sum("revenue").over(Window.partitionBy(*keys))
    shares = mix.select("*", share(F.col("revenue"), total(CLUSTER)).alias("share"),
                        share(total("category"), total()).alias("base"))
    return shares.select(CLUSTER, "category", "buyers", "revenue", "share",
                         F.when(F.col("base") != 0, F.col("share") / F.col("base")).alias("lift"))


def purchase_propensity(spark: SparkSession, data_dir: str, as_of: _dt.date = REPORT_DATE,
                        horizon: int = 90) -> DataFrame:
    """Each named customer's chance of buying within ``horizon`` days after ``as_of``.

    A logistic regression learns from the features ``horizon`` days earlier who has bought since.
    Both sets of features come from one pass over the sales. Fails when all or none have bought.
    """
    named = tables.transactions(spark, data_dir).where(F.col("customer_id").isNotNull())
    with bounded_tasks(named):
        snapshots = checkpoint(sales.rfm_snapshots(named, {"past": as_of - _dt.timedelta(days=horizon), "now": as_of}))
    features = lambda name: [F.col(f"{name}_{c}").cast("double").alias(c) for c in FEATURES]
    past = snapshots.where("past_seen").select((F.col("now_recency") <= horizon).cast("double").alias("label"), *features("past"))
    now = snapshots.where("now_seen").select("customer_id", *features("now"))

    labels = past.agg(F.count("*").alias("n"), F.sum("label").alias("bought")).first()
    if not labels["bought"] or labels["bought"] == labels["n"]:
        raise ValueError(f"{labels['bought'] or 0:.0f} of {labels['n']} customers bought again; the model needs both kinds")
    scaling = kmeans.fit_scaling(past)
    names = [f"z_{FEATURES[i]}" for i in scaling.used]
    if not names:
        return now.select("customer_id", F.lit(labels["bought"] / labels["n"]).alias("purchase_probability"))
    points = VectorAssembler(inputCols=names, outputCol="features").transform(
        past.select("label", *kmeans.standardized(past, scaling)))
    # The estimator counts half of regParam times the squared weights.
    model = LogisticRegression(regParam=2 * PENALTY, standardization=False, maxIter=1000, tol=1e-12).fit(points)
    score = sum((F.col(z) * float(w) for z, w in zip(names, model.coefficients)), F.lit(float(model.intercept)))
    return (now.select("customer_id", *kmeans.standardized(now, scaling))
            .select("customer_id", (1 / (1 + F.exp(-score))).alias("purchase_probability")))
