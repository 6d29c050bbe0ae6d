"""RFM segmentation and the proxy risk label.

Customers are clustered with MLlib k-means on standardized recency, frequency
and monetary value, keeping the best of several seeded starts. Clusters are
then renumbered by ascending centroid recency so that ids do not depend on the
start that won. The high-risk cluster is picked from unscaled cluster means by
rank scores, under one of two rules:

* ``least_engaged`` (default): the lowest score - highest recency, lowest
  frequency and spend, the segment a credit team would call dormant;
* ``most_engaged``: the highest score, the opposite choice, reported for comparison.

Everything after the fit works on one row per cluster, so those windows and
broadcasts are bounded by the number of clusters.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.features import RFM_COLUMNS
from ledgerlens.operators.preprocess import ZScoreScaler, ZScoreScalerModel

RULES = ("least_engaged", "most_engaged")


def standardize_rfm(rfm_df: DataFrame, measures: Sequence[str] = RFM_COLUMNS) -> tuple[DataFrame, ZScoreScalerModel]:
    """``<measure>_z`` columns (population z-scores) next to the unscaled measures."""
    scaler = ZScoreScaler(inputCols=list(measures), outputSuffix="_z").fit(rfm_df)
    return scaler.transform(rfm_df), scaler


def fit_kmeans(
    scaled: DataFrame,
    features: Sequence[str],
    k: int = 3,
    starts: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    partitions: int | None = None,
    parallelism: int = 4,
) -> tuple[KMeansModel, list[list[float]]]:
    """Best of ``starts`` k-means fits (seeds ``seed .. seed + starts - 1``) by within-cluster cost.

    The input is hash-partitioned on the key and sorted within partitions
    first, because MLlib's k-means|| initialisation depends on the row layout;
    with a fixed layout the same seed gives the same clusters. The input is
    cached for the repeated fits, which run ``parallelism`` at a time; the
    lowest cost wins, ties to the earliest start. Returns the model and its
    centroids.
    """
    spark = scaled.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")
    vectors = (
        assembler.transform(scaled.fillna(0.0, subset=list(features)))
        .repartition(n_parts, "customer_id")
        .sortWithinPartitions("customer_id")
        .persist()
    )
    def fit_one(i: int):
        km = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=1e-9, featuresCol="_features",
                    predictionCol="_cluster", initMode="k-means||")
        model = km.fit(vectors)
        return model.summary.trainingCost, i, model

    # The starts are independent jobs over the same cached input: submit them together.
    try:
        with ThreadPoolExecutor(max_workers=min(starts, parallelism)) as pool:
            fits = list(pool.map(fit_one, range(starts)))
    finally:
        vectors.unpersist()
    best = min(fits, key=lambda t: (t[0], t[1]))
    model = best[2]
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    return model, centers


def assign_clusters(
    scaled: DataFrame, model: KMeansModel, features: Sequence[str]
) -> DataFrame:
    """Cluster of every row, renumbered 0, 1, 2, ... by ascending centroid of the first feature."""
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    order = sorted(range(len(centers)), key=lambda i: (centers[i][0], centers[i]))
    renumber = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")
    assigned = model.setFeaturesCol("_features").setPredictionCol("_cluster").transform(
        assembler.transform(scaled.fillna(0.0, subset=list(features)))
    )
    return assigned.withColumn("cluster", renumber[F.col("_cluster")].cast("int")).drop("_features", "_cluster")


def kmeans_segments(rfm_df: DataFrame, k: int = 3, starts: int = 10, seed: int = 42):
    """Every RFM row with its ``<measure>_z`` values and ``cluster``; returns (rows, scaler, model).

    A null measure (a customer whose times are all missing) is placed at the
    mean, z = 0, for clustering.
    """
    customers = rfm_df.select(F.count(F.lit(1))).first()[0]
    if customers < k:
        raise ValueError(f"k-means needs at least {k} customers, got {customers}")
    scaled, scaler = standardize_rfm(rfm_df)
    feats = [f"{m}_z" for m in RFM_COLUMNS]
    scaled = scaled.fillna(0.0, subset=feats)
    model, _ = fit_kmeans(scaled, feats, k=k, starts=starts, seed=seed)
    return assign_clusters(scaled, model, feats), scaler, model


def cluster_profile(df: DataFrame, cluster: str = "cluster", measures: Sequence[str] = RFM_COLUMNS) -> DataFrame:
    """Members and mean unscaled measures of each cluster."""
    return df.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(F.col(m).cast("double")).alias(m) for m in measures],
    )


def _average_rank(col: str, descending: bool) -> F.Column:
    # Rank with ties sharing the average of the positions they span.
    w = Window.orderBy(F.col(col).desc() if descending else F.col(col).asc())
    ties = Window.partitionBy(col)
    return F.rank().over(w).cast("double") + (F.count(F.lit(1)).over(ties) - F.lit(1)).cast("double") / F.lit(2.0)


def cluster_rank_scores(profile: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Average ranks of mean recency (descending), frequency and monetary (ascending), and their sum.

    One row per cluster: the unpartitioned windows span as many rows as there
    are clusters.
    """
    ranked = profile.select(
        cluster, "recency", "frequency", "monetary",
        _average_rank("recency", True).alias("r_rank"),
        _average_rank("frequency", False).alias("f_rank"),
        _average_rank("monetary", False).alias("m_rank"),
    )
    return ranked.withColumn("risk_score", F.col("r_rank") + F.col("f_rank") + F.col("m_rank"))


def risk_cluster(scores: DataFrame, cluster: str = "cluster") -> DataFrame:
    """The chosen cluster under each rule: (rule, cluster, risk_score), two rows."""
    least = Window.orderBy(F.col("risk_score").asc(), F.col("recency").desc_nulls_last(), F.col(cluster).asc())
    most = Window.orderBy(F.col("risk_score").desc(), F.col("recency").asc_nulls_last(), F.col(cluster).asc())
    picked = scores.select(
        cluster, "risk_score",
        F.row_number().over(least).alias("_least"),
        F.row_number().over(most).alias("_most"),
    )
    return picked.where("_least = 1").select(F.lit("least_engaged").alias("rule"), cluster, "risk_score").unionByName(
        picked.where("_most = 1").select(F.lit("most_engaged").alias("rule"), cluster, "risk_score")
    )


def proxy_label(df: DataFrame, choices: DataFrame, cluster: str = "cluster") -> DataFrame:
    """``is_high_risk`` (least-engaged rule) and ``is_high_risk_most_engaged`` for every row.

    ``choices`` is the two-row output of ``risk_cluster``; each chosen id is
    read as a scalar subquery, so the customer rows are not joined or shuffled.
    """
    least = choices.where(F.col("rule") == "least_engaged").select(F.max(cluster)).scalar()
    most = choices.where(F.col("rule") == "most_engaged").select(F.max(cluster)).scalar()
    return df.select(
        *df.columns,
        F.coalesce((F.col(cluster) == least).cast("int"), F.lit(0)).alias("is_high_risk"),
        F.coalesce((F.col(cluster) == most).cast("int"), F.lit(0)).alias("is_high_risk_most_engaged"),
    )


def label_distribution(labels: DataFrame, label: str = "is_high_risk") -> DataFrame:
    """Customers and share of each label value."""
    counts = labels.groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
    # At most two label values: the window spans two rows.
    return counts.withColumn("share", F.col("customers") / F.sum("customers").over(Window.partitionBy()))
