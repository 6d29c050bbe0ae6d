"""Preprocessing and segmentation jobs over the customer features, with equivalent SQL.

The fitted stages (medians, means and scales, the channel mode, the category
list, the RFM scaler and the k-means centroids) are saved under the
warehouse's ``models`` folder so scoring can reuse them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features, segment
from ledgerlens.operators.features import FEATURE_COLUMNS, RFM_COLUMNS
from ledgerlens.operators.preprocess import MedianImputer, ModeImputer, OneHotEncoderStage, ZScoreScaler
from ledgerlens.plans.customer_jobs import CUSTOMER_FEATURES_SQL
from ledgerlens.plans.io import write_table
from ledgerlens.session import model_dir
from ledgerlens.sources.tables import read_feed

# The channels a scoring request carries, one indicator column each.
REQUEST_CHANNELS = ["app", "checkout", "pay_later", "web"]
CHANNEL = "most_frequent_channel"
PROCESSED_COLUMNS = ["customer_id", *FEATURE_COLUMNS, *[f"{CHANNEL}_{c}" for c in REQUEST_CHANNELS]]


def _customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_features(read_feed(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six numeric features as doubles with nulls replaced by each column's exact median."""
    feats = _customer_features(spark, data_dir)
    model = MedianImputer(inputCols=FEATURE_COLUMNS).fit(feats)
    model.write().overwrite().save(model_dir(spark, "median_imputer"))
    return model.transform(feats).select("customer_id", *FEATURE_COLUMNS)


def _num(c: str) -> str:
    return f"CAST({c} AS DOUBLE)"


IMPUTE_MEDIAN_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
m AS (SELECT {", ".join(f"median({_num(c)}) AS {c}" for c in FEATURE_COLUMNS)} FROM f)
SELECT f.customer_id, {", ".join(f"coalesce({_num('f.' + c)}, m.{c}) AS {c}" for c in FEATURE_COLUMNS)}
FROM f CROSS JOIN m
"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The favourite channel with nulls replaced by the most common one, and an ``imputed`` flag."""
    feats = _customer_features(spark, data_dir)
    model = ModeImputer(inputCols=[CHANNEL], indicatorSuffix="_imputed").fit(feats)
    model.write().overwrite().save(model_dir(spark, "mode_imputer"))
    return model.transform(feats).select("customer_id", CHANNEL, F.col(f"{CHANNEL}_imputed").alias("imputed"))


IMPUTE_MODE_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
m AS (
  SELECT {CHANNEL} AS mode FROM f WHERE {CHANNEL} IS NOT NULL
  GROUP BY {CHANNEL} ORDER BY count(*) DESC, {CHANNEL} LIMIT 1
)
SELECT customer_id, coalesce({CHANNEL}, (SELECT mode FROM m)) AS {CHANNEL},
       ({CHANNEL} IS NULL AND (SELECT mode FROM m) IS NOT NULL) AS imputed
FROM f
"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median-imputed numeric features scaled to mean 0 and population variance 1."""
    feats = _customer_features(spark, data_dir)
    imputer = MedianImputer(inputCols=FEATURE_COLUMNS).fit(feats)
    imputed = imputer.transform(feats).select("customer_id", *FEATURE_COLUMNS)
    scaler = ZScoreScaler(inputCols=FEATURE_COLUMNS).fit(imputed)
    scaler.write().overwrite().save(model_dir(spark, "zscore_scaler"))
    return scaler.transform(imputed)


def _standardize_sql(imputed_sql: str) -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURE_COLUMNS)
    scaled = ", ".join(
        f"({c} - m_{c}) / (CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 1.0 ELSE s_{c} END) AS {c}"
        for c in FEATURE_COLUMNS
    )
    return f"WITH i AS ({imputed_sql}), s AS (SELECT {stats} FROM i) SELECT customer_id, {scaled} FROM i CROSS JOIN s"


STANDARDIZE_SQL = _standardize_sql(IMPUTE_MEDIAN_SQL)


def preprocessing_pipeline() -> Pipeline:
    """Median imputation and z-scores for the numbers; mode imputation and fixed one-hot for the channel."""
    return Pipeline(
        stages=[
            MedianImputer(inputCols=FEATURE_COLUMNS),
            ZScoreScaler(inputCols=FEATURE_COLUMNS),
            ModeImputer(inputCols=[CHANNEL]),
            OneHotEncoderStage(inputCol=CHANNEL, categories=REQUEST_CHANNELS),
        ]
    )


def fit_preprocessing(spark: SparkSession, feats: DataFrame):
    """Fit the preprocessing on all customers and save it as ``models/preprocess``."""
    model = preprocessing_pipeline().fit(feats)
    model.write().overwrite().save(model_dir(spark, "preprocess"))
    return model


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model-ready row per customer; writes ``customer_features_processed``."""
    feats = write_table(spark, _customer_features(spark, data_dir), "customer_features")
    model = fit_preprocessing(spark, feats)
    return write_table(spark, model.transform(feats).select(*PROCESSED_COLUMNS), "customer_features_processed")


PREPROCESS_FEATURES_SQL = f"""
WITH z AS ({STANDARDIZE_SQL}),
c AS ({IMPUTE_MODE_SQL})
SELECT z.customer_id, {", ".join("z." + c for c in FEATURE_COLUMNS)},
       {", ".join(f"CASE WHEN c.{CHANNEL} = '{v}' THEN 1.0 ELSE 0.0 END AS {CHANNEL}_{v}" for v in REQUEST_CHANNELS)}
FROM z JOIN c ON z.customer_id = c.customer_id
"""


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized RFM and one of three k-means clusters per customer (best of ten starts)."""
    rfm_df = write_table(spark, features.rfm(read_feed(spark, data_dir)), "customer_rfm")
    clustered, scaler, model = segment.kmeans_segments(rfm_df)
    scaler.write().overwrite().save(model_dir(spark, "rfm_scaler"))
    model.write().overwrite().save(model_dir(spark, "rfm_kmeans"))
    out = clustered.select("customer_id", *[f"{m}_z" for m in RFM_COLUMNS], "cluster")
    return write_table(spark, out, "customer_segments")


def label_rfm(rfm_df: DataFrame, rule: str = "least_engaged"):
    """Cluster RFM rows and flag the chosen cluster; returns (labels, scaler, model)."""
    if rule not in segment.RULES:
        raise ValueError(f"rule must be one of {segment.RULES}")
    clustered, scaler, model = segment.kmeans_segments(rfm_df)
    clustered = clustered.select("customer_id", *RFM_COLUMNS, "cluster")
    choices = segment.risk_cluster(segment.cluster_rank_scores(segment.cluster_profile(clustered)))
    labelled = segment.proxy_label(clustered, choices)
    flag = "is_high_risk" if rule == "least_engaged" else "is_high_risk_most_engaged"
    return labelled.select("customer_id", *RFM_COLUMNS, "cluster", F.col(flag).alias("is_high_risk")), scaler, model


def label_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM clusters and the proxy label (least-engaged cluster is high risk); writes ``customer_labels``."""
    rfm_df = write_table(spark, features.rfm(read_feed(spark, data_dir)), "customer_rfm")
    labels, scaler, model = label_rfm(rfm_df)
    scaler.write().overwrite().save(model_dir(spark, "rfm_scaler"))
    model.write().overwrite().save(model_dir(spark, "rfm_kmeans"))
    return write_table(spark, labels, "customer_labels")
