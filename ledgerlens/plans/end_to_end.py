"""The whole chain from raw transactions to a risk probability per customer.

features -> preprocessing -> RFM clusters and proxy label -> training table ->
stratified split -> candidate models -> best run -> scores. Every stage writes
its table to the warehouse and the next stage reads it back, so a failed run
can resume from the last written table (``resume=True``) instead of starting
over, and a lost executor never forces upstream stages to be recomputed. The
tables are kept by the files of the feed, so that a run on other input never
takes them up.

Extreme customers can form a segment of their own. A high-risk segment with a
single member cannot be split into train and test, and the chain stops there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import evaluate, features, models
from ledgerlens.plans import prep_jobs
from ledgerlens.plans.customer_jobs import feed_fingerprint
from ledgerlens.plans.io import read_written, table_exists, write_table
from ledgerlens.plans.model_jobs import register_best
from ledgerlens.session import model_dir
from ledgerlens.sources.tables import read_feed

LABEL = "is_high_risk"
EXPERIMENT = "customer_risk"


def _stage(spark: SparkSession, name: str, build: Callable[[], DataFrame], resume: bool) -> DataFrame:
    if resume and table_exists(spark, name):
        return read_written(spark, name)
    return write_table(spark, build(), name)


def end_to_end_risk_scores(spark: SparkSession, data_dir: str, resume: bool = False) -> DataFrame:
    """One row per customer: the proxy label and the risk probability of the best model."""
    feed = read_feed(spark, data_dir)
    base = f"e2e_by_feed/{feed_fingerprint(spark, feed)}"
    feats = _stage(spark, f"{base}/customer_features", lambda: features.customer_features(feed), resume)

    prep = prep_jobs.fit_preprocessing(spark, feats)
    processed = _stage(
        spark, f"{base}/processed", lambda: prep.transform(feats).select(*prep_jobs.PROCESSED_COLUMNS), resume
    )

    def build_labels() -> DataFrame:
        labels, scaler, km = prep_jobs.label_rfm(features.rfm(feed))
        scaler.write().overwrite().save(model_dir(spark, "e2e_rfm_scaler"))
        km.write().overwrite().save(model_dir(spark, "e2e_rfm_kmeans"))
        return labels

    labels = _stage(spark, f"{base}/labels", build_labels, resume)

    def build_training() -> DataFrame:
        joined = processed.join(labels.select("customer_id", LABEL), "customer_id", "left")
        return joined.select(*prep_jobs.PROCESSED_COLUMNS, F.coalesce(F.col(LABEL), F.lit(0)).cast("int").alias(LABEL))

    training = _stage(spark, f"{base}/training", build_training, resume)
    split = _stage(spark, f"{base}/split", lambda: evaluate.stratified_split(training, LABEL), resume)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")

    feature_cols = prep_jobs.PROCESSED_COLUMNS[1:]
    runs = _stage(spark, f"{base}/model_runs", lambda: models.compare_models(
        spark, train, test, feature_cols, LABEL, EXPERIMENT, model_dir(spark, "e2e_runs"),
        preprocessing=list(prep.stages),
    ), resume)
    best = register_best(spark, runs).first()

    model = models.load_pipeline(best["model_path"])
    scored = models.score(model, feats).select("customer_id", F.col("probability").alias("risk_probability"))
    result = labels.select("customer_id", LABEL).join(scored, "customer_id")
    return write_table(spark, result, "e2e_risk_scores")
