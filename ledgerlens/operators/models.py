"""Training, comparing, registering and applying the risk classifiers.

Candidates are MLlib classifiers configured to match the intended models:

* ``logistic_regression``: weighted L2 logistic regression with penalty
  ``0.5 * ||b||^2`` on the weighted log-loss sum (intercept not penalized).
  MLlib minimizes the weight-normalized loss plus ``regParam / 2 * ||b||^2``,
  so ``regParam = 1 / sum(weights)`` gives the same optimum.
* ``random_forest``: 100 trees, MLlib's maximum depth (30), ``sqrt`` features
  per split, seed 42. Deep trees have about as many nodes as rows, and every task
  of a fit keeps statistics for all nodes of a level, so more tasks don't make a
  fit faster. From ``ROWS_FOR_FORESTS`` rows on, the trees are grown in ``FORESTS``
  forests side by side instead, each in few tasks, and the forests' probabilities
  are averaged.
* ``gradient_boosting``: gradient-boosted trees, seed 42.

Each fitted classifier is saved together with the preprocessing stages that
produced its inputs, as one ``PipelineModel``; scoring loads it once and runs
it as a shuffle-free projection over any table or stream of customer features.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.evaluate import binary_metrics, class_weights, with_class_weights
from ledgerlens.session import checkpoint_dir

CANDIDATES = ("logistic_regression", "random_forest", "gradient_boosting")
TREES = 100
FORESTS = 10
ROWS_FOR_FORESTS = 10_000

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1_score", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
    ]
)
RUN_COLUMNS = [f.name for f in RUN_SCHEMA.fields]


def make_classifier(model_type: str, total_weight: float, seed: int = 42):
    """An unfitted MLlib classifier for one candidate, reading ``_features``, ``_label`` and ``_weight``."""
    common = dict(featuresCol="_features", labelCol="_label", weightCol="_weight", predictionCol="_prediction")
    if model_type == "logistic_regression":
        return LogisticRegression(
            regParam=1.0 / total_weight, elasticNetParam=0.0, standardization=False, fitIntercept=True,
            maxIter=1000, tol=1e-10, family="binomial", **common,
        )
    if model_type == "random_forest":
        # Deep trees: cache each row's node id between levels instead of re-walking every tree.
        return RandomForestClassifier(
            numTrees=TREES, maxDepth=30, featureSubsetStrategy="sqrt", seed=seed,
            cacheNodeIds=True, checkpointInterval=10, **common,
        )
    if model_type == "gradient_boosting":
        return GBTClassifier(seed=seed, maxIter=20, maxDepth=5, **common)
    raise ValueError(f"unknown model type {model_type}")


ROWS_PER_PART = 100_000
ROWS_PER_FOREST_PART = 250_000


def _fit_forests(prepared: DataFrame, count: int, total_weight: float, seed: int) -> list[Transformer]:
    """``count`` forests, fitted side by side, and the stage that averages their probabilities."""
    def fit(i: int):
        # seeds lie far apart, because each task adds its number to them
        forest = make_classifier("random_forest", total_weight, seed + i * 1_000_000).setNumTrees(TREES // count)
        model = forest.setProbabilityCol(f"_probability_{i}").fit(prepared)
        return model.setRawPredictionCol("").setPredictionCol("")

    with ThreadPoolExecutor(max_workers=count) as pool:
        forests = list(pool.map(fit, range(count)))
    return [*forests, MeanProbability(columns=[f.getProbabilityCol() for f in forests])]


def _prepared(df: DataFrame, features: Sequence[str], label: str, weights: DataFrame | None) -> DataFrame:
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error").transform(
        df.fillna(0.0, subset=list(features))
    )
    out = assembled.withColumn("_label", F.col(label).cast("double"))
    if weights is not None:
        out = with_class_weights(out, weights, label, "_weight")
    return out


def fit_candidate(
    train: DataFrame, features: Sequence[str], label: str, model_type: str, seed: int = 42,
) -> PipelineModel:
    """Fit one candidate with balanced class weights of ``train``; returns null filling + assembler + model.

    ``train`` holds already-preprocessed feature columns. ``with_preprocessing``
    puts the fitted stages that produced them in front, for scoring raw rows.
    """
    weights = class_weights(train, label)
    # Sampling in the forests follows the order of rows: equal rows in any order give one model.
    columns = [*features, label]
    rows = train.count()
    parts = 1 + rows // (ROWS_PER_FOREST_PART if model_type == "random_forest" else ROWS_PER_PART)
    ordered = train.select(*columns).repartition(parts, *columns).sortWithinPartitions(*columns)
    prepared = _prepared(ordered, features, label, weights).persist()
    try:
        total_weight = prepared.select(F.sum("_weight")).first()[0]
        if model_type == "random_forest":
            fitted = _fit_forests(prepared, FORESTS if rows >= ROWS_FOR_FORESTS else 1, total_weight, seed)
        else:
            fitted = [make_classifier(model_type, total_weight, seed).fit(prepared)]
    finally:
        prepared.unpersist()
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    return PipelineModel(stages=[FillNullFeatures(columns=list(features)), assembler, *fitted])


def with_preprocessing(model: PipelineModel, preprocessing: Sequence[Transformer]) -> PipelineModel:
    """The classifier pipeline preceded by fitted preprocessing stages."""
    return PipelineModel(stages=[*preprocessing, *model.stages])


def classifier_part(model: PipelineModel) -> PipelineModel:
    """The stages of a saved model that act on already-preprocessed feature columns."""
    stages = list(model.stages)
    start = next(i for i, st in enumerate(stages) if isinstance(st, FillNullFeatures))
    return PipelineModel(stages=stages[start:])


class FillNullFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls in the feature columns with 0 before they are assembled into a vector."""

    columns = Param(Params._dummy(), "columns", "feature columns", TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = [c for c in self.getOrDefault("columns") if c in dataset.columns]
        return dataset.fillna(0.0, subset=cols)


class MeanProbability(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, the mean of several models' class probabilities."""

    columns = Param(Params._dummy(), "columns", "columns of class probabilities", TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault("columns")
        of_class = lambda k: sum(vector_to_array(F.col(c))[k] for c in cols) / len(cols)
        return dataset.withColumn("probability", array_to_vector(F.array(of_class(0), of_class(1)))).drop(*cols)


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    """``probability`` of class 1 and ``prediction`` (1 when it exceeds 0.5) for every row."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))


def evaluate(model: PipelineModel, test: DataFrame, label: str, keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Five metrics of a fitted model on a labelled set, one row.

    The metrics take several passes over the scores, so the scored rows are
    checkpointed once rather than re-scored by the model on every pass.
    """
    checkpoint_dir(test.sparkSession)
    scored = score(model, test, [*keep, label]).checkpoint()
    return binary_metrics(scored, label, "prediction", "probability")


def coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(term, coefficient) of a fitted logistic regression, intercept last."""
    lr = model.stages[-1]
    return [*zip(features, map(float, lr.coefficients)), ("intercept", float(lr.intercept))]


def compare_models(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    label: str,
    experiment: str,
    model_root: str,
    candidates: Sequence[str] = CANDIDATES,
    preprocessing: Sequence[Transformer] = (),
    seed: int = 42,
    key: str = "customer_id",
) -> DataFrame:
    """Fit every candidate on the same split, save each model, and return one run record per candidate."""
    def run(model_type: str):
        run_id = uuid.uuid4().hex
        started = dt.datetime.now(dt.timezone.utc)
        model = fit_candidate(train, features, label, model_type, seed)
        path = f"{model_root.rstrip('/')}/{run_id}"
        save_pipeline(with_preprocessing(model, preprocessing), path)
        # As scoring will see it: a loaded model, unlike a fitted one, holds no reference to the session.
        m = evaluate(classifier_part(load_pipeline(path)), test, label, [key]).first()
        return (run_id, experiment, started, model_type, m["accuracy"], m["precision"], m["recall"],
                m["f1_score"], m["roc_auc"], path)

    # Candidates are independent: their Spark jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(candidates))) as pool:
        rows = list(pool.map(run, candidates))
    return spark.createDataFrame(rows, RUN_SCHEMA)


def save_pipeline(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, replacing anything at ``path``."""
    model.write().overwrite().save(path)


def load_pipeline(path: str) -> PipelineModel:
    """Load a pipeline saved by ``save_pipeline``."""
    return PipelineModel.load(path)


def best_runs(runs: DataFrame) -> DataFrame:
    """Per experiment, the run with the highest roc_auc (nulls last).

    Ties go to the higher f1_score (nulls last), then the later start, then
    the smaller run_id. One ``min_by`` per experiment, combined map-side.
    """
    key = F.struct(
        F.col("roc_auc").isNull(), -F.coalesce(F.col("roc_auc"), F.lit(0.0)),
        F.col("f1_score").isNull(), -F.coalesce(F.col("f1_score"), F.lit(0.0)),
        -F.unix_micros(F.col("started_at")), F.col("run_id"),
    )
    others = [c for c in runs.columns if c != "experiment"]
    picked = runs.groupBy("experiment").agg(F.min_by(F.struct(*others), key).alias("_r"))
    return picked.select("experiment", *[F.col(f"_r.{c}").alias(c) for c in others])


def risk_reasons(customers: DataFrame, coefficients: dict[str, float], most: int = 3) -> DataFrame:
    """The features that raise each customer's log-odds most, compared with the average customer.

    A feature contributes its coefficient times the distance of the customer's
    value from the mean over all customers. Only contributions above 0 are
    reasons; equal ones are ordered by feature name.
    """
    value = lambda f: F.coalesce(F.col(f), F.lit(0.0))
    means = customers.agg(*[F.avg(value(f)).alias(f) for f in coefficients]).first()
    lowered = F.array(*[
        F.struct((F.lit(-c) * (value(f) - F.lit(means[f]))).alias("lowered"), F.lit(f).alias("feature"))
        for f, c in coefficients.items()])
    reasons = F.slice(F.array_sort(F.filter(lowered, lambda r: r["lowered"] < 0)), 1, most)
    return customers.select("customer_id", F.posexplode(reasons).alias("before", "r")).select(
        "customer_id", (F.col("before") + 1).alias("reason"), "r.feature", (-F.col("r.lowered")).alias("contribution"))
