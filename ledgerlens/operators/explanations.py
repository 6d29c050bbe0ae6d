"""What each feature adds to the score that a fitted risk model gives a customer.

A tree's score for a customer changes at every split on the way from the root to
the leaf: each change counts for the feature of that split. What is left is the
value of the roots, the same for everybody. A logistic regression adds
``coefficient * (value - usual value)`` per feature, on top of the score at the
usual values. Both ways the parts add up to the score, so a decision can be traced
to the values behind it.

The trees are read from the saved model and sent to the tasks, like the model
itself when it scores; customers are explained where they are, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel, RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.models import load_pipeline


@dataclass
class Trees:
    """All nodes of a model's trees, one tree after another; leaves have feature -1."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @property
    def base(self) -> float:
        return float(self.value[self.roots].sum())

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """For each row of ``x``, what each feature adds to ``base``."""
        parts = np.zeros(x.shape)
        for root in self.roots:
            rows, at = np.arange(len(x)), np.full(len(x), root)
            while True:
                inner = self.feature[at] >= 0
                rows, at = rows[inner], at[inner]
                if not len(rows):
                    break
                used = self.feature[at]
                below = np.where(x[rows, used] <= self.threshold[at], self.left[at], self.right[at])
                parts[rows, used] += self.value[below] - self.value[at]
                at = below
        return parts


def read_trees(spark: SparkSession, model_path: str, classifiers: Sequence) -> Trees:
    """The trees of saved forests of equal size or of saved boosted trees, with node values weighted as in the score.

    A node of a forest is worth its share of class 1 divided by the number of all trees; a node of boosted
    trees is worth twice its prediction times the tree's weight, which makes the sum the log-odds.
    Splits must be on numbers, as they are for all models of this library.
    """
    node = F.col("nodeData")
    saved = [spark.read.parquet(f"{model_path}/stages/*_{c.uid}/data").withColumn("forest", F.lit(i))
             for i, c in enumerate(classifiers)]
    nodes = reduce(DataFrame.unionByName, saved).select(
        "forest", F.col("treeID").alias("tree"), node["id"].alias("id"), node["leftChild"].alias("left"),
        node["rightChild"].alias("right"), node["split"]["featureIndex"].alias("feature"),
        F.get(node["split"]["leftCategoriesOrThreshold"], 0).alias("threshold"), node["prediction"].alias("prediction"),
        F.get(node["impurityStats"], 1).alias("ones"), F.aggregate(node["impurityStats"], F.lit(0.0), lambda a, b: a + b).alias("all"),
    ).toPandas().sort_values(["forest", "tree", "id"])
    is_root = nodes["id"].to_numpy() == 0
    tree, roots = np.cumsum(is_root) - 1, np.flatnonzero(is_root)
    first = roots[tree]
    if isinstance(classifiers[0], RandomForestClassificationModel):
        value = (nodes["ones"] / nodes["all"]).to_numpy() / len(roots)
    else:
        value = 2 * nodes["prediction"].to_numpy() * np.array(classifiers[0].treeWeights)[tree]
    feature = np.where(nodes["left"] >= 0, nodes["feature"], -1).astype(int)
    return Trees(roots, feature, nodes["threshold"].to_numpy(), first + nodes["left"].to_numpy(),
                 first + nodes["right"].to_numpy(), value)


def explain_scores(
    model_path: str, customers: DataFrame, train: DataFrame, features: Sequence[str], key: str = "customer_id"
) -> DataFrame:
    """One row per customer and feature: its contribution, with base_value, score and risk_probability.

    ``score`` is the model's log-odds of class 1, or for a random forest the probability itself.
    ``features`` names the inputs of the classifier in order. ``train`` holds the rows that a logistic
    regression was trained on: their means are the usual values. Trees don't need them.
    """
    spark = customers.sparkSession
    model: PipelineModel = load_pipeline(model_path)
    forests = [s for s in model.stages if isinstance(s, RandomForestClassificationModel)]
    classifier = model.stages[-1]
    x, raw = vector_to_array(F.col("_features")), vector_to_array(F.col("rawPrediction"))[1]
    probability = vector_to_array(F.col("probability"))[1]
    if forests:
        score = probability
    else:
        score = 2 * raw if isinstance(classifier, GBTClassificationModel) else raw
    scored = model.transform(customers).select(
        F.col(key), x.alias("x"), score.alias("score"), probability.alias("risk_probability"))

    if isinstance(classifier, LogisticRegressionModel):
        inputs = model.transform(train).select(x.alias("x"))
        means = inputs.agg(*[F.avg(F.col("x")[i]) for i in range(len(features))]).first()
        weights = [float(c) for c in classifier.coefficients]
        base = float(classifier.intercept) + sum(c * m for c, m in zip(weights, means))
        parts = F.array(*[F.lit(c) * (F.col("x")[i] - F.lit(m)) for i, (c, m) in enumerate(zip(weights, means))])
        explained = scored.withColumn("parts", parts)
    else:
        trees = read_trees(spark, model_path, forests or [classifier])
        base = trees.base

        def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield batch.assign(parts=list(trees.contributions(np.stack(batch["x"]))))

        kind = scored.schema[key].dataType.simpleString()
        explained = scored.mapInPandas(
            explain, f"`{key}` {kind}, x array<double>, score double, risk_probability double, parts array<double>")
    each = F.arrays_zip(F.array(*map(F.lit, features)).alias("feature"), F.col("parts").alias("contribution"))
    return explained.select(key, "score", "risk_probability", F.inline(each).alias("feature", "contribution")).select(
        key, "feature", "contribution", F.lit(base).alias("base_value"), "score", "risk_probability")
