"""Splitting, class weights and evaluation metrics for binary classifiers.

* ``stratified_split``: exact per-class test quotas (largest remainder) with a
  seeded hash order, independent of how the rows are partitioned.
* ``class_weights``: balanced weights ``n / (k * n_c)``.
* ``binary_metrics``: accuracy, precision, recall, F1 of the positive class and
  the exact ROC-AUC, in one record.

Exact ranks use the bucketed prefix sums of ``operators.ordering``, so no step
orders the whole table in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import prefix_sums_before, quantile_bucket

def split_quotas(class_counts: dict, test_fraction: float) -> dict:
    """Test rows per class: floor shares of ceil(test_fraction * n), leftovers by largest remainder."""
    n = sum(class_counts.values())
    t = math.ceil(Fraction(str(test_fraction)) * n)
    base = {c: (t * k) // n for c, k in class_counts.items()}
    left = t - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) % n), str(c)))
    for c in order[:left]:
        base[c] += 1
    return base


def _hash_order(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def stratified_split(
    df: DataFrame, label: str, key: str = "customer_id", test_fraction: float = 0.2, seed: int = 42,
) -> DataFrame:
    """Adds ``split`` ('train' / 'test') with exact, repeatable per-class test sizes.

    Within each class, rows are ordered by ``md5(seed:key)`` (then key) and the
    first quota rows go to test. Rows are bucketed by the first three hex
    digits of the hash; per-(class, bucket) counts - a table of at most
    classes x 4096 rows, broadcast - tell which buckets are wholly test or
    train, and only the rows of the one bucket per class that straddles the
    cut are ranked.

    A class with fewer than two members is an error.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    small = [c for c, k in counts.items() if k < 2]
    if small:
        raise ValueError(f"classes with fewer than two members cannot be split; class sizes: {counts}")
    quotas = split_quotas(counts, test_fraction)
    h = _hash_order(key, seed)
    rows = df.withColumn("_h", h).withColumn("_b", F.conv(F.substring("_h", 1, 3), 16, 10).cast("int"))
    per_bucket = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    quota_map = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    running = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    need = per_bucket.select(
        label, "_b", "_nb",
        (quota_map[F.col(label)] - F.coalesce(F.sum("_nb").over(running), F.lit(0))).alias("_need"),
    )
    joined = rows.join(F.broadcast(need), [label, "_b"])
    whole_test = joined.where(F.col("_need") >= F.col("_nb")).withColumn("split", F.lit("test"))
    whole_train = joined.where(F.col("_need") <= 0).withColumn("split", F.lit("train"))
    partial = joined.where((F.col("_need") > 0) & (F.col("_need") < F.col("_nb")))
    rank = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    partial = partial.withColumn("split", F.when(rank <= F.col("_need"), F.lit("test")).otherwise(F.lit("train")))
    cols = [*df.columns, "split"]
    return whole_test.select(*cols).unionByName(whole_train.select(*cols)).unionByName(partial.select(*cols))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Rows and balanced weight ``n / (k * n_c)`` per label value present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = df.select(F.count(F.lit(1))).scalar()
    k = counts.select(F.count(F.lit(1))).scalar()
    return counts.select(label, "rows", (total.cast("double") / (k.cast("double") * F.col("rows"))).alias("weight"))


def with_class_weights(df: DataFrame, weights: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Attach each row's class weight (the weights table has one row per class; it is broadcast)."""
    return df.join(F.broadcast(weights.select(label, F.col("weight").alias(weight_col))), label)


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact ROC-AUC: P(score of a positive > score of a negative) + half the ties.

    Rows are first reduced to one row per distinct score with its positive and
    negative counts (map-side combined). Negatives below each score come from
    bucketed prefix sums.
    """
    labelled = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    per_score = labelled.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    bucket = quantile_bucket(per_score, score)
    ranked = prefix_sums_before(per_score, score, ["neg"], bucket)
    agg = ranked.agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_before").cast("double") + F.col("neg").cast("double") / 2.0))
        .alias("_wins"),
    )
    return agg.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
        .alias("roc_auc"),
    )


def binary_metrics(df: DataFrame, label: str, prediction: str, score: str) -> DataFrame:
    """n, confusion counts, accuracy, precision, recall, F1 (0 when undefined) and ROC-AUC, one row."""
    y = F.col(label)
    p = F.col(prediction)
    counts = df.where(y.isNotNull() & F.col(score).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y != 1) & (p != 1)).alias("tn"),
        F.count_if((y == 1) & (p != 1)).alias("fn"),
    )
    auc = roc_auc(df, label, score).select("roc_auc").scalar()

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        "n", "tp", "fp", "tn", "fn",
        ratio(tp + tn, F.col("n")).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1_score"),
        auc.alias("roc_auc"),
    )
