"""Transaction-level modelling inputs: column screening, features, time split, rebalancing, WoE.

These jobs prepare a fraud model at the grain of one transaction rather than
one customer. All of them are aggregations, projections or equi-joins; the
only driver-side decisions are made on one-row-per-column or
one-row-per-class summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import clean_double, present
from ledgerlens.functions.timeparts import utc_hour, utc_weekday
from ledgerlens.operators.ordering import integer_at_rank
from ledgerlens.session import checkpoint_dir

IDENTIFIER_COLUMNS = ["transaction_id", "batch_id", "account_id", "subscription_id", "customer_id"]

# Category domains of the transaction feed, one indicator column per value.
PRODUCT_CATEGORIES = ["airtime", "bill_payment", "data_bundle", "gaming", "money_transfer", "retail",
                      "streaming", "ticketing", "transport"]
CHANNELS = ["app", "checkout", "pay_later", "ussd", "web"]
PRICING_STRATEGIES = [0, 1, 2, 4]

ONE_HOT_GROUPS = [
    ("product_category", PRODUCT_CATEGORIES),
    ("channel_id", CHANNELS),
    ("pricing_strategy", PRICING_STRATEGIES),
]
ONE_HOT_COLUMNS = [f"{c}_{v}" for c, values in ONE_HOT_GROUPS for v in values]
TXN_FEATURE_COLUMNS = ["is_credit", "log_value", "hour", "day_of_week", *ONE_HOT_COLUMNS]

_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def uninformative_columns(
    df: DataFrame,
    identifiers: Sequence[str] = IDENTIFIER_COLUMNS,
    label: str = "fraud_result",
    threshold: float = 0.99,
) -> DataFrame:
    """Columns to drop before modelling, with the reason: identifier, constant or redundant.

    A column is constant if it has at most one distinct non-null value (NaN
    as null), tested as ``min = max`` so no distinct count is needed. A
    numeric column (the label excluded) is redundant if its Pearson
    correlation with an earlier numeric column that is kept has absolute value
    >= ``threshold``. One aggregation computes every statistic; the decisions
    are then taken over one row per column.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, _NUMERIC) and f.name != label]
    aggs = []
    for i, f in enumerate(fields):
        x = present(df, f.name)
        aggs += [F.min(x).alias(f"_min{i}"), F.max(x).alias(f"_max{i}")]
    pairs = [(a, b) for i, a in enumerate(numeric) for b in numeric[i + 1:]]
    for j, (a, b) in enumerate(pairs):
        xa = clean_double(F.col(a).cast("double"))
        xb = clean_double(F.col(b).cast("double"))
        sxx, syy, sxy = F.regr_sxx(xb, xa), F.regr_syy(xb, xa), F.regr_sxy(xb, xa)
        aggs.append(F.when(F.sqrt(sxx * syy) > 0, sxy / F.sqrt(sxx * syy)).alias(f"_r{j}"))
    row = df.agg(*aggs).first()
    corr = {(a, b): row[f"_r{j}"] for j, (a, b) in enumerate(pairs)}

    drops: list[tuple[str, str]] = []
    kept_numeric: list[str] = []
    for i, f in enumerate(fields):
        name = f.name
        if name in identifiers:
            drops.append((name, "identifier"))
            continue
        lo, hi = row[f"_min{i}"], row[f"_max{i}"]
        if lo is None or lo == hi:
            drops.append((name, "constant"))
            continue
        if name in numeric:
            if any(corr.get((earlier, name)) is not None and abs(corr[(earlier, name)]) >= threshold
                   for earlier in kept_numeric):
                drops.append((name, "redundant"))
                continue
            kept_numeric.append(name)
    schema = "column_name string, reason string"
    return df.sparkSession.createDataFrame(drops, schema)


def transaction_features(current: DataFrame, keep: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """Per-transaction model features: credit flag, log value, UTC hour and weekday, one-hot groups.

    ``keep`` names the columns that come along unchanged.
    """
    amount = clean_double("amount")
    encoded = [
        F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0)).alias(f"{c}_{v}")
        for c, values in ONE_HOT_GROUPS
        for v in values
    ]
    return current.select(
        *keep,
        F.when(amount < 0, F.lit(1)).otherwise(F.lit(0)).alias("is_credit"),
        F.log(F.lit(1.0) + F.col("value").cast("double")).alias("log_value"),
        utc_hour("ts").alias("hour"),
        utc_weekday("ts").alias("day_of_week"),
        "fraud_result",
        *encoded,
    )


def train_until(timed: DataFrame, train_fraction: float = 0.8) -> int | None:
    """Microseconds of the ts at position ceil(train_fraction * m) of the m rows; None without rows.

    Rows up to this time are for training, later ones for testing.
    """
    m = timed.where("ts IS NOT NULL").count()
    numerator, denominator = float(train_fraction).as_integer_ratio()
    return integer_at_rank(timed, F.unix_micros("ts"), -(-numerator * m // denominator)) if m else None


def is_train(cut: int | None) -> Column:
    """True for rows up to the time found by ``train_until``."""
    return F.unix_micros("ts") <= F.lit(cut).cast("bigint")


def chronological_split(current: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """``split`` 'train' up to the ts at position ceil(train_fraction * m), 'test' after it.

    The cut is an exact order statistic found by counting; no rows are sorted.
    """
    checkpoint_dir(current.sparkSession)
    # The cut takes several passes over these rows: a reliable checkpoint computes them once.
    timed = current.where(F.col("ts").isNotNull()).select("transaction_id", "ts").checkpoint()
    split = F.when(is_train(train_until(timed, train_fraction)), F.lit("train")).otherwise(F.lit("test"))
    return timed.withColumn("split", split)


def rebalance_classes(train: DataFrame, label: str = "fraud_result", ratio: int = 10, seed: int = 42) -> DataFrame:
    """Random over-sampling of the minority (label 1) and under-sampling of the majority (label 0).

    Target about R = min(G, ratio * F) rows of each class. Fraud rows are
    drawn with replacement (Poisson, about R / F copies each), genuine rows
    without replacement with probability R / G.
    """
    labelled = train.where(F.col(label).isNotNull())
    counts = labelled.agg(F.count_if(F.col(label) == 1).alias("f"), F.count_if(F.col(label) == 0).alias("g")).first()
    f, g = counts["f"], counts["g"]
    if f == 0 or g == 0:
        return labelled.limit(0)
    r = min(g, ratio * f)
    frauds = labelled.where(F.col(label) == 1).sample(withReplacement=True, fraction=r / f, seed=seed)
    genuine = labelled.where(F.col(label) == 0).sample(withReplacement=False, fraction=min(1.0, r / g), seed=seed)
    return frauds.unionByName(genuine)


def repeatable_rebalance(
    train: DataFrame, label: str = "fraud_result", key: str = "transaction_id", ratio: int = 10, seed: int = 42,
) -> DataFrame:
    """Like ``rebalance_classes``, but the same rows give the same sample however they are stored.

    A hash of the key decides, without a shuffle: a fraud row comes R / F times,
    rounded up or down by its hash; a genuine row stays if its hash is among
    the lowest R / G. Rows without a label are left out. A missing class is an error.
    """
    f, g = train.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    if f == 0 or g == 0:
        raise ValueError(f"both classes are needed for training; frauds: {f}, genuine: {g}")
    r = min(g, ratio * f)
    chance = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 32)) / float(1 << 32)
    copies = F.when(F.col(label) == 1, F.floor(F.lit(r / f) + chance)).when(
        F.col(label) == 0, (chance < r / g).cast("bigint")).otherwise(0)
    repeated = train.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
    return repeated.drop("_copy")


def weight_of_evidence(df: DataFrame, dims: Sequence[str], label: str = "fraud_result") -> DataFrame:
    """Weight of evidence and information value of each value of each dimension.

    goods are rows with label 0, bads with 1; woe = ln((goods/G) / (bads/B))
    with G and B the dimension's totals over its non-null values; null when
    goods or bads is 0. information_value sums the non-null iv parts.
    """
    labelled = df.where(F.col(label).isNotNull())
    structs = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("category")) for d in dims]
    long = labelled.select(label, F.explode(F.array(*structs)).alias("_s")).select(label, "_s.*")
    agg = long.where(F.col("category").isNotNull()).groupBy("dimension", "category").agg(
        F.count_if(F.col(label) == 0).alias("goods"), F.count_if(F.col(label) == 1).alias("bads")
    )
    # One row per dimension value: the windows span the category domain, not the data.
    per_dim = Window.partitionBy("dimension")
    g_share = F.col("goods") / F.sum("goods").over(per_dim)
    b_share = F.col("bads") / F.sum("bads").over(per_dim)
    woe = F.when((F.col("goods") > 0) & (F.col("bads") > 0), F.log(g_share / b_share))
    staged = agg.select("dimension", "category", "goods", "bads", woe.alias("woe"),
                        (g_share - b_share).alias("_diff"))
    staged = staged.withColumn("iv_part", F.when(F.col("woe").isNotNull(), F.col("_diff") * F.col("woe")))
    return staged.select(
        "dimension", "category", "goods", "bads", "woe", "iv_part",
        F.sum("iv_part").over(per_dim).alias("information_value"),
    )
