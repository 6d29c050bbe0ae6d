"""Customer risk models on cleaned transactions: train and register once, then score without fitting.

The label comes from the customers' recency, frequency and spend, which are
also among the model's features. A model therefore separates the classes
almost perfectly, which says little about real credit risk. To train without
the features behind the label, pass another ``model_features``; for a label
from later behaviour, see ``forward_training_table``.

Tables and models are kept by the state of the feed's files, so that scores
and reports never come from a model of other data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, distributions, evaluate, explanations, features, models, scorecard, segment
from ledgerlens.operators.features import RFM_COLUMNS
from ledgerlens.operators.txn_model_inputs import CHANNELS, PRODUCT_CATEGORIES, is_train, train_until
from ledgerlens.plans import customer_jobs, model_jobs, prep_jobs
from ledgerlens.plans.io import read_written, table_exists, write_table
from ledgerlens.plans.txn_jobs import CURRENT_TRANSACTIONS_SQL
from ledgerlens.session import model_dir
from ledgerlens.sources.tables import read_feed
from ledgerlens.sources.transactions import current_transactions

LABEL = "is_high_risk"
MODEL_FEATURES = prep_jobs.PROCESSED_COLUMNS[1:]


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions, cleaned for modelling.

    Writes ``transactions_clean`` and, counted in the same pass,
    ``cleaning_report``: how many values each rule changed.
    """
    changes = Observation()
    current = current_transactions(read_feed(spark, data_dir)).observe(changes, *cleaning.cleaning_counts())
    clean = write_table(spark, cleaning.clean_transactions(current), "transactions_clean")
    report = spark.createDataFrame(list(changes.get.items()), "column_name string, changed_values bigint")
    write_table(spark, report, "cleaning_report")
    return clean


def _uniform_sql(column: str, known: Sequence[str]) -> str:
    space = r"[\s\x{A0}\p{Z}]"
    plain = f"regexp_replace(regexp_replace(lower({column}), '^{space}+|{space}+$', '', 'g'), '{space}', '_', 'g')"
    return f"CASE WHEN {plain} IN {tuple(known)} THEN {plain} ELSE {column} END AS {column}"


CLEAN_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, {_uniform_sql("product_category", PRODUCT_CATEGORIES)},
       {_uniform_sql("channel_id", CHANNELS)}, value,
       CASE WHEN amount < 0 THEN 1 ELSE 0 END AS is_credit,
       CASE WHEN epoch_us(ts) <> 0 THEN ts END AS ts, pricing_strategy, fraud_result
FROM ({CURRENT_TRANSACTIONS_SQL})
"""


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's activity in the 24 hours before every transaction, to expose bursts."""
    return cleaning.transaction_velocity(clean_transactions(spark, data_dir))


TRANSACTION_VELOCITY_SQL = f"""
WITH c AS (SELECT *, epoch_us(ts) AS us FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE customer_id IS NOT NULL AND ts IS NOT NULL)
SELECT transaction_id, customer_id, ts, count(*) OVER day AS transactions_24h,
       CAST(coalesce(sum(value) OVER day, 0) AS BIGINT) AS value_24h,
       (us - max(us) OVER earlier) // 1000000 AS seconds_since_previous
FROM c WINDOW
  day AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
  earlier AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def forward_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features from the first 80% of transactions, label from the rest; writes ``forward_training_table``.

    A customer without any later transaction is no longer engaged and counts
    as high risk. No feature sees the time that the label comes from.
    """
    timed = clean_transactions(spark, data_dir).where("ts IS NOT NULL")
    is_seen = is_train(train_until(timed))
    later = timed.where(~is_seen).groupBy("customer_id").agg(F.count("*").alias("later_transactions"))
    table = features.customer_features(timed.where(is_seen)).join(later, "customer_id", "left").withColumn(
        "later_transactions", F.coalesce("later_transactions", F.lit(0)))
    return write_table(
        spark, table.withColumn(LABEL, (F.col("later_transactions") == 0).cast("int")), "forward_training_table")


FORWARD_TRAINING_TABLE_SQL = f"""
WITH timed AS (SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE ts IS NOT NULL),
cut AS (
  SELECT max(ts) AS cut FROM (SELECT ts, row_number() OVER (ORDER BY ts) AS n, count(*) OVER () AS m FROM timed)
  WHERE n = (4 * m + 4) // 5
),
seen AS (SELECT timed.* FROM timed, cut WHERE ts <= cut),
later AS (SELECT customer_id, count(*) AS n FROM timed, cut WHERE ts > cut GROUP BY customer_id)
SELECT f.*, coalesce(n, 0) AS later_transactions, CASE WHEN n IS NULL THEN 1 ELSE 0 END AS {LABEL}
FROM ({customer_jobs.features_sql("seen")}) f LEFT JOIN later ON f.customer_id = later.customer_id
"""


SCORECARD_ATTRIBUTES = ["recency", "frequency", "monetary", "avg_transaction_value", "std_transaction_value",
                        "num_unique_products", "most_frequent_channel"]


def credit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each attribute value adds to the log-odds that a customer stops transacting.

    Writes ``credit_scorecard`` and saves the scoring pipeline, with bin edges and intercept, as
    model ``credit_scorecard``; it scores any table of customer features.
    """
    model, card = scorecard.fit_scorecard(forward_training_table(spark, data_dir), SCORECARD_ATTRIBUTES, LABEL)
    if model is not None:
        models.save_pipeline(model, model_dir(spark, "credit_scorecard"))
    return write_table(spark, card, "credit_scorecard")


SCORECARD_BINS_SQL = f"""
WITH t AS ({FORWARD_TRAINING_TABLE_SQL}),
long AS (
  {" UNION ALL ".join(f"SELECT '{a}' AS attribute, CAST({a} AS DOUBLE) AS x, {LABEL} AS bad FROM t" for a in SCORECARD_ATTRIBUTES[:-1])}
),
edges AS (SELECT attribute, quantile_cont(x, [0.25, 0.5, 0.75]) AS e FROM long GROUP BY attribute),
binned AS (
  SELECT attribute, CAST(1 + (x > e[1])::INT + (x > e[2])::INT + (x > e[3])::INT AS VARCHAR) AS bin, bad
  FROM long JOIN edges USING (attribute)
  UNION ALL SELECT 'most_frequent_channel', most_frequent_channel, {LABEL} FROM t
),
counts AS (SELECT attribute, coalesce(bin, 'null') AS bin, count(*) - sum(bad) AS goods, sum(bad) AS bads FROM binned GROUP BY ALL)
SELECT attribute, bin, CAST(goods AS BIGINT) AS goods, CAST(bads AS BIGINT) AS bads,
  ln(((goods + 0.5) / sum(goods) OVER (PARTITION BY attribute)) / ((bads + 0.5) / sum(bads) OVER (PARTITION BY attribute))) AS woe
FROM counts
"""


def _state(spark: SparkSession, data_dir: str) -> str:
    return customer_jobs.feed_fingerprint(spark, read_feed(spark, data_dir))


def _experiment(state: str) -> str:
    return f"customer_risk_{state}"


def _labels(state: str) -> str:
    return f"risk_labels_by_feed/{state}"


def train_risk_model(
    spark: SparkSession, data_dir: str, model_features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Train, compare and register the customer risk models; one row of test metrics per candidate.

    Customers get their label from the fitted segments. Preprocessing is learnt
    from the train part and saved with each model. Of this training's runs,
    appended to ``risk_model_runs``, the best one is registered.
    """
    state = _state(spark, data_dir)
    customers = write_table(
        spark, features.customer_features(clean_transactions(spark, data_dir)), "risk_customer_features")
    labels, _, _ = prep_jobs.label_rfm(customers.select("customer_id", *RFM_COLUMNS))
    labels = write_table(spark, labels, _labels(state))

    labelled = customers.join(labels.select("customer_id", LABEL), "customer_id")
    split = write_table(spark, evaluate.stratified_split(labelled, LABEL), "risk_training_split")
    runs = _compare_candidates(spark, split, model_features, _experiment(state))
    model_jobs.register_best(spark, runs)
    return runs.select("run_id", "model_type", "train_rows", "test_rows", "accuracy", "precision", "recall",
                       "f1_score", "roc_auc")


def _compare_candidates(spark: SparkSession, split: DataFrame, model_features: Sequence[str], experiment: str) -> DataFrame:
    """Train and test all candidates on split customers; appends their runs, with the features used, to ``risk_model_runs``."""
    preprocessing = prep_jobs.preprocessing_pipeline().fit(split.where("split = 'train'"))
    ready = write_table(spark, preprocessing.transform(split).select("customer_id", *model_features, LABEL, "split"),
                        "risk_training_ready")
    train, test = (ready.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    runs = models.compare_models(
        spark, train, test, model_features, LABEL, experiment, model_dir(spark, "risk_runs"),
        preprocessing=preprocessing.stages)
    sizes = {r["split"]: r["count"] for r in ready.groupBy("split").count().collect()}
    runs = runs.withColumns({
        "train_rows": F.lit(sizes["train"]).cast("bigint"), "test_rows": F.lit(sizes["test"]).cast("bigint"),
        "model_features": F.array(*map(F.lit, model_features))})
    write_table(spark, runs, "risk_model_runs", mode="append")
    return runs


def _ensure_trained(spark: SparkSession, data_dir: str) -> str:
    """The state of the feed, after training its models if none are registered for it yet."""
    state = _state(spark, data_dir)
    if model_jobs.registered_run(spark, _experiment(state)) is None:
        train_risk_model(spark, data_dir)
    return state


def leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good the risk models are with and without the features that their label is made from.

    ``all_features`` and ``without_rfm`` share label and split; ``forward_label`` takes its label from
    later behaviour, which no feature has seen. A wide gap between them is leakage, not skill.
    """
    state = _ensure_trained(spark, data_dir)
    customers = features.customer_features(clean_transactions(spark, data_dir))
    labelled = customers.join(read_written(spark, _labels(state)).select("customer_id", LABEL), "customer_id")
    split = write_table(spark, evaluate.stratified_split(labelled, LABEL), "leakage_split")
    forward = forward_training_table(spark, data_dir).drop("later_transactions")
    forward = write_table(spark, evaluate.stratified_split(forward, LABEL), "leakage_forward_split")
    fewer = [c for c in MODEL_FEATURES if c not in RFM_COLUMNS]
    found = []
    for setup, rows, columns in (("all_features", split, MODEL_FEATURES), ("without_rfm", split, fewer),
                                 ("forward_label", forward, MODEL_FEATURES)):
        runs = _compare_candidates(spark, rows, columns, f"leakage_{setup}_{state}")
        found.append(runs.select(
            F.lit(setup).alias("setup"), "model_type", F.size("model_features").alias("features"), "test_rows",
            "accuracy", "precision", "recall", "f1_score", "roc_auc"))
    return write_table(spark, reduce(DataFrame.unionByName, found), "leakage_comparison")


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean, spread and risk ranks of the segments behind the labels of ``train_risk_model``."""
    labels = read_written(spark, _labels(_ensure_trained(spark, data_dir)))
    scores = segment.cluster_rank_scores(segment.cluster_profile(labels))
    ranks = scores.select("cluster", "risk_score", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("mean"), F.col(f"{m[0]}_rank").alias("measure_rank"))
        for m in RFM_COLUMNS])))
    values = labels.select("cluster", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in RFM_COLUMNS])))
    sizes = labels.groupBy("cluster").agg(F.count("*").alias("customers"), F.max(LABEL).alias(LABEL))
    boxes = distributions.box_stats(values, ["cluster", "measure"], "value")
    return ranks.join(sizes, "cluster").join(boxes, ["cluster", "measure"], "left").select(
        "cluster", "measure", "customers", "mean", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.coalesce("outliers", F.lit(0)).alias("outliers"), "measure_rank", "risk_score", LABEL)


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to every customer's score from the registered model; writes ``score_explanations``."""
    state = _ensure_trained(spark, data_dir)
    run = model_jobs.registered_run(spark, _experiment(state))
    customers = write_table(
        spark, features.customer_features(clean_transactions(spark, data_dir)), "explained_customers")
    labelled = customers.join(read_written(spark, _labels(state)).select("customer_id", LABEL), "customer_id")
    train = evaluate.stratified_split(labelled, LABEL).where("split = 'train'")
    return write_table(
        spark, explanations.explain_scores(run["model_path"], customers, train, MODEL_FEATURES), "score_explanations")


def score_merged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the registered model after the landing files are merged.

    Medians, scales and channels stay those of training. ``is_new`` marks
    customers that the feed does not have. Writes ``merged_customer_scores`` and
    appends to ``customer_score_history`` with the scoring time and model run.
    """
    run = model_jobs.registered_run(spark, _experiment(_ensure_trained(spark, data_dir)))
    merged = cleaning.clean_transactions(customer_jobs.upsert_transactions(spark, data_dir))
    scored = models.score(models.load_pipeline(run["model_path"]), features.customer_features(merged))
    known = read_feed(spark, data_dir).select("customer_id").distinct().withColumn("is_known", F.lit(True))
    scores = scored.join(known, "customer_id", "left").select(
        "customer_id", F.col("probability").alias("risk_probability"), "prediction",
        F.col("is_known").isNull().alias("is_new"))
    written = write_table(spark, scores, "merged_customer_scores")
    history = written.select("*", F.current_timestamp().alias("scored_at"), F.lit(run["run_id"]).alias("model_run_id"))
    write_table(spark, history, "customer_score_history", mode="append")
    return written
