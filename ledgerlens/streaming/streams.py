"""Structured Streaming versions of the ingest, feature, fraud-rate and scoring jobs.

Every stream reads files as they arrive in a folder, keeps its progress in a
checkpoint, and writes through the batch-id sinks of ``streaming.sinks``, so a
stop and restart at any point neither loses nor repeats output. Results do
not depend on how arriving rows are cut into micro-batches:

* landing ingest and scoring are stateless per row (or per whole file);
* customer features and fraud rates keep Spark-managed aggregation state per
  key and emit the keys that changed in each batch.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.timeparts import MICROS_PER_DAY
from ledgerlens.plans.feed_state import fold_batch
from ledgerlens.sources import landing
from ledgerlens.sources import requests as req
from ledgerlens.streaming.sinks import batch_writer, read_appended, read_latest, write_batch

FEATURE_STATE_KEYS = ["customer_id", "product_category", "channel_id"]


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise RuntimeError(f"stream failed: {exc}")
    return query


def _start(df_writer, checkpoint: str, available_now: bool):
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# ---------------------------------------------------------------- landing ingest


def start_landing_ingest(
    lines: DataFrame, accepted_path: str, rejected_path: str, checkpoint: str,
    available_now: bool = True, wait: bool = True,
) -> StreamingQuery:
    """Parse landing lines as whole files arrive; append typed rows and quarantined lines.

    ``lines`` is a streaming DataFrame of ``(file_name, line_no, line)`` in
    which every file arrives within one input file (and so one micro-batch),
    header included.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = landing.classify_landing_lines(batch).persist()
        try:
            write_batch(landing.accepted_rows(classified), accepted_path, batch_id)
            write_batch(landing.rejected_rows(classified), rejected_path, batch_id)
        finally:
            classified.unpersist()

    query = _start(lines.writeStream.foreachBatch(process), checkpoint, available_now)
    return _run(query, wait)


# ---------------------------------------------------------------- customer features


def feature_state_updates(feed: DataFrame) -> DataFrame:
    """Streaming aggregation state per (customer, category, channel), mergeable into customer features."""
    v = F.col("value").cast("double")
    return feed.groupBy(*FEATURE_STATE_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("transaction_id").alias("txns"),
        F.count("value").alias("n_value"),
        F.sum("value").alias("sum_value"),
        F.avg(v).alias("mean_value"),
        (F.var_pop(v) * F.count("value")).alias("m2_value"),
        F.max("ts").alias("last_ts"),
    )


def start_customer_feature_stream(
    feed: DataFrame, state_path: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Keep per-(customer, category, channel) aggregates of a transaction stream in an update sink."""
    writer = feature_state_updates(feed).writeStream.outputMode("update").foreachBatch(batch_writer(state_path))
    return _run(_start(writer, checkpoint, available_now), wait)


def features_from_stream_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Customer features from the current stream state, same rules as the batch features.

    Group means and second moments are combined exactly (Chan et al.), the
    favourite channel is the channel with most rows (ties to the smallest),
    and the snapshot is the latest ``ts`` seen, the null-customer group included.
    """
    state = read_latest(spark, state_path, FEATURE_STATE_KEYS)
    latest_us = state.select(F.max(F.unix_micros("last_ts"))).scalar()
    known = state.where(F.col("customer_id").isNotNull())
    per_customer = known.groupBy("customer_id").agg(
        F.max("last_ts").alias("_last_ts"),
        F.sum("txns").alias("frequency"),
        F.coalesce(F.sum("sum_value"), F.lit(0).cast("bigint")).alias("monetary"),
        F.sum("n_value").alias("_n"),
        F.count_distinct("product_category").alias("num_unique_products"),
    )
    mean = F.col("_sum_mean")
    with_mean = known.join(
        known.groupBy("customer_id").agg(
            (F.sum("sum_value").cast("double") / F.sum("n_value")).alias("_sum_mean")
        ),
        "customer_id",
    )
    spread = with_mean.groupBy("customer_id").agg(
        F.first("_sum_mean").alias("avg_transaction_value"),
        (F.sum(F.coalesce(F.col("m2_value"), F.lit(0.0)))
         + F.sum(F.when(F.col("n_value") > 0, F.col("n_value") * (F.col("mean_value") - mean) * (F.col("mean_value") - mean))
                 .otherwise(F.lit(0.0)))).alias("_m2"),
    )
    channels = known.where(F.col("channel_id").isNotNull()).groupBy("customer_id", "channel_id").agg(
        F.sum("rows").alias("_c")
    )
    favourite = channels.groupBy("customer_id").agg(
        F.min_by("channel_id", F.struct(-F.col("_c"), F.col("channel_id"))).alias("most_frequent_channel")
    )
    snapshot_us = latest_us + F.lit(MICROS_PER_DAY)
    recency = F.floor((snapshot_us - F.unix_micros("_last_ts")) / F.lit(MICROS_PER_DAY)).cast("int")
    std = F.when(F.col("_n") >= 2, F.sqrt(F.greatest(F.col("_m2"), F.lit(0.0)) / (F.col("_n") - F.lit(1)))).otherwise(
        F.lit(0.0)
    )
    return (
        per_customer.join(spread, "customer_id").join(favourite, "customer_id", "left")
        .select(
            "customer_id", recency.alias("recency"), "frequency", "monetary", "avg_transaction_value",
            std.alias("std_transaction_value"), "num_unique_products", "most_frequent_channel",
        )
    )


def start_current_feature_stream(
    feed: DataFrame, name: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Keep customer features of the current transactions: a correction takes back the version it replaces.

    The tables are kept under ``name`` and read with ``feed_state.kept_features``. They don't depend on the order
    of arrival, and a micro-batch that is run again after a stop changes nothing.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fold_batch(name, batch, batch_id)
        finally:
            batch.unpersist()

    return _run(_start(feed.writeStream.foreachBatch(process), checkpoint, available_now), wait)


# ---------------------------------------------------------------- fraud rates


def fraud_rate_updates(feed: DataFrame, dims=("product_category", "channel_id"), label: str = "fraud_result") -> DataFrame:
    """Streaming counts per (dimension, category): rows, labelled rows and frauds."""
    structs = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("category")) for d in dims]
    long = feed.select(label, F.explode(F.array(*structs)).alias("_s")).select(label, "_s.*")
    return long.where(F.col("category").isNotNull()).groupBy("dimension", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(label).alias("labelled"),
        F.sum(label).alias("frauds"),
    )


def start_fraud_rate_stream(
    feed: DataFrame, state_path: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Keep running fraud counts per product category and channel in an update sink."""
    writer = fraud_rate_updates(feed).writeStream.outputMode("update").foreachBatch(batch_writer(state_path))
    return _run(_start(writer, checkpoint, available_now), wait)


def fraud_rates_from_stream_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Current fraud rates from the stream state."""
    state = read_latest(spark, state_path, ["dimension", "category"])
    return state.select(
        "dimension", "category", "rows", F.coalesce(F.col("frauds"), F.lit(0)).cast("bigint").alias("frauds"),
        F.when(F.col("labelled") > 0, F.col("frauds") / F.col("labelled")).alias("fraud_rate"),
    )


# ---------------------------------------------------------------- scoring


def start_scoring_stream(
    requests: DataFrame, model_path: str, scores_path: str, rejects_path: str, checkpoint: str,
    available_now: bool = True, wait: bool = True,
) -> StreamingQuery:
    """Validate and score requests as they arrive with a model loaded once for the stream."""
    model = PipelineModel.load(model_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        validated = req.validate_requests(batch).persist()
        try:
            scored = model.transform(req.valid_requests(validated))
            out = scored.select(
                "request_id", "received_at", vector_to_array(F.col("probability"))[1].alias("risk_probability")
            )
            write_batch(out, scores_path, batch_id)
            write_batch(req.request_rejects(validated), rejects_path, batch_id)
        finally:
            validated.unpersist()

    query = _start(requests.writeStream.foreachBatch(process), checkpoint, available_now)
    return _run(query, wait)


def start_latest_score_stream(
    requests: DataFrame, model_path: str, scores_path: str, checkpoint: str, available_now: bool = True, wait: bool = True,
) -> StreamingQuery:
    """Keep one current score per request id, although clients send requests again.

    The state holds, per id, the accepted request received last, whatever the order of arrival; rejected
    requests never enter it. Of requests received at the same time, the one with the largest values counts.
    Only requests whose id occurs in a micro-batch are scored again. The state keeps every id, as a retry
    may come at any time.
    """
    model = PipelineModel.load(model_path)
    fields = ["received_at", *req.REQUEST_FIELDS]
    latest = req.valid_requests(req.validate_requests(requests)).groupBy("request_id").agg(
        F.max(F.struct(*fields)).alias("latest"))

    def process(batch: DataFrame, batch_id: int) -> None:
        scored = model.transform(batch.select("request_id", "latest.*"))
        write_batch(scored.select(
            "request_id", "received_at", vector_to_array(F.col("probability"))[1].alias("risk_probability")
        ), scores_path, batch_id)

    return _run(_start(latest.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now), wait)


def latest_scores(spark: SparkSession, scores_path: str) -> DataFrame:
    """The current score of every request id."""
    return read_latest(spark, scores_path, ["request_id"])


__all__ = [
    "features_from_stream_state",
    "fraud_rates_from_stream_state",
    "latest_scores",
    "read_appended",
    "start_current_feature_stream",
    "start_customer_feature_stream",
    "start_fraud_rate_stream",
    "start_landing_ingest",
    "start_latest_score_stream",
    "start_scoring_stream",
]
