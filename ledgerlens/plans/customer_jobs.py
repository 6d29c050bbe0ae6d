"""Customer-level jobs: features, RFM, the current transaction table and its refresh."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import features
from ledgerlens.plans.feed_state import feed_state
from ledgerlens.plans.io import new_version_path, write_table
from ledgerlens.session import table_path
from ledgerlens.sources import csv_io, landing, transactions
from ledgerlens.sources.tables import read_feed, read_table

CUSTOMER_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.LongType()),
        T.StructField("avg_transaction_value", T.DoubleType()),
        T.StructField("std_transaction_value", T.DoubleType()),
        T.StructField("num_unique_products", T.LongType()),
        T.StructField("most_frequent_channel", T.StringType()),
    ]
)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour features of every customer over the feed as stored; writes ``customer_features``."""
    feats = features.customer_features(read_feed(spark, data_dir))
    return write_table(spark, feats, "customer_features")


def features_sql(source: str) -> str:
    """SQL for the behaviour features of every customer over the rows of ``source``."""
    return f"""
WITH snap AS (SELECT max(epoch_us(ts)) + 86400000000 AS s FROM {source}),
ch AS (
  SELECT customer_id, channel_id,
         row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, channel_id) AS rn
  FROM {source} WHERE customer_id IS NOT NULL AND channel_id IS NOT NULL GROUP BY customer_id, channel_id
),
agg AS (
  SELECT customer_id, max(epoch_us(ts)) AS last_us, count(transaction_id) AS frequency,
         CAST(coalesce(sum(value), 0) AS BIGINT) AS monetary, avg(value) AS avg_transaction_value,
         coalesce(stddev_samp(value), 0.0) AS std_transaction_value,
         count(DISTINCT product_category) AS num_unique_products
  FROM {source} WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT agg.customer_id, CAST((snap.s - last_us) // 86400000000 AS INTEGER) AS recency, frequency, monetary,
       avg_transaction_value, std_transaction_value, num_unique_products, ch.channel_id AS most_frequent_channel
FROM agg CROSS JOIN snap LEFT JOIN ch ON ch.customer_id = agg.customer_id AND ch.rn = 1
"""


CUSTOMER_FEATURES_SQL = features_sql("transaction_feed")


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled recency, frequency and monetary value per customer."""
    return features.rfm(read_feed(spark, data_dir))


RFM_SQL = f"""
SELECT customer_id, recency, frequency, monetary FROM ({CUSTOMER_FEATURES_SQL})
"""


def current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed reduced to its latest version of each transaction; writes ``transactions_current``."""
    current = transactions.current_transactions(read_feed(spark, data_dir))
    return write_table(spark, current, "transactions_current")


def ingest_landing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse the landing lines; write the typed rows and the quarantine in one pass.

    Returns (accepted rows, rejected lines) as written.
    """
    classified = landing.classify_landing_lines(read_table(spark, data_dir, "landing_lines"))
    path = new_version_path(spark, "landing_ingest")
    classified.where("outcome != 'skipped'").write.mode("errorifexists").partitionBy("outcome").parquet(path)
    # with an explicit schema, as nothing is written if the files hold only headers
    kept = [f for f in classified.schema if f.name != "outcome"]
    written = spark.read.schema(T.StructType([*kept, classified.schema["outcome"]])).parquet(path)
    accepted = landing.accepted_rows(written)
    rejected = landing.rejected_rows(written)
    write_table(spark, landing.reject_counts(rejected), "landing_reject_counts")
    return accepted, rejected


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted landing rows, typed and bound by header name."""
    return ingest_landing(spark, data_dir)[0]


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the landing ingest: rejected lines with their reason."""
    return ingest_landing(spark, data_dir)[1]


def merge_landing(spark: SparkSession, data_dir: str, current: DataFrame) -> DataFrame:
    """Ingest the landing files and merge their accepted rows into ``current``; writes ``transactions_merged``."""
    accepted, _ = ingest_landing(spark, data_dir)
    merged = transactions.upsert_transactions(current, accepted)
    return write_table(spark, merged, "transactions_merged")


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accepted landing rows into the current transaction table; writes ``transactions_merged``.

    The merge starts from the current table derived from the feed each time,
    so running it again with the same landing files writes the same table.
    """
    return merge_landing(spark, data_dir, transactions.current_transactions(read_feed(spark, data_dir)))


def feed_fingerprint(spark: SparkSession, df: DataFrame) -> str:
    """A short hash of the files behind a table (path, length, modification time).

    It tells whether tables derived from the feed are still current. No column
    of the feed is read, and the files are compared by Spark's tasks.
    """
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr(tuple(state)).encode()).hexdigest()[:16]


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features over the merged table, recomputing only customers whose rows changed.

    The current transactions and per-customer aggregates of the feed are stored
    and brought up to date from new feed files only. Customers touched by the
    landing files - those of a landing row and those whose replaced row belonged
    to them - are aggregated again from the merged table and merged into the
    stored state by customer_id. Recency of all customers is then recomputed from
    the new snapshot without re-aggregating. Writes ``customer_features_merged``.
    """
    current, stored = feed_state(spark, data_dir)
    merged = merge_landing(spark, data_dir, current)

    landed = merged.where(F.col("source") == "landing").select("transaction_id", "customer_id")
    replaced = current.join(landed.select("transaction_id"), "transaction_id").select("customer_id")
    touched = landed.select("customer_id").unionByName(replaced).distinct()

    fresh = features.customer_feature_state(merged.join(touched, "customer_id", "left_semi"))
    kept = stored.join(touched, "customer_id", "left_anti")
    state = write_table(spark, kept.unionByName(fresh), "customer_feature_state_merged")
    refreshed = features.features_from_state(state, features.latest_ts_us(merged))
    return write_table(spark, refreshed, "customer_features_merged")


def export_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer features as a CSV folder with a header and read it back by header name."""
    feats = features.customer_features(read_feed(spark, data_dir))
    path = table_path(spark, "customer_features_csv")
    csv_io.write_csv(feats, path)
    return csv_io.read_csv_by_header(spark, path, CUSTOMER_FEATURE_SCHEMA)
