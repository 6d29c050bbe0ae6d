"""Per-customer behaviour features: recency, frequency, spend, spread, variety and channel.

All features come from one ``groupBy(customer_id)``. Every aggregate in it
(count, sum, avg, stddev_samp, max, mode and the distinct count) is combined
map-side before the shuffle, so a customer holding a large share of the rows
costs one partial row per map task rather than one task holding its rows.

The snapshot date is the latest ``ts`` over *all* rows plus one day, taken
before rows with a null customer are dropped. It is a scalar subquery that
reads only the ``ts`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.timeparts import MICROS_PER_DAY

FEATURE_COLUMNS = [
    "recency",
    "frequency",
    "monetary",
    "avg_transaction_value",
    "std_transaction_value",
    "num_unique_products",
]
CUSTOMER_FEATURE_COLUMNS = ["customer_id", *FEATURE_COLUMNS, "most_frequent_channel"]
RFM_COLUMNS = ["recency", "frequency", "monetary"]


def _recency(last_ts: str, snapshot_us) -> F.Column:
    # Whole 24-hour periods from the last transaction to the snapshot (latest ts + 1 day).
    diff = snapshot_us - F.unix_micros(F.col(last_ts))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")


def _latest_us(per_customer: DataFrame):
    return per_customer.select(F.max(F.unix_micros("_last_ts"))).scalar()


def latest_ts_us(tx: DataFrame, ts: str = "ts"):
    """The latest ``ts`` of all rows in epoch microseconds, as a scalar subquery.

    It reads only the ``ts`` column and needs no shuffle beyond one partial
    maximum per task.
    """
    return tx.select(F.max(F.unix_micros(F.col(ts)))).scalar()


def customer_feature_state(tx: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per-customer aggregates with each customer's latest ``ts`` (``_last_ts``), before recency.

    The null-customer group is kept: its latest ``ts`` still counts towards
    the snapshot.
    """
    return tx.groupBy(key).agg(
        F.max("ts").alias("_last_ts"),
        F.count("transaction_id").alias("frequency"),
        F.coalesce(F.sum("value"), F.lit(0).cast("bigint")).alias("monetary"),
        F.avg("value").alias("avg_transaction_value"),
        F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("std_transaction_value"),
        F.count_distinct("product_category").alias("num_unique_products"),
        F.mode("channel_id", True).alias("most_frequent_channel"),
    )


def features_from_state(state: DataFrame, latest_us=None, key: str = "customer_id") -> DataFrame:
    """Customer features from ``customer_feature_state`` rows.

    ``latest_us`` is the latest transaction time in epoch microseconds (a
    column expression); by default it is the latest ``_last_ts`` of the state.
    """
    if latest_us is None:
        latest_us = _latest_us(state)
    snapshot_us = latest_us + F.lit(MICROS_PER_DAY)
    return state.where(F.col(key).isNotNull()).select(
        F.col(key).alias("customer_id") if key != "customer_id" else F.col(key),
        _recency("_last_ts", snapshot_us).alias("recency"),
        *FEATURE_COLUMNS[1:],
        "most_frequent_channel",
    )


def customer_features(tx: DataFrame, key: str = "customer_id") -> DataFrame:
    """One behaviour row per non-null customer.

    recency: whole days from the customer's last ``ts`` to the snapshot (at least 1);
    frequency: non-null transaction ids; monetary: sum of ``value`` (0 if none);
    avg / std of ``value`` (std is the sample std, 0 with fewer than two values);
    num_unique_products: distinct product categories, compared exactly;
    most_frequent_channel: the commonest channel, ties to the smallest value.
    """
    return features_from_state(customer_feature_state(tx, key), latest_ts_us(tx), key=key)


def rfm(tx: DataFrame, key: str = "customer_id") -> DataFrame:
    """Unscaled recency, frequency and monetary value per customer (same rules as the features)."""
    per_customer = tx.groupBy(key).agg(
        F.max("ts").alias("_last_ts"),
        F.count("transaction_id").alias("frequency"),
        F.coalesce(F.sum("value"), F.lit(0).cast("bigint")).alias("monetary"),
    )
    snapshot_us = latest_ts_us(tx) + F.lit(MICROS_PER_DAY)
    return per_customer.where(F.col(key).isNotNull()).select(
        F.col(key), _recency("_last_ts", snapshot_us).alias("recency"), "frequency", "monetary"
    )
