"""Customer features kept up to date by new deliveries equal those of a full run; deliveries are made up or real ones in another order."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from ledgerlens.operators.features import customer_features
from ledgerlens.plans import feed_state
from ledgerlens.sources.tables import TRANSACTION_SCHEMA, read_feed
from ledgerlens.sources.transactions import current_transactions
from ledgerlens.streaming import streams

START = dt.datetime(2025, 1, 1)


def assert_equal_features(got, feed):
    order = lambda df: df.toPandas().sort_values("customer_id", ignore_index=True)
    pd.testing.assert_frame_equal(order(got), order(customer_features(current_transactions(feed))), check_exact=False, rtol=1e-9)


def deliveries(spark, *rows):
    """Rows of (transaction, customer, value, day of the transaction, day of delivery)."""
    blank = dict.fromkeys(TRANSACTION_SCHEMA.names)
    return spark.createDataFrame([tuple((blank | {
        "transaction_id": t, "customer_id": c, "value": v, "product_category": "retail", "channel_id": "web",
        "ts": START + dt.timedelta(days=day), "loaded_at": START + dt.timedelta(days=loaded)}).values())
        for t, c, v, day, loaded in rows], TRANSACTION_SCHEMA)


def features_now(spark, folder):
    name = feed_state.ledger_name(folder)
    feed_state.feed_state(spark, folder)
    return feed_state.kept_features(spark, name)


def test_only_new_files_are_read_and_corrections_take_back(spark, tmp_path):
    folder, feed = str(tmp_path), str(tmp_path / "transaction_feed.parquet")
    first = deliveries(spark, ("t1", "ann", 5, 1, 2), ("t2", "ben", 7, 9, 9), ("t3", "ann", 1, 3, 3), ("t4", None, 1, 4, 4))
    first.coalesce(1).write.parquet(feed)
    assert_equal_features(features_now(spark, folder), first)
    for name in os.listdir(feed):  # what has been brought in can no longer be read
        path = os.path.join(feed, name)
        if name.endswith(".parquet"):
            at, size = os.stat(path).st_mtime_ns, os.path.getsize(path)
            with open(path, "wb") as file:
                file.write(b"x" * size)
            os.utime(path, ns=(at, at))
            os.utime(os.path.join(feed, f".{name}.crc"))
    # t2 moves from ben to ann and loses the latest time; t1 comes again, and in an older version
    second = deliveries(spark, ("t2", "ann", 8, 2, 10), ("t1", "ann", 5, 1, 2), ("t1", "cat", 99, 30, 1), ("t5", "dan", None, 5, 5))
    second.coalesce(1).write.mode("append").parquet(feed)
    got = features_now(spark, folder)
    assert_equal_features(got, first.unionByName(second))
    assert {r["customer_id"] for r in got.collect()} == {"ann", "dan"}


def test_a_removed_file_leads_to_a_full_run(spark, tmp_path):
    folder, feed = str(tmp_path), str(tmp_path / "transaction_feed.parquet")
    deliveries(spark, ("t1", "ann", 5, 1, 2)).coalesce(1).write.parquet(feed)
    features_now(spark, folder)
    deliveries(spark, ("t2", "ben", 5, 1, 2)).coalesce(1).write.mode("overwrite").parquet(feed)
    assert [r["customer_id"] for r in features_now(spark, folder).collect()] == ["ben"]


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_stream_of_corrections_in_any_order(spark, request, tmp_path, folder):
    feed = read_feed(spark, request.getfixturevalue(folder))
    arrivals = str(tmp_path / "arrivals")
    feed.repartition(3, "loaded_at", "value").write.parquet(arrivals)
    source = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(arrivals)
    name = f"kept_{tmp_path.name}"
    streams.start_current_feature_stream(source, name, str(tmp_path / "one"))
    assert_equal_features(feed_state.kept_features(spark, name), feed)
    streams.start_current_feature_stream(source, name, str(tmp_path / "two"))  # everything is delivered again
    assert_equal_features(feed_state.kept_features(spark, name), feed)
