"""Current transactions and customer aggregates that new deliveries update, without reading old ones again.

Two stored tables are kept together: the current version of every transaction, and
the aggregates behind the customer features. New deliveries replace older versions of
their transactions. Every customer who gains, changes or loses a transaction by that is
aggregated again; all others keep their stored row. A correction thus takes back the
version it replaces, and deliveries that repeat or come late change nothing.

A ledger, written last, names the two tables that belong together and what they
contain. A job that stops half-way leaves the former ledger in force.

Each update writes the current transactions anew, so it pays to bring deliveries in
few, large steps.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features
from ledgerlens.plans.io import new_version_path, read_written, table_exists, write_table
from ledgerlens.sources.tables import read_feed, table_location
from ledgerlens.sources.transactions import current_transactions

FILE = ["path", "length", "modificationTime"]


def _customer_state(current: DataFrame) -> DataFrame:
    return features.customer_feature_state(current).where("customer_id IS NOT NULL")


def _stored(spark: SparkSession, name: str) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """The ledger, the current transactions and the customer aggregates kept under a name."""
    if not table_exists(spark, name):
        return None
    ledger = read_written(spark, name)
    tables = ledger.select("current_path", "state_path").first()
    return ledger.drop("current_path", "state_path"), spark.read.parquet(tables[0]), spark.read.parquet(tables[1])


def _write(spark: SparkSession, table: DataFrame, name: str) -> str:
    path = new_version_path(spark, name)
    table.write.parquet(path)
    return path


def fold_deliveries(
    spark: SparkSession, name: str, arrived: DataFrame, contents: DataFrame,
    current: DataFrame | None = None, state: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Bring ``arrived`` rows into the tables kept under ``name``; starts anew without ``current`` and ``state``.

    ``contents`` (one row at least) is what the ledger says about the tables from now on.
    """
    if current is None:
        current_path = _write(spark, current_transactions(arrived), f"{name}_transactions")
        state_path = _write(spark, _customer_state(spark.read.parquet(current_path)), f"{name}_customers")
    else:
        ids = arrived.select("transaction_id").distinct()
        # Found by id alone and stored, these are often few enough to be sent to every task:
        # then the current transactions are not shuffled to part them.
        again = spark.read.parquet(_write(
            spark, current.select("transaction_id").join(ids, "transaction_id", "left_semi"), f"{name}_again"))
        replaced = current.join(again, "transaction_id", "left_semi")
        newest = spark.read.parquet(_write(
            spark, current_transactions(replaced.unionByName(arrived.select(current.columns))), f"{name}_newest"))
        kept = current.join(again, "transaction_id", "left_anti")
        current_path = _write(spark, kept.unionByName(newest), f"{name}_transactions")
        touched = replaced.select("customer_id").unionByName(newest.select("customer_id")).distinct()
        fresh = _customer_state(spark.read.parquet(current_path).join(touched, "customer_id", "left_semi"))
        state_path = _write(
            spark, state.join(touched, "customer_id", "left_anti").unionByName(fresh), f"{name}_customers")
    write_table(spark, contents.withColumns(
        {"current_path": F.lit(current_path), "state_path": F.lit(state_path)}), name)
    return spark.read.parquet(current_path), spark.read.parquet(state_path)


def ledger_name(data_dir: str) -> str:
    """Name of the ledger of a data folder's feed."""
    return f"feed_ledgers/{hashlib.sha256(table_location(data_dir, 'transaction_feed').encode()).hexdigest()[:16]}"


def feed_state(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current transactions and customer aggregates of the feed, after bringing in its new files.

    Only files that the ledger doesn't list are read. If a listed file was changed or removed, the
    tables are built anew from all files.
    """
    # listed once, before anything is read: a file that arrives meanwhile is brought in next time
    files = spark.read.format("binaryFile").load(table_location(data_dir, "transaction_feed")).select(*FILE)
    name = ledger_name(data_dir)
    stored = _stored(spark, name)
    if stored is None or not stored[0].join(files, FILE, "left_anti").isEmpty():
        return fold_deliveries(spark, name, read_feed(spark, data_dir), files)
    known, current, state = stored
    new = [r["path"] for r in files.join(known, FILE, "left_anti").select("path").collect()]
    if not new:
        return current, state
    return fold_deliveries(spark, name, spark.read.parquet(*new), files, current, state)


def fold_batch(name: str, batch: DataFrame, batch_id: int) -> None:
    """Bring one micro-batch of deliveries into the tables kept under ``name``; doing so again changes nothing."""
    spark = batch.sparkSession
    stored = _stored(spark, name)
    contents = spark.range(batch_id, batch_id + 1).toDF("last_batch")
    fold_deliveries(spark, name, batch, contents, *(stored[1:] if stored else ()))


def kept_features(spark: SparkSession, name: str) -> DataFrame:
    """Customer features from the tables kept under ``name``."""
    _, current, state = _stored(spark, name)
    return features.features_from_state(state, features.latest_ts_us(current))
