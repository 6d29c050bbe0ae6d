"""Current version of each transaction, and merging newer landing rows into it.

The current version is one ``groupBy(transaction_id)``: the aggregate keeps only
the winning row per key and is combined map-side, so exact re-deliveries
collapse before the shuffle. Spark sorts by the key for this, as the rows it
keeps are structs. A merge reduces only the landing rows in this way. The
current table passes by their ids, without a shuffle while those ids are few
enough to be sent to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.tables import FEED_COLUMNS, TRANSACTION_COLUMNS


def current_transactions(feed: DataFrame, key: str = "transaction_id", version: str = "loaded_at") -> DataFrame:
    """One row per transaction id: the row delivered last (greatest ``loaded_at``).

    Distinct rows that tie on the latest delivery time are settled by the
    greatest remaining values in column order (nulls lowest), so reruns give
    the same table. Values are not cleaned.
    """
    others = [c for c in feed.columns if c not in (key, version)]
    latest = feed.groupBy(key).agg(F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in [version, *others]]).select(
        *[c for c in FEED_COLUMNS if c in feed.columns]
    )


def upsert_transactions(current: DataFrame, landing: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Merge accepted landing rows into the current table by transaction id.

    Landing rows are newer than every table row; among landing rows of one id
    the greatest (file_name, line_no) wins. Landing rows without an id are not
    merged. The result has the 16 transaction columns and ``source``
    ('landing' or 'table'); running it again on the same inputs gives the same
    table.
    """
    others = [c for c in TRANSACTION_COLUMNS if c != key]
    newest = landing.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*others), F.struct("file_name", "line_no")).alias("_row")
    ).select(key, "_row.*")
    kept = current.join(newest.select(key), key, "left_anti")
    return kept.select(*TRANSACTION_COLUMNS, F.lit("table").alias("source")).unionByName(
        newest.withColumn("source", F.lit("landing")))
