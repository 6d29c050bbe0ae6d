"""Reports answered from small mergeable summaries instead of the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import sketches
from ledgerlens.plans.io import read_written, table_exists, write_table
from ledgerlens.plans.risk_jobs import clean_transactions
from ledgerlens.sources.tables import read_feed

PARTS = "value_summaries_by_file"
DAYS = "daily_value_summaries"
FILE = ["file_path", "file_size", "file_modification_time"]


def refresh_daily_summaries(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """One value summary per UTC day of the feed, reading only files that arrived since the last run.

    ``value_summaries_by_file`` keeps what each file adds to each day, so a file that was
    rewritten or removed takes its part back. Writes the merged days as ``daily_value_summaries``.
    """
    file = [F.col(f"_metadata.{c}").alias(c) for c in FILE]
    summarize = lambda rows: sketches.daily_summaries(rows.select("ts", "value", *file), FILE)
    if not table_exists(spark, PARTS):
        parts = write_table(spark, summarize(feed), PARTS)
    else:
        stored = read_written(spark, PARTS)
        files = feed.select(*file).distinct()
        arrived = [r["file_path"] for r in files.join(stored, FILE, "left_anti").collect()]  # one name per new file
        fresh = summarize(feed.where(F.col("_metadata.file_path").isin(arrived)))
        parts = write_table(spark, stored.join(files, FILE, "left_semi").unionByName(fresh), PARTS)
    return write_table(spark, sketches.merge_summaries(parts, "day"), DAYS)


def value_quartiles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, extremes and approximate quartiles of ``value`` per UTC day, week and month."""
    return sketches.quartiles_by_period(refresh_daily_summaries(spark, read_feed(spark, data_dir)))


def category_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers every two product categories share, estimated from one sketch per category."""
    shared = sketches.shared_members(clean_transactions(spark, data_dir), "product_category", "customer_id")
    return shared.toDF("category_a", "category_b", "customers_a", "customers_b", "shared")
