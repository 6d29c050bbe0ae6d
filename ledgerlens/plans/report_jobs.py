"""The full exploratory profile of the transaction feed in one run.

Each section is written as its own table under ``report/``; the job returns
one row per section with its table location and row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import distributions, profile
from ledgerlens.plans.io import latest_version, write_table
from ledgerlens.sources.tables import read_feed


def transaction_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview, missing values, delivery quality, distributions, fraud rates and correlations of the feed."""
    feed = read_feed(spark, data_dir)
    logs = profile.shifted_log_amount(feed)
    sections = {
        "table_overview": profile.table_overview(feed),
        "missing_report": profile.missing_report(feed),
        "missing_map": profile.missing_map(feed),
        "delivery_quality": profile.delivery_quality(feed),
        "numeric_summary": profile.numeric_summary(feed),
        "cardinality": profile.cardinality(feed),
        "class_distribution": profile.class_distribution(feed),
        "fraud_rate": profile.fraud_rate(feed),
        "credit_count": profile.credit_count(feed),
        "largest_credits": profile.largest_credits(feed),
        "volume_by_time": profile.volume_by_time(feed),
        "fraud_rate_by_time": profile.fraud_rate_by_time(feed),
        "fraud_rate_by_category": profile.fraud_rate_by_category(feed),
        "fraud_rate_intervals": profile.fraud_rate_intervals(feed),
        "amount_histogram": distributions.histogram(feed, "amount", 100),
        "log_amount_histogram": distributions.histogram(logs, "amount_log", 100),
        "amount_box_stats": distributions.box_stats(feed.where("fraud_result IS NOT NULL"), ["fraud_result"], "amount"),
        "kernel_density": distributions.kernel_density(logs, [], "amount_log", 200),
        "correlation_matrix": profile.correlation_matrix(profile.with_hour(feed), profile.CORRELATION_VARIABLES),
    }
    rows = []
    for name, df in sections.items():
        write_table(spark, df, f"report/{name}")
        location = latest_version(spark, f"report/{name}")
        rows.append((name, location, spark.read.parquet(location).count()))
    return spark.createDataFrame(rows, "section string, table_path string, rows bigint")
