"""Reading the input tables and the shared transaction schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 17 columns of the transaction feed, in table order.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("country_code", T.IntegerType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("value", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("pricing_strategy", T.IntegerType()),
        T.StructField("fraud_result", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

FEED_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]
# The 16 business columns (the feed without its delivery time).
TRANSACTION_COLUMNS = FEED_COLUMNS[:-1]


def table_location(data_dir: str, name: str) -> str:
    """Parquet location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_location(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction feed: every delivered record, repeats and corrections included."""
    return read_table(spark, data_dir, "transaction_feed")
