"""Pairing credits with the purchases they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_reversals(current: DataFrame) -> DataFrame:
    """One row per credit (amount < 0) with the purchase on the same account that it cancels, or null.

    In order of time, each credit takes the latest purchase of exactly the opposite amount that is not
    taken yet. Purchases and credits therefore pair up like opening and closing brackets: the running
    difference of their numbers gives each its depth, and a credit's purchase is the row before it at
    the same depth. A credit without a purchase reaches a depth that no row had before it.

    Of equal times, purchases come before credits and smaller ids first. Rows without an account or a
    time, or with the placeholder time 1970-01-01, match nothing. Both windows run through the rows of
    one account and amount in order and keep one value, so a busy account is sorted, never gathered.
    """
    is_credit = F.col("amount") < 0
    rows = current.where("amount <> 0 AND NOT isnan(amount)").select(
        "transaction_id", "account_id", "amount", F.unix_micros("ts").alias("us"), is_credit.alias("is_credit"),
        F.abs("amount").alias("size"))
    can_match = F.col("account_id").isNotNull() & F.coalesce(F.col("us") != 0, F.lit(False))
    order = ["us", "is_credit", "transaction_id"]
    opened = F.sum(F.when(F.col("is_credit"), -1).otherwise(1)).over(
        Window.partitionBy("account_id", "size").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    levelled = rows.where(can_match).withColumn("depth", opened + F.col("is_credit").cast("int"))
    before = F.lag(F.struct("transaction_id", "us")).over(
        Window.partitionBy("account_id", "size", "depth").orderBy(*order))
    columns = ["transaction_id", "account_id", "amount"]
    matched = levelled.withColumn("purchase", before).where("is_credit").select(
        *columns, F.col("purchase.transaction_id").alias("purchase_id"),
        F.floor((F.col("us") - F.col("purchase.us")) / F.lit(1_000_000)).alias("seconds_between"))
    unmatched = rows.where(~can_match & F.col("is_credit")).select(
        *columns, F.lit(None).cast("string").alias("purchase_id"), F.lit(None).cast("bigint").alias("seconds_between"))
    return matched.unionByName(unmatched)
