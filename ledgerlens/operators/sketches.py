"""Summaries that merge: value quartiles of any period, and customers shared between categories.

Both keep a small sketch instead of the rows. Sketches of parts add up to the
sketch of the whole, so new data changes only the part it belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KLL_SIZE = 1600  # rank error about 0.2%
THETA_SIZE_LOG2 = 14  # exact up to 16,384 customers, then a standard error of 0.8%

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def daily_summaries(transactions: DataFrame, parts: Sequence[str] = ()) -> DataFrame:
    """One row per UTC day of ``ts``: count, least and greatest ``value``, and a sketch of all values.

    With ``parts``, one row per day and value of these columns. Rows without a time or a value are left out.
    """
    # Whole days since 1970 by number, so that the session's time zone has no part in it.
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    return transactions.where("ts IS NOT NULL AND value IS NOT NULL").groupBy(*parts, day.alias("day")).agg(
        F.count("*").alias("count"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.kll_sketch_agg_bigint("value", KLL_SIZE).alias("sketch"))


def merge_summaries(summaries: DataFrame, by: Column | str) -> DataFrame:
    """Summaries of the same ``by`` merged into one: of a day's parts, or of the days of a period."""
    return summaries.groupBy(by).agg(
        F.sum("count").alias("count"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"))


def with_quartiles(summaries: DataFrame) -> DataFrame:
    """The quartiles of each summary in place of its sketch; each is a value that occurred."""
    return summaries.withColumns({
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)) for name, q in QUARTILES.items()}).drop("sketch")


def quartiles_by_period(summaries: DataFrame) -> DataFrame:
    """Quartiles of every day, week (from Monday) and calendar month, from daily summaries alone."""
    periods = F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("week", "month")],
        F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")))
    merged = merge_summaries(summaries.withColumn("_period", F.explode(periods)), "_period")
    return with_quartiles(merged).select(
        "_period.period", "_period.period_start", "count", "min_value", *QUARTILES, "max_value")


def shared_members(rows: DataFrame, group: str, member: str) -> DataFrame:
    """For every two groups, the estimated distinct members of each and of both.

    Returns ``group_a``, ``group_b`` (in code point order), ``members_a``,
    ``members_b`` and ``shared``. Each group becomes one sketch of at most 128 KB,
    and only sketches are paired: meant for categories, not for identifiers.
    """
    # A sketch ignores an empty string, so every member gets a prefix.
    present = rows.where(F.col(group).isNotNull() & F.col(member).isNotNull())
    groups = present.groupBy(F.col(group).alias("name")).agg(
        F.theta_sketch_agg(F.concat(F.lit("="), F.col(member)), THETA_SIZE_LOG2).alias("sketch"))
    a, b = groups.alias("a"), groups.alias("b")
    return a.join(b, F.col("a.name") < F.col("b.name")).select(
        F.col("a.name").alias("group_a"), F.col("b.name").alias("group_b"),
        F.theta_sketch_estimate("a.sketch").alias("members_a"), F.theta_sketch_estimate("b.sketch").alias("members_b"),
        F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch")).alias("shared"))
