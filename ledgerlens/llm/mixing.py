"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed random place between 0 and 2^63, from a hash of its id.
A source gives each document whole copies as often as its target allows, and one
more copy of the documents placed below a threshold. To find the threshold, tokens
are summed by source and bucket of places; only the bucket in which the budget runs
out is then cut into finer buckets, and so on. The documents are filtered by the
threshold and never sorted. What is left of a budget goes to the one further document
whose size comes nearest to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged

BUCKET_BITS = 12
SPREAD = 64
LEVELS = 4


def word_count(text: Column) -> Column:
    """Words of a text, separated by space and the control characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """(source, source_size, target) from one row per source with its size.

    Sources in the order of their names, null last, take ``weights`` in turn. A target stops at
    ``most_repeats`` times the source's size, and what is left over is shared among the others by
    weight. So every target is the smaller of that limit and weight * level, with one level for all.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most_repeats)
    # sources reach their limits in the order of limit / weight
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    ranked = (
        sizes.withColumns({"weight": weight, "limit": limit})
        .withColumns({
            "full": F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
            "open": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
            "total": F.sum("source_size").over(Window.partitionBy()),
        })
        .withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
    )
    # the level is set where the next source would no longer reach its limit
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(Window.partitionBy())
    return ranked.withColumn("level", level).select(
        "source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))


def _with_source(rows: DataFrame, plan: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` (source, place, ...) with the row of ``plan`` for their source, named ``of`` there.

    The plan is repeated for ``SPREAD`` parts of each source, so that a large source is dealt over
    as many tasks.
    """
    parts = plan.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.pmod("place", F.lit(SPREAD)) == F.col("part"))
    return rows.join(parts, same, how).drop("part")


def _thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold, left) for ``budgets`` (source, budget).

    Documents placed below the threshold are as many as the budget allows; ``left`` is what they
    leave of it.
    """
    open_ = budgets.select("source", "budget", F.lit(0).cast("long").alias("low"))
    rest = sizes
    for level in range(1, LEVELS + 1):
        shift = 63 - BUCKET_BITS * level
        bucket = F.shiftright("place", shift)
        sums = rest.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("tokens"))
        upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("bucket"))
        met = sums.withColumn("upto", upto).join(open_.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        # the bucket in which the budget runs out; what lies below it is spent
        edge = met.where((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("tokens") <= F.col("budget")))
        open_ = staged(edge.select(
            "source", (F.col("budget") - F.col("upto") + F.col("tokens")).alias("budget"), F.col("bucket").alias("low")), "thresholds")
        inner = open_.select(F.col("source").alias("of"), "low")
        rest = _with_source(rest, inner).where(bucket == F.col("low")).select("source", "place", "size")
    # a last bucket is 2^15 places wide and so holds one document, or a few
    last = rest.groupBy("source", "place").agg(F.sum("size").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("place"))
    met = last.withColumn("upto", upto).join(open_.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    fits = F.col("upto") <= F.col("budget")
    return met.groupBy("source", "low", "budget").agg(
        F.max(F.when(fits, F.col("place") + 1)).alias("cut"), F.max(F.when(fits, F.col("upto"))).alias("spent")
    ).select(
        "source", F.coalesce("cut", F.shiftleft("low", 63 - BUCKET_BITS * LEVELS)).alias("threshold"),
        (F.col("budget") - F.coalesce("spent", F.lit(0))).alias("left"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """How often each document is taken so that sources have their share of all words.

    ``docs`` has ``doc_id``, ``text`` and ``source``. All sources together give as many words as
    ``docs`` has. Returns doc_id, size (words; 0 for a null text), source_size, target (of the
    source, see :func:`source_targets`), copies and taken (size * copies). No document is taken more
    than ``most_repeats`` times. A source misses its target by less than one document. The choice
    depends only on ids, sizes and weights, so that reruns agree. Null is a source of its own.
    """
    return mix_with_sources(docs, weights, most_repeats).drop("source")


def mix_with_sources(docs: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """The result of :func:`mix_sources` with the source of each document."""
    place = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 63) - 1))
    sizes = staged(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"), place.alias("place")), "document-words")
    of_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(of_source, weights, most_repeats).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    ), "source-targets")
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    thresholds = _thresholds(sizes.where("size > 0"), budgets)
    plan = targets.join(thresholds.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    plan = plan.withColumnRenamed("source", "of")
    joined = _with_source(sizes, plan)
    below = F.col("place") < F.coalesce("threshold", F.lit(0))
    miss = F.abs(F.col("size") - F.col("left"))
    last = joined.where(~below & (F.col("size") > 0) & (miss < F.col("left"))).groupBy("of").agg(
        F.min(F.struct(miss.alias("miss"), "place"))["place"].alias("last"))
    taken = _with_source(joined.drop("of"), last, "left")
    more = below | F.coalesce(F.col("place") == F.col("last"), F.lit(False))
    return taken.withColumn("copies", F.col("whole") + more.cast("long")).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"), "source")
