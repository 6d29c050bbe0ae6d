"""Global order statistics without a single-partition window.

A window ordered over a whole table runs in one task. These helpers split the
order into buckets instead: rows are bucketed by value ranges, per-bucket
totals (one row per bucket, a bounded table) give each bucket its offset, and
only the rows inside one bucket are ordered together. Equal values always
fall in the same bucket, so ties stay together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantile_bucket(df: DataFrame, order_col: str, buckets: int = 256, accuracy: int = 10000) -> Column:
    """Bucket 0..buckets-1 of ``order_col`` by approximate quantile splits.

    The ``buckets - 1`` split values are the only data brought to the driver.
    """
    probs = [i / buckets for i in range(1, buckets)]
    found = df.select(F.percentile_approx(F.col(order_col).cast("double"), probs, accuracy)).first()[0] or []
    splits = sorted(set(float(v) for v in found if v is not None))
    x = F.col(order_col).cast("double")
    if not splits:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(v) for v in splits]), lambda s: s < x)).cast("int")


def prefix_sums_before(
    df: DataFrame, order_col: str, value_cols: Sequence[str], bucket: Column, tie_cols: Sequence[str] = ()
) -> DataFrame:
    """Adds ``<value>_before``: the sum of ``value`` over rows strictly earlier in the global order.

    The order is ``order_col`` then ``tie_cols``. ``bucket`` must be a
    non-decreasing function of ``order_col``.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    totals = with_bucket.groupBy("_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    # One row per bucket: the running window spans the bucket count, not the data.
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{c}").over(running), F.lit(0)).alias(f"_off_{c}") for c in value_cols],
    )
    joined = with_bucket.join(F.broadcast(offsets), "_bucket")
    within = (
        Window.partitionBy("_bucket")
        .orderBy(F.col(order_col), *[F.col(t) for t in tie_cols])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_before") for c in value_cols],
    )


def integer_at_rank(df: DataFrame, value: Column, rank: int, bits: int = 16) -> int:
    """The integer at 1-based position ``rank`` of ``value`` in ascending order (nulls excluded).

    Radix selection: values are counted by their leading bits, and only the
    range that holds the position is counted again by its next bits. Nothing is
    sorted, and a value that most rows share is one count like any other. The
    driver sees at most ``2 ** bits + 1`` counts a pass. Every pass reads
    ``df``, so it should be stored. A position outside the values is an error.
    """
    values = df.select(value.cast("bigint").alias("_v")).where("_v IS NOT NULL")
    low, high, rows = values.agg(F.min("_v"), F.max("_v"), F.count("_v")).first()
    if not 1 <= rank <= rows:
        raise ValueError(f"position {rank} lies outside the {rows} values")
    while low < high:
        dropped = max(0, (high - low).bit_length() - bits)
        leading = F.shiftright("_v", dropped).alias("_leading")
        counts = values.where(F.col("_v").between(low, high)).groupBy(leading).count().collect()
        for bucket, count in sorted(map(tuple, counts)):
            if rank <= count:
                break
            rank -= count
        low, high = max(low, bucket << dropped), min(high, ((bucket + 1) << dropped) - 1)
    return low


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: str, quantiles: Sequence[float], buckets: int = 256,
    accuracy: int = 10000,
) -> DataFrame:
    """Exact quantiles with linear interpolation per group, without one task holding a whole group.

    For quantile q of a group of n non-null values, the result interpolates
    the values at 0-based ranks floor(q (n-1)) and ceil(q (n-1)), exactly as
    Spark's ``percentile``. Values are counted per distinct value (combined
    map-side), each group's distinct values are cut into quantile buckets,
    per-bucket counts locate the buckets that hold the wanted ranks, and only
    those buckets are sorted.

    Tables with one row per group and bucket are sent to all tasks, so the
    groups should be few: categories or clusters (some thousands), not customers.

    Returns ``group_cols..., n, _q`` with ``_q`` an array aligned with ``quantiles``.
    """
    from ledgerlens.session import checkpoint_dir

    groups = list(group_cols) or ["_all"]
    source = df if group_cols else df.withColumn("_all", F.lit(0))
    clean = source.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    checkpoint_dir(df.sparkSession)
    # Several passes read the distinct-value counts: a reliable checkpoint computes them once.
    counts = clean.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    probs = [i / buckets for i in range(1, buckets)]
    per_group = counts.groupBy(*groups).agg(
        F.sum("_c").alias("n"), F.percentile_approx("_v", probs, accuracy).alias("_splits")
    )
    bucketed = counts.join(F.broadcast(per_group.select(*groups, "_splits")), groups).select(
        *groups, "_v", "_c", F.size(F.filter("_splits", lambda s: s < F.col("_v"))).alias("_b")
    )
    totals = bucketed.groupBy(*groups, "_b").agg(F.sum("_c").alias("_bc"))
    # One row per group and bucket: the running window spans at most `buckets` rows per group.
    upto = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    totals = totals.withColumn("_end", F.sum("_bc").over(upto)).withColumn("_start", F.col("_end") - F.col("_bc"))

    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    targets = per_group.select(*groups, "n", F.posexplode(qs).alias("_i", "_q")).withColumn(
        "_pos", F.col("_q") * (F.col("n") - F.lit(1)).cast("double")
    )
    ranks = targets.select(
        *groups, "_i", "_pos",
        F.explode(F.array(
            F.struct(F.lit("lo").alias("which"), F.floor("_pos").cast("bigint").alias("r")),
            F.struct(F.lit("hi").alias("which"), F.ceil("_pos").cast("bigint").alias("r")),
        )).alias("_t"),
    ).select(*groups, "_i", "_pos", "_t.which", "_t.r")
    # At most groups x quantiles x 2 rows: broadcast against the per-bucket totals.
    located = totals.join(
        F.broadcast(ranks), [*groups]
    ).where((F.col("r") >= F.col("_start")) & (F.col("r") < F.col("_end"))).select(
        *groups, "_i", "_pos", "which", "r", "_b", "_start"
    )
    wanted = located.select(*groups, "_b", "_start").distinct()
    inside = bucketed.join(F.broadcast(wanted), [*groups, "_b"])
    within = Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cend", F.col("_start") + F.sum("_c").over(within))
    picked = inside.join(F.broadcast(located.drop("_start")), [*groups, "_b"]).where(
        (F.col("r") >= F.col("_cend") - F.col("_c")) & (F.col("r") < F.col("_cend"))
    )
    per_q = picked.groupBy(*groups, "_i").agg(
        F.first("_pos").alias("_pos"),
        F.max(F.when(F.col("which") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("which") == "hi", F.col("_v"))).alias("_vhi"),
    )
    lo = F.floor("_pos")
    hi = F.ceil("_pos")
    interp = F.when(lo == hi, F.col("_vlo")).otherwise(
        (hi - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - lo) * F.col("_vhi")
    )
    arrays = per_q.groupBy(*groups).agg(F.sort_array(F.collect_list(F.struct("_i", interp.alias("x")))).alias("_qs"))
    out = per_group.select(*groups, "n").join(arrays, groups, "left").select(
        *groups, "n", F.transform("_qs", lambda s: s["x"]).alias("_q")
    )
    return out if group_cols else out.drop("_all")
