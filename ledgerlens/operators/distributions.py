"""Distribution reports: histograms, box statistics, kernel density and 2-D bin counts.

These are the numbers behind the usual exploratory charts, computed as Spark
aggregations so that they scale with the table: nothing is sampled or pulled
to the driver, and only bounded results (bins, groups, grid points) are ever
small enough to join back by broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import clean_double
from ledgerlens.operators.ordering import exact_quantiles


def _bounds(values: DataFrame, col: str):
    """Histogram range as columns: min and max, widened by 0.5 each way if equal."""
    stats = values.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    lo = stats.select("_lo").scalar()
    hi = stats.select("_hi").scalar()
    same = lo == hi
    return (F.when(same, lo - F.lit(0.5)).otherwise(lo), F.when(same, hi + F.lit(0.5)).otherwise(hi))


def bin_index(x, lo, hi, bins: int):
    """1-based equal-width bin of ``x`` in [lo, hi]; the maximum falls in the last bin."""
    width = (hi - lo) / F.lit(float(bins))
    return F.least(F.floor((x - lo) / width) + F.lit(1), F.lit(bins)).cast("int")


def histogram(df: DataFrame, value: str, bins: int = 100) -> DataFrame:
    """Equal-width histogram of a column's non-null, non-NaN values, empty bins included.

    Bin b covers [lo + (b-1)w, lo + bw) with w = (hi - lo) / bins; the last
    bin also holds the maximum. A constant column is widened by 0.5 each way.
    """
    values = df.select(clean_double(F.col(value).cast("double")).alias("_x")).where(F.col("_x").isNotNull())
    lo, hi = _bounds(values, "_x")
    width = (hi - lo) / F.lit(float(bins))
    counts = values.groupBy(bin_index(F.col("_x"), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.select(
        "bin",
        (lo + (F.col("bin") - F.lit(1)).cast("double") * width).alias("lower"),
        (lo + F.col("bin").cast("double") * width).alias("upper"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows")
    )


def box_stats(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Box-plot statistics of ``value`` per group over non-null, non-NaN values.

    q1, median and q3 are exact quantiles with linear interpolation (bucketed,
    so a large group is never sorted in one task); the
    whiskers are the most extreme observed values within 1.5 IQR of the
    quartiles, and ``outliers`` counts the values beyond them. The quartiles
    come from one grouped aggregation; the per-group fences (one row per group)
    are then sent to all tasks for a second aggregation, so the groups should
    be few, as for ``exact_quantiles``.
    """
    groups = list(group_cols)
    clean = df.select(*groups, clean_double(F.col(value).cast("double")).alias("_v")).where(
        F.col("_v").isNotNull()
    )
    quart = exact_quantiles(clean, groups, "_v", [0.25, 0.5, 0.75])
    fences = quart.select(
        *groups,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = fences.withColumn("_lo_f", F.col("q1") - F.lit(1.5) * F.col("iqr")).withColumn(
        "_hi_f", F.col("q3") + F.lit(1.5) * F.col("iqr")
    )
    joined = clean.join(F.broadcast(fences.select(*groups, "_lo_f", "_hi_f")), groups)
    whiskers = joined.groupBy(*groups).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo_f"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_hi_f"), F.col("_v"))).alias("upper_whisker"),
        # Values outside the whiskers are exactly those outside the fences.
        F.count_if((F.col("_v") < F.col("_lo_f")) | (F.col("_v") > F.col("_hi_f"))).alias("outliers"),
    )
    return fences.join(whiskers, groups).select(
        *groups, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def _kde_partials(points: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grid_pos = np.arange(points, dtype="float64")
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf["_g"].to_numpy()
            for g in np.unique(keys):
                part = pdf[keys == g]
                lo = float(part["_lo"].iloc[0])
                hi = float(part["_hi"].iloc[0])
                h = float(part["_h"].iloc[0])
                xs = lo + grid_pos * (hi - lo) / (points - 1)
                v = part["_v"].to_numpy(dtype="float64")
                u = (xs[:, None] - v[None, :]) / h
                sums = np.exp(-0.5 * u * u).sum(axis=1)
                yield pd.DataFrame({"_g": g, "point": np.arange(1, points + 1, dtype="int32"), "_s": sums})

    return run


def kernel_density(df: DataFrame, group_cols: Sequence[str], value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on an evenly spaced grid.

    Bandwidth is Scott's rule, ``s * n ** (-1/5)`` with ``s`` the sample
    standard deviation; the grid runs from the group's minimum to its maximum,
    both included. Groups with fewer than two values or no spread give no rows.

    Each task evaluates the kernel for its own values against the grid with
    NumPy and emits one partial sum per group and grid point, so only
    ``groups x points`` rows per task are shuffled, whatever the data size.
    The statistics, one row per group, are sent to all tasks: use it for some
    thousand groups at most.
    """
    groups = list(group_cols)
    group_key = F.to_json(F.struct(*[F.col(g) for g in groups])) if groups else F.lit("all")
    clean = df.select(
        *groups, group_key.alias("_g"), clean_double(F.col(value).cast("double")).alias("_v")
    ).where(F.col("_v").isNotNull())
    stats = (
        clean.groupBy("_g", *groups)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.stddev_samp("_v").alias("_s"),
            F.min("_v").alias("_lo"),
            F.max("_v").alias("_hi"),
        )
        .where((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    )
    rows = clean.join(F.broadcast(stats.select("_g", "_lo", "_hi", "_h")), "_g")
    schema = T.StructType(
        [T.StructField("_g", T.StringType()), T.StructField("point", T.IntegerType()),
         T.StructField("_s", T.DoubleType())]
    )
    partial = rows.select("_g", "_v", "_lo", "_hi", "_h").mapInPandas(_kde_partials(points), schema)
    sums = partial.groupBy("_g", "point").agg(F.sum("_s").alias("_sum"))
    norm = math.sqrt(2.0 * math.pi)
    out = sums.join(F.broadcast(stats), "_g").select(
        *groups,
        "point",
        (F.col("_lo") + (F.col("point") - F.lit(1)).cast("double") * (F.col("_hi") - F.col("_lo"))
         / F.lit(float(points - 1))).alias("x"),
        (F.col("_sum") / (F.col("_n") * F.col("_h") * F.lit(norm))).alias("density"),
    )
    return out


def pair_bin_counts(
    df: DataFrame, group_col: str, measures: Sequence[str], bins: int = 10
) -> DataFrame:
    """2-D equal-width bin counts of each pair of measures, per group.

    Each measure is binned over its range across all rows (last bin closed; a
    constant measure widened by 0.5 each way). One row per group, pair and
    non-empty cell; rows with a null in the pair are left out.
    """
    clean = df.select(group_col, *[F.col(m).cast("double").alias(m) for m in measures])
    binned_cols = []
    for m in measures:
        lo, hi = _bounds(clean.where(F.col(m).isNotNull()), m)
        binned_cols.append(bin_index(F.col(m), lo, hi, bins).alias(f"_b_{m}"))
    binned = clean.select(group_col, *binned_cols)
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i + 1:]]
    structs = [
        F.struct(
            F.lit(a).alias("x_measure"), F.lit(b).alias("y_measure"),
            F.col(f"_b_{a}").alias("x_bin"), F.col(f"_b_{b}").alias("y_bin"),
        )
        for a, b in pairs
    ]
    long = binned.select(group_col, F.explode(F.array(*structs)).alias("_p")).select(group_col, "_p.*")
    long = long.where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return long.groupBy(group_col, "x_measure", "y_measure", "x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("customers")
    )
