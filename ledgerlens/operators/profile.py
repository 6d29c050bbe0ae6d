"""Exploratory profile of a transaction table.

Each report is one or two aggregations over the table. Reports over several
columns aggregate all of them in a single pass and unpivot the one-row result;
reports over several dimensions explode each row into (dimension, value) pairs
inside the scan, so the partial aggregation before the shuffle already reduces
them to one row per value and task. Only the small aggregated results are
ranked with windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clean_double, is_missing, pearson, present, wilson_bounds
from ledgerlens.operators.ordering import exact_quantiles
from ledgerlens.functions.timeparts import MICROS_PER_DAY, utc_date, utc_day_name, utc_hour, utc_month, utc_weekday

CATEGORY_DIMENSIONS = ["product_category", "channel_id", "pricing_strategy", "currency_code"]
NUMERIC_SUMMARY_COLUMNS = ["amount", "value", "pricing_strategy"]
CORRELATION_VARIABLES = ["amount", "value", "pricing_strategy", "fraud_result", "hour"]


def _explode_structs(df: DataFrame, structs: list[Column], keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*keep, F.explode(F.array(*structs)).alias("_s")).select(*keep, "_s.*")


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type, table row count and present values."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(present(df, f.name)).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"_c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return _explode_structs(agg, structs)


def missing_report(df: DataFrame) -> DataFrame:
    """Missing count and percentage per column, ranked worst first (NaN counts as missing)."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(df, f.name)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing_count"))
        for i, f in enumerate(fields)
    ]
    long = _explode_structs(agg, structs, keep=["_rows"])
    # The window ranks one row per column of the table, a bounded set.
    order = Window.orderBy(F.col("missing_count").desc(), F.col("column_name"))
    return long.select(
        "column_name",
        "missing_count",
        (F.try_divide(F.col("missing_count").cast("double"), F.col("_rows")) * F.lit(100.0)).alias(
            "missing_pct"
        ),
        F.row_number().over(order).cast("int").alias("rank"),
        (F.col("missing_count") > 0).alias("any_missing"),
    )


def missing_map(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Missing counts per UTC day of ``ts`` and column (rows with null ``ts`` form one bucket)."""
    fields = df.schema.fields
    by_day = df.groupBy(utc_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(df, f.name)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing_count"))
        for i, f in enumerate(fields)
    ]
    return _explode_structs(by_day, structs, keep=["day", "rows"]).select(
        "day", "column_name", "rows", "missing_count"
    )


def numeric_summary(
    df: DataFrame,
    columns: Sequence[str] = NUMERIC_SUMMARY_COLUMNS,
    relative_error: float | None = None,
) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of numeric columns (NaN as null).

    Quartiles are exact with linear interpolation by default (bucketed, see
    ``operators.ordering.exact_quantiles``). With
    ``relative_error`` they come from Spark's approximate percentile sketch,
    which returns actual column values whose rank is within that fraction of
    the count of the exact rank; use it when a column has too many distinct
    values for the exact buffer.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = clean_double(F.col(c).cast("double"))
        aggs += [
            F.count(x).alias(f"_n{i}"),
            F.avg(x).alias(f"_mean{i}"),
            F.stddev_samp(x).alias(f"_std{i}"),
            F.min(x).alias(f"_min{i}"),
            F.max(x).alias(f"_max{i}"),
        ]
        if relative_error is not None:
            accuracy = max(1, int(round(1.0 / relative_error)))
            aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"_q{i}"))
    agg = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("count"),
            F.col(f"_mean{i}").alias("mean"),
            F.col(f"_std{i}").alias("std"),
            F.col(f"_min{i}").alias("min"),
            (F.col(f"_q{i}") if relative_error is not None else F.lit(None).cast("array<double>")).alias("_q"),
            F.col(f"_max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    stats = _explode_structs(agg, structs)
    if relative_error is None:
        long = _explode_structs(
            df, [F.struct(F.lit(c).alias("column_name"), clean_double(F.col(c).cast("double")).alias("_x"))
                 for c in columns]
        )
        exact = exact_quantiles(long, ["column_name"], "_x", [0.25, 0.5, 0.75]).select("column_name", "_q")
        stats = stats.drop("_q").join(exact, "column_name", "left")
    return stats.select(
        "column_name", "count", "mean", "std", "min",
        F.col("_q")[0].cast("double").alias("p25"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"),
        "max",
    )


def with_hour(df: DataFrame, ts: str = "ts") -> DataFrame:
    """The table with ``hour``, the UTC hour of ``ts``."""
    return df.withColumn("hour", utc_hour(ts))


def correlation_matrix(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns (25 rows for 5 columns).

    Each pair uses the rows where both are non-null (NaN as null). The
    coefficient is null with fewer than two such rows or a constant column.
    All pairs are computed in one aggregation.
    """
    clean = df.select(*[clean_double(F.col(v).cast("double")).alias(v) for v in variables])
    aggs = []
    pairs = []
    for i, a in enumerate(variables):
        for j, b in enumerate(variables):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs.append(F.count_if(both).alias(f"_n{i}_{j}"))
            if i == j:
                sxx = F.regr_sxx(F.col(a), F.col(a))
                aggs.append(F.when(sxx > 0, F.lit(1.0)).alias(f"_r{i}_{j}"))
            else:
                aggs.append(pearson(a, b).alias(f"_r{i}_{j}"))
            pairs.append((i, j))
    agg = clean.agg(*aggs)
    structs = []
    for i, j in pairs:
        structs.append(
            F.struct(
                F.lit(variables[i]).alias("col_a"),
                F.lit(variables[j]).alias("col_b"),
                F.col(f"_n{i}_{j}").alias("n"),
                F.col(f"_r{i}_{j}").alias("corr"),
            )
        )
        if i != j:
            structs.append(
                F.struct(
                    F.lit(variables[j]).alias("col_a"),
                    F.lit(variables[i]).alias("col_b"),
                    F.col(f"_n{i}_{j}").alias("n"),
                    F.col(f"_r{i}_{j}").alias("corr"),
                )
            )
    return _explode_structs(agg, structs)


def class_distribution(df: DataFrame, label: str = "fraud_result") -> DataFrame:
    """Rows and share of each non-null class of a label."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class: the window spans a handful of rows.
    total = F.sum("rows").over(Window.partitionBy())
    share = F.col("rows") / total
    return counts.select(label, "rows", share.alias("share"), (share * F.lit(100.0)).alias("pct"))


def fraud_rate(df: DataFrame, label: str = "fraud_result") -> DataFrame:
    """Row count, labelled rows, frauds and overall fraud rate."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(label).alias("labelled"),
        F.sum(label).cast("bigint").alias("frauds"),
        F.avg(label).alias("fraud_rate"),
    )


def credit_count(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Rows with a negative amount (NaN and null are not negative), and their share."""
    agg = df.agg(
        F.count_if(clean_double(amount) < 0).alias("credits"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "credits", "rows", F.try_divide(F.col("credits").cast("double"), F.col("rows")).alias("credit_share")
    )


def cardinality(df: DataFrame, columns: Sequence[str] = CATEGORY_DIMENSIONS) -> DataFrame:
    """Exact distinct non-null values of each column, and whether it is constant."""
    agg = df.agg(*[F.count_distinct(present(df, c)).alias(f"_d{i}") for i, c in enumerate(columns)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("distinct_values"))
        for i, c in enumerate(columns)
    ]
    return _explode_structs(agg, structs).withColumn("constant", F.col("distinct_values") <= 1)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by transaction id, delivery time and amount (nulls first), with ``pos``."""
    order = [F.col("transaction_id").asc_nulls_first(), F.col("loaded_at").asc_nulls_first(),
             F.col("amount").asc_nulls_first()]
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *df.columns)


LARGEST_CREDIT_COLUMNS = ["transaction_id", "account_id", "customer_id", "product_category",
                          "channel_id", "amount", "value", "ts", "loaded_at"]


def largest_credits(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most negative amounts (ties by transaction id, then delivery time), with ``pos``."""
    order = [F.col("amount").asc(), F.col("transaction_id").asc_nulls_first(),
             F.col("loaded_at").asc_nulls_first()]
    head = df.where(clean_double("amount") < 0).orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *LARGEST_CREDIT_COLUMNS
    )


def time_parts(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Every row with the UTC hour, weekday name and month of ``ts``."""
    return df.select(
        "transaction_id",
        "loaded_at",
        ts,
        utc_hour(ts).alias("hour"),
        utc_day_name(ts).alias("day_name"),
        utc_month(ts).alias("month"),
    )


def shifted_log_amount(df: DataFrame, amount: str = "amount") -> DataFrame:
    """``ln(1 + amount - lo)`` with ``lo`` the table's minimum amount, so credits are safe."""
    clean = df.select("transaction_id", "loaded_at", clean_double(amount).alias("amount"))
    lo = clean.select(F.min("amount")).scalar()
    return clean.select("transaction_id", "loaded_at", "amount",
                        F.log(F.lit(1.0) + (F.col("amount") - lo)).alias("amount_log"))


def _category_pairs(dims: Sequence[str]) -> list[Column]:
    return [
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("category"))
        for d in dims
    ]


def fraud_rate_by_category(
    df: DataFrame, dims: Sequence[str] = CATEGORY_DIMENSIONS, label: str = "fraud_result"
) -> DataFrame:
    """Rows, labelled rows and fraud rate per value of each dimension, ranked highest rate first."""
    long = _explode_structs(df, _category_pairs(dims), keep=[label]).where(F.col("category").isNotNull())
    agg = long.groupBy("dimension", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(label).alias("labelled"),
        F.avg(label).alias("fraud_rate"),
    )
    order = Window.partitionBy("dimension").orderBy(F.col("fraud_rate").desc_nulls_last(), F.col("category"))
    return agg.withColumn("rank", F.row_number().over(order).cast("int"))


def fraud_rate_by_value(df: DataFrame, column: str, label: str = "fraud_result") -> DataFrame:
    """Rows, labelled rows and fraud rate per non-null value of one column, ranked highest rate first."""
    agg = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("rows"), F.count(label).alias("labelled"), F.avg(label).alias("fraud_rate"))
    # one row per value reaches this window
    order = Window.orderBy(F.col("fraud_rate").desc_nulls_last(), F.col(column))
    return agg.withColumn("rank", F.row_number().over(order).cast("int"))


def _time_buckets(ts: str) -> list[Column]:
    hour = utc_hour(ts)
    weekday = utc_weekday(ts)
    return [
        F.struct(F.lit("hour").alias("dimension"), hour.cast("string").alias("bucket"),
                 (hour + 1).cast("int").alias("pos")),
        F.struct(F.lit("weekday").alias("dimension"), utc_day_name(ts).alias("bucket"),
                 weekday.alias("pos")),
    ]


def volume_by_time(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Row counts by UTC hour of day and by weekday (Monday first)."""
    long = _explode_structs(df.where(F.col(ts).isNotNull()), _time_buckets(ts))
    return long.groupBy("dimension", "bucket", "pos").agg(F.count(F.lit(1)).alias("rows"))


def fraud_rate_by_time(df: DataFrame, ts: str = "ts", label: str = "fraud_result") -> DataFrame:
    """Labelled rows and fraud rate by UTC hour of day and by weekday."""
    long = _explode_structs(df.where(F.col(ts).isNotNull()), _time_buckets(ts), keep=[label])
    return long.groupBy("dimension", "bucket", "pos").agg(
        F.count(label).alias("labelled"), F.avg(label).alias("fraud_rate")
    )


def fraud_rate_intervals(
    df: DataFrame,
    dims: Sequence[str] = CATEGORY_DIMENSIONS,
    ts: str = "ts",
    label: str = "fraud_result",
    z: float = 1.959964,
) -> DataFrame:
    """Fraud rate with a Wilson 95% interval per hour, weekday and category value."""
    labelled = df.where(F.col(label).isNotNull())
    hour = utc_hour(ts)
    structs = [
        F.struct(F.lit("hour").alias("dimension"), hour.cast("string").alias("bucket")),
        F.struct(F.lit("weekday").alias("dimension"), utc_day_name(ts).alias("bucket")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("bucket")) for d in dims],
    ]
    long = _explode_structs(labelled, structs, keep=[label]).where(F.col("bucket").isNotNull())
    agg = long.groupBy("dimension", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).cast("bigint").alias("frauds")
    )
    lower, upper = wilson_bounds("frauds", "n", z)
    return agg.select(
        "dimension", "bucket", "n", "frauds",
        (F.col("frauds") / F.col("n")).alias("rate"),
        lower.alias("lower"), upper.alias("upper"),
    )


def delivery_quality(df: DataFrame, ts: str = "ts", loaded: str = "loaded_at") -> DataFrame:
    """Per UTC day of delivery: rows, distinct ids, repeated ids, late rows, missing times and worst delay.

    A row is late when it was delivered more than 24 hours after its event
    time. One aggregation per delivery day (the distinct count adds a
    map-side-combined second step).
    """
    delay_us = F.unix_micros(F.col(loaded)) - F.unix_micros(F.col(ts))
    by_day = df.groupBy(utc_date(loaded).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("transaction_id").alias("distinct_ids"),
        F.count_if(delay_us > F.lit(MICROS_PER_DAY)).alias("late_rows"),
        F.count_if(F.col(ts).isNull()).alias("missing_ts"),
        F.max(delay_us).alias("_max_delay_us"),
    )
    return by_day.select(
        "day", "rows", "distinct_ids", (F.col("rows") - F.col("distinct_ids")).alias("repeated_rows"),
        "late_rows", "missing_ts", (F.col("_max_delay_us") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def approx_distinct_customers(
    df: DataFrame, dims: Sequence[str] = ("product_category", "channel_id"), key: str = "customer_id",
    lg_config_k: int = 12,
) -> DataFrame:
    """Exact rows and estimated distinct customers per value of each dimension.

    The estimate comes from an HLL sketch per value (``hll_sketch_agg``); the
    sketches merge map-side, so a customer with many rows adds nothing to the
    shuffle. With lgK = 12 the relative standard error is about 1.6%; small
    counts are held as exact coupon lists.
    """
    rows = df.where(F.col(key).isNotNull())
    long = _explode_structs(rows, _category_pairs(dims), keep=[key]).where(F.col("category").isNotNull())
    agg = long.groupBy("dimension", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(key, lg_config_k).alias("_sketch"),
    )
    return agg.select("dimension", "category", "rows",
                      F.hll_sketch_estimate("_sketch").cast("bigint").alias("customers"))


def approx_quantiles_by_group(
    df: DataFrame, group: str, value: str, quantiles: Sequence[float], accuracy: int = 1000
) -> DataFrame:
    """Approximate quantiles of ``value`` per group, one row per group and quantile index (1-based).

    Spark's percentile sketch merges map-side, so a hot group does not gather
    its rows in one task. Returned values are actual values whose rank is
    within ``1 / accuracy`` of the count of the exact rank.
    """
    x = clean_double(F.col(value).cast("double"))
    clean = df.where(F.col(group).isNotNull()).select(group, x.alias("_x")).where(F.col("_x").isNotNull())
    agg = clean.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_x", list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(group, "n", F.posexplode("_q").alias("_i", "_v")).select(
        group, (F.col("_i") + 1).cast("int").alias("quantile"), "n", F.col("_v").cast("double").alias(value)
    )


def amount_deciles_by_category(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate amount deciles 1..9 per product category."""
    q = approx_quantiles_by_group(df, "product_category", "amount", [d / 10 for d in range(1, 10)], accuracy)
    return q.select(F.col("product_category").alias("category"), F.col("quantile").alias("decile"), "n", "amount")


__all__ = [
    "approx_distinct_customers",
    "amount_deciles_by_category",
    "cardinality",
    "class_distribution",
    "correlation_matrix",
    "credit_count",
    "fraud_rate",
    "fraud_rate_by_category",
    "fraud_rate_by_time",
    "fraud_rate_intervals",
    "largest_credits",
    "missing_map",
    "missing_report",
    "numeric_summary",
    "preview",
    "shifted_log_amount",
    "table_overview",
    "time_parts",
    "volume_by_time",
    "with_hour",
]
