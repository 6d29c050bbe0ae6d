"""Profiling jobs over the transaction feed, with equivalent SQL for the exact ones.

Every job reads ``transaction_feed`` from ``data_dir`` and returns one report.
The ``*_SQL`` constants state the same reports in plain SQL over a view named
``transaction_feed`` (DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import distributions, profile
from ledgerlens.sources.tables import TRANSACTION_SCHEMA, read_feed

_COLUMNS = [(f.name, f.dataType.simpleString()) for f in TRANSACTION_SCHEMA.fields]


def _present(name: str, dtype: str) -> str:
    return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if dtype == "double" else name


def _missing(name: str, dtype: str) -> str:
    return f"({name} IS NULL OR isnan({name}))" if dtype == "double" else f"{name} IS NULL"


CLEAN_AMOUNT_SQL = "CASE WHEN isnan(amount) THEN NULL ELSE amount END"
UTC_HOUR_SQL = "CAST((epoch_us(ts) // 3600000000) % 24 AS INTEGER)"
UTC_DAY_SQL = "(epoch_us(ts) // 86400000000)"
UTC_WEEKDAY_SQL = f"CAST((({UTC_DAY_SQL} + 3) % 7) + 1 AS INTEGER)"
UTC_DAY_NAME_SQL = (
    "['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']"
    f"[{UTC_WEEKDAY_SQL}]"
)
UTC_DATE_SQL = f"(DATE '1970-01-01' + CAST({UTC_DAY_SQL} AS INTEGER))"


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and present-value count of every column of the feed."""
    return profile.table_overview(read_feed(spark, data_dir))


TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{n}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
    f"count({_present(n, t)}) AS non_null FROM transaction_feed"
    for i, (n, t) in enumerate(_COLUMNS)
)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the feed, worst first."""
    return profile.missing_report(read_feed(spark, data_dir))


MISSING_REPORT_SQL = (
    "WITH m AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {_missing(n, t)}) AS missing_count, "
        f"count(*) AS total FROM transaction_feed"
        for n, t in _COLUMNS
    )
    + "\n)\nSELECT column_name, missing_count, CAST(missing_count AS DOUBLE) / total * 100.0 AS missing_pct, "
    "CAST(row_number() OVER (ORDER BY missing_count DESC, column_name) AS INTEGER) AS rank, "
    "missing_count > 0 AS any_missing FROM m"
)


def missing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per UTC day of the transaction time and column."""
    return profile.missing_map(read_feed(spark, data_dir))


MISSING_MAP_SQL = (
    f"WITH b AS (SELECT {UTC_DATE_SQL} AS day_bucket, * FROM transaction_feed)\n"
    + "\nUNION ALL\n".join(
        f"SELECT day_bucket AS day, '{n}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {_missing(n, t)}) AS missing_count FROM b GROUP BY day_bucket"
        for n, t in _COLUMNS
    )
)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of amount, value and pricing_strategy."""
    return profile.numeric_summary(read_feed(spark, data_dir))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric summary with approximate quartiles (rank error at most 0.0001 of the count)."""
    return profile.numeric_summary(read_feed(spark, data_dir), relative_error=1e-4)


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, "
    "min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, "
    "quantile_cont(x, 0.75) AS p75, max(x) AS max "
    f"FROM (SELECT {expr} AS x FROM transaction_feed)"
    for name, expr in [
        ("amount", CLEAN_AMOUNT_SQL),
        ("value", "CAST(value AS DOUBLE)"),
        ("pricing_strategy", "CAST(pricing_strategy AS DOUBLE)"),
    ]
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of amount, value, pricing_strategy, fraud_result and UTC hour."""
    feed = profile.with_hour(read_feed(spark, data_dir))
    return profile.correlation_matrix(feed, profile.CORRELATION_VARIABLES)


def _corr_sql() -> str:
    exprs = {
        "amount": CLEAN_AMOUNT_SQL,
        "value": "CAST(value AS DOUBLE)",
        "pricing_strategy": "CAST(pricing_strategy AS DOUBLE)",
        "fraud_result": "CAST(fraud_result AS DOUBLE)",
        "hour": f"CAST({UTC_HOUR_SQL} AS DOUBLE)",
    }
    names = list(exprs)
    base = "SELECT " + ", ".join(f"{e} AS {n}" for n, e in exprs.items()) + " FROM transaction_feed"
    parts = []
    for a in names:
        for b in names:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            if a == b:
                corr = f"CASE WHEN regr_sxx({a}, {a}) > 0 THEN 1.0 END"
            else:
                x, y = (a, b) if names.index(a) < names.index(b) else (b, a)
                corr = (
                    f"CASE WHEN sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) > 0 THEN "
                    f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
                )
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {both}) AS n, "
                f"CAST({corr} AS DOUBLE) AS corr FROM v"
            )
    return f"WITH v AS ({base})\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each fraud_result class."""
    return profile.class_distribution(read_feed(spark, data_dir))


CLASS_DISTRIBUTION_SQL = """
SELECT fraud_result, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100.0 AS pct
FROM transaction_feed WHERE fraud_result IS NOT NULL GROUP BY fraud_result
"""


def fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall fraud rate of the feed."""
    return profile.fraud_rate(read_feed(spark, data_dir))


FRAUD_RATE_SQL = """
SELECT count(*) AS rows, count(fraud_result) AS labelled,
       CAST(sum(fraud_result) AS BIGINT) AS frauds, avg(fraud_result) AS fraud_rate
FROM transaction_feed
"""


def credit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a negative amount, and their share."""
    return profile.credit_count(read_feed(spark, data_dir))


CREDIT_COUNT_SQL = """
SELECT count(*) FILTER (WHERE amount < 0 AND NOT isnan(amount)) AS credits, count(*) AS rows,
       CAST(count(*) FILTER (WHERE amount < 0 AND NOT isnan(amount)) AS DOUBLE) / count(*) AS credit_share
FROM transaction_feed
"""


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values of product_category, channel_id, pricing_strategy and currency_code."""
    return profile.cardinality(read_feed(spark, data_dir))


CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, "
    f"count(DISTINCT {c}) <= 1 AS constant FROM transaction_feed"
    for c in profile.CATEGORY_DIMENSIONS
)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of the feed in a stable order."""
    return profile.preview(read_feed(spark, data_dir))


PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY transaction_id, loaded_at, amount NULLS FIRST) AS INTEGER) AS pos, *
FROM transaction_feed
ORDER BY transaction_id, loaded_at, amount NULLS FIRST
LIMIT 5
"""


def largest_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most negative amounts."""
    return profile.largest_credits(read_feed(spark, data_dir))


LARGEST_CREDITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY amount, transaction_id, loaded_at) AS INTEGER) AS pos,
       transaction_id, account_id, customer_id, product_category, channel_id, amount, value, ts, loaded_at
FROM transaction_feed WHERE amount < 0 AND NOT isnan(amount)
ORDER BY amount, transaction_id, loaded_at
LIMIT 5
"""


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with UTC hour, weekday name and month."""
    return profile.time_parts(read_feed(spark, data_dir))


TIME_PARTS_SQL = f"""
SELECT transaction_id, loaded_at, ts, {UTC_HOUR_SQL} AS hour, {UTC_DAY_NAME_SQL} AS day_name,
       CAST(month({UTC_DATE_SQL}) AS INTEGER) AS month
FROM transaction_feed
"""


def shifted_log_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + amount - min amount) for every row."""
    return profile.shifted_log_amount(read_feed(spark, data_dir))


SHIFTED_LOG_AMOUNT_SQL = f"""
WITH c AS (SELECT transaction_id, loaded_at, {CLEAN_AMOUNT_SQL} AS amount FROM transaction_feed)
SELECT transaction_id, loaded_at, amount, ln(1.0 + (amount - (SELECT min(amount) FROM c))) AS amount_log FROM c
"""


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per value of product_category, channel_id, pricing_strategy and currency_code, ranked."""
    return profile.fraud_rate_by_category(read_feed(spark, data_dir))


_CATEGORY_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS category, fraud_result, ts FROM transaction_feed"
    for d in profile.CATEGORY_DIMENSIONS
)

FRAUD_RATE_BY_CATEGORY_SQL = f"""
WITH long AS ({_CATEGORY_LONG_SQL}),
agg AS (
  SELECT dimension, category, count(*) AS rows, count(fraud_result) AS labelled, avg(fraud_result) AS fraud_rate
  FROM long WHERE category IS NOT NULL GROUP BY dimension, category
)
SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY fraud_rate DESC NULLS LAST, category) AS INTEGER)
       AS rank
FROM agg
"""


PROVIDER_PRODUCT_DIMENSIONS = ["provider_id", "product_id"]


def fraud_rate_by_provider_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per payment provider and per product, each ranked highest first.

    Providers and products are finer than category and channel: a fraud
    pattern tied to one provider or one product shows here before it moves a
    category's rate.
    """
    return profile.fraud_rate_by_category(read_feed(spark, data_dir), PROVIDER_PRODUCT_DIMENSIONS)


FRAUD_RATE_BY_PROVIDER_PRODUCT_SQL = FRAUD_RATE_BY_CATEGORY_SQL.replace(
    _CATEGORY_LONG_SQL,
    "\nUNION ALL\n".join(
        f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS category, fraud_result, ts FROM transaction_feed"
        for d in PROVIDER_PRODUCT_DIMENSIONS
    ),
)


def fraud_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per country code, ranked highest first."""
    return profile.fraud_rate_by_value(read_feed(spark, data_dir), "country_code")


FRAUD_RATE_BY_COUNTRY_SQL = """
SELECT country_code, count(*) AS rows, count(fraud_result) AS labelled, avg(fraud_result) AS fraud_rate,
  CAST(row_number() OVER (ORDER BY avg(fraud_result) DESC NULLS LAST, country_code) AS INTEGER) AS rank
FROM transaction_feed WHERE country_code IS NOT NULL GROUP BY country_code
"""


def volume_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts by UTC hour and weekday."""
    return profile.volume_by_time(read_feed(spark, data_dir))


_TIME_LONG_SQL = f"""
SELECT 'hour' AS dimension, CAST({UTC_HOUR_SQL} AS VARCHAR) AS bucket, {UTC_HOUR_SQL} + 1 AS pos, fraud_result
FROM transaction_feed WHERE ts IS NOT NULL
UNION ALL
SELECT 'weekday', {UTC_DAY_NAME_SQL}, {UTC_WEEKDAY_SQL}, fraud_result FROM transaction_feed WHERE ts IS NOT NULL
"""

VOLUME_BY_TIME_SQL = f"""
SELECT dimension, bucket, CAST(pos AS INTEGER) AS pos, count(*) AS rows
FROM ({_TIME_LONG_SQL}) GROUP BY dimension, bucket, pos
"""


def fraud_rate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate by UTC hour and weekday."""
    return profile.fraud_rate_by_time(read_feed(spark, data_dir))


FRAUD_RATE_BY_TIME_SQL = f"""
SELECT dimension, bucket, CAST(pos AS INTEGER) AS pos, count(fraud_result) AS labelled, avg(fraud_result) AS fraud_rate
FROM ({_TIME_LONG_SQL}) GROUP BY dimension, bucket, pos
"""


def fraud_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate with a Wilson 95% interval per hour, weekday and category value."""
    return profile.fraud_rate_intervals(read_feed(spark, data_dir))


_Z = 1.959964
_Z2 = repr(_Z * _Z)
FRAUD_RATE_INTERVALS_SQL = f"""
WITH long AS (
  SELECT 'hour' AS dimension, CAST({UTC_HOUR_SQL} AS VARCHAR) AS bucket, fraud_result FROM transaction_feed
  UNION ALL SELECT 'weekday', {UTC_DAY_NAME_SQL}, fraud_result FROM transaction_feed
  UNION ALL {_CATEGORY_LONG_SQL.replace(", ts FROM", " FROM")}
),
agg AS (
  SELECT dimension, bucket, CAST(count(*) AS BIGINT) AS n, CAST(sum(fraud_result) AS BIGINT) AS frauds
  FROM long WHERE fraud_result IS NOT NULL AND bucket IS NOT NULL GROUP BY dimension, bucket
),
w AS (
  SELECT *, CAST(frauds AS DOUBLE) / CAST(n AS DOUBLE) AS p, CAST(n AS DOUBLE) AS nd,
         CAST('{_Z2}' AS DOUBLE) AS z2, CAST('{_Z!r}' AS DOUBLE) AS z
  FROM agg
)
SELECT dimension, bucket, n, frauds, CAST(frauds AS DOUBLE) / n AS rate,
  greatest(0.0, least(1.0, ((p + z2 / (2.0 * nd)) - z * sqrt(p * (1.0 - p) / nd + z2 / (4.0 * nd * nd)))
                           / (1.0 + z2 / nd))) AS lower,
  greatest(0.0, least(1.0, ((p + z2 / (2.0 * nd)) + z * sqrt(p * (1.0 - p) / nd + z2 / (4.0 * nd * nd)))
                           / (1.0 + z2 / nd))) AS upper
FROM w
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histogram of the signed amount."""
    return distributions.histogram(read_feed(spark, data_dir), "amount", 100)


def _histogram_sql(values_sql: str, bins: int = 100) -> str:
    return f"""
WITH v AS (SELECT x FROM ({values_sql}) WHERE x IS NOT NULL),
b AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v
),
c AS (
  SELECT CAST(least(floor((x - lo) / ((hi - lo) / {bins}.0)) + 1, {bins}) AS INTEGER) AS bin, count(*) AS rows
  FROM v, b GROUP BY 1
),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins + 1}))
SELECT g.bin, lo + CAST(g.bin - 1 AS DOUBLE) * ((hi - lo) / {bins}.0) AS lower,
       lo + CAST(g.bin AS DOUBLE) * ((hi - lo) / {bins}.0) AS upper, coalesce(c.rows, 0) AS rows
FROM g CROSS JOIN b LEFT JOIN c ON g.bin = c.bin
"""


AMOUNT_HISTOGRAM_SQL = _histogram_sql(f"SELECT {CLEAN_AMOUNT_SQL} AS x FROM transaction_feed")


def log_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histogram of the shifted log amount."""
    logs = profile.shifted_log_amount(read_feed(spark, data_dir))
    return distributions.histogram(logs, "amount_log", 100)


LOG_AMOUNT_HISTOGRAM_SQL = _histogram_sql(f"SELECT amount_log AS x FROM ({SHIFTED_LOG_AMOUNT_SQL})")


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of amount for fraudulent and genuine rows."""
    feed = read_feed(spark, data_dir)
    return distributions.box_stats(feed.where("fraud_result IS NOT NULL"), ["fraud_result"], "amount")


def box_stats_sql(values_sql: str, groups: str) -> str:
    return f"""
WITH v AS ({values_sql}),
q AS (
  SELECT {groups}, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY {groups}
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT {", ".join("f." + g.strip() for g in groups.split(","))}, n, q1, median, q3, iqr,
       min(x) FILTER (WHERE x >= lo_f) AS lower_whisker, max(x) FILTER (WHERE x <= hi_f) AS upper_whisker,
       count(*) FILTER (WHERE x < lo_f OR x > hi_f) AS outliers
FROM f JOIN v USING ({groups})
GROUP BY ALL
"""


AMOUNT_BOX_STATS_SQL = box_stats_sql(
    "SELECT fraud_result, amount AS x FROM transaction_feed "
    "WHERE fraud_result IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)",
    "fraud_result",
)


def kernel_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the shifted log amount on a 200-point grid."""
    logs = profile.shifted_log_amount(read_feed(spark, data_dir))
    return distributions.kernel_density(logs, [], "amount_log", points)


KERNEL_DENSITY_SQL = f"""
WITH v AS (SELECT amount_log AS x FROM ({SHIFTED_LOG_AMOUNT_SQL}) WHERE amount_log IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT *, sd * pow(CAST(n AS DOUBLE), -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(range AS INTEGER) AS point FROM range(1, 201))
SELECT g.point, lo + CAST(g.point - 1 AS DOUBLE) * (hi - lo) / 199.0 AS x,
       sum(exp(-0.5 * ((lo + CAST(g.point - 1 AS DOUBLE) * (hi - lo) / 199.0 - v.x) / h)
                    * ((lo + CAST(g.point - 1 AS DOUBLE) * (hi - lo) / 199.0 - v.x) / h)))
         / (n * h * sqrt(2 * pi())) AS density
FROM g CROSS JOIN p CROSS JOIN v
GROUP BY g.point, lo, hi, n, h
"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct customers per product category and channel."""
    return profile.approx_distinct_customers(read_feed(spark, data_dir))


def approx_amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount deciles per product category."""
    return profile.amount_deciles_by_category(read_feed(spark, data_dir))


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC delivery day: rows, distinct ids, repeats, late rows, missing times and worst delay."""
    return profile.delivery_quality(read_feed(spark, data_dir))


DELIVERY_QUALITY_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_us(loaded_at) // 86400000000 AS INTEGER) AS day,
       count(*) AS rows, count(DISTINCT transaction_id) AS distinct_ids,
       count(*) - count(DISTINCT transaction_id) AS repeated_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(ts) > 86400000000) AS late_rows,
       count(*) FILTER (WHERE ts IS NULL) AS missing_ts,
       max(epoch_us(loaded_at) - epoch_us(ts)) / 3600000000.0 AS max_delay_hours
FROM transaction_feed
GROUP BY 1
"""
