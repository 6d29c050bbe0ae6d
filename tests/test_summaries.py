"""Quartiles from stored daily summaries, and customers shared between categories."""

from __future__ import annotations

import datetime as dt

import pytest
from tests.conftest import duckdb_rows

from ledgerlens.operators import sketches
from ledgerlens.plans import risk_jobs, summary_jobs
from ledgerlens.plans.io import read_written

VALUES_SQL = """
SELECT p, CAST(date_trunc(p, timezone('UTC', ts)) AS DATE) AS d, list_sort(list(value))
FROM transaction_feed, (VALUES ('day'), ('week'), ('month')) t(p)
WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_quartiles_hold_their_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {(p, d): v for p, d, v in duckdb_rows(VALUES_SQL.replace("timezone('UTC', ts)", "ts::TIMESTAMP"), data_dir)[1]}
    got = {(r["period"], r["period_start"]): r for r in summary_jobs.value_quartiles_by_period(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, r in got.items():
        values = want[key]
        assert (r["count"], r["min_value"], r["max_value"]) == (len(values), values[0], values[-1])
        for name, q in sketches.QUARTILES.items():
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            allowed = 0.01 * len(values) + 1
            assert ranks and ranks[0] - allowed <= q * len(values) <= ranks[-1] + allowed


def test_only_new_files_are_read(spark, tmp_path):
    path = str(tmp_path / "feed")

    def deliver(day, *values):
        rows = [(dt.datetime(2025, 3, day, 12), v) for v in values]
        spark.createDataFrame(rows, "ts timestamp, value bigint").coalesce(1).write.mode("append").parquet(path)

    def refreshed():
        days = summary_jobs.refresh_daily_summaries(spark, spark.read.parquet(path))
        return {r["day"].day: (r["count"], r["min_value"], r["max_value"]) for r in days.collect()}

    deliver(1, 5, 7)
    assert refreshed() == {1: (2, 5, 7)}
    first = read_written(spark, summary_jobs.PARTS).first()
    deliver(1, 9)
    deliver(2, 1)
    assert refreshed() == {1: (3, 5, 9), 2: (1, 1, 1)} == refreshed()
    assert first in read_written(spark, summary_jobs.PARTS).collect()  # kept as it was, not summarized again
    (tmp_path / "feed" / first["file_path"].rsplit("/", 1)[1]).unlink()
    assert refreshed() == {1: (1, 9, 9), 2: (1, 1, 1)}


OVERLAP_SQL = f"""
WITH c AS (SELECT DISTINCT product_category AS g, customer_id AS m FROM ({risk_jobs.CLEAN_TRANSACTIONS_SQL})
           WHERE product_category IS NOT NULL AND customer_id IS NOT NULL),
n AS (SELECT g, count(*) AS n FROM c GROUP BY g)
SELECT a.g, b.g, a.n, b.n, (SELECT count(*) FROM c x JOIN c y USING (m) WHERE x.g = a.g AND y.g = b.g)
FROM n a JOIN n b ON a.g < b.g
"""


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_shared_customers_within_the_stated_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {tuple(r[:2]): r[2:] for r in duckdb_rows(OVERLAP_SQL, data_dir)[1]}
    got = {tuple(r[:2]): tuple(r[2:]) for r in summary_jobs.category_customer_overlap(spark, data_dir).collect()}
    assert set(got) == set(want)
    for pair, (a, b, both) in want.items():
        either = a + b - both
        assert got[pair] == (a, b, both) if either < 1000 else all(
            abs(x - y) <= 0.05 * size for x, y, size in zip(got[pair], (a, b, both), (a, b, either)))


def test_sharing_counts_members_once(spark):
    many = [(g, f"m{i}") for g, ids in (("x", range(60_000)), ("y", range(40_000, 90_000))) for i in ids]
    rows = spark.createDataFrame(many + [("z", ""), ("z", ""), ("Z", ""), ("z", None), (None, "m1")], "g string, m string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in sketches.shared_members(rows, "g", "m").collect()}
    assert got["Z", "z"] == (1, 1, 1) and len(got) == 6
    assert got["x", "y"] == pytest.approx((60_000, 50_000, 20_000), abs=2500)
