"""Approximate reports stay within their stated error against exact computations."""

from __future__ import annotations

import bisect
import math

import pyarrow.parquet as pq
import pytest

from ledgerlens.plans import profile_jobs


def _feed_rows(data_root, folder):
    return pq.read_table(f"{data_root}/{folder}/transaction_feed.parquet").to_pylist()


def _clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def _rank_ok(sorted_vals, value, q, tol):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    target = q * n
    return value in set(sorted_vals[max(0, lo - 1):hi]) and (lo - tol * n - 1 <= target <= hi + tol * n + 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_numeric_summary_ranks(spark, data_root, folder):
    rows = _feed_rows(data_root, folder)
    got = {r["column_name"]: r for r in profile_jobs.approx_numeric_summary(spark, f"{data_root}/{folder}").collect()}
    for col in ("amount", "value", "pricing_strategy"):
        vals = sorted(v for v in (_clean(r[col]) for r in rows) if v is not None)
        g = got[col]
        assert g["count"] == len(vals)
        assert g["min"] == vals[0] and g["max"] == vals[-1]
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _rank_ok(vals, g[name], q, 0.001), (col, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_deciles_ranks(spark, data_root, folder):
    rows = _feed_rows(data_root, folder)
    by_cat = {}
    for r in rows:
        a = _clean(r["amount"])
        if r["product_category"] is not None and a is not None:
            by_cat.setdefault(r["product_category"], []).append(a)
    got = profile_jobs.approx_amount_quantiles_by_category(spark, f"{data_root}/{folder}").collect()
    assert {(r["category"], r["decile"]) for r in got} == {(c, d) for c in by_cat for d in range(1, 10)}
    for r in got:
        vals = sorted(by_cat[r["category"]])
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["amount"], r["decile"] / 10, 0.01), (r["category"], r["decile"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_customers(spark, data_root, folder):
    rows = _feed_rows(data_root, folder)
    exact = {}
    for r in rows:
        if r["customer_id"] is None:
            continue
        for dim in ("product_category", "channel_id"):
            if r[dim] is not None:
                rec = exact.setdefault((dim, r[dim]), [0, set()])
                rec[0] += 1
                rec[1].add(r["customer_id"])
    got = profile_jobs.approx_distinct_customers(spark, f"{data_root}/{folder}").collect()
    assert {(r["dimension"], r["category"]) for r in got} == set(exact)
    for r in got:
        n, custs = exact[(r["dimension"], r["category"])]
        assert r["rows"] == n
        if len(custs) < 100:
            assert r["customers"] == len(custs)
        else:
            assert abs(r["customers"] - len(custs)) <= 0.05 * len(custs)
