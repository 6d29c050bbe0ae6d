"""Credits paired with purchases, against serving them one after another."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from ledgerlens.operators.reversals import match_reversals
from ledgerlens.plans import customer_jobs

EPOCH = dt.datetime(1970, 1, 1)


def served_in_turn(rows):
    """{credit: (purchase, seconds)} for (id, account, amount, ts) rows."""
    rows = [r for r in rows if r[2] is not None and not math.isnan(r[2]) and r[2] != 0]
    usable = [r for r in rows if r[1] is not None and r[3] is not None and r[3] != EPOCH]
    open_, out = {}, {r[0]: (None, None) for r in rows if r[2] < 0}
    for i, account, amount, ts in usable:
        if amount > 0:
            open_.setdefault((account, amount), []).append((ts, i))
    for i, account, amount, ts in sorted((r for r in usable if r[2] < 0), key=lambda r: (r[3], r[0])):
        purchases = open_.get((account, -amount), [])
        earlier = [p for p in purchases if p[0] <= ts]
        if earlier:
            purchases.remove(max(earlier))
            out[i] = (max(earlier)[1], (ts - max(earlier)[0]) // dt.timedelta(seconds=1))
    return out


def test_made_up_accounts(spark):
    draw = random.Random(3)
    times = [None, EPOCH, *[dt.datetime(2025, 1, 1, 0, 0, s, 400_000 * (s % 3)) for s in range(40)]]
    rows = [(f"t{i}", draw.choice(["a", "a", "b", "A", None]), draw.choice([5.0, -5.0, -5.0, 7.5, -7.5, 0.0, None, math.nan]),
             draw.choice(times)) for i in range(1500)]
    got = match_reversals(spark.createDataFrame(rows, "transaction_id string, account_id string, amount double, ts timestamp"))
    assert {r[0]: tuple(r)[3:] for r in got.collect()} == served_in_turn(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_feed(spark, request, folder):
    current = customer_jobs.current_transactions(spark, request.getfixturevalue(folder))
    rows = [tuple(r) for r in current.select("transaction_id", "account_id", "amount", "ts").collect()]
    got = match_reversals(current).collect()
    want = served_in_turn(rows)
    assert len(got) == len(want) and {r[0]: tuple(r)[3:] for r in got} == want
    assert any(purchase for purchase, _ in want.values())
