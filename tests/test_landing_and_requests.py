"""Landing CSV parsing and request validation against plain-Python versions of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from ledgerlens.sources import requests

NULLS = {"NA", "N/A", "NaN", "null", "None", ""}
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INT = re.compile(r"[+-]?[0-9]+")


def _parse_time(text):
    for fmt, pat in (("%Y-%m-%dT%H:%M:%SZ", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z"),
                     ("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")):
        if re.fullmatch(pat, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def _convert(text, kind):
    if kind == "string":
        return text, True
    if kind == "double":
        if not DEC.fullmatch(text):
            return None, False
        v = float(text)
        return (v, True) if math.isfinite(v) else (None, False)
    if kind in ("int", "bigint"):
        if not INT.fullmatch(text):
            return None, False
        v = int(text)
        limit = 2**31 if kind == "int" else 2**63
        return (v, True) if -limit <= v < limit else (None, False)
    v = _parse_time(text)
    return v, v is not None


NUM = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def python_validate(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "malformed_json", None
    out = []
    for f in requests.REQUEST_FIELDS:
        v = obj.get(f)
        if v is None:
            return f"missing:{f}", None
        if isinstance(v, bool) or not isinstance(v, (int, float, str)):
            return f"invalid:{f}", None
        if isinstance(v, str):
            if not NUM.fullmatch(v):
                return f"invalid:{f}", None
            v = float(v.strip())
        v = float(v)
        if not math.isfinite(v):
            return f"invalid:{f}", None
        out.append(v)
    return None, out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requests_match_python_rules(spark, data_root, folder):
    path = os.path.join(data_root, folder, "score_requests.parquet")
    rows = pq.read_table(path).to_pylist()
    got = requests.validate_requests(spark.read.parquet(path)).collect()
    assert len(got) == len(rows)
    want = {}
    for r in rows:
        want.setdefault(r["request_id"], set()).add((r["body"],) + python_validate(r["body"])[:1])
    mismatches = []
    for g in got:
        reason, values = python_validate(g["body"])
        if g["reason"] != reason:
            mismatches.append((g["body"][:120], g["reason"], reason))
            continue
        if values is not None:
            assert [g[f] for f in requests.REQUEST_FIELDS] == values
    assert not mismatches, mismatches[:5]


def test_request_examples(spark):
    # Request bodies below are made up for the test.
    bodies = [
        '{"recency": "1.5", "frequency": 1, "monetary": 0, "avg_transaction_value": 0, "std_transaction_value": 0,'
        ' "num_unique_products": 0, "most_frequent_channel_app": 0, "most_frequent_channel_checkout": 1,'
        ' "most_frequent_channel_pay_later": 0, "most_frequent_channel_web": 0, "extra": "x"}',
        '{"recency": "abc"}',
        '{"frequency": 1}',
        '{"recency": 1',
        '[1, 2]',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id bigint, body string")
    got = {r["request_id"]: r for r in requests.validate_requests(df, keep=("request_id",)).collect()}
    assert got[0]["accepted"] and got[0]["recency"] == 1.5
    assert got[1]["reason"] == "invalid:recency"
    assert got[2]["reason"] == "missing:recency"
    assert got[3]["reason"] == "malformed_json"
    assert got[4]["reason"] == "malformed_json"


def test_bodies_must_hold_one_json_object_only(spark):
    # request bodies made up for this test
    good = json.dumps({name: 1 for name in requests.REQUEST_FIELDS})
    bodies = [good, good + " text", good + good, good + "," + good, good.replace('"', "'"), "[" + good + "]", "1", ""]
    df = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], "request_id long, received_at timestamp, body string")
    got = {r["request_id"]: r["reason"] for r in requests.validate_requests(df).collect()}
    assert got == {0: None} | {i: "malformed_json" for i in range(1, len(bodies))}
