"""One current score per request id, and which bodies count as JSON objects; requests are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import time

import pytest

from ledgerlens.operators import models
from ledgerlens.sources.requests import REQUEST_FIELDS, validate_requests
from ledgerlens.streaming import streams

START = dt.datetime(2025, 7, 1)
BODY = {name: 1.5 for name in REQUEST_FIELDS}


def test_which_bodies_are_objects(spark):
    good = json.dumps(BODY)
    rest = good[1:]
    cases = {
        good: None, f"\n {good}\t": None, '{"recency": "x", ' + rest: None, '{"note": "it\'s \\" fine ]", ' + rest: None,
        '{"other": 1, "other": {"a": 2, "a": 3}, ' + rest: None, '{"text": "' + "long " * 5000 + '", ' + rest: None,
        good.replace('"', "'"): "malformed_json", good + " x": "malformed_json", f"{good}, {good}": "malformed_json",
        good + "], [1": "malformed_json", good + ", 1], [1": "malformed_json", good[:-1]: "malformed_json", f"[{good}]": "malformed_json",
        '{"text": "line\nbreak", ' + rest: "malformed_json", "": "malformed_json", "7": "malformed_json", "{}": "missing:recency",
        '{"note": \'x\', ' + rest: "malformed_json"}
    rows = spark.createDataFrame([(i, START, body) for i, body in enumerate(cases)], "request_id long, received_at timestamp, body string")
    got = {r["body"]: r["reason"] for r in validate_requests(rows).collect()}
    # where a field occurs twice, the last one counts
    assert got == cases


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    rng = random.Random(1)
    rows = [(*[rng.random() for _ in REQUEST_FIELDS], i % 2) for i in range(40)]
    table = spark.createDataFrame(rows, ", ".join(f"{f} double" for f in REQUEST_FIELDS) + ", label int")
    path = str(tmp_path_factory.mktemp("model") / "scorer")
    models.save_pipeline(models.fit_candidate(table, REQUEST_FIELDS, "label", "logistic_regression"), path)
    return path


@pytest.mark.parametrize("seed", [1, 2])
def test_latest_accepted_request_counts_in_any_order_and_after_a_stop(spark, model_path, tmp_path, seed):
    rng = random.Random(seed)
    rows, want = [], {}
    for i in range(300):
        request_id, at = rng.randrange(60), START + dt.timedelta(seconds=i)
        accepted = rng.random() < 0.7
        body = BODY | {"recency": i / 100} if accepted else {"recency": 1}
        rows += [(request_id, at, json.dumps(body))] * rng.choice([1, 1, 2])
        if accepted:
            want[request_id] = (at, i / 100)
    rng.shuffle(rows)
    schema = "request_id long, received_at timestamp, body string"
    arrivals = str(tmp_path / "arrivals")
    for at in range(0, len(rows), 80):
        spark.createDataFrame(rows[at : at + 80], schema).coalesce(1).write.mode("append").parquet(arrivals)
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(arrivals)
    scores, checkpoint = str(tmp_path / "scores"), str(tmp_path / "checkpoint")
    query = streams.start_latest_score_stream(source, model_path, scores, checkpoint, wait=False)
    while query.isActive and query.lastProgress is None:
        time.sleep(0.05)
    query.stop()  # after the first of several files
    for _ in range(2):
        streams.start_latest_score_stream(source, model_path, scores, checkpoint)
    got = streams.latest_scores(spark, scores).collect()
    assert {r["request_id"]: r["received_at"] for r in got} == {k: at for k, (at, _) in want.items()} and len(got) == len(want)
    asked = spark.createDataFrame([(k, *(BODY | {"recency": x}).values()) for k, (_, x) in want.items()],
                                  "request_id long, " + ", ".join(f"{f} double" for f in REQUEST_FIELDS))
    alone = {r["request_id"]: r["probability"] for r in models.score(models.load_pipeline(model_path), asked, ["request_id"]).collect()}
    assert {r["request_id"]: r["risk_probability"] for r in got} == pytest.approx(alone)
