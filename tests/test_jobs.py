"""Job-level laws on the sf0.01 tables: merges, refreshes, round trips, clusters, models and streams."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from ledgerlens.operators import evaluate, features, models, segment, txn_model_inputs
from ledgerlens.plans import customer_jobs, prep_jobs
from ledgerlens.sources.tables import read_feed
from ledgerlens.sources.transactions import current_transactions
from ledgerlens.streaming import streams


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def _bag(df):
    """Rows as sortable tuples, NaN made comparable."""
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_current_transactions_keeps_latest_delivery(spark, sf001):
    feed = read_feed(spark, sf001)
    cur = current_transactions(feed)
    assert cur.count() == feed.select("transaction_id").distinct().count()
    latest = feed.groupBy("transaction_id").agg(F.max("loaded_at").alias("m"))
    assert cur.join(latest, "transaction_id").where(F.col("loaded_at") != F.col("m")).count() == 0


def test_upsert_is_idempotent_and_prefers_landing(spark, sf001):
    first = _bag(customer_jobs.upsert_transactions(spark, sf001))
    second = _bag(customer_jobs.upsert_transactions(spark, sf001))
    assert first == second
    accepted = customer_jobs.ingest_landing_files(spark, sf001).where("transaction_id IS NOT NULL")
    merged = customer_jobs.upsert_transactions(spark, sf001)
    landed_ids = accepted.select("transaction_id").distinct()
    assert merged.join(landed_ids, "transaction_id").where("source != 'landing'").count() == 0
    ids = read_feed(spark, sf001).select("transaction_id").union(landed_ids).distinct().count()
    assert merged.count() == ids


def test_refresh_equals_full_recompute(spark, sf001):
    refreshed = customer_jobs.refresh_customer_features(spark, sf001)
    merged = customer_jobs.upsert_transactions(spark, sf001)
    full = features.customer_features(merged)
    got, want = _rows(refreshed, "customer_id"), _rows(full, "customer_id")
    assert got.keys() == want.keys()
    for k, w in want.items():
        for c, v in w.items():
            g = got[k][c]
            if isinstance(v, float):
                assert math.isclose(g, v, rel_tol=1e-9, abs_tol=1e-9), (k, c)
            else:
                assert g == v, (k, c)


def test_export_csv_round_trip(spark, sf001):
    back = customer_jobs.export_features_csv(spark, sf001)
    orig = features.customer_features(read_feed(spark, sf001))
    assert _bag(back) == _bag(orig)


def test_kmeans_laws(spark, sf001):
    out = prep_jobs.kmeans_segments(spark, sf001).collect()
    pts = np.array([[r["recency_z"], r["frequency_z"], r["monetary_z"]] for r in out])
    lab = np.array([r["cluster"] for r in out])
    assert set(lab) == {0, 1, 2}
    cents = np.array([pts[lab == k].mean(axis=0) for k in range(3)])
    assert list(np.argsort(cents[:, 0])) == [0, 1, 2]
    d = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(lab)), lab]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_label_customers_flags_least_engaged(spark, sf001):
    labels = prep_jobs.label_customers(spark, sf001)
    prof = {r["cluster"]: r for r in segment.cluster_profile(labels).collect()}
    high = {r["cluster"] for r in labels.where("is_high_risk = 1").select("cluster").distinct().collect()}
    assert len(high) == 1
    (c,) = high
    assert prof[c]["recency"] == max(p["recency"] for p in prof.values())


def test_logistic_regression_matches_numpy_solution(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 3))
    y = (x @ np.array([1.5, -2.0, 0.5]) + 0.3 + rng.normal(size=400) > 0).astype(int)
    rows = [(f"c{i}", *map(float, x[i]), int(y[i])) for i in range(400)]
    df = spark.createDataFrame(rows, "customer_id string, a double, b double, c double, y int")
    model = models.fit_candidate(df, ["a", "b", "c"], "y", "logistic_regression")
    got = np.array([v for _, v in models.coefficients(model, ["a", "b", "c"])])
    n1 = y.sum()
    w = np.where(y == 1, 400 / (2 * n1), 400 / (2 * (400 - n1)))
    beta = np.zeros(4)
    xa = np.hstack([x, np.ones((400, 1))])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + np.r_[beta[:3], 0.0]
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + np.diag([1.0, 1.0, 1.0, 0.0])
        beta -= np.linalg.solve(hess, grad)
    assert np.allclose(got, beta, atol=1e-5)


def test_forest_learns_nonlinear_rule_and_reloads(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = rng.uniform(-1, 1, size=(600, 2))
    y = ((x[:, 0] * x[:, 1]) > 0).astype(int)
    df = spark.createDataFrame([(f"c{i}", float(a), float(b), int(t)) for i, ((a, b), t) in enumerate(zip(x, y))],
                               "customer_id string, a double, b double, y int")
    split = evaluate.stratified_split(df, "y")
    model = models.fit_candidate(split.where("split = 'train'"), ["a", "b"], "y", "random_forest")
    test = split.where("split = 'test'")
    auc = models.evaluate(model, test, "y").first()["roc_auc"]
    assert auc > 0.9
    path = str(tmp_path / "rf")
    models.save_pipeline(model, path)
    again = models.load_pipeline(path)
    a = _bag(models.score(model, test))
    b = _bag(models.score(again, test))
    assert a == b


def test_forest_averages_a_hundred_trees_grown_side_by_side(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_FOR_FORESTS", 200)
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, size=(200, 2))
    rows = [(i, float(a), float(b), int(a + b + e > 0)) for i, ((a, b), e) in enumerate(zip(x, rng.normal(0, 0.5, 200)))]
    table = spark.createDataFrame(rows, "n int, a double, b double, y int")
    model = models.fit_candidate(table, ["a", "b"], "y", "random_forest")
    forests = [s for s in model.stages if isinstance(s, RandomForestClassificationModel)]
    assert [f.getNumTrees for f in forests] == [10] * 10
    trees = [t.toDebugString.split("\n", 1)[1] for f in forests for t in f.trees]
    assert len(set(trees)) == 100
    first = model.stages[1].transform(table).first()
    each = [f.predictProbability(first["_features"])[1] for f in forests]
    found = models.score(model, table.where("n = 0"), ["n"]).first()
    assert found["probability"] == pytest.approx(sum(each) / 10)


def test_weight_of_evidence_sums_information_value(spark, sf001):
    woe = txn_model_inputs.weight_of_evidence(current_transactions(read_feed(spark, sf001)), ["channel_id"]).collect()
    iv = sum(r["iv_part"] for r in woe if r["iv_part"] is not None)
    assert all(math.isclose(r["information_value"], iv, rel_tol=1e-12) for r in woe)


def _stage(spark, df, order_col, parts=6):
    path = tempfile.mkdtemp(prefix="ledgerlens-arrivals-", dir=os.environ.get("TMPDIR", "/tmp"))
    target = os.path.join(path, "files")
    df.repartitionByRange(parts, order_col).write.parquet(target)
    return target, spark.read.parquet(target).schema


def test_feature_stream_equals_batch_and_survives_restart(spark, sf001):
    feed = read_feed(spark, sf001)
    src, schema = _stage(spark, feed, "loaded_at")
    out = tempfile.mkdtemp(prefix="ledgerlens-stream-")
    for _ in range(2):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        streams.start_customer_feature_stream(stream, out + "/state", out + "/ckpt")
    got = _rows(streams.features_from_stream_state(spark, out + "/state"), "customer_id")
    want = _rows(features.customer_features(feed), "customer_id")
    assert got.keys() == want.keys()
    for k, w in want.items():
        for c, v in w.items():
            g = got[k][c]
            if isinstance(v, float):
                assert math.isclose(g, v, rel_tol=1e-9, abs_tol=1e-6), (k, c, g, v)
            else:
                assert g == v, (k, c, g, v)


def test_update_sink_compaction_keeps_current_rows(spark, tmp_path):
    from ledgerlens.streaming import sinks

    path = str(tmp_path / "updates")
    schema = "k string, v bigint"
    sinks.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), path, 0)
    sinks.write_batch(spark.createDataFrame([("a", 2)], schema), path, 1)
    before = sorted(map(tuple, sinks.read_latest(spark, path, ["k"]).collect()))
    assert sinks.compact(spark, path, ["k"]) == 1
    sinks.write_batch(spark.createDataFrame([("b", 3), ("c", 1)], schema), path, 2)
    after = sorted(map(tuple, sinks.read_latest(spark, path, ["k"]).collect()))
    assert before == [("a", 2), ("b", 1)]
    assert after == [("a", 2), ("b", 3), ("c", 1)]


def test_refresh_reuses_stored_state_for_an_unchanged_feed(spark, sf001):
    from ledgerlens.plans.feed_state import ledger_name
    from ledgerlens.plans.io import latest_version

    first = _bag(customer_jobs.refresh_customer_features(spark, sf001))
    names = [ledger_name(sf001) + part for part in ("", "_transactions", "_customers")]
    stored = [latest_version(spark, name) for name in names]
    second = _bag(customer_jobs.refresh_customer_features(spark, sf001))
    assert first == second
    assert None not in stored and [latest_version(spark, name) for name in names] == stored
