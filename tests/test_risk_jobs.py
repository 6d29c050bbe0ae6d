"""Cleaned transactions, activity before each transaction, and the registered customer risk model."""

from __future__ import annotations

import datetime as dt

import pytest
from tests.conftest import assert_same_rows

from ledgerlens.operators import models
from ledgerlens.plans import risk_jobs
from ledgerlens.plans.io import read_written


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
@pytest.mark.parametrize("job, sql", [
    (risk_jobs.clean_transactions, risk_jobs.CLEAN_TRANSACTIONS_SQL),
    (risk_jobs.transaction_velocity, risk_jobs.TRANSACTION_VELOCITY_SQL),
    (risk_jobs.forward_training_table, risk_jobs.FORWARD_TRAINING_TABLE_SQL),
])
def test_jobs_equal_their_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_reasons_are_the_largest_contributions_above_zero(spark):
    rows = spark.createDataFrame([("ann", 3.0, 1.0), ("ben", 1.0, 5.0)], "customer_id string, late double, calm double")
    got = {tuple(r) for r in models.risk_reasons(rows, {"late": 2.0, "calm": -1.0}).collect()}
    assert got == {("ann", 1, "calm", 2.0), ("ann", 2, "late", 2.0)}


def test_leakage_shows_without_the_features_behind_the_label(spark, sf001):
    rows = {(r["setup"], r["model_type"]): r for r in risk_jobs.leakage_comparison(spark, sf001).collect()}
    assert len(rows) == 9
    for (setup, _), r in rows.items():
        assert r["features"] == (7 if setup == "without_rfm" else 10)
        assert all(0 <= r[m] <= 1 for m in ("accuracy", "precision", "recall", "f1_score", "roc_auc"))
        assert r["roc_auc"] >= 0.9 or setup != "all_features"
    best = lambda setup: max(r["roc_auc"] for (s, _), r in rows.items() if s == setup)
    assert best("all_features") > best("forward_label")
    recorded = read_written(spark, "risk_model_runs").where("experiment like 'leakage_without_rfm%'").collect()
    assert recorded and all(not set(r["model_features"]) & {"recency", "frequency", "monetary"} for r in recorded)
