"""The parts of a score add up to it, for every kind of model, on rows made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ledgerlens.operators import models
from ledgerlens.operators.explanations import Trees, explain_scores

FEATURES = ["late", "calm", "same"]


def explained(spark, path, kind, rows):
    table = spark.createDataFrame(rows, "customer_id string, late double, calm double, same double, label int")
    model = models.fit_candidate(table, FEATURES, "label", kind)
    models.save_pipeline(model, path)
    want = {r["customer_id"]: r["probability"] for r in models.score(model, table).collect()}
    found = {}
    for r in explain_scores(path, table, table, FEATURES).collect():
        found.setdefault(r["customer_id"], {})[r["feature"]] = r
    return want, found


@pytest.mark.parametrize("kind", models.CANDIDATES)
def test_parts_add_up_to_the_score(spark, tmp_path, kind):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        late, calm = rng.random(), rng.choice([0.0, 1.0, 2.0])
        rows.append((f"c{i}", late, calm, 7.0, int(late + 0.3 * calm + rng.gauss(0, 0.2) > 0.8)))
    rows += [("null", None, 1.0, 7.0, 0), ("copy", *rows[0][1:])]
    want, found = explained(spark, str(tmp_path / "model"), kind, rows)
    assert found.keys() == want.keys()
    for customer, parts in found.items():
        assert set(parts) == set(FEATURES)
        one = parts["late"]
        assert math.isclose(one["base_value"] + sum(p["contribution"] for p in parts.values()), one["score"], abs_tol=1e-6)
        assert one["risk_probability"] == pytest.approx(want[customer])
        odds = one["score"] if kind == "random_forest" else 1 / (1 + math.exp(-one["score"]))
        assert odds == pytest.approx(want[customer])
        assert parts["same"]["contribution"] == pytest.approx(0)
    assert [p["contribution"] for p in found["copy"].values()] == [p["contribution"] for p in found["c0"].values()]


def test_parts_add_up_over_several_forests(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "ROWS_FOR_FORESTS", 1)
    rng = random.Random(4)
    rows = [(f"c{i}", rng.random(), rng.random(), 7.0, int(rng.random() < 0.5)) for i in range(100)]
    want, found = explained(spark, str(tmp_path / "model"), "random_forest", rows)
    assert found.keys() == want.keys()
    for customer, parts in found.items():
        total = parts["late"]["base_value"] + sum(p["contribution"] for p in parts.values())
        assert total == pytest.approx(want[customer], abs=1e-6)


def test_each_split_counts_for_its_feature():
    # split on feature 1 at 5, then its lower side on feature 0 at 2; the second tree is a leaf
    trees = Trees(roots=np.array([0, 5]), feature=np.array([1, 0, -1, -1, -1, -1]), threshold=np.array([5.0, 2, 0, 0, 0, 0]),
                  left=np.array([1, 2, 0, 0, 0, 0]), right=np.array([4, 3, 0, 0, 0, 0]), value=np.array([0.5, 0.25, 0.0, 1.0, 0.75, 0.125]))
    assert trees.base == 0.625
    assert trees.contributions(np.array([[2.0, 5.0], [3.0, 5.0], [2.0, 5.1]])).tolist() == [[-0.25, -0.25], [0.75, -0.25], [0, 0.25]]
