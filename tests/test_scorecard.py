"""The credit scorecard: bins, optimum, and scoring of new customers from the saved pipeline."""

from __future__ import annotations

import math

import numpy as np
import pytest
from tests.conftest import assert_same_rows

from ledgerlens.operators import models
from ledgerlens.plans import risk_jobs
from ledgerlens.plans.io import read_written
from ledgerlens.session import model_dir


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_bins_equal_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    card = risk_jobs.credit_scorecard(spark, data_dir)
    assert_same_rows(card.drop("coefficient", "log_odds"), risk_jobs.SCORECARD_BINS_SQL, data_dir)


def test_log_odds_add_up_to_the_score_and_are_optimal(spark, sf0001):
    card = {(r["attribute"], r["bin"]): r for r in risk_jobs.credit_scorecard(spark, sf0001).collect()}
    pipeline = models.load_pipeline(model_dir(spark, "credit_scorecard"))
    table = read_written(spark, "forward_training_table")
    encoder, intercept = pipeline.stages[0], pipeline.stages[-1].intercept
    edges = dict(zip(encoder.getInputCols(), encoder.getOrDefault("edges")))

    def row_of(customer, attribute):
        value = customer[attribute]
        name = "null" if value is None else value if edges[attribute] is None else str(1 + sum(e < value for e in edges[attribute]))
        return card[attribute, name]

    scores = {r["customer_id"]: r["probability"] for r in models.score(pipeline, table).collect()}
    customers = table.collect()
    woe = np.array([[row_of(c, a)["woe"] for a in risk_jobs.SCORECARD_ATTRIBUTES] for c in customers])
    label = np.array([c["is_high_risk"] for c in customers])
    added = [sum(row_of(c, a)["log_odds"] for a in risk_jobs.SCORECARD_ATTRIBUTES) for c in customers]
    for customer, log_odds in zip(customers, added):
        assert math.isclose(scores[customer["customer_id"]], 1 / (1 + math.exp(-intercept - log_odds)), rel_tol=1e-9)
    # at the optimum no direction improves the weighted objective
    weight = np.where(label == 1, len(label) / 2 / label.sum(), len(label) / 2 / (1 - label).sum())
    miss = weight * (np.array([scores[c["customer_id"]] for c in customers]) - label)
    coefficients = np.array([next(r["coefficient"] for (a, _), r in card.items() if a == name) for name in risk_jobs.SCORECARD_ATTRIBUTES])
    assert np.abs(miss @ woe + coefficients).max() < 1e-3 * len(label) and abs(miss.sum()) < 1e-3 * len(label)
