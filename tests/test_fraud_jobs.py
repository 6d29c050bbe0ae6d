"""The fraud screen: training, screening without fitting, and cut-offs; positions found by counting."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators import txn_model_inputs as tmi
from ledgerlens.operators.ordering import integer_at_rank


@pytest.mark.parametrize("bits", [8, 16])
def test_position_without_sorting(spark, bits):
    draw = random.Random(1)
    values = [7] * 300 + [draw.randint(-(10**6), 10**6) for _ in range(200)] + [-(2**63), 2**63 - 1]
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "v bigint").repartition(5).cache()
    for rank in (1, 2, 150, 250, 400, len(values)):
        assert integer_at_rank(rows, F.col("v"), rank, bits) == sorted(values)[rank - 1]
    with pytest.raises(ValueError):
        integer_at_rank(rows, F.col("v"), len(values) + 1, bits)


def test_rebalancing_does_not_depend_on_storage(spark):
    rows = spark.createDataFrame([(f"t{i}", int(i % 100 == 0)) for i in range(20_000)], "transaction_id string, fraud_result int")
    first, second = (
        tmi.repeatable_rebalance(r).groupBy("transaction_id", "fraud_result").count()
        for r in (rows.repartition(3), rows.orderBy(F.desc("transaction_id"))))
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    sizes = {r[0]: r[1] for r in first.groupBy("fraud_result").agg(F.sum("count")).collect()}
    assert sizes[1] == 2000 and abs(sizes[0] - 2000) < 150
    with pytest.raises(ValueError):
        tmi.repeatable_rebalance(rows.where("fraud_result = 0"))
