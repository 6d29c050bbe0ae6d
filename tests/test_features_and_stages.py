"""Customer features, preprocessing stages and segment operators on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ledgerlens.operators import distributions, evaluate, features, profile, segment
from ledgerlens.operators.preprocess import (
    DropColumns,
    MedianImputer,
    ModeImputer,
    OneHotEncoderStage,
    ZScoreScaler,
)

NOW = dt.datetime(2024, 2, 1, 12, 0, 0)
TX_SCHEMA = "transaction_id string, customer_id string, ts timestamp, value bigint, product_category string, channel_id string"


@pytest.fixture()
def purchases(spark):
    at = lambda month, day, hour, minute: dt.datetime(2025, month, day, hour, minute)
    rows = [
        ("P1", "ann", at(3, 1, 8, 30), 40, "food", "ussd"),
        ("P2", "ann", at(3, 4, 20, 15), 60, "rent", "ussd"),
        ("P3", "ann", at(3, 6, 6, 0), 20, "food", "app"),
        ("P4", "ben", at(3, 6, 22, 0), 900, "rent", "app"),
        ("P5", "cat", at(2, 10, 23, 59), 7, "food", "web"),
        ("P6", "cat", at(2, 11, 0, 1), 9, "toys", "web"),
    ]
    return spark.createDataFrame(rows, TX_SCHEMA)


def test_one_row_of_features_per_customer(purchases):
    out = features.customer_features(purchases)
    assert out.columns == features.CUSTOMER_FEATURE_COLUMNS
    got = {r["customer_id"]: r.asDict() for r in out.collect()}
    # the snapshot is one day after the last purchase: 7 March, 22:00
    want = {
        "ann": (1, 3, 120, 40.0, 20.0, 2, "ussd"),
        "ben": (1, 1, 900, 900.0, 0.0, 1, "app"),
        "cat": (24, 2, 16, 8.0, math.sqrt(2), 2, "web"),
    }
    names = ["recency", "frequency", "monetary", "avg_transaction_value", "std_transaction_value",
             "num_unique_products", "most_frequent_channel"]
    assert got.keys() == want.keys()
    for customer, values in want.items():
        for name, value in zip(names, values):
            assert got[customer][name] == (pytest.approx(value) if isinstance(value, float) else value), (customer, name)


def test_recency_counts_whole_24_hour_periods(spark):
    rows = [("a", "X", dt.datetime(2024, 1, 1, 23, 0), 1, "p", "c"),
            ("b", "Y", dt.datetime(2024, 1, 2, 1, 0), 1, "p", "c")]
    got = {r["customer_id"]: r["recency"] for r in features.customer_features(spark.createDataFrame(rows, TX_SCHEMA)).collect()}
    # Snapshot is 2024-01-03 01:00; X's last row is 26 hours earlier.
    assert got == {"X": 1, "Y": 1}


def test_null_customer_sets_snapshot_but_gives_no_row(spark):
    rows = [("a", "X", dt.datetime(2024, 1, 1), 1, "p", "c"), ("b", None, dt.datetime(2024, 1, 11), 1, "p", "c")]
    out = features.customer_features(spark.createDataFrame(rows, TX_SCHEMA)).collect()
    assert [(r["customer_id"], r["recency"]) for r in out] == [("X", 11)]


def test_all_null_values_and_mode_ties(spark):
    rows = [("a", "X", NOW, None, "p", "b"), ("b", "X", NOW, None, "p", "a"), ("c", "X", NOW, None, "p", "c"),
            ("d", "X", NOW, None, "p", "c"), ("e", "X", NOW, None, "p", "a"), ("f", "X", NOW, None, "p", None),
            ("g", "X", NOW, None, "p", None), ("h", "X", NOW, None, "p", None)]
    r = features.customer_features(spark.createDataFrame(rows, TX_SCHEMA)).first()
    assert r["monetary"] == 0 and r["avg_transaction_value"] is None and r["std_transaction_value"] == 0.0
    assert r["most_frequent_channel"] == "a"


def test_median_imputer_interpolates_and_survives_save(spark, tmp_path):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    model = MedianImputer(inputCols=["x"]).fit(df)
    assert model.medians() == [2.5]
    out = sorted(r["x"] for r in model.transform(df).collect())
    assert out == [1.0, 2.0, 2.5, 3.0, 10.0]
    path = str(tmp_path / "imputer")
    model.write().overwrite().save(path)
    loaded = type(model).load(path)
    assert loaded.medians() == [2.5]


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = profile.numeric_summary(df, ["x"]).first()
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 4.75)


def test_scaler_uses_population_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    model = ZScoreScaler(inputCols=["x"]).fit(df)
    assert math.isclose(model.getOrDefault("scales")[0], 3.535534, rel_tol=1e-6)
    const = ZScoreScaler(inputCols=["x"]).fit(spark.createDataFrame([(4.0,), (4.0,)], "x double"))
    assert const.getOrDefault("scales") == [1.0]


def test_one_hot_unseen_value_gives_zeros(spark, tmp_path):
    fit = spark.createDataFrame([("b",), ("b",), ("a",)], "c string")
    model = OneHotEncoderStage(inputCol="c").fit(fit)
    apply = spark.createDataFrame([("a",), ("b",), ("z",)], "c string")
    got = [(r["c_a"], r["c_b"]) for r in model.transform(apply).orderBy("c_a", "c_b").collect()]
    assert sorted(got) == [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0)]
    path = str(tmp_path / "onehot")
    PipelineModel(stages=[model]).write().overwrite().save(path)
    assert PipelineModel.load(path).stages[0].getOrDefault("categories") == ["a", "b"]


def test_mode_imputer_flags_imputed(spark):
    df = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "c string")
    out = ModeImputer(inputCols=["c"], indicatorSuffix="_imputed").fit(df).transform(df).collect()
    assert sorted((r["c"], r["c_imputed"]) for r in out) == [("x", False), ("y", False), ("y", False), ("y", True)]


def test_drop_columns_rejects_unknown(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert DropColumns(columns=["a"]).transform(df).columns == ["b"]
    with pytest.raises(ValueError):
        DropColumns(columns=["zz"]).transform(df)


def test_average_ranks_and_both_rules(spark):
    prof = spark.createDataFrame(
        [(0, 80.0, 2.0, 100.0), (1, 30.0, 10.0, 1000.0), (2, 5.0, 200.0, 90000.0)],
        "cluster int, recency double, frequency double, monetary double",
    )
    scores = {r["cluster"]: r["risk_score"] for r in segment.cluster_rank_scores(prof).collect()}
    assert scores == {0: 3.0, 1: 6.0, 2: 9.0}
    picked = {r["rule"]: r["cluster"] for r in segment.risk_cluster(segment.cluster_rank_scores(prof)).collect()}
    assert picked == {"least_engaged": 0, "most_engaged": 2}
    ties = spark.createDataFrame([(0, 1.0, 1.0, 1.0), (1, 1.0, 1.0, 1.0), (2, 5.0, 5.0, 5.0)],
                                 "cluster int, recency double, frequency double, monetary double")
    f_ranks = sorted(r["f_rank"] for r in segment.cluster_rank_scores(ties).collect())
    assert f_ranks == [1.5, 1.5, 3.0]


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in profile.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None and got[("a", "a")] == 1.0


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (2.5,), (5.0,), (10.0,)], "x double")
    got = [r["rows"] for r in distributions.histogram(df, "x", 4).orderBy("bin").collect()]
    assert got == [1, 1, 1, 1]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = distributions.histogram(const, "x", 10).collect()
    assert sum(r["rows"] for r in rows) == 2 and len(rows) == 10


def test_box_whiskers_use_observed_values(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", 3.0), ("g", 10.0)], "g string, v double")
    r = distributions.box_stats(df, ["g"], "v").first()
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 3.0, 1)


def test_kernel_density_integrates_to_about_one(spark):
    import random

    rng = random.Random(1)
    df = spark.createDataFrame([(rng.gauss(0, 1),) for _ in range(500)], "v double")
    rows = distributions.kernel_density(df, [], "v", 200).orderBy("point").collect()
    step = rows[1]["x"] - rows[0]["x"]
    assert 0.9 < sum(r["density"] for r in rows) * step < 1.01


def test_stratified_split_sizes(spark):
    df = spark.createDataFrame([(f"c{i}", 1 if i < 10 else 0) for i in range(100)], "customer_id string, y int")
    split = evaluate.stratified_split(df, "y")
    counts = {(r["y"], r["split"]): r["n"] for r in split.groupBy("y", "split").agg(F.count("*").alias("n")).collect()}
    assert counts[(0, "test")] == 18 and counts[(1, "test")] == 2
    again = evaluate.stratified_split(df.repartition(7), "y")
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    with pytest.raises(ValueError):
        evaluate.stratified_split(spark.createDataFrame([("a", 1), ("b", 0), ("c", 0)], "customer_id string, y int"), "y")


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 72 + [(1,)] * 8, "y int")
    got = {r["y"]: r["weight"] for r in evaluate.class_weights(df, "y").collect()}
    assert math.isclose(got[0], 0.555556, rel_tol=1e-5) and got[1] == 5.0


def test_roc_auc_example_and_zero_division(spark):
    pairs = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.3), (0, 0.1)]
    df = spark.createDataFrame(pairs, "y int, s double")
    assert math.isclose(evaluate.roc_auc(df, "y", "s").first()["roc_auc"], 0.833333, rel_tol=1e-5)
    none_positive = df.withColumn("p", F.lit(0))
    m = evaluate.binary_metrics(none_positive, "y", "p", "s").first()
    assert (m["precision"], m["recall"], m["f1_score"]) == (0.0, 0.0, 0.0)


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from ledgerlens.plans import customer_jobs, profile_jobs

    def snapshot():
        feats = sorted(map(tuple, customer_jobs.rfm(spark, sf001).collect()))
        parts = sorted(map(tuple, profile_jobs.volume_by_time(spark, sf001).collect()))
        days = sorted(map(tuple, profile_jobs.missing_map(spark, sf001).where("column_name = 'ts'").collect()),
                      key=repr)
        return feats, parts, days

    before = snapshot()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_csv_read_binds_by_header_and_infers(spark, tmp_path):
    from ledgerlens.sources import csv_io

    path = str(tmp_path / "csv")
    df = spark.createDataFrame([("x", 1, 2.5), ("y", None, None)], "name string, n int, v double")
    df.select("v", "name", "n").write.option("header", True).csv(path)
    back = csv_io.read_csv_by_header(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    inferred = csv_io.read_csv_by_header(spark, path)
    assert dict(inferred.dtypes)["n"] == "int"


def test_exact_quantiles_equal_the_one_pass_percentile(spark):
    import random

    from ledgerlens.operators.ordering import exact_quantiles

    rng = random.Random(5)
    rows = [("a", float(rng.randint(0, 40))) for _ in range(3000)] + [("b", rng.gauss(0, 1)) for _ in range(2000)]
    rows += [("c", 7.0), ("d", 1.0), ("d", 2.0), ("d", 3.0), ("d", 10.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    got = {r["g"]: (r["n"], r["_q"]) for r in exact_quantiles(df, ["g"], "v", qs, buckets=8).collect()}
    one_pass = df.where("v IS NOT NULL").groupBy("g").agg(F.count("v").alias("n"), F.percentile("v", qs).alias("q"))
    for row in one_pass.collect():
        assert got[row["g"]][0] == row["n"] and got[row["g"]][1] == pytest.approx(row["q"])


def test_one_hot_tells_categories_apart_that_differ_in_case(spark):
    df = spark.createDataFrame([("App",), ("app",), (None,)], "c string")
    model = OneHotEncoderStage(inputCol="c").fit(df)
    assert model.getOrDefault("categories") == ["App", "app"]
    rows = model.transform(df).collect()
    assert [tuple(r) for r in rows] == [(1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]


def test_split_needs_two_members_per_class(spark):
    df = spark.createDataFrame([(str(i), int(i == 0)) for i in range(10)], "customer_id string, y int")
    with pytest.raises(ValueError, match="fewer than two"):
        evaluate.stratified_split(df, "y")


def test_csv_round_trip_keeps_every_character(spark, tmp_path):
    from ledgerlens.sources import csv_io

    texts = [" lead", "trail ", "", None, 'say "hi"', "back\\slash", "two\nlines", "a,b", "\t"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    csv_io.write_csv(df, str(tmp_path / "csv"))
    back = csv_io.read_csv_by_header(spark, str(tmp_path / "csv"), df.schema)
    assert dict(map(tuple, back.collect())) == dict(enumerate(texts))


def test_forest_does_not_depend_on_row_order(spark):
    import random

    from ledgerlens.operators import models

    rng = random.Random(3)
    rows = [(rng.random(), rng.random()) for _ in range(300)]
    rows = [(a, b, int(a + b + rng.gauss(0, 0.2) > 1)) for a, b in rows]
    frame = lambda r, n: spark.createDataFrame(r, "a double, b double, y int").repartition(n)
    test = spark.createDataFrame(rows[:40], "a double, b double, y int")
    scores = []
    for order, parts in ((rows, 2), (rows[::-1], 5)):
        model = models.fit_candidate(frame(order, parts), ["a", "b"], "y", "random_forest")
        scores.append([r["probability"] for r in models.score(model, test, keep=["a"]).orderBy("a").collect()])
    assert scores[0] == scores[1]


def test_resumed_stages_belong_to_one_feed(spark, sf0001, sf001):
    from ledgerlens.plans.customer_jobs import feed_fingerprint
    from ledgerlens.sources.tables import read_feed

    small, again, large = (feed_fingerprint(spark, read_feed(spark, d)) for d in (sf0001, sf0001, sf001))
    assert small == again != large


def test_kmeans_needs_enough_customers(spark):
    rows = spark.createDataFrame([("a", 1, 1, 1), ("b", 2, 2, 2)], "customer_id string, recency int, frequency bigint, monetary bigint")
    with pytest.raises(ValueError):
        segment.kmeans_segments(rows)
