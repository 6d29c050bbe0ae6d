"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import near_vectors, vector_search

SCHEMA = "vec_id long, embedding array<double>, id string, score int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], SCHEMA)


def odd_vectors(rng, n, width):
    """Whole-number vectors with ties, copies and unusable rows."""
    rows = [(i, [float(x) for x in rng.integers(-3, 4, width)]) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(40)]
    return rows, [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * width), (1003, [float("inf")] * width)]


def test_segment_statistics_bound_the_inner_product():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(50, 12)), rng.normal(size=(60, 12))
    for segments in (1, 3, 12, 40):
        bound = vector_search.segment_statistics(a, segments) @ vector_search.segment_statistics(b, segments).T
        assert (bound >= a @ b.T - 1e-9).all()


def test_top_k_equals_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 64)
    usable, unusable = odd_vectors(np.random.default_rng(2), 200, 6)
    table = frame(spark, usable + unusable)
    got = [tuple(r) for r in vector_search.top_k(table.where("vec_id % 7 = 0"), table, 5).collect()]
    want = []
    for q, query in usable:
        if q % 7 == 0:
            others = sorted((-float(np.dot(query, v)), i) for i, v in usable if i != q)[:5]
            want += [(q, rank, i, -score) for rank, (score, i) in enumerate(others, 1)]
    assert sorted(got) == sorted(want)


def test_top_k_with_few_or_no_rows(spark):
    assert vector_search.top_k(frame(spark, []), frame(spark, []), 3).count() == 0
    two = frame(spark, [(1, [1.0]), (2, [2.0])])
    assert sorted(tuple(r) for r in vector_search.top_k(two, two, 3).collect()) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]


def test_near_vectors_find_groups(spark, monkeypatch):
    for name, value in (("LEAF_ROWS", 60), ("BLOCK_ROWS", 50)):
        monkeypatch.setattr(near_vectors, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    points = np.concatenate([centres + rng.normal(scale=0.08, size=centres.shape) for _ in range(10)])
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(400 + i, points[0].tolist()) for i in range(30)]
    unusable = [(900, [0.0] * 16), (901, None), (902, [float("nan")] * 16)]
    got = {r["vec_id"]: r for r in near_vectors.near_duplicates(frame(spark, rows + unusable)).collect()}
    vectors = np.array([v for _, v in rows])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    found = sum(got[i]["n_links"] for i, _ in rows)
    assert 0.98 * linked.sum() <= found <= linked.sum()
    for i, _ in rows:
        assert got[i]["n_links"] <= linked[i].sum()
        assert got[i]["component_id"] == (i % 40 if i < 400 else 0)
        assert got[i]["kept"] == (got[i]["component_id"] == i)
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, _ in unusable)


def test_near_vectors_keep_the_links_of_a_large_group(spark, monkeypatch):
    for name, value in (("LEAF_ROWS", 64), ("BLOCK_ROWS", 100)):
        monkeypatch.setattr(near_vectors, name, value)
    rng = np.random.default_rng(4)
    group = rng.normal(size=64) + rng.normal(scale=0.29, size=(1000, 64))  # mean cosine about 0.92
    vectors = np.concatenate([group, rng.normal(size=(2000, 64))])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    got = {r["vec_id"]: r for r in near_vectors.near_duplicates(frame(spark, [(i, v.tolist()) for i, v in enumerate(vectors)])).collect()}
    assert [got[i]["n_links"] for i in range(3000)] == linked.sum(1).tolist()
    assert [got[i]["component_id"] for i in range(3000)] == [0] * 1000 + list(range(1000, 3000))


def test_pairs_at_the_threshold_meet_in_deep_trees():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(8000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = near_vectors.grow_forest(points, 16, 0.9, 0.999)
    side = rng.normal(size=points.shape)
    side -= (side * points).sum(1, keepdims=True) * points
    others = 0.9 * points + np.sqrt(0.19) * side / np.linalg.norm(side, axis=1, keepdims=True)
    met = set()
    for tree in forest:
        a, b = (set(zip(*map(np.ndarray.tolist, near_vectors.leaves_of(tree, x)))) for x in (points, others))
        met |= {row for row, _ in a & b}
    assert len(met) >= 0.997 * len(points)


def test_near_vectors_of_an_empty_table(spark):
    assert near_vectors.near_duplicates(frame(spark, [])).count() == 0


@pytest.mark.parametrize("links", [[], [(2, 1), (3, 2), (5, 4)], [(i, i - 1) for i in range(1, 40)], [(9, 9)]])
def test_components(spark, links):
    from ledgerlens.llm.components import connected_components

    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {}
    for a, b in links:
        if a != b:
            low = min(want.get(a, a), want.get(b, b))
            want = {n: low if c in (want.get(a, a), want.get(b, b)) else c for n, c in (want | {a: want.get(a, a), b: want.get(b, b)}).items()}
    assert got == want


def test_search_of_clusters_computes_few_products(monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(20, 64))
    vectors = np.floor(64 * (centres[rng.integers(0, 20, 6000)] + 0.2 * rng.normal(size=(6000, 64))))
    vectors[100:130] = vectors[99]  # ties
    ids = np.arange(6000)
    computed = []

    def counted(queries, rows):
        computed.append(len(queries) * len(rows))
        return queries @ rows.T

    monkeypatch.setattr(vector_search, "products", counted)
    query, row, score = vector_search.best_in_block(ids[::20], vectors[::20], ids, vectors, 20)
    everything = vectors[::20] @ vectors.T
    everything[np.arange(300), ids[::20]] = -np.inf
    least = np.sort(everything, axis=1)[:, -20]
    want = {(q * 20, r): everything[q, r] for q, r in zip(*np.nonzero(everything >= least[:, None]))}
    assert dict(zip(zip(query.tolist(), row.tolist()), score)) == want
    assert sum(computed) < 0.25 * everything.size
