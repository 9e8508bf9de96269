"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import math

import numpy as np

from transitlens.llm.near_vectors import build_index, search

SCHEMA = "id long, vec array<float>, label string"


def test_most_of_the_true_neighbours_are_found(spark):
    """Small regions and few neighbours, so that the rounds have work to do; lengths differ by half, and one vector has many copies."""
    pick = np.random.default_rng(2)
    x = pick.normal(size=(1500, 8))
    x = (x / np.linalg.norm(x, axis=1, keepdims=True) * pick.uniform(0.8, 1.2, size=(1500, 1))).astype(np.float32)
    x[900:1200] = x[7]
    vectors = spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(x)], SCHEMA).repartition(5)
    index = build_index(vectors, k=12, copies=11, near=2, region_size=60)
    found = search(index, vectors.where("id % 10 = 0"), k=10, beam=60).collect()
    exact = x.astype(float) @ x.T.astype(float)
    hits = 0
    for query in range(0, 1500, 10):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert query not in {r.id for r in mine}
        assert all(math.isclose(r.score, exact[query, r.id], rel_tol=1e-12) for r in mine)
        assert [(-r.score, r.id) for r in mine] == sorted((-r.score, r.id) for r in mine)
        others = np.delete(np.arange(1500), query)
        bound = np.sort(exact[query, others])[-10]
        hits += sum(r.score >= bound - 1e-9 for r in mine)
    assert hits / 1500 > 0.95


def test_no_near_vector_is_missed_when_lengths_differ_much(spark):
    """The nearest are few long vectors, which lie far from each other; some score the same."""
    pick = np.random.default_rng(3)
    x = pick.normal(size=(1200, 16)) * pick.lognormal(0, 1, size=(1200, 1))
    x[5:1200:3] = np.rint(x[5:1200:3])
    x = x.astype(np.float32)
    vectors = spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(x)], SCHEMA).repartition(5)
    found = search(build_index(vectors, k=12, near=2, region_size=60), vectors.where("id % 40 = 0"), k=10).collect()
    exact = x.astype(float) @ x.T.astype(float)
    usable = np.flatnonzero((x != 0).any(axis=1))
    for query in range(0, 1200, 40):
        others = usable[usable != query]
        best = others[np.lexsort((others, -exact[query, others]))][:10]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r.id for r in mine] == (best.tolist() if query in usable else [])   # some are rounded to zero


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [0.0, 0.0], "a"), (3, None, "a"), (4, [1.0, None], "a"), (5, [float("nan"), 1.0], "a"),
            (6, [2.0, 1.0], "a"), (7, [1.0, 0.0], "a"), (8, [float("inf"), 1.0], "a"), (7, [1.0, 0.0], "b")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = search(build_index(vectors), vectors).distinct().collect()
    assert {(r.query_id, r["rank"], r.id, r.score) for r in found} == {
        (1, 1, 6, 2.0), (1, 2, 7, 1.0), (6, 1, 1, 2.0), (6, 2, 7, 2.0), (7, 1, 6, 2.0), (7, 2, 1, 1.0)}


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, [1.0], "a")], SCHEMA)
    assert search(build_index(none), one).count() == 0
    assert search(build_index(one), one).count() == 0
    assert search(build_index(one), none).count() == 0
