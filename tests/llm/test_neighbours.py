"""Nearest neighbours against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from statwerk.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def _brute_force(ids, vectors, query, top):
    score = (vectors * vectors[query]).sum(axis=1)
    other = np.flatnonzero(np.arange(len(ids)) != query)
    return [int(ids[k]) for k in other[np.lexsort((ids[other], -score[other]))][:top]]


def test_recall_and_order_with_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ENTRIES", 300)  # several blocks, also for the copies
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", 40)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[200:700] = vectors[200]  # a third of all rows are copies
    odd = [(5001, None, "x"), (5002, [0.0] * 16, "x"), (5003, [float("nan")] * 16, "x"), (5004, [None] + [1.0] * 15, "x"),
           (5005, [float("inf")] * 16, "x"), (5000, [1.0] * 3, "x"), (None, [1.0] * 16, "x")]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + odd
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 20).collect()
    ids, exact = np.arange(1500), vectors.astype(float)
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == set(range(0, 1500, 20))
    hits = 0
    for query, got in by_query.items():
        assert [r["rank"] for r in got] == list(range(1, 21)) and query not in {r.vec_id for r in got}
        assert [(-r.score, r.vec_id) for r in got] == sorted((-r.score, r.vec_id) for r in got)
        assert np.allclose([r.score for r in got], exact[[r.vec_id for r in got]] @ exact[query], atol=1e-12)
        hits += len(set(_brute_force(ids, exact, query, 20)) & {r.vec_id for r in got})
    assert hits / (20 * len(by_query)) >= 0.9
    assert [r.vec_id for r in by_query[400]] == list(range(200, 220))


def test_stray_vectors_among_groups_of_copies_get_all_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(10, 16))[rng.integers(0, 10, 3000)]
    stray = rng.random(3000) < 0.03
    vectors[stray] = rng.normal(size=(stray.sum(), 16))
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    asked = [int(k) for k in np.flatnonzero(stray)] + [int(k) for k in np.flatnonzero(~stray)[:20]]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(asked), 20)
    assert {r.query_id: r["count"] for r in found.groupBy("query_id").count().collect()} == dict.fromkeys(asked, 20)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [0.5, 0.5], "x"), (3, [0.9, 0.0], "x")], SCHEMA)
    assert [(r.query_id, r["rank"], r.vec_id) for r in neighbours.nearest_neighbours(
        few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 3), (0, 2, 1)]
    assert neighbours.nearest_neighbours(few.limit(0), F.lit(True)).count() == 0


def test_cells_come_in_order_of_their_summed_products():
    rng = np.random.default_rng(4)
    index = neighbours.MultiIndex(rng.normal(size=(5, 3)), rng.normal(size=(4, 3)), 1.0)
    query = rng.normal(size=6)
    total = (index.first @ query[:3])[:, None] + (index.second @ query[3:])[None, :]
    assert index.visit(query, np.ones(20, int)) == np.argsort(-total.ravel()).tolist()
