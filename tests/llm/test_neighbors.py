"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from assayer.llm import neighbors

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(vectors: dict, queries: list, k: int) -> dict:
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids])
    out = {}
    for q in queries:
        scores = matrix @ vectors[q]
        order = [i for i in np.lexsort((ids, -scores.round(12))) if ids[i] != q]
        out[q] = [int(ids[i]) for i in order[:k]]
    return out


def test_recall_and_order(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    data = (centres[rng.integers(0, 30, 4000)] + rng.normal(size=(4000, 16)) * 0.6).astype(np.float32)
    data[100:900] = data[100]  # a hot vector
    vectors = {i: v.astype(float) for i, v in enumerate(data)}
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    inf, nan = float("inf"), float("nan")
    rows += [(10000, None, None), (10020, [0.0] * 16, ""), (10040, [nan] * 16, ""), (10060, [inf] + [1.0] * 15, ""), (None, [1.0] * 16, "")]
    rows += [(10080, [None] + [1.0] * 15, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in neighbors.nearest_neighbors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = brute(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    recall = np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want])
    assert recall >= 0.9
    for q, ids in got.items():  # ties go to the smaller id
        same = [i for i in ids if 100 <= i < 900]
        assert same == [i for i in range(100, 900) if i != q][: len(same)]


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.5, 1.0], ""), (2, [0.5, 0.0], ""), (2, [0.5, 0.0], "")], SCHEMA)
    got = neighbors.nearest_neighbors(df, F.col("vec_id") % 20 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5), (0, 3, 2, 0.5)]
    assert neighbors.nearest_neighbors(df.limit(0), F.lit(True)).count() == 0


def test_many_blocks_and_repeated_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_BLOCK", 7)
    monkeypatch.setattr(neighbors, "_ROWS", 50)
    rng = np.random.default_rng(5)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(900, 6)))}
    rows = [(i, v.tolist(), "") for i, v in vectors.items()]
    df = spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<double>, score string")
    got = {}
    for r in neighbors.nearest_neighbors(df, F.col("vec_id") % 5 == 0, k=3, recall=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = brute(vectors | {900: vectors[0]}, range(0, 900, 5), 3)
    want = {q: [0 if i == 900 else i for i in ids if (q, i) != (0, 900)] for q, ids in want.items()}
    assert got.keys() == want.keys() and all(len(v) == 3 for v in got.values())
    share = np.mean([len(set(got[q]) & set(want[q])) / len(set(want[q])) for q in want])
    assert share > 0.98


def test_queries_visit_until_enough_rows_are_seen(spark):
    far = [(i, [float(i), 1.0], "") for i in range(1, 200)]
    df = spark.createDataFrame(far, SCHEMA)
    got = neighbors.nearest_neighbors(df, F.col("vec_id") % 20 == 0, recall=0.01).groupBy("query_id").count().collect()
    assert len(got) == 9 and all(r["count"] == 20 for r in got)
