"""Nearest neighbours against a direct computation, with odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gridmargin.llm import neighbours
from gridmargin.llm.neighbours import nearest_neighbours


def test_neighbours_match_direct_cosines(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[40:60] = vectors[0]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(1000 + 10 * i, v, "x") for i, v in enumerate(odd)]
    rows += [(2000, [1.0, 2.0], "x"), (2001, [2.0, 4.0], "x"), (None, [1.0] * 16, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    for q in range(0, 300, 10):
        cosines = (vectors.astype(float) * vectors[q]).sum(axis=1) / norms / norms[q]
        order = [i for i in np.lexsort((np.arange(300), -cosines)) if i != q][:5]
        assert [i for i, _ in found.pop(q)] == order
    assert [i for i, _ in found.pop(2000)] == [2001]
    assert not found
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_candidates_meet_few_queries_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_CANDIDATES", 50)
    monkeypatch.setattr(neighbours, "_QUERIES", 5)
    monkeypatch.setattr(neighbours, "_TOGETHER", 2)
    vectors = np.random.default_rng(7).normal(size=(200, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    result = nearest_neighbours(table, F.col("vec_id") % 5 == 0, k=3)
    assert "FlatMapCoGroupsInPandas" in result._jdf.queryExecution().executedPlan().toString()
    found = {(r.query_id, r["rank"]): r.vec_id for r in result.collect()}
    unit = vectors / np.sqrt((vectors**2).sum(axis=1))[:, None]
    for q in range(0, 200, 5):
        order = [i for i in np.argsort(-(unit @ unit[q])) if i != q][:3]
        assert [found.pop((q, rank)) for rank in (1, 2, 3)] == order
    assert not found
