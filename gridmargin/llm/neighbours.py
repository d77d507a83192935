"""Exact nearest neighbours by cosine, as a join of matrix blocks.

Vectors are packed into blocks. A candidate block meets a few query blocks at a time, so a task holds little however
many queries there are. Each pair of a query block and a candidate block is one tile: the product
of their int8 codes gives every cosine with a bound on its quantisation error. Pairs that can still be
among the nearest are computed again from the original numbers in double precision, and heaps keep the
best of each query, first within tiles and then across them.

Vectors that are null, empty, zero, or hold null or non-finite components take no part. Vectors are
compared with those of the same length only. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CANDIDATES, _QUERIES = 8192, 1024
# Query blocks that meet a candidate block at once.
_TOGETHER = 8
_PACKED = "block long, dim int, ids binary, vectors binary"


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id")
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    ids = rows["id"].to_numpy(np.int64)
    return pd.DataFrame([[rows["block"].iloc[0], vectors.shape[1], ids.tobytes(), vectors.tobytes()]],
                        columns=["block", "dim", "ids", "vectors"])


def _blocks(vectors: DataFrame, rows_each: int) -> tuple[DataFrame, int]:
    """Vectors dealt evenly to blocks, one packed row for each block and vector length."""
    count = max(1, -(-vectors.count() // rows_each))
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)))
    return dealt.groupBy("block", F.size("vector").alias("dim")).applyInPandas(_pack, _PACKED), count


def _codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, their scale, and the length of what rounding leaves out."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of int8 matrices. Sums of up to 1,024 terms are exact in single precision."""
    total = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], 1024):
        total += a[:, i : i + 1024].astype(np.float32) @ b[:, i : i + 1024].astype(np.float32).T
    return total


def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[list[tuple[float, int]]]:
    """The k nearest candidates of each query as (negative cosine, id), nearest first."""
    q_norm, v_norm = (np.sqrt((m * m).sum(axis=1)) for m in (queries, vectors))
    q_codes, q_scale, q_left = _codes(queries / q_norm[:, None])
    v_codes, v_scale, v_left = _codes(vectors / v_norm[:, None])
    about = _products(q_codes, v_codes) * q_scale[:, None] * v_scale[None, :]
    error = q_left[:, None] * (1 + v_left[None, :]) + v_left[None, :] + 1e-9
    about[query_ids[:, None] == ids[None, :]] = -np.inf
    low = about - error
    reached = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    row, col = np.nonzero((about + error >= reached[:, None]) & np.isfinite(about))
    exact = np.concatenate([
        (queries[row[i : i + 65536]] * vectors[col[i : i + 65536]]).sum(axis=1) for i in range(0, len(row), 65536)
    ] or [np.zeros(0)]) / (q_norm[row] * v_norm[col])
    edges = np.searchsorted(row, np.arange(len(queries) + 1))
    pairs = list(zip((-exact).tolist(), ids[col].tolist(), strict=True))
    return [heapq.nsmallest(k, pairs[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The k nearest other vectors of every row that `is_query` marks.

    Returns query_id, rank (from 1), id_col and score (the cosine), fewer than k rows where there are
    fewer candidates. Rows with a query's own id are not its candidates.
    """
    usable = vectors.where(_usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    named = usable.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    candidates, count = _blocks(named.select("id", "vector"), _CANDIDATES)
    queries, asking = _blocks(named.where("asks").select("id", "vector").dropDuplicates(["id"]), _QUERIES)
    shares = -(-asking // _TOGETHER)
    share = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share")
    asked = queries.select(
        "dim", F.pmod("block", F.lit(shares)).cast("long").alias("share"), "ids", "vectors",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("block"),
    )

    def tiles(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        own, best = [], []
        for c in block.itertuples(index=False):
            ids, vectors = np.frombuffer(c.ids, np.int64), np.frombuffer(c.vectors).reshape(-1, c.dim)
            for q in asked.itertuples(index=False):
                own.append(np.frombuffer(q.ids, np.int64))
                best += nearest_in_tile(own[-1], np.frombuffer(q.vectors).reshape(-1, q.dim), ids, vectors, k)
        return pd.DataFrame({
            "query_id": np.concatenate([*own, np.zeros(0, np.int64)]),
            "away": [[p[0] for p in b] for b in best], "ids": [[p[1] for p in b] for b in best],
        })

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        heaps = [list(zip(a, i, strict=True)) for a, i in zip(rows["away"], rows["ids"], strict=True)]
        best = list(islice(heapq.merge(*heaps), k))
        return pd.DataFrame({
            "query_id": np.full(len(best), rows["query_id"].iloc[0]), "rank": np.arange(1, len(best) + 1, dtype=np.int32),
            id_col: np.array([i for _, i in best], np.int64), "score": [-a for a, _ in best],
        })

    keys = ["block", "dim", "share"]
    found = (candidates.select("*", share).groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInPandas(tiles, "query_id long, away array<double>, ids array<long>"))
    return found.groupBy("query_id").applyInPandas(merge, f"query_id long, rank int, `{id_col}` long, score double")
