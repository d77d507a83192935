"""Hard negatives for contrastive training: rows of another label that lie almost as near as a positive.

Vectors become integers, floor(256 * x) for each component, and are compared by inner product, so scores and
ties are exact. Candidates are packed into blocks. A block lists its rows by every component in turn, and an
anchor reads these lists side by side, from the end that its component's sign favours (Fagin's threshold
algorithm). Rows met for the first time are scored in full. A row not met yet scores at most the threshold,
the anchor's product with the components last read. A block is done once the threshold falls strictly below
the last score needed in every window.

Rows with a null id or label take no part, nor do vectors that are null, empty, or hold a component that is
null, not finite, or 2**19 or more in size. Vectors are compared with those of the same length only. Of
several rows with one id, the one with the smallest label and then the smallest vector counts. Equal scores
go by smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.llm.storage import stored

_CANDIDATES, _ANCHORS = 8192, 1024
_SCALE, _LIMIT = 256, float(1 << 19)
_FIRST_READ = 128
# Anchors whose best rows a task keeps while it goes through blocks; they are handed on when more come up.
_HELD = 20_000
_PACKED = "block long, dim int, ids binary, labels binary, codes binary, orders binary"


def _usable(vector: Column) -> Column:
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < _LIMIT))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    codes = np.stack(rows["codes"].to_numpy()).astype(np.int64)
    orders = np.argsort(codes, axis=0, kind="stable").T.astype(np.int32)
    ids, labels = rows["id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
    return pd.DataFrame([[rows["block"].iloc[0], codes.shape[1], ids.tobytes(), labels.tobytes(), codes.tobytes(),
                          np.ascontiguousarray(orders).tobytes()]],
                        columns=["block", "dim", "ids", "labels", "codes", "orders"])


@dataclass
class Block:
    """Candidates with, for each component, their order from its smallest to its largest value."""

    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    orders: np.ndarray


@dataclass
class ScoreWindow:
    """The k first rows, as (-score, id), among those whose score lies from `low` to `high`."""

    low: float
    high: float
    k: int
    best: list[tuple[int, int]]

    def needed(self) -> float:
        """Scores below this one cannot enter any more."""
        return -self.best[-1][0] if len(self.best) == self.k else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = np.flatnonzero((scores >= self.needed()) & (scores <= self.high))
        first = inside[np.lexsort((ids[inside], -scores[inside]))[: self.k]]
        self.best = sorted(self.best + list(zip((-scores[first]).tolist(), ids[first].tolist(), strict=True)))[: self.k]


def search_block(anchor: np.ndarray, block: Block, wanted: np.ndarray, windows: list[ScoreWindow]) -> int:
    """Bring the windows up to date with the wanted rows of a block; returns how deep the lists were read."""
    n = len(block.ids)
    used = np.flatnonzero(anchor)
    used = used if len(used) else np.zeros(1, np.int64)
    rising, falling = used[anchor[used] < 0], used[anchor[used] >= 0]
    fresh = wanted.copy()
    start, end = 0, min(n, _FIRST_READ)
    while True:
        met = np.zeros(n, bool)
        met[block.orders[rising, start:end]] = True
        met[block.orders[falling, n - end : n - start]] = True
        rows = np.flatnonzero(met & fresh)
        fresh[rows] = False
        scores = block.codes[rows] @ anchor
        for window in windows:
            window.add(scores, block.ids[rows])
        threshold = int(anchor[rising] @ block.codes[block.orders[rising, end - 1], rising]
                        + anchor[falling] @ block.codes[block.orders[falling, n - end], falling])
        if end == n or all(threshold < w.needed() for w in windows):
            return end
        start, end = end, min(n, end * 4)


def _best_rows(
    candidates: DataFrame, blocks: int, anchors: DataFrame, k: int, same_label: bool, low_percent: int = 0, high_percent: int = 0
) -> DataFrame:
    """anchor_id, positive_id, positive_score, found_id and score of the k first rows in every window.

    With `same_label` an anchor has one window without bounds, and positive_id is null.
    """
    count = max(1, -(-anchors.count() // _ANCHORS))
    entry = F.struct("id", "label", "codes", "positives", "scores")
    packs = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).alias("pack"), F.size("codes").alias("dim")).agg(
        F.collect_list(entry).alias("e"))
    asked = packs.select(
        "dim", F.col("e.id").alias("anchors"), F.col("e.label").alias("anchor_labels"), F.col("e.codes").alias("anchor_codes"),
        F.col("e.positives").alias("positives"), F.col("e.scores").alias("scores"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def windows_of(scores) -> list[ScoreWindow]:
        if same_label:
            return [ScoreWindow(-np.inf, np.inf, k, [])]
        return [ScoreWindow(-(-low_percent * s // 100), high_percent * s // 100, k, []) for s in np.asarray(scores).tolist()]

    def rows_of(held: dict) -> pd.DataFrame:
        out = [
            (anchor, positive, score, row, -away)
            for anchor, (positives, scores, windows) in held.items()
            for positive, score, window in zip(positives, scores, windows, strict=True)
            for away, row in window.best
        ]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "found_id", "score"]).astype("Int64")

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {}
        for batch in batches:
            for t in batch.itertuples(index=False):
                codes = np.frombuffer(t.codes, np.int64).reshape(-1, t.dim)
                block = Block(np.frombuffer(t.ids, np.int64), np.frombuffer(t.labels, np.int64), codes,
                              np.frombuffer(t.orders, np.int32).reshape(t.dim, -1))
                for anchor, label, own, positives, scores in zip(
                    t.anchors, t.anchor_labels, t.anchor_codes, t.positives, t.scores, strict=True
                ):
                    if anchor not in held:
                        held[anchor] = ([None], [None], windows_of(())) if same_label else (positives, scores, windows_of(scores))
                    wanted = (block.labels == label) & (block.ids != anchor) if same_label else block.labels != label
                    search_block(np.asarray(own, np.int64), block, wanted, held[anchor][2])
                if len(held) > _HELD:
                    yield rows_of(held)
                    held = {}
        yield rows_of(held)

    found = candidates.join(asked, ["block", "dim"]).mapInPandas(
        tiles, "anchor_id long, positive_id long, positive_score long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    high_percent: int = 100,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """The first negatives of every row that `is_anchor` marks, for each of its nearest positives.

    Positives are the anchor's nearest other rows of its label. A negative has another label and scores from
    `low_percent` to `high_percent` of the positive's score. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score; fewer rows where there are fewer candidates. Other columns
    are not read.
    """
    vector = F.col(vector_col)
    usable = vectors.where(_usable(vector) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    codes = F.transform(vector, lambda x: F.floor(x.cast("double") * _SCALE).cast("int"))
    row = F.struct(F.col(label_col).cast("long").alias("label"), codes.alias("codes"), is_anchor.alias("asks"))
    one_each = usable.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("row"))
    rows = stored(one_each.select("id", "row.*"))

    blocks = max(1, -(-rows.count() // _CANDIDATES))
    dealt = rows.select("id", "label", "codes", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    candidates = dealt.groupBy("block", F.size("codes").alias("dim")).applyInPandas(_pack, _PACKED)
    anchors = rows.where("asks").select("id", "label", "codes")

    none = F.lit(None).cast("array<long>")
    nearest = _best_rows(candidates, blocks, anchors.select("*", none.alias("positives"), none.alias("scores")), positives, True)
    pair = F.struct(F.col("found_id").alias("positive"), "score")
    by_anchor = nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(pair).alias("p"))
    paired = stored(anchors.join(by_anchor, "id").select(
        "id", "label", "codes", F.col("p.positive").alias("positives"), F.col("p.score").alias("scores")))
    found = _best_rows(candidates, blocks, paired, negatives, False, low_percent, high_percent)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
