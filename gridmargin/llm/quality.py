"""Text quality scores from a byte-level convolutional network, trained and run in numpy.

A document's bytes are cut into overlapping chunks that cover it whole. Learned filters slide over the
embedded bytes of each chunk; every filter keeps its largest response in the chunk. The chunk responses
are combined over the document, as their mean and their maximum, into one probability.

Null and empty texts are scored like a chunk of padding. Documents of any length are scored in bounded
memory, a few hundred chunks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.samples import training_rows

CHUNK, STEP, WIDTH, STRIDE = 256, 224, 8, 2
DEPTH, FILTERS = 6, 24
_AT_ONCE = 512


@dataclass
class ByteNetwork:
    """Weights of the network, all float32."""

    embedding: np.ndarray  # 257 x DEPTH; the last row is padding
    filters: np.ndarray  # WIDTH * DEPTH x FILTERS
    bias: np.ndarray
    head: np.ndarray  # mean and maximum of each filter
    offset: float

    def respond(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response of each filter in each chunk, its place, and the embedded windows."""
        places = (CHUNK - WIDTH) // STRIDE + 1
        flat = self.embedding[chunks].reshape(len(chunks), CHUNK * DEPTH)
        windows = np.lib.stride_tricks.as_strided(
            flat,
            (len(chunks), places, WIDTH * DEPTH),
            (flat.strides[0], flat.strides[1] * STRIDE * DEPTH, flat.strides[1]),
        )
        out = np.matmul(windows, self.filters)
        at = out.argmax(axis=1)
        best = np.take_along_axis(out, at[:, None, :], 1)[:, 0] + self.bias
        return np.maximum(best, 0), at, windows

    def score(self, text: str | None) -> float:
        chunks = to_chunks(text)
        total, top = np.zeros(FILTERS), np.zeros(FILTERS, np.float32)
        for i in range(0, len(chunks), _AT_ONCE):
            found = self.respond(chunks[i : i + _AT_ONCE])[0]
            total += found.sum(axis=0)
            top = np.maximum(top, found.max(axis=0))
        z = float(np.concatenate([total / len(chunks), top]) @ self.head + self.offset)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def to_chunks(text: str | None) -> np.ndarray:
    """Overlapping chunks of the text's bytes; the last one is padded."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    count = max(1, -(-(len(data) - CHUNK) // STEP) + 1)
    padded = np.full((count - 1) * STEP + CHUNK, 256, np.uint16)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def fit_network(
    texts: list[str], labels: np.ndarray, chunks_each: int = 12, epochs: int = 10, batch: int = 32, seed: int = 7
) -> ByteNetwork:
    """Train with Adam on the log loss.

    Each epoch sees up to `chunks_each` chunks of every document, drawn anew from the whole of it.
    """
    rng = np.random.default_rng(seed)
    scale = np.float32(0.3)
    net = ByteNetwork(
        rng.normal(0, scale, (257, DEPTH)).astype(np.float32),
        rng.normal(0, scale, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, scale, 2 * FILTERS).astype(np.float32),
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    step = 0

    def update(name: str, grad: np.ndarray) -> None:
        mean, square = moments.get(name, (0.0, 0.0))
        moments[name] = mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad * grad
        rate = 0.01 * min(1.0, 2 * (1 - step / total_steps))
        moved = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        setattr(net, name, getattr(net, name) - moved)

    if not len(texts):
        net.head, net.offset = np.zeros_like(net.head), 0.0
        return net
    every = [to_chunks(t) for t in texts]
    total_steps = max(1, epochs * -(-len(every) // batch))
    for _ in range(epochs):
        order = rng.permutation(len(every))
        for at in range(0, len(order), batch):
            step += 1
            rows = order[at : at + batch]
            picked = [
                c if len(c) <= chunks_each else c[rng.choice(len(c), chunks_each, replace=False)]
                for c in (every[r] for r in rows)
            ]
            sizes = np.array([len(p) for p in picked])
            first = np.cumsum(sizes) - sizes
            chunks = np.concatenate(picked)
            found, places, windows = net.respond(chunks)
            top = np.maximum.reduceat(found, first, axis=0)
            pooled = np.concatenate([np.add.reduceat(found, first, axis=0) / sizes[:, None], top], axis=1)
            z = np.clip(pooled @ net.head + net.offset, -30, 30)
            wrong = ((1 / (1 + np.exp(-z)) - labels[rows]) / len(rows)).astype(np.float32)
            owner = np.repeat(np.arange(len(rows)), sizes)
            back = wrong[owner, None] * (
                net.head[:FILTERS] / sizes[owner, None] + net.head[FILTERS:] * (found == top[owner])
            )
            back = (back * (found > 0)).astype(np.float32)
            held = windows[np.arange(len(chunks))[:, None], places]
            to_embedding = np.zeros_like(net.embedding)
            spots = places[:, :, None] * STRIDE + np.arange(WIDTH)
            used = chunks[np.arange(len(chunks))[:, None, None], spots]
            np.add.at(to_embedding, used, (back[:, :, None] * net.filters.T).reshape(*used.shape, DEPTH))
            grad_filters = np.einsum("nf,nfd->df", back, held, optimize=True)
            update("head", pooled.T @ wrong + 1e-4 * net.head)
            update("offset", wrong.sum())
            update("bias", back.sum(axis=0))
            update("filters", grad_filters)
            update("embedding", to_embedding)
    for name in ("embedding", "filters", "bias", "head"):
        setattr(net, name, np.asarray(getattr(net, name), np.float32))
    net.offset = float(net.offset)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> ByteNetwork:
    """Fit on at most `max_rows` labelled documents; without any, every text scores one half."""
    rows = training_rows(docs, labels, "quality", max_rows).orderBy("doc_id", "text").collect()
    return fit_network([r.text for r in rows], np.array([r.label for r in rows], np.float32))


def quality_function(spark, network: ByteNetwork):
    """Column function from text to the probability of good quality."""
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row of `docs`, repeated rows included."""
    score = quality_function(docs.sparkSession, fit_quality(docs, labels, max_rows))
    return docs.select("doc_id", score(F.coalesce(F.col("text"), F.lit(""))).alias("score"))
