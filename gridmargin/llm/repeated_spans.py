"""Removal of word spans that repeat across a corpus, by comparing windows of words under shared anchors.

Every run of 20 consecutive words is a window. Consecutive windows of a document that share their anchor, the
six-word run with the smallest hash inside them, form one path. Only paths are shuffled, about one for eight
words. Equal windows have equal anchors, so all copies of a window lie in the rows of one anchor. Tasks take
ranges of anchor, document and position, so an anchor of any size is shared by many tasks, each of which
compares its own paths window by window. Windows that a task sees for the first time, of an anchor that may go
on in other tasks, are compared once more across tasks. Each window that has an earlier source is a repeat, and
joining these back to the documents by their source coordinates gives the spans to remove.

Windows are told apart by 120 bits: the 64-bit hash of their anchor and 56 bits of their own.

Words are runs of characters other than ASCII white space, taken unchanged. A window is repeated if the
same 20 words start earlier: in a document with a smaller id, or in the same one further ahead. Null and
empty texts have no words. Rows without an id keep all their words and are no source for others; repeated
rows of one document are no repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridmargin.llm.words import mix, window_hashes, word_hashes

EDGE, ANCHOR = 20, 6
#: Low bits that carry a run's place, so that the leftmost of equal runs is the anchor.
_PLACE = np.uint64((1 << 24) - 1)
_PATHS = "anchor long, doc long, start long, edges binary"
#: Bytes of a window's hash that travel with its path.
_SENT = 7
_SPANS = "key long, repeats boolean, doc long, start long, end long"


def _lowest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """Minimum of every `reach` consecutive values."""
    width = 1
    while 2 * width <= reach:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (reach - width)], values[reach - width :])


def text_paths(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor and start of each path of a text, and the hash of every edge in order."""
    words = word_hashes(text)
    if len(words) < EDGE:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    edges = window_hashes(words, EDGE)
    runs = window_hashes(words, ANCHOR)
    place = np.arange(len(runs), dtype=np.uint64) & _PLACE
    lowest = _lowest_in_reach((runs & ~_PLACE) | place, EDGE - ANCHOR + 1)
    begins = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    at = begins + ((lowest[begins] - begins.astype(np.uint64)) & _PLACE).astype(np.int64)
    return runs[at], begins, edges


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(ids), 1000):
            found = [text_paths(t.as_py()) for t in batch.column(1)[at : at + 1000]]
            sizes = np.array([len(e) for _, _, e in found])
            first = np.cumsum(sizes) - sizes
            starts = np.concatenate([s for _, s, _ in found])
            count = [len(s) for _, s, _ in found]
            edges = np.concatenate([e for _, _, e in found])
            offsets = np.append(np.repeat(first, count) + starts, len(edges)).astype(np.int32) * _SENT
            sent = np.ascontiguousarray(edges.view(np.uint8).reshape(-1, 8)[:, :_SENT])
            packed = pa.Array.from_buffers(
                pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(sent)]
            )
            anchors = np.concatenate([a for a, _, _ in found]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors), pa.array(np.repeat(ids[at : at + 1000], count)), pa.array(starts), packed],
                names=["anchor", "doc", "start", "edges"],
            )


def _spans(keys: np.ndarray, repeats: bool, docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), repeats)), pa.array(docs), pa.array(starts), pa.array(ends)],
        names=["key", "repeats", "doc", "start", "end"],
    )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of words covered by edges seen before; paths come sorted by anchor, document and start.

    Edges new to this task are returned too, by their key, if their anchor is the task's first or last one:
    only those can have paths in other tasks. Between batches, only the distinct edges of the anchor in
    progress are kept.
    """
    seen = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    open_anchor = first_anchor = None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, doc, start = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        packed = batch.column(3)
        offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1] // _SENT
        sent = np.frombuffer(packed.buffers()[2], np.uint8, offsets[-1] * _SENT).reshape(-1, _SENT)
        data = np.zeros((len(sent), 8), np.uint8)
        data[:, :_SENT] = sent
        data = data.view(np.uint64).ravel()
        if first_anchor is None:
            first_anchor = anchor[0]
        same = anchor[1:] == anchor[:-1]
        shared = np.append(False, same) | np.append(same, False)
        if anchor[0] == open_anchor:
            shared |= anchor == open_anchor
        shared |= (anchor == anchor[-1]) | (anchor == first_anchor)
        rows = np.flatnonzero(shared)
        sizes = offsets[rows + 1] - offsets[rows]
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        edges = data[np.repeat(offsets[rows], sizes) + place]
        keys = mix(np.repeat(anchor[rows], sizes).view(np.uint64) + mix(edges))
        docs, starts = np.repeat(doc[rows], sizes), np.repeat(start[rows], sizes) + place
        if anchor[0] != open_anchor:
            if open_anchor == first_anchor and len(seen[0]):
                yield _spans(seen[0], False, seen[1], seen[2], seen[2] + EDGE)
            seen = tuple(s[:0] for s in seen)
        old = len(seen[0])
        keys, docs, starts = (np.concatenate(p) for p in zip(seen, (keys, docs, starts), strict=True))
        order = np.argsort(keys, kind="stable")
        new = np.append(True, keys[order][1:] != keys[order][:-1])
        source = np.empty(len(keys), np.int64)
        source[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        repeat = (docs[source] != docs) | (starts[source] != starts)
        open_anchor = anchor[-1]
        owner = np.append(np.full(old, anchor[0]), np.repeat(anchor[rows], sizes))
        new = source == np.arange(len(keys))
        ended = new & (owner == first_anchor) & (owner != open_anchor)
        if ended.any():
            yield _spans(keys[ended], False, docs[ended], starts[ended], starts[ended] + EDGE)
        kept = new & (owner == open_anchor)
        seen = (keys[kept], docs[kept], starts[kept])
        hit = np.flatnonzero(repeat[old:]) + old
        if len(hit):
            d, s = docs[hit], starts[hit]
            first = np.flatnonzero(np.append(True, (d[1:] != d[:-1]) | (s[1:] != s[:-1] + 1)))
            last = np.append(first[1:], len(hit)) - 1
            spread = mix(d[first].view(np.uint64) + mix(s[first].view(np.uint64)))
            yield _spans(spread, True, d[first], s[first], s[last] + EDGE)
    if len(seen[0]):
        yield _spans(seen[0], False, seen[1], seen[2], seen[2] + EDGE)


def _without(text: str | None, spans: np.ndarray | None) -> tuple[int, int, str]:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    count = len(words)
    if spans is not None and len(spans):
        change = np.zeros(count + 1, np.int64)
        np.add.at(change, [s["start"] for s in spans], 1)
        np.add.at(change, [s["end"] for s in spans], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return count, count - len(words), b" ".join(words).decode("utf-8", "surrogatepass")


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the remaining text (words joined by one space) of every row."""
    named = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    paths = named.where("doc is not null and text is not null").mapInArrow(_paths, _PATHS)
    order = ["anchor", "doc", "start"]
    found = paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_repeats, _SPANS)
    # A task returns each new edge once, so a key has no more rows here than there are tasks.
    source = F.struct("doc", "start")
    earliest = F.min(F.when(~F.col("repeats"), source)).over(Window.partitionBy("key"))
    spans = found.withColumn("earliest", earliest).where(F.col("repeats") | (source > F.col("earliest")))
    covered = spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("n_words long, n_removed long, text string")
    def without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            rows = [_without(t, s) for t, s in zip(texts, spans, strict=True)]
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    left = named.join(covered, "doc", "left").select("doc", without(F.coalesce("text", F.lit("")), "spans").alias("left"))
    return left.select(F.col("doc").alias("doc_id"), "left.*")
