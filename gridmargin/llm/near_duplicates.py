"""Near-duplicate documents, found through an inverted index of MinHash signature coordinates.

A document is the set of its distinct five-word shingles. Two documents are linked when their sets have a
Jaccard similarity of 0.75 or more.

1. Documents with equal sets are one from the start. Each distinct set gets a signature of 64 minima.
2. A linked pair agrees in at least 24 of the 64 coordinates (a pair at 0.75 fails that about once in
   20 billion). So it shares a coordinate-value pair among any 41 taken in one common order; each set is
   posted under its 41 rarest ones. Frequencies come from a count table of fixed size.
3. Sets that share a posting list meet in the group of the list's smallest id. There, collisions over
   whole signatures are counted, and pairs with enough of them are confirmed on full sets. Pairs that are
   already connected are skipped, so a group yields at most one link per member.
4. Large groups are split into blocks. Members outside the group's main component then visit the other
   blocks, so no link between blocks is lost. They come in parties no larger than a block, so what a task
   holds at once stays bounded however large the group is.

Null and empty texts have an empty set and are linked with nothing; so are rows without an id. Repeated
rows are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridmargin.llm.components import connected_components
from gridmargin.llm.storage import stored, unused_name
from gridmargin.llm.words import mix, shingle_set

COORDINATES, LEAST_MATCHES = 64, 24
_BUCKETS = 1 << 16
_BLOCK = 1024
_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))
_TURN = (_SEEDS[:COORDINATES] >> np.uint64(32)).astype(np.uint32)[:, None]
_FACTOR = (_SEEDS[COORDINATES:] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of 64 orders."""
    best = np.full(COORDINATES, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        best = np.minimum(best, ((short[None, i : i + 2048] ^ _TURN) * _FACTOR).min(axis=1))
    return best.view(np.int32)


def _describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            found = shingle_set(text)
            key = np.array([found.sum(dtype=np.uint64), mix(found ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)])
            rows.append((len(found), key.tobytes(), signature(found) if len(found) else None))
        yield pd.DataFrame(rows, columns=["size", "key", "signature"])


def _prefixes(counts: np.ndarray):
    """Column function from a signature to its rarest coordinate-value pairs, each as one number."""

    @F.pandas_udf("array<long>")
    def prefix(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            if not len(batch):
                yield pd.Series([], dtype=object)
                continue
            values = np.stack(batch.to_numpy()).astype(np.int64)
            pairs = (values << 6) | np.arange(COORDINATES)
            often = counts[pairs % _BUCKETS]
            order = np.lexsort((pairs, often), axis=1)[:, : COORDINATES - LEAST_MATCHES + 1]
            yield pd.Series(list(np.take_along_axis(pairs, order, 1)))

    return prefix


def _pair_counts(sets: DataFrame) -> np.ndarray:
    """How often coordinate-value pairs fall into each of 65,536 buckets, whatever the number of sets."""
    pairs = sets.select(F.posexplode("signature").alias("place", "value"))
    number = F.shiftleft(F.col("value").cast("long"), 6).bitwiseOR(F.col("place"))
    counted = pairs.groupBy(F.pmod(number, F.lit(_BUCKETS)).alias("bucket")).count().collect()
    counts = np.zeros(_BUCKETS, np.int64)
    for bucket, count in counted:
        counts[bucket] = count
    return counts


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < 75 * len(b):
        return False
    both = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
    return 100 * both >= 75 * (len(a) + len(b) - both)


def link_group(ids: list[int], texts: list[str], signatures: np.ndarray, known: list[int]) -> list[tuple[int, int]]:
    """Links that join the group's members as far as similarity does; `known` holds their components so far."""
    top = {c: c for c in known}

    def root(c: int) -> int:
        while top[c] != c:
            top[c] = c = top[top[c]]
        return c

    sets: dict[int, np.ndarray] = {}

    def set_of(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = shingle_set(texts[i])
        return sets[i]

    found = []
    codes = (signatures & 255).astype(np.uint8)
    for start in range(0, len(ids), 64):
        matches = (codes[start : start + 64, None, :] == codes[None, :, :]).sum(axis=2, dtype=np.uint8)
        rows, cols = np.nonzero(matches >= LEAST_MATCHES)
        apart = cols > rows + start
        rows, cols = rows[apart], cols[apart]
        for k in np.argsort(-matches[rows, cols].astype(np.int16), kind="stable").tolist():
            i, j = int(rows[k]) + start, int(cols[k])
            a, b = root(known[i]), root(known[j])
            if a != b and _similar(set_of(i), set_of(j)):
                top[max(a, b)] = min(a, b)
                found.append((ids[i], ids[j]))
    return found


def _link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of each group; the rows come sorted by group."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for _, group in groupby(rows, key=lambda r: (r.leader, r.block)):
        members = list({r.id: r for r in group}.values())
        if len(members) > 1:
            links = link_group(
                [r.id for r in members], [r.text for r in members],
                np.stack([r.signature for r in members]), [r.component for r in members],
            )
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])


def _links(members: DataFrame, texts: DataFrame) -> DataFrame:
    rows = members.join(texts, "id").repartition("leader", "block").sortWithinPartitions("leader", "block")
    return rows.select("leader", "block", "id", "component", "signature", "text").mapInPandas(_link, "a long, b long")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id that links reach) of every row of `docs`.

    component_id is null for rows without an id.
    """
    describe = F.pandas_udf(_describe, "size long, key binary, signature array<int>")
    described = stored(
        docs.select(F.col("doc_id").cast("long").alias("id"), describe(F.coalesce("text", F.lit(""))).alias("d"))
        .select("id", "d.*")
    )
    filled = described.where("id is not null and size > 0")
    sets = stored(filled.groupBy("size", "key").agg(F.min("id").alias("id"), F.any_value("signature").alias("signature")))

    prefix = _prefixes(_pair_counts(sets))
    postings = sets.select("id", F.explode(prefix("signature")).alias("pair"))
    lists = postings.groupBy("pair").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    met = postings.join(lists, "pair").select("leader", "id").distinct()
    sizes = met.groupBy("leader").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    members = stored(
        met.join(sizes, "leader").select("leader", "id", "blocks", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    )

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    signed = members.join(sets.select("id", "signature"), "id")
    links = stored(_links(signed.withColumn("component", F.col("id")), texts))
    components = stored(connected_components(links))

    split = signed.where("blocks > 1")
    if split.limit(1).count():
        placed = split.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        counted = placed.groupBy("leader", "component").count()
        main = counted.groupBy("leader").agg(
            F.max_by("component", F.struct("count", "component")).alias("main"),
            F.ceil((F.sum("count") - F.max("count")) / _BLOCK).alias("parties"),
        )
        placed = placed.join(main.where("parties > 0"), "leader")

        def each(count: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

        hosts = placed.withColumn("party", each("parties"))
        visits = placed.where("component <> main").withColumn("party", F.pmod(F.xxhash64("id"), "parties"))
        met = hosts.unionByName(visits.withColumn("block", each("blocks")))
        block = (F.col("block") + F.col("blocks") * F.col("party")).alias("block")
        more = stored(_links(met.select("leader", block, "id", "component", "signature"), texts))
        known = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
        components = stored(connected_components(known.union(more)))

    first = sets.select("size", "key", F.col("id").alias("first"))
    named = first.join(components, first["first"] == components["id"], "left").select(
        "size", "key", F.coalesce("component", "first").alias("component")
    )
    return described.join(named, ["size", "key"], "left").select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Rows without an id stay. Of repeated rows with one id, one stays.
    """
    kept = group_near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    one = Window.partitionBy("doc_id").orderBy("doc_id")
    copy = unused_name(docs, "copy")
    rows = docs.join(kept, "doc_id", "left_semi").withColumn(copy, F.row_number().over(one))
    return rows.where(F.col(copy) == 1).select(*docs.columns).unionByName(docs.where("doc_id is null"))
