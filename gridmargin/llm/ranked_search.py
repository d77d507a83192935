"""Ranked full-text search: the best documents for every query text, without random access to documents.

Documents are indexed in shards. A shard holds, for each term that some query uses, the documents with that
term. Its postings are sorted by impact, the share of a score that a term gives a document, and read from
the top for all terms of a query at once (NRA, "no random access"). After each read, every document has a
lower bound, the impacts seen so far, and an upper bound, which adds the next unread impact of each term not
yet seen for it. Documents that cannot reach the k best any more are given up; reading goes on until the
bounds of all others meet. Shards see whole documents, so the k best of all shards hold the k best overall.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case. They are told
apart by 64-bit hashes. The weight of a term and the score of a document are integers:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m      = 100 - b + (b * n * N) div L
    score  = sum over the query's terms of weight * ((10**9 * tf) div (1000 * tf + 8 * m))

N is the number of documents with a term, L the number of all their terms, n that of one document, df the
number of documents with a term, tf how often it stands in the document, and b is 75.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.llm.storage import stored
from gridmargin.llm.words import hash_words, to_bytes

_SPLITS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LENGTH_SHARE = 75
# A bitmap of this many bits tells which terms are worth indexing; it is at most 1 MB for any number of queries.
_BITS = 1 << 23
_POSTINGS, _DOCUMENTS = 1_000_000, 50_000
_QUERY_TERMS = 100_000
_SHARD = (
    "n_docs long, n_terms long, ids binary, lengths binary, "
    "terms array<long>, found array<long>, rows binary, counts binary"
)


def text_terms(text: str | None) -> np.ndarray:
    """One 64-bit hash for each term of the text, repeats included; none for null."""
    return hash_words(to_bytes(text, lower=True), _SPLITS)[0]


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """item_id, term and how often the item uses it. Of several texts with one id, the first by order counts."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                terms, uses = np.unique(text_terms(text), return_counts=True)
                yield pd.DataFrame({"item_id": item, "term": terms.view(np.int64), "uses": uses})

    texts = queries.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("item_id"))
    return texts.agg(F.min(text_col).alias("text")).mapInPandas(split, "item_id long, term long, uses long")


def _bitmap(terms: DataFrame) -> np.ndarray:
    """One byte array of _BITS bits; the bit of every term's hash is set."""
    place = (F.pmod(F.col("term"), F.lit(_BITS)) + 1).alias("place")
    parts = terms.select(place).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bits = np.zeros((_BITS // 32768, 4096), np.uint8)
    for row in parts.collect():
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _shard(docs: list, total: list[int]) -> pd.DataFrame:
    sizes = [len(d[2]) for d in docs]
    rows = np.repeat(np.arange(len(docs), dtype=np.int32), sizes)
    terms, counts = (np.concatenate([d[i] for d in docs] or [np.zeros(0, np.int64)]) for i in (2, 3))
    order = np.argsort(terms, kind="stable")
    distinct, found = np.unique(terms, return_counts=True)
    return pd.DataFrame([{
        "n_docs": total[0], "n_terms": total[1],
        "ids": np.array([d[0] for d in docs], np.int64).tobytes(),
        "lengths": np.array([d[1] for d in docs], np.int64).tobytes(),
        "terms": distinct, "found": found,
        "rows": rows[order].tobytes(), "counts": counts[order].astype(np.int32).tobytes(),
    }])


def index_documents(docs: DataFrame, bitmap: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Shards of documents with the postings of all terms that the bitmap may hold."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, total, postings = [], [0, 0], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                terms = text_terms(text)
                total[0] += len(terms) > 0
                total[1] += len(terms)
                place = (terms.view(np.int64) % _BITS).astype(np.int64)
                wanted = terms[bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1].view(np.int64)
                if len(wanted):
                    kept.append((doc, len(terms), *np.unique(wanted, return_counts=True)))
                    postings += len(kept[-1][2])
                if postings >= _POSTINGS or len(kept) >= _DOCUMENTS:
                    yield _shard(kept, total)
                    kept, total, postings = [], [0, 0], 0
        yield _shard(kept, total)

    named = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"),
                                                         F.col(text_col).alias("text"))
    return named.mapInPandas(build, _SHARD)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k highest scores as (score, id), equal ones by id; fewer where fewer documents score above 0.

    Each list names documents by their place in `ids`, with their impacts, highest first.
    """
    low = np.zeros(len(ids), np.int64)
    unseen = np.ones((len(lists), len(ids)), bool)
    open_docs, start, end = np.arange(len(ids)), 0, 256
    while True:
        coming = np.zeros(len(lists), np.int64)
        for i, (rows, impacts) in enumerate(lists):
            read = rows[start:end]
            low[read] += impacts[start:end]
            unseen[i, read] = False
            if end < len(rows):
                coming[i] = impacts[end]
        known = low[open_docs]
        waiting = np.flatnonzero(coming)
        high = known + coming[waiting] @ unseen[np.ix_(waiting, open_docs)]
        reached = np.partition(known, -k)[-k] if len(known) > k else 0
        possible = high >= max(reached, 1)
        open_docs, known, high = open_docs[possible], known[possible], high[possible]
        if (known == high).all():
            best = np.lexsort((ids[open_docs], -known))[:k]
            return list(zip(known[best].tolist(), ids[open_docs][best].tolist(), strict=True))
        start, end = end, end * 4


def _search_shard(shard, n_docs: int, n_terms: int, k: int) -> pd.DataFrame:
    """The k best documents of one shard for every item joined to it."""
    ids, lengths = np.frombuffer(shard.ids, np.int64), np.frombuffer(shard.lengths, np.int64)
    rows, counts = np.frombuffer(shard.rows, np.int32), np.frombuffer(shard.counts, np.int32).astype(np.int64)
    m = 100 - _LENGTH_SHARE + _LENGTH_SHARE * lengths * n_docs // max(n_terms, 1)
    share = 10**9 * counts // (1000 * counts + 8 * m[rows])
    ends = np.cumsum(np.asarray(shard.found, np.int64))
    place = {t: (a, b) for t, a, b in zip(np.asarray(shard.terms).tolist(), [0, *ends[:-1].tolist()], ends.tolist(), strict=True)}
    sorted_lists, queries = {}, {}
    for item, term, uses, weight in zip(shard.items, shard.query_terms, shard.uses, shard.weights, strict=True):
        if term not in place:
            continue
        if term not in sorted_lists:
            a, b = place[term]
            order = np.argsort(-share[a:b], kind="stable")
            sorted_lists[term] = rows[a:b][order], share[a:b][order]
        docs, shares = sorted_lists[term]
        queries.setdefault(item, []).append((docs, shares * (uses * weight)))
    found = [(item, doc, score) for item, lists in queries.items() for score, doc in best_documents(lists, ids, k)]
    return pd.DataFrame(found, columns=["item_id", "doc_id", "score"])


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The k highest-scoring documents of every query text: item_id, rank (from 1), doc_id and score.

    Only scores above 0 count, and equal scores go by ascending doc_id. Null and empty texts have no terms, so
    they find nothing and are not found. Rows without an id take no part. Repeated rows of `docs` are ranked
    each. Other columns are not read.
    """
    wanted = stored(query_terms(queries, item_id, text_col))
    shards = stored(index_documents(docs, _bitmap(wanted), doc_id, text_col))
    totals = shards.agg(F.count("*").alias("shards"), F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = totals.docs or 0, totals.terms or 0

    holding = shards.select(F.inline(F.arrays_zip("terms", "found"))).groupBy(F.col("terms").alias("term")).agg(
        F.sum("found").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight")
    parts = max(1, -(-wanted.count() // _QUERY_TERMS))
    lanes = max(1, totals.shards)
    # Items travel in blocks of bounded size, one copy for each lane of shards, so no side is broadcast.
    entry = F.struct("item_id", "term", "uses", "weight")
    blocks = (
        wanted.join(holding, "term").select("item_id", "term", "uses", weight)
        .groupBy(F.pmod(F.xxhash64("item_id"), F.lit(parts)).alias("part")).agg(F.collect_list(entry).alias("e"))
        .select(F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.col("e.item_id").alias("items"),
                F.col("e.term").alias("query_terms"), F.col("e.uses").alias("uses"), F.col("e.weight").alias("weights"))
    )
    dealt = shards.select("ids", "lengths", "terms", "found", "rows", "counts",
                          F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int").alias("lane"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples(index=False):
                yield _search_shard(shard, n_docs, n_terms, k)

    found = dealt.join(blocks, "lane").mapInPandas(read, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
