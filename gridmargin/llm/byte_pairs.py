"""Byte-level BPE encoding and decoding of text columns.

A text is split by the vocabulary's pattern into pre-tokens. Each distinct pre-token is resolved in two
tiers: a minimal perfect hash finds those that are vocabulary entries as a whole; the others are merged,
lowest rank first, with a heap over a linked list of their bytes. Token ids are stored as little-endian
unsigned 32-bit integers in one binary value per text.

Null text counts as empty and gives no ids. Texts of any length are encoded whole.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.llm.words import mix

#: Contractions, letters, numbers, other signs, then white space. Python's own \s takes four control
#: characters more than the Unicode property, so the property is named.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines)
        return {base64.b64decode(p[0]): int(p[1]) for p in pairs if p}


def _keys(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each byte string."""
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    data = np.frombuffer(b"".join(tokens), np.uint8)
    first = np.cumsum(lengths) - lengths
    place = (np.arange(len(data)) - np.repeat(first, lengths)).astype(np.uint64)
    terms = mix((place << np.uint64(8)) | data)
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


class PerfectHash:
    """Minimal perfect hash of the vocabulary: n entries in n slots, found with one displacement.

    Entries are dealt to buckets. From the largest bucket down, each gets the first displacement that
    puts all its entries in free slots; single entries take the slots left over.
    """

    def __init__(self, tokens: list[bytes]):
        self.size = max(1, len(tokens))
        self.shift = np.zeros(self.size // 3 + 1, np.int64)
        self.slots: list[bytes | None] = [None] * self.size
        buckets: dict[int, list[int]] = {}
        keys = _keys(tokens) if tokens else np.zeros(0, np.uint64)
        for i, b in enumerate((keys % np.uint64(len(self.shift))).tolist()):
            buckets.setdefault(b, []).append(i)
        free = np.ones(self.size, bool)
        ordered = sorted(buckets.items(), key=lambda item: -len(item[1]))
        for b, members in ordered:
            if len(members) == 1:
                break
            own, d, tries, found = keys[members], 0, 16, np.zeros(0, np.int64)
            while not len(found):
                shifts = np.arange(d, d + tries, dtype=np.uint64)
                slots = np.sort(self._slot(own[None, :], shifts[:, None]), axis=1)
                found = np.flatnonzero(free[slots].all(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1))
                d, tries = d + tries, min(2 * tries, 4096)
            shift = shifts[found[:1]]
            self.shift[b] = shift[0]
            at = self._slot(own, shift).tolist()
            free[at] = False
            for i, slot in zip(members, at, strict=True):
                self.slots[slot] = tokens[i]
        left = iter(np.flatnonzero(free).tolist())
        for b, members in ordered:
            if len(members) == 1:
                slot = next(left)
                self.shift[b] = -slot - 1
                self.slots[slot] = tokens[members[0]]

    def _slot(self, keys: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (mix(keys + shift * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def find(self, tokens: list[bytes]) -> list[int]:
        """Slot of each token, or -1 for tokens outside the vocabulary."""
        keys = _keys(tokens)
        shift = self.shift[(keys % np.uint64(len(self.shift))).astype(np.int64)]
        at = np.where(shift < 0, -shift - 1, self._slot(keys, np.maximum(shift, 0).astype(np.uint64)))
        return [s if self.slots[s] == t else -1 for s, t in zip(at.tolist(), tokens, strict=True)]


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token: neighbours join in order of rank, the leftmost first among equal ranks."""
    n = len(piece)
    if n == 1:
        return [ranks[piece]]
    bits = (n + 1).bit_length()
    low = (1 << bits) - 1
    rank_of = ranks.get
    ends = list(range(1, n + 1))
    before = list(range(-1, n))
    heap = [
        (rank << 2 * bits) | (i << bits) | (i + 2)
        for i in range(n - 1)
        if (rank := rank_of(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        entry = heapq.heappop(heap)
        end, i = entry & low, (entry >> bits) & low
        middle = ends[i]
        if not middle or middle >= n or ends[middle] != end:
            continue
        ends[middle] = 0
        ends[i] = end
        if end < n:
            before[end] = i
            if (rank := rank_of(piece[i : ends[end]])) is not None:
                heapq.heappush(heap, (rank << 2 * bits) | (i << bits) | ends[end])
        start = before[i]
        if start >= 0 and (rank := rank_of(piece[start:end])) is not None:
            heapq.heappush(heap, (rank << 2 * bits) | (start << bits) | end)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return ids


@dataclass
class BytePairCodec:
    """Encoder and decoder of one vocabulary; sent to the tasks once and reused by each of them."""

    ranks: dict[bytes, int]
    table: PerfectHash = field(init=False)
    known: dict[str, bytes] = field(init=False, default_factory=dict)

    def __post_init__(self) -> None:
        self.table = PerfectHash(list(self.ranks))
        self.packed = [b"" if t is None else self.ranks[t].to_bytes(4, "little") for t in self.table.slots]
        self.tokens = {rank: token for token, rank in self.ranks.items()}

    def _learn(self, pieces: list[str]) -> None:
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        for text, piece, slot in zip(pieces, raw, self.table.find(raw), strict=True):
            if slot >= 0:
                self.known[text] = self.packed[slot]
            else:
                self.known[text] = np.array(merge_bytes(piece, self.ranks), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        import regex

        pieces = regex.findall(SPLIT_PATTERN, text or "")
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        fresh = set(pieces).difference(self.known)
        if fresh:
            self._learn(list(fresh))
        return b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def round_trip(spark: SparkSession, rank_file: str):
    """Column function from text to its packed ids and the bytes that these ids decode to.

    The vocabulary is read here, so the tasks need no access to the file. Its size is fixed. Encoding and
    decoding share one function, so each task holds the vocabulary once.
    """
    codec = spark.sparkContext.broadcast(BytePairCodec(read_ranks(rank_file)))

    @F.pandas_udf("ids binary, decoded binary")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids = pd.Series([codec.value.encode(t) for t in texts], dtype=object)
            yield pd.DataFrame({"ids": ids, "decoded": pd.Series([codec.value.decode(i) for i in ids], dtype=object)})

    return code


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the bytes they decode to.

    Returns id_col, ids (binary), n_tokens and decoded (binary), one row per input row, repeated rows
    and null ids included. Other columns of the input are not used.
    """
    code = round_trip(docs.sparkSession, rank_file)
    coded = docs.select(id_col, code(F.coalesce(F.col(text_col), F.lit(""))).alias("coded"))
    return coded.select(id_col, "coded.ids", token_count("coded.ids").alias("n_tokens"), "coded.decoded")


def token_count(ids: str | Column) -> Column:
    """Number of ids in a packed value."""
    return (F.octet_length(ids) / 4).cast("long")
