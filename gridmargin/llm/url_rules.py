"""Allow and block decisions for web addresses, by an automaton that follows all wildcard rules at once.

An address is judged by its host, with A to Z in lower case, and its path, without query and fragment.
Rules are wildcard patterns: `*` stands for any run of characters and `?` for one. Every character of every
rule owns one bit of a row of 64-bit words, and one Shift-And step moves all rules on by one character of
the address. Addresses are read side by side, so a step costs a few numpy operations for a whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Neither a host nor a path can hold this character, so no wildcard of a host reaches into a path.
_EDGE = "#"
_ONE = np.uint64(1)
_BATCH = 4096


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with all its subdomains, where the path begins as given."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return f"*.{self.host}{_EDGE}{self.path}*"


# Words in the host names of shops and games that live from junk links.
JUNK_HOSTS = ("casino", "pills", "poker", "replica", "viagra")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both are empty where it is null or has no `://`."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


class WildcardSet:
    """Wildcard patterns packed into one row of 64-bit words, one bit for each start and character."""

    def __init__(self, patterns: Sequence[str]):
        start, stay, any_char, steps, ends = [], [], [], {}, []
        bit = 0
        for pattern in patterns:
            start.append(bit)
            for sign in pattern:
                if sign == "*":
                    stay.append(bit)
                    continue
                bit += 1
                (any_char if sign == "?" else steps.setdefault(ord(sign), [])).append(bit)
            ends.append(bit)
            bit += 1
        self._words = max(1, -(-bit // 64))
        self._start, self._stay = self._mask(start), self._mask(stay)
        self._signs = np.array(sorted(steps), np.uint32)
        # The last row serves the characters that no pattern names.
        rows = [self._mask(steps[s] + any_char) for s in self._signs.tolist()] + [self._mask(any_char)]
        self._steps = np.stack(rows)
        self._end_word, self._end_bit = np.array(ends, np.int64) // 64, np.array(ends, np.uint64) % np.uint64(64)

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self._words, np.uint64)
        for b in bits:
            mask[b // 64] |= _ONE << np.uint64(b % 64)
        return mask

    def _row_of(self, signs: np.ndarray) -> np.ndarray:
        if not len(self._signs):
            return np.zeros(len(signs), np.int64)
        at = np.searchsorted(self._signs, signs)
        at[at == len(self._signs)] = 0
        return np.where(self._signs[at] == signs, at, len(self._signs))

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """For each text (row) and pattern (column), whether the pattern fits the whole text."""
        points = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
        lengths = np.array([len(p) for p in points], np.int64)
        order = np.argsort(-lengths, kind="stable")
        rows = self._row_of(np.concatenate(points) if len(points) else np.zeros(0, np.uint32))
        first = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self._start, (len(texts), 1))
        # Longest texts come first: those still being read are always the first rows.
        reading = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        for i, n in enumerate(reading.tolist()):
            now = state[:n]
            moved = now << _ONE
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved &= self._steps[rows[first[:n] + i]]
            now &= self._stay
            now |= moved
        found = np.zeros((len(texts), len(self._end_word)), bool)
        found[order] = (state[:, self._end_word] >> self._end_bit) & _ONE
        return found


def judge_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule],
    junk_hosts: Sequence[str] = JUNK_HOSTS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Host, path, deciding rule and verdict of every row's address.

    Of the rules that fit, the longest decides; of equally long ones, a blocking rule, then the first by
    name. Where none fits, `rule` is null and the verdict is `block` for hosts with one of `junk_hosts` in
    their name, else `allow`. Rows whose address is null or has no `://` have an empty host and path and are
    allowed. Repeated rows are judged each; other columns are not read.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.verdict != BLOCK, r.name))
    patterns = [r.pattern for r in ranked] + [f"*{w}*{_EDGE}*" for w in junk_hosts]
    named = [(r.name, r.verdict) for r in ranked] + [(None, BLOCK)] * len(junk_hosts) + [(None, ALLOW)]

    @F.pandas_udf("rule string, verdict string")
    def decide(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = WildcardSet(patterns)
        for texts in parts:
            best = []
            for i in range(0, len(texts), _BATCH):
                found = automaton.matches(texts.iloc[i : i + _BATCH].tolist())
                fallback = np.ones((len(found), 1), bool)
                best += np.hstack([found, fallback]).argmax(axis=1).tolist()
            yield pd.DataFrame([named[b] for b in best], columns=["rule", "verdict"])

    host, path = host_and_path(F.col(url_col))
    parted = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = parted.withColumn("judged", decide(F.concat(F.lit("."), "host", F.lit(_EDGE), "path")))
    return judged.select(F.col("page_id").alias(id_col), "host", "path", "judged.rule", "judged.verdict")
