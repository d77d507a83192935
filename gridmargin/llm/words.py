"""Vectorised word splitting and hashing for text columns, run inside Spark tasks.

Words are maximal runs of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. Hashes are 64-bit, depend only on the bytes of a word, and agree between processes.
"""

from __future__ import annotations

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SEGMENT = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _hash_segment(
    buffer: np.ndarray, white: np.ndarray, stems: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(buffer) + 2, np.int8)
    np.logical_not(white[buffer], out=inside[1:-1].view(bool))
    edges = np.flatnonzero(np.diff(inside))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    kept = buffer[inside[1:-1].view(bool)]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(kept)) - np.repeat(first, lengths)
    terms = _BYTE_VALUE[kept] * _powers(_BASE, int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))
    if not stems:
        return hashes, starts
    hashes, places = [hashes], [starts]
    for length in stems:
        longer = lengths > length
        part = terms[(first[longer][:, None] + np.arange(length)).ravel()].reshape(-1, length)
        hashes.append(mix(part.sum(axis=1, dtype=np.uint64) + np.uint64(1000 + length)))
        places.append(starts[longer])
    return np.concatenate(hashes), np.concatenate(places)


def hash_words(
    data: bytes, white: np.ndarray = WHITE, stems: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of every word of UTF-8 bytes; `white` marks the bytes between words.

    For each length in `stems`, the first so many bytes of every longer word are hashed as well.

    Long texts are hashed piece by piece, so the extra memory is bounded by the longest word.
    """
    buffer = np.frombuffer(data, np.uint8)
    if len(buffer) <= _SEGMENT:
        return _hash_segment(buffer, white, stems)
    parts, at = [], 0
    while at < len(buffer):
        end = at + _SEGMENT
        while end < len(buffer):
            gap = np.flatnonzero(white[buffer[end : end + _SEGMENT]])
            if len(gap):
                end += int(gap[0])
                break
            end += _SEGMENT
        hashes, starts = _hash_segment(buffer[at:end], white, stems)
        parts.append((hashes, starts + at))
        at = end
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def to_bytes(text: str | None, lower: bool = False) -> bytes:
    """UTF-8 bytes of a text, none for null; `lower` lower-cases A to Z."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return data.translate(_LOWER) if lower else data


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word of the text; no words for null."""
    return hash_words(to_bytes(text, lower))[0]


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive words, in order of its start."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total *= _STEP
        total += words[j : j + n]
    return mix(total)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's lower-cased word shingles.

    A text with fewer words than `width` has one shingle, its whole word sequence; a text without
    words has none.
    """
    words = word_hashes(text, lower=True)
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(width, len(words))))
