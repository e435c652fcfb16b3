"""64-bit hashes of many overlapping spans of one text, in a few numpy passes.

A polynomial prefix sum over the bytes or characters gives the hash of any span
from two look-ups, so word n-grams and chunks cost the same per span whatever
their length. The same text gives the same hash in every process.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = 32
#: Scripts written without blanks between words: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF),
             (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


@cache
def _kinds() -> np.ndarray:
    """Per character 0 if it separates words, 1 if it is part of one, 2 if it is one by itself."""
    kinds = np.fromiter((chr(c).isalnum() for c in range(sys.maxunicode + 1)), np.int8, sys.maxunicode + 1)
    for first, last in _UNSPACED:
        kinds[first: last + 1] *= 2
    return kinds


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse up to n, grown on demand."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << max(16, (n - 1).bit_length())
        up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers, _inverses = np.cumprod(up), np.cumprod(down)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each span of an array of bytes or characters."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def text_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text; null counts as empty."""
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def word_spans(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words joined by single spaces, with each word's start and end.

    A word is a run of letters and digits of any alphabet; all other characters
    separate words. In scripts without blanks between words each letter counts
    as a word, or a changed letter would change a whole sentence.
    """
    data = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    kinds = _kinds()[data]
    if (kinds == 2).any():
        width = np.where(kinds == 2, 3, 1)
        ends = np.cumsum(width)[kinds == 2]
        data, kinds = np.repeat(data, width), np.repeat(kinds, width)
        kinds[ends - 1] = kinds[ends - 3] = 0
    word = kinds > 0
    after_word = np.r_[False, word[:-1]] if len(word) else word
    kept = word | after_word
    data = np.where(word[kept], data[kept], _SPACE)
    if len(data) and data[-1] == _SPACE:
        data = data[:-1]
    if not len(data):
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64)
    gaps = np.flatnonzero(data == _SPACE)
    return data, np.r_[0, gaps + 1], np.r_[gaps, len(data)]


def word_ngrams(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the n-word shingles of a text.

    A text of fewer words is a single shingle; a text without words has none.
    """
    data, starts, ends = word_spans(text)
    if not len(starts):
        return np.zeros(0, np.uint64)
    width = min(n, len(starts))
    hashes = np.sort(span_hashes(data, starts[: len(starts) - width + 1], ends[width - 1:]))
    return hashes[np.r_[True, hashes[1:] != hashes[:-1]]]
