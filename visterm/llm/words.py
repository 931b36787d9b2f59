"""Hashed words of many texts at once, over the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space and the control characters 9 to 13.
Word hashes are differences of one running polynomial sum, so the cost per
byte is a few vectorised passes whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, to keep the work arrays small.
SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20260731)
_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_STEPS = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, 2 * SLICE_BYTES)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@dataclass
class Texts:
    """A slice of texts: ``data[offsets[i]:offsets[i + 1]]`` are the bytes of text ``i``, row ``first + i`` of its batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """The text number of every byte."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def running_hash(self, fold_case: bool) -> np.ndarray:
        codes = _FOLDED if fold_case else _CODES
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(codes[self.data] * _power(_BASE, len(self.data)), out=sums[1:])
        return sums

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end bytes of the runs where ``inside`` holds, cut at text borders, and each text's first run."""
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        lo, hi = self.offsets[:-1], self.offsets[1:]
        lo, hi = lo[lo < len(inside)], hi[hi > 0] - 1
        starts[lo], ends[hi] = inside[lo], inside[hi]
        begin = np.flatnonzero(starts)
        return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, self.offsets)


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """The texts of a string column in slices; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        upto = min(upto, len(column))
        yield Texts(at, data[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at])
        at = upto


def span_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    inverse = _power(pow(_BASE, -1, 2**64), len(sums))
    return mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))


@dataclass
class Words:
    """Words of a slice: ``hashes[first[i]:first[i + 1]]`` belong to text ``i``."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray


def split_words(texts: Texts, fold_case: bool = False) -> Words:
    """Hash every word; with ``fold_case``, A-Z count as a-z."""
    begin, end, first = texts.spans(~_SPACE[texts.data])
    return Words(span_hashes(texts.running_hash(fold_case), begin, end), begin, end, first)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words within one text, and the index of each run's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total += words.hashes[i : i + n] * _STEPS[i]
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(total[at]), at


def sequence_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit keys of each text's whole word sequence."""
    place = (np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))).astype(np.uint64)
    keys = []
    for salt in (_STEPS[40], _STEPS[41]):
        sums = np.zeros(len(place) + 1, dtype=np.uint64)
        np.cumsum(mix(words.hashes + (place + np.uint64(1)) * salt), out=sums[1:])
        keys.append((sums[words.first[1:]] - sums[words.first[:-1]]).astype(np.int64))
    return keys[0], keys[1]


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's sorted set of distinct ``size``-word shingles; a shorter text has its whole sequence as one."""
    hashes, at = windows(words, size)
    cuts = np.searchsorted(at, words.first)
    counts = np.diff(words.first)
    sets = []
    for i, n in enumerate(counts):
        if n >= size:
            sets.append(np.unique(hashes[cuts[i] : cuts[i + 1]]))
        elif n:
            own = words.hashes[words.first[i] : words.first[i + 1]]
            sets.append(mix(np.array([(own * _STEPS[:n]).sum(dtype=np.uint64) + _STEPS[50 + n]], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
