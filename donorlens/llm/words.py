"""Vectorised word hashing of Arrow text columns.

Words are maximal runs of bytes other than the ASCII white space characters.
Every word gets a 64-bit hash of its UTF-8 bytes. Texts are handled in slices of
a few megabytes, so temporary arrays stay small whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = 0x9E3779B97F4A7C15
_codes = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_codes[_SPACE] = 0
_CODES = {False: _codes, True: _codes.copy()}
_CODES[True][ord("A"):ord("Z") + 1] = _codes[ord("a"):ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd step modulo 2**64, and of its inverse, for n positions."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            factors = np.full(max(n, SLICE_BYTES), base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of consecutive texts: text i has words first[i] to first[i + 1]."""

    row: int
    first: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(self.texts), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and hashes of all runs of `size` words within one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        last = np.repeat(self.first[1:], np.diff(self.first))[:n]
        at = np.flatnonzero(np.arange(n) + size <= last)
        total = np.zeros(n, np.uint64)
        for j in range(size):
            total = total * np.uint64(_STEP) + self.hashes[j:j + n]
        return at, mix(total[at])


def slices(texts: pa.Array, size: int = 16_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into slices of about `size` bytes, each with its first row; no text is cut."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, texts[row:stop]
        row = stop


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Hash the words of a string column; null texts have no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        bounds = offsets[row:stop + 1] - offsets[row]
        yield _slice_words(row, data[offsets[row]:offsets[stop]], bounds, lower)
        row = stop


def _slice_words(row: int, data: np.ndarray, bounds: np.ndarray, lower: bool) -> Words:
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(row, np.zeros(len(bounds), np.int64), np.empty(0, np.uint64), none, none, data)
    inside = np.zeros(n + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:n])
    cuts = bounds[(bounds > 0) & (bounds < n)]
    begins = inside[:n].copy()
    begins[1:] &= ~inside[:n - 1]
    begins[cuts] = inside[cuts]
    ends = inside[:n] & ~inside[1:]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(start):
        return Words(row, np.zeros(len(bounds), np.int64), np.empty(0, np.uint64), start, end, data)
    power, inverse = _power_tables(n)
    sums = np.add.reduceat(_CODES[lower][data] * power[:n], start)
    return Words(row, np.searchsorted(start, bounds), mix(sums * inverse[start]), start, end, data)
