"""Words of UTF-8 texts and 64-bit hashes of them, computed for whole Arrow columns at once.

A word is a run of bytes other than space and the control characters tab to carriage return. Hashing
works on the column's byte buffer, so a task's cost is a few array passes over its text, not a Python
step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE_BYTES = (9, 10, 11, 12, 13, 32)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


IS_SPACE = np.isin(np.arange(256), SPACE_BYTES)
_VALUES = np.where(IS_SPACE, np.uint64(0), mix(np.arange(1, 257)))
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, end to end, and where each text starts and ends; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8)[bounds[0]:bounds[-1]] if buffers[2] else np.zeros(0, np.uint8)
    return data, (bounds - bounds[0]).astype(np.int64)


def slices(column: pa.Array, limit: int = 1 << 21, rows: int | None = None) -> Iterator[tuple[int, int]]:
    """Row ranges of a column that hold about ``limit`` bytes of text each, or one longer text, and ``rows`` at most."""
    _, bounds = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + limit, "right")) - 1)
        high = min(high, low + rows) if rows else high
        yield low, high
        low = high


@dataclass
class Words:
    """Words of several texts: byte positions, and the index of each text's first word (one more at the end)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find the words of texts laid end to end in ``data``; no word reaches over a text's bounds."""
    inside = ~IS_SPACE[data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    return Words(start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, bounds))


def word_hashes(data: np.ndarray, words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes; with ``fold_case``, A-Z count as a-z."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    values = (_FOLDED if fold_case else _VALUES)[data]
    values *= _power(_BASE, len(data))
    sums = np.add.reduceat(values, words.start)
    return mix(sums * _power(_INVERSE, len(data))[words.start])


def window_hashes(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` words inside one text: its first word, its text's index and its hash."""
    n = len(hashes)
    text = np.repeat(np.arange(len(words.first) - 1), words.per_text)
    at = np.flatnonzero(np.arange(n) + size <= words.first[1:][text])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += hashes[at + k]
    return at, text[at], mix(total + np.uint64(size))


def slice_binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Pack an array into binary cells; ``cuts`` are the positions where cells start, and the end."""
    values = np.ascontiguousarray(values)
    offsets = (np.asarray(cuts) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def binary_values(column: pa.Array | pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Undo ``slice_binary``: all values end to end, and the cells' bounds counted in values."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    data, bounds = text_bytes(column.cast(pa.large_binary()))
    size = np.dtype(dtype).itemsize
    return np.frombuffer(data.tobytes(), dtype), bounds // size
