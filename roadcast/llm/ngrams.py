"""Hashes of short byte runs in texts, as features for linear models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from roadcast.llm.words import IS_SPACE, mix

_VALUES = (mix(np.arange(1000, 1256)) >> np.uint64(32)).astype(np.uint32)
_VALUES[65:91] = _VALUES[97:123]
_VALUES[IS_SPACE] = _VALUES[32]
_BASE = 0x9E3779B1


def pad_texts(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``width`` spaces before each text and after the last one; also returns where each text then starts."""
    out = np.full(len(data) + width * len(bounds), 32, np.uint8)
    shift = np.repeat(np.arange(1, len(bounds)) * width, np.diff(bounds))
    out[np.arange(len(data)) + shift] = data
    return out, bounds[:-1] + np.arange(1, len(bounds)) * width


def run_hashes(data: np.ndarray, sizes: range, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, a hash below ``2**bits`` of the run of bytes at every place; A-Z count as a-z."""
    values = _VALUES[data]
    total = np.zeros(len(data), np.uint32)
    factor = 1
    for size in range(1, sizes.stop):
        total = total[:len(data) - size + 1]
        total += values[size - 1:] * np.uint32(factor)
        factor = factor * _BASE & 0xFFFFFFFF
        if size in sizes:
            scrambled = (total ^ (total >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * size)
            yield size, scrambled >> np.uint32(32 - bits)
