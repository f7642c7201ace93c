"""Hashes of every fixed-length byte string of a text, and minima over sliding windows, as numpy arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@lru_cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)


def mixed(value: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes so that any part of them can be compared or ordered."""
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(32))


def prefixes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``between`` takes the hash of any byte string of ``data``."""
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * _powers(size)[0][: len(data)], out=sums[1:])
    return sums


def between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the strings from ``start`` to ``end``; equal strings have equal hashes wherever they stand."""
    size = 1 << max(16, int(len(sums) - 1).bit_length())
    return mixed((sums[end] - sums[start]) * _powers(size)[1][start])


def windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position on, as long as they fit."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    sums = prefixes(data)
    size = 1 << max(16, int(len(data)).bit_length())
    return mixed((sums[width:] - sums[:-width]) * _powers(size)[1][: len(data) - width + 1])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    least, size = values, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
