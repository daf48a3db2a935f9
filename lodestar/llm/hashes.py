"""Position-free hashes of stretches of bytes and numbers, computed for many at a time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: int, size: int) -> np.ndarray:
    """1, base, base² and so on, modulo 2**64."""
    return _powers(base, max(1024, 1 << (size - 1).bit_length()))[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each start and end; equal stretches hash alike."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(values)), out=sums[1:], dtype=np.uint64)
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """What ``stretch_hashes`` gives for every stretch of ``width`` values, in order."""
    weights = powers(_BASE, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * weights + weights, out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * powers(_INVERSE, len(sums) - width) + np.uint64(width))
