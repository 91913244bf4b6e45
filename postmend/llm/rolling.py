"""Rolling 64-bit hashes of all windows of a text, and minima over ranges of them."""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SEPARATOR = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LARGEST = _U(0xFFFFFFFFFFFFFFFF)

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2 ** 64, kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:count]


def mixed(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of 64-bit values that spreads every bit over all others."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=sums[1:])
    return sums


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values, in order of its start."""
    count = len(values) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = _sums(values)
    return mixed((sums[length:] - sums[:count]) * _powers_of(_INVERSE, count))


def byte_values(data: bytes) -> np.ndarray:
    return _BYTE_VALUES[np.frombuffer(data, np.uint8)]


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` starts and ends; white space in ASCII separates words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SEPARATOR[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = _sums(byte_values(data))
    return mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts])


def _slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over every ``width`` consecutive values, by doubling the covered width."""
    covered = 1
    while covered * 2 <= width:
        values = choose(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return choose(values[:-rest], values[rest:]) if rest else values


def lowest_of_ranges(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    return _slide(values, width, np.minimum)


def chosen_by_ranges(values: np.ndarray, lowest: np.ndarray, wanted: np.ndarray, width: int) -> np.ndarray:
    """The places whose value is the smallest of some wanted range that holds them.

    ``lowest`` comes from ``lowest_of_ranges``; ``wanted`` marks the ranges that count.
    """
    padding = np.zeros(width - 1, np.uint64)
    highest = _slide(np.concatenate([padding, np.where(wanted, lowest, _U(0)), padding]), width, np.maximum)
    return np.flatnonzero((highest == values) & (values > 0))
