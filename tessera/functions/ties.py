"""Sums over tied events, at the same cost however many tie."""

from __future__ import annotations

import numpy as np

_DIRECT = 20


def falling_sums(x: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``1 / (x - r)`` and ``1 / (x - r) ** 2`` over r = 0 .. d - 1, for ``x >= d``.

    The last 20 terms, which are the largest, are added one by one. The others are
    differences of the digamma and trigamma functions, whose asymptotic series
    is exact to double precision at such arguments.
    """
    first, second = np.zeros(len(x)), np.zeros(len(x))
    for back in range(1, _DIRECT + 1):
        term = np.where(back <= d, 1 / (x - np.maximum(d - back, 0)), 0)
        first, second = first + term, second + term**2
    rest = np.maximum(d - _DIRECT, 0)
    high, low = x + 1, x - rest + 1
    first += np.log1p(rest / low) + _digamma_tail(high) - _digamma_tail(low)
    second += rest / (low * high) + _trigamma_tail(low) - _trigamma_tail(high)
    return first, second


def _digamma_tail(y: np.ndarray) -> np.ndarray:
    """digamma(y) - ln(y)"""
    return -1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6) + 1 / (240 * y**8)


def _trigamma_tail(y: np.ndarray) -> np.ndarray:
    """trigamma(y) - 1 / y"""
    return 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7) - 1 / (30 * y**9)
