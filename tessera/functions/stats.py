"""Small numeric helpers used inside grouped pandas functions."""

from __future__ import annotations

import math

FRACTION_STEPS = 1_000_000


def _lower_gamma_series(a: float, x: float) -> float:
    """Regularized lower incomplete gamma P(a, x) by its power series, whose terms fall for x < a + 1."""
    term = 1.0 / a
    total = term
    n = 0
    while abs(term) > abs(total) * 1e-17:
        n += 1
        term *= x / (a + n)
        total += term
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _upper_gamma_fraction(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x) by Lentz's continued fraction."""
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, FRACTION_STEPS):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            return h * math.exp(-x + a * math.log(x) - math.lgamma(a))
    raise ArithmeticError(f"the gamma fraction for a={a}, x={x} did not settle in {FRACTION_STEPS} steps")


def chi2_sf(x: float, df: int) -> float:
    """Upper tail probability of the chi-square distribution with df degrees."""
    if x is None or df is None or df <= 0 or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    if math.isinf(x):
        return 0.0
    if df == 1:
        return math.erfc(math.sqrt(x / 2.0))
    if df == 2:
        return math.exp(-x / 2.0)
    a = df / 2.0
    h = x / 2.0
    if h < a + 1.0:
        return max(0.0, 1.0 - _lower_gamma_series(a, h))
    return _upper_gamma_fraction(a, h)
