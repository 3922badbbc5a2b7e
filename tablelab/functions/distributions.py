"""Tail probabilities for the test statistics (standard normal, Student t, F).

Statistics are aggregated by Spark; these scalar functions are applied to
the aggregated rows only (a handful of values), inside a pandas UDF.
The incomplete beta function uses the classic continued-fraction expansion
evaluated with the modified Lentz method.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

_STD = NormalDist()


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def normal_two_sided(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def normal_ppf(p: float) -> float:
    """The ``p`` quantile of the standard normal; those of p and 1 - p differ in sign only."""
    tail = _STD.inv_cdf(max(p, 1 - p))
    return tail if p > 0.5 else -tail


def _beta_cf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def t_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` (possibly fractional) degrees of freedom."""
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_cdf(f: float, d1: float, d2: float) -> float:
    """P(F <= f) for the F distribution with (d1, d2) degrees of freedom."""
    if f <= 0:
        return 0.0
    return betainc(d1 / 2.0, d2 / 2.0, d1 * f / (d1 * f + d2))


def quantile(cdf: Callable[[float], float], p: float) -> float:
    """The positive number at which a rising distribution function reaches ``p``, to the last digits."""
    low, high = 0.0, 1.0
    while cdf(high) < p:
        low, high = high, 2 * high
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if cdf(middle) < p else (low, middle)
    return high


def t_ppf(p: float, df: float) -> float:
    """The ``p`` quantile of Student's t."""
    tail = quantile(lambda t: 1 - t_two_sided(t, df) / 2, max(p, 1 - p))
    return tail if p > 0.5 else -tail


def f_ppf(p: float, d1: float, d2: float) -> float:
    """The ``p`` quantile of the F distribution."""
    return quantile(lambda f: f_cdf(f, d1, d2), p)
