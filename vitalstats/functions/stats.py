"""Confidence limits for counts and rates, as Spark column expressions.

Spark SQL has no chi-squared or normal quantile function, so the exact
Poisson limits needed for counts 0-9 are computed once per confidence level
on the driver (a few dozen floating-point operations) and embedded in the
plan as literals.  Counts of 10 and more use Byar's approximation, which is
plain arithmetic.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

PER_100K = 100_000.0
EXACT_BELOW = 10


def z_value(confidence: float = 0.95) -> float:
    return NormalDist().inv_cdf(1 - (1 - confidence) / 2)


def _poisson_cdf(k: int, mu: float) -> float:
    term = math.exp(-mu)
    total = term
    for i in range(1, k + 1):
        term *= mu / i
        total += term
    return total


def _bisect(f, lo: float, hi: float) -> float:
    for _ in range(200):
        mid = (lo + hi) / 2
        if f(mid) > 0:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


@lru_cache(maxsize=None)
def exact_poisson_limits(confidence: float = 0.95, upto: int = EXACT_BELOW) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Garwood's exact limits for counts ``0 .. upto-1``.

    The lower limit of ``x`` is the mean whose upper tail ``P(X >= x)`` is
    ``alpha/2`` (0 for ``x = 0``); the upper limit is the mean whose lower
    tail ``P(X <= x)`` is ``alpha/2``.  These equal the chi-squared forms
    ``chi2(alpha/2; 2x)/2`` and ``chi2(1-alpha/2; 2x+2)/2``.
    """
    half = (1 - confidence) / 2
    lows, highs = [], []
    for x in range(upto):
        if x == 0:
            lows.append(0.0)
        else:
            lows.append(_bisect(lambda mu: half - (1 - _poisson_cdf(x - 1, mu)), 0.0, 100.0))
        highs.append(_bisect(lambda mu: _poisson_cdf(x, mu) - half, 0.0, 100.0))
    return tuple(lows), tuple(highs)


def byar_lower(x: Column, z: float) -> Column:
    xd = x.cast("double")
    return xd * F.pow(1 - 1 / (9 * xd) - z / (3 * F.sqrt(xd)), 3)


def byar_upper(x: Column, z: float) -> Column:
    x1 = x.cast("double") + 1
    return x1 * F.pow(1 - 1 / (9 * x1) + z / (3 * F.sqrt(x1)), 3)


def count_limits(x: Column, confidence: float = 0.95, exact: bool = True) -> tuple[Column, Column]:
    """Lower and upper limits of a Poisson count: exact below 10 when ``exact``,
    Byar's approximation otherwise."""
    z = z_value(confidence)
    if not exact:
        return byar_lower(x, z), byar_upper(x, z)
    lows, highs = exact_poisson_limits(confidence)
    idx = (x + 1).cast("int")
    low_tab = F.array(*[F.lit(v) for v in lows])
    high_tab = F.array(*[F.lit(v) for v in highs])
    small = x < EXACT_BELOW
    lower = F.when(small, F.try_element_at(low_tab, idx)).otherwise(byar_lower(x, z))
    upper = F.when(small, F.try_element_at(high_tab, idx)).otherwise(byar_upper(x, z))
    return lower, upper


def crude_rate(x: Column, n: Column, confidence: float = 0.95, multiplier: float = PER_100K) -> tuple[Column, Column, Column]:
    """Rate ``x/n`` scaled by ``multiplier`` with its confidence limits.

    A null count or a null or non-positive population gives nulls.
    """
    ok = n.isNotNull() & (n > 0) & x.isNotNull()
    nd = n.cast("double")
    lower, upper = count_limits(x, confidence)
    value = F.when(ok, x.cast("double") / nd * multiplier)
    return value, F.when(ok, lower / nd * multiplier), F.when(ok, upper / nd * multiplier)


def rate_method(x: Column) -> Column:
    return F.when(x < EXACT_BELOW, "Exact").otherwise("Byars")


def regularized_beta(x: float, a: float, b: float) -> float:
    """Regularised incomplete beta ``I_x(a, b)`` by Lentz's continued fraction."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x > (a + 1) / (a + b + 2):
        return 1.0 - regularized_beta(1 - x, b, a)
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            break
    return math.exp(log_front) * h / a


def f_upper_tail(f: float, df1: float, df2: float) -> float:
    """Upper-tail probability of the F distribution."""
    if f is None or math.isnan(f) or df1 <= 0 or df2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return regularized_beta(df2 / (df2 + df1 * f), df2 / 2, df1 / 2)
