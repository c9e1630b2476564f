"""The fixed standard-normal draws behind the one-day risk features.

Every row uses the same N draws: the legacy NumPy normal stream (MT19937, Marsaglia polar
method) seeded with one integer.  The price outcome ``S * exp(a + b * z)`` rises with ``z``
when ``b > 0``, so the draws are sorted once on the driver and every statistic of the outcomes
becomes a closed form in ``a`` and ``b``:

* a percentile is a linear interpolation between two sorted draws,
* the mean is ``S * exp(a) * M(b)`` with ``M(b) = mean(exp(b * z))``, evaluated as a power
  series whose coefficients are the moments of ``z`` divided by factorials, and
* the share of outcomes above ``S`` counts the draws above ``-a / b``, found by a binary
  search over the sorted draws.

All of these are plain column expressions, so no Python runs in the tasks.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms of the power series for M(b), and the largest b it is used for.  With |z| < 4 the
# first omitted term is below 4**SERIES_TERMS / SERIES_TERMS! ~ 1e-14 at b = 1; larger b
# falls back to a direct mean over the draws.
SERIES_TERMS = 34
SERIES_MAX_B = 1.0


@lru_cache(maxsize=8)
def sorted_draws(n: int = 1000, seed: int = 42) -> tuple[float, ...]:
    z = np.random.RandomState(seed).normal(size=n)
    return tuple(float(v) for v in np.sort(z))


@lru_cache(maxsize=8)
def series_coefficients(n: int = 1000, seed: int = 42) -> tuple[float, ...]:
    z = np.asarray(sorted_draws(n, seed))
    return tuple(float(np.mean(z ** k) / math.factorial(k)) for k in range(SERIES_TERMS + 1))


def percentile_position(q: float, n: int) -> tuple[int, int, float]:
    """Lower index, upper index and weight of the linear-interpolation percentile."""
    h = (n - 1) * q
    lo = int(math.floor(h))
    hi = min(lo + 1, n - 1)
    return lo, hi, h - lo


def outcome_percentile(s: Column, a: Column, b: Column, q: float, n: int = 1000,
                       seed: int = 42) -> Column:
    """The ``q``-quantile (0..1) of ``s * exp(a + b * z)`` over the sorted draws, for ``b > 0``."""
    z = sorted_draws(n, seed)
    lo, hi, t = percentile_position(q, n)
    x_lo = s * F.exp(a + b * F.lit(z[lo]))
    if t == 0.0:
        return x_lo
    x_hi = s * F.exp(a + b * F.lit(z[hi]))
    return x_lo + (x_hi - x_lo) * F.lit(t)


def mean_exp(b: Column, n: int = 1000, seed: int = 42) -> Column:
    """``mean(exp(b * z))`` over the draws."""
    coeffs = series_coefficients(n, seed)
    series = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        series = series * b + F.lit(c)
    draws = F.array(*[F.lit(v) for v in sorted_draws(n, seed)])
    direct = F.aggregate(draws, F.lit(0.0), lambda acc, z: acc + F.exp(b * z)) / F.lit(float(n))
    return F.when(F.abs(b) <= F.lit(SERIES_MAX_B), series).otherwise(direct)


def count_above(t: Column, n: int = 1000, seed: int = 42) -> Column:
    """How many draws are strictly greater than ``t``.

    A fixed-step binary search over the sorted draws, padded with +infinity.  Steps are powers of two,
    so each one sets a bit of the position.  The steps are one fold: written out, they would make the
    generated code too long for the JVM to compile.
    """
    size = 1
    while size < n + 1:
        size *= 2
    padded = F.array(*[F.lit(v) for v in sorted_draws(n, seed) + (float("inf"),) * (size - n)])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(size.bit_length() - 1))])

    def move(pos: Column, step: Column) -> Column:
        return F.when(F.element_at(padded, pos.bitwiseOR(step)) <= t, pos.bitwiseOR(step)).otherwise(pos)

    return F.lit(n) - F.aggregate(steps, F.lit(0), move)
