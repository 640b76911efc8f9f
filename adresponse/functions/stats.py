"""Tail probabilities and interval bounds for aggregated counts.

These run on a handful of scalars (confusion cells, deviances, coefficients)
after Spark has aggregated the data; they never see rows. Spark SQL has no
binomial or chi-square tail, so the few sums they need are kept here.
"""

from __future__ import annotations

import math

def normal_two_sided_p(z: float | None) -> float | None:
    """P(|Z| >= |z|) for a standard normal Z."""
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_upper_tail(x: float | None, df: int) -> float | None:
    """P(X >= x) for X chi-square with a whole number ``df`` of degrees of freedom.

    Integrating the density by parts lowers ``df`` by two and leaves one term
    each time, down to an exponential (even) or a normal tail (odd).
    """
    if x is None or df is None or df <= 0 or math.isnan(x):
        return None
    if x <= 0:
        return 1.0
    half = x / 2.0
    powers = [k / 2.0 for k in range(df % 2, int(df) - 1, 2)]
    tail = math.erfc(math.sqrt(half)) if df % 2 else 0.0
    return min(1.0, tail + math.fsum(math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in powers))


def _binomial_tail_from(x: int, n: int, p: float) -> float:
    """P(X >= x) for X binomial(n, p) with x above the mean: the probabilities
    fall from x on, so they are added until they no longer count."""
    term = math.exp(math.lgamma(n + 1) - math.lgamma(x + 1) - math.lgamma(n - x + 1)
                    + x * math.log(p) + (n - x) * math.log1p(-p))
    total, odds = term, p / (1.0 - p)
    for k in range(x, n):
        term *= (n - k) / (k + 1) * odds
        total += term
        if term < total * 1e-17:
            break
    return total


def binomial_upper_tail(x: int, n: int, p: float) -> float | None:
    """P(X >= x) for X binomial(n, p)."""
    if n is None or n <= 0 or p is None:
        return None
    if x <= 0:
        return 1.0
    if x > n or p <= 0.0:
        return 0.0
    if p >= 1.0:
        return 1.0
    if x > n * p:
        return _binomial_tail_from(x, n, p)
    # The failures are binomial too, and n - x + 1 of them lie above their mean.
    return 1.0 - _binomial_tail_from(n - x + 1, n, 1.0 - p)


def _probability_with_tail(x: int, n: int, tail: float) -> float:
    """The success probability at which P(X >= x) equals ``tail``; the tail
    grows with the probability, so halving the range finds it."""
    low, high = 0.0, 1.0
    while high - low > 1e-15:
        middle = (low + high) / 2.0
        if not low < middle < high:
            break
        if binomial_upper_tail(x, n, middle) < tail:
            low = middle
        else:
            high = middle
    return (low + high) / 2.0


def clopper_pearson(x: int, n: int, level: float = 0.95) -> tuple[float | None, float | None]:
    """Exact two-sided binomial confidence interval for x successes of n."""
    if n is None or n <= 0:
        return None, None
    alpha = 1.0 - level
    lower = 0.0 if x <= 0 else _probability_with_tail(x, n, alpha / 2.0)
    upper = 1.0 if x >= n else _probability_with_tail(x + 1, n, 1.0 - alpha / 2.0)
    return lower, upper
