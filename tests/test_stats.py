"""Scalar tail probabilities against brute force and known values."""

import math

import pytest

from adresponse.functions import stats


def test_normal_and_chi2():
    assert stats.normal_two_sided_p(1.959963984540054) == pytest.approx(0.05, rel=1e-9)
    assert stats.chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert stats.chi2_upper_tail(5.991464547107979, 2) == pytest.approx(0.05, rel=1e-9)
    assert stats.chi2_upper_tail(0.0, 1) == 1.0


def _binom_tail(x, n, p):
    return sum(math.comb(n, k) * p ** k * (1 - p) ** (n - k) for k in range(x, n + 1))


@pytest.mark.parametrize("x,n,p", [(0, 10, 0.3), (3, 10, 0.3), (10, 10, 0.3), (40, 60, 0.55), (1, 1, 0.5)])
def test_binomial_tail(x, n, p):
    assert stats.binomial_upper_tail(x, n, p) == pytest.approx(_binom_tail(x, n, p), rel=1e-9, abs=1e-15)


@pytest.mark.parametrize("x,n", [(0, 10), (4, 6), (10, 10), (37, 100)])
def test_clopper_pearson_bounds(x, n):
    lo, hi = stats.clopper_pearson(x, n)
    if x > 0:
        assert _binom_tail(x, n, lo) == pytest.approx(0.025, rel=1e-6)
    else:
        assert lo == 0.0
    if x < n:
        assert 1 - _binom_tail(x + 1, n, hi) == pytest.approx(0.025, rel=1e-6)
    else:
        assert hi == 1.0
