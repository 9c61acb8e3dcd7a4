"""Distribution tails used by the grouped tests.

The chi-square upper tail runs on the JVM through Commons Math, which ships
with Spark, so it stays out of Python.  The exact binomial test and the
Clopper-Pearson interval have no Spark built-in; they are numpy functions
over whole arrays, evaluated in a pandas UDF on already reduced rows (one
per item), so one Arrow batch is one set of vector operations.  The
regularized incomplete beta function is the standard continued-fraction
evaluation (modified Lentz), accurate to about 1e-14; searches over outcomes
and quantiles are bisections run on every row of the batch at once.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi2_upper_tail(statistic: Column, df: Column) -> Column:
    """P(X > statistic) for a chi-square law with ``df`` degrees of freedom.

    Call it on aggregated rows only: ``reflect`` is not allowed inside an
    aggregate.  Null when either argument is null or ``df`` is not positive.
    """
    q = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        df.cast("double") / 2.0,
        F.greatest(statistic.cast("double"), F.lit(0.0)) / 2.0,
    ).cast("double")
    return F.when(statistic.isNotNull() & df.isNotNull() & (df > 0), q)


_lgamma = np.vectorize(math.lgamma, otypes=[float])


def _floats(*values):
    return [np.atleast_1d(np.asarray(v, dtype=float)) for v in np.broadcast_arrays(*values)]


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """1 + d1 / (1 + d2 / (1 + ...)), whose inverse scales the incomplete beta function.

    The fraction is evaluated from its far end, with twice as many terms each
    time until the value no longer changes.
    """
    value, terms = np.full_like(x, np.nan), 16
    while True:
        before, value = value, np.ones_like(x)
        for k in range(terms, 0, -1):
            m = k // 2
            if k % 2:
                d = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
            else:
                d = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
            value = 1 + d / value
        # A missing argument gives a missing value, however many terms are taken.
        if np.all(np.isnan(value) | (np.abs(value - before) <= 4e-15 * np.abs(value))):
            return value
        if terms >= 1 << 22:
            raise ArithmeticError("the incomplete beta function does not converge")
        terms *= 2


def betainc(a, b, x) -> np.ndarray:
    """Regularized incomplete beta I_x(a, b), element-wise."""
    a, b, x = _floats(a, b, x)
    inside = (x > 0.0) & (x < 1.0)
    xs = np.where(inside, x, 0.5)
    direct = xs < (a + 1.0) / (a + b + 2.0)
    lbt = _lgamma(a + b) - _lgamma(a) - _lgamma(b) + a * np.log(xs) + b * np.log1p(-xs)
    pa, pb, px = np.where(direct, a, b), np.where(direct, b, a), np.where(direct, xs, 1.0 - xs)
    part = np.exp(lbt) / (pa * _beta_fraction(pa, pb, px))
    value = np.where(direct, part, 1.0 - part)
    return np.where(x <= 0.0, 0.0, np.where(x >= 1.0, 1.0, value))


def binom_cdf(k, n, p) -> np.ndarray:
    """P(X <= k) for X ~ Binomial(n, p), element-wise."""
    k, n, p = _floats(k, n, p)
    mid = (k >= 0) & (k < n)
    tail = betainc(np.where(mid, n - k, 1.0), np.where(mid, k + 1, 1.0), 1.0 - p)
    return np.where(k < 0, 0.0, np.where(k >= n, 1.0, tail))


def binom_above(k, n, p) -> np.ndarray:
    """P(X > k) for X ~ Binomial(n, p), element-wise, exact for tiny tails too."""
    k, n, p = _floats(k, n, p)
    mid = (k >= 0) & (k < n)
    tail = betainc(np.where(mid, k + 1, 1.0), np.where(mid, n - k, 1.0), p)
    return np.where(k < 0, 1.0, np.where(k >= n, 0.0, tail))


def binom_log_pmf(k, n, p) -> np.ndarray:
    """log P(X = k) for X ~ Binomial(n, p), element-wise, for 0 < p < 1."""
    k, n, p = _floats(k, n, p)
    return (
        _lgamma(n + 1) - _lgamma(k + 1) - _lgamma(n - k + 1)
        + k * np.log(p) + (n - k) * np.log1p(-p)
    )


def _first_true(lo: np.ndarray, hi: np.ndarray, ok) -> np.ndarray:
    """Per element, the smallest i in lo..hi with ok(i); hi+1 if none.

    ``ok`` must be monotone (false then true) over each element's range.
    """
    lo, hi = lo.copy(), hi.copy()
    while True:
        active = lo <= hi
        if not active.any():
            return lo
        mid = np.where(active, (lo + hi) // 2, lo)
        good = ok(mid)
        hi = np.where(active & good, mid - 1, hi)
        lo = np.where(active & ~good, mid + 1, lo)


def binom_two_sided(x, n, p):
    """Exact two-sided p-value: the mass of outcomes no likelier than x.

    Outcomes count when their mass is at most mass(x) * (1 + 1e-7).  The
    mass falls away from the mode on both sides, so the outcomes on the far
    side of the mean form one tail, found by bisection instead of a pass
    over 0..n.  Accepts scalars or arrays.
    """
    scalar = np.ndim(x) == 0 and np.ndim(n) == 0 and np.ndim(p) == 0
    x, n, p = _floats(x, n, p)
    x, n, p = np.atleast_1d(x), np.atleast_1d(n), np.atleast_1d(p)
    inner = (n > 0) & (p > 0.0) & (p < 1.0)
    ps = np.where(inner, p, 0.5)
    ns = np.where(inner, n, 1.0)
    xs = np.where(inner, np.clip(x, 0, ns), 0.0)
    m = ns * ps
    limit = binom_log_pmf(xs, ns, ps) + math.log1p(1e-7)
    below = xs < m

    # x below the mean: the far tail is first..n, outcomes above the mean.
    first = _first_true(
        np.ceil(m), ns.copy(), lambda i: binom_log_pmf(i, ns, ps) <= limit
    )
    low_side = binom_cdf(xs, ns, ps) + binom_above(first - 1, ns, ps)
    # x above the mean: the far tail is 0..y-1, outcomes below the mean.
    y = _first_true(
        np.zeros_like(ns), np.floor(m), lambda i: binom_log_pmf(i, ns, ps) > limit
    )
    high_side = binom_cdf(y - 1, ns, ps) + binom_above(xs - 1, ns, ps)

    value = np.clip(np.where(below, low_side, high_side), 0.0, 1.0)
    value = np.where(xs == m, 1.0, value)
    edge = np.where(p <= 0.0, (x == 0).astype(float), (x == n).astype(float))
    value = np.where(n <= 0, 1.0, np.where(inner, value, edge))
    return float(value[0]) if scalar else value


def _beta_quantile(q: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The q-quantile of Beta(a, b): Newton steps kept inside a bisection bracket.

    The start is the normal approximation; a step that leaves the bracket
    is replaced by halving it, so every element converges.
    """
    lbeta = _lgamma(a) + _lgamma(b) - _lgamma(a + b)
    z = math.sqrt(2.0) * _erfinv(2.0 * q - 1.0)
    mean = a / (a + b)
    sd = np.sqrt(a * b / ((a + b) ** 2 * (a + b + 1.0)))
    lo, hi = np.zeros_like(a), np.ones_like(a)
    t = np.clip(mean + z * sd, 1e-12, 1.0 - 1e-12)
    done = np.zeros(t.shape, dtype=bool)
    for _ in range(200):
        f = betainc(a, b, t) - q
        lo, hi = np.where(f < 0, t, lo), np.where(f < 0, hi, t)
        dens = np.exp((a - 1.0) * np.log(t) + (b - 1.0) * np.log1p(-t) - lbeta)
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            step = t - f / dens
        bad = ~np.isfinite(step) | (step < lo) | (step > hi)
        nxt = np.where(bad, (lo + hi) / 2, step)
        done |= (np.abs(nxt - t) <= 1e-13 * t) | (hi - lo < 1e-15) | (f == 0)
        t = np.where(done, t, nxt)
        if done.all():
            break
    return t


def _erfinv(y: float) -> float:
    """Inverse error function of a scalar, by Newton steps on math.erf."""
    x = 0.0
    for _ in range(100):
        err = math.erf(x) - y
        x -= err / (2.0 / math.sqrt(math.pi) * math.exp(-x * x))
        if abs(err) < 1e-16:
            break
    return x


def clopper_pearson(x, n, level: float = 0.95):
    """Exact confidence interval for a binomial proportion; scalars or arrays."""
    scalar = np.ndim(x) == 0 and np.ndim(n) == 0
    x, n = (np.atleast_1d(v) for v in _floats(x, n))
    alpha = 1.0 - level
    low = _beta_quantile(alpha / 2, np.maximum(x, 1.0), np.maximum(n - x + 1, 1.0))
    high = _beta_quantile(1 - alpha / 2, x + 1, np.maximum(n - x, 1.0))
    low = np.where(x <= 0, 0.0, low)
    high = np.where(x >= n, 1.0, high)
    if scalar:
        return float(low[0]), float(high[0])
    return low, high
