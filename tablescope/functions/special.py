"""Special functions used on small per-pair or per-group results.

SciPy is not a dependency, so the few distribution functions needed are
written here with NumPy and the standard library:

* :func:`betainc` - regularised incomplete beta function I_x(a, b), by the
  continued fraction evaluated with the modified Lentz method; it gives the
  two-sided Student-t tail of a correlation test as I_{1-r^2}(df/2, 1/2).
* :func:`norm_ppf` / :func:`norm_sf` - standard normal quantile and upper tail.
* :func:`shapiro_wilk` - the W statistic and its p-value by Royston's 1995
  approximation (Applied Statistics algorithm R94).
"""

from __future__ import annotations

import math

import numpy as np


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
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
    """Regularised incomplete beta function I_x(a, b) for a, b > 0, 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def correlation_p_value(r: float | None, m: int) -> float | None:
    """Two-sided p-value of Pearson's r on m pairs (t test on m - 2 df)."""
    if r is None or m is None or m < 3 or (isinstance(r, float) and math.isnan(r)):
        return None
    if abs(r) >= 1.0:
        return 0.0
    df = m - 2.0
    return betainc(df / 2.0, 0.5, 1.0 - r * r)


# Rational approximation of the normal quantile (Acklam), refined by one
# Halley step against erfc; coefficients of the central and tail regions.
_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
      1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
      6.680131188771972e01, -1.328068155288572e01)
_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
      -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)
_P_LOW = 0.02425


def norm_ppf(p: float) -> float:
    """Standard normal quantile."""
    if p <= 0.0:
        return -math.inf
    if p >= 1.0:
        return math.inf
    if p < _P_LOW:
        q = math.sqrt(-2 * math.log(p))
        x = (((((_C[0] * q + _C[1]) * q + _C[2]) * q + _C[3]) * q + _C[4]) * q + _C[5]) / (
            (((_D[0] * q + _D[1]) * q + _D[2]) * q + _D[3]) * q + 1)
    elif p <= 1 - _P_LOW:
        q = p - 0.5
        r = q * q
        x = (((((_A[0] * r + _A[1]) * r + _A[2]) * r + _A[3]) * r + _A[4]) * r + _A[5]) * q / (
            ((((_B[0] * r + _B[1]) * r + _B[2]) * r + _B[3]) * r + _B[4]) * r + 1)
    else:
        q = math.sqrt(-2 * math.log1p(-p))
        x = -(((((_C[0] * q + _C[1]) * q + _C[2]) * q + _C[3]) * q + _C[4]) * q + _C[5]) / (
            (((_D[0] * q + _D[1]) * q + _D[2]) * q + _D[3]) * q + 1)
    e = 0.5 * math.erfc(-x / math.sqrt(2)) - p
    u = e * math.sqrt(2 * math.pi) * math.exp(x * x / 2)
    return x - u / (1 + x * u / 2)


def norm_sf(z: float) -> float:
    """Upper tail P(Z > z) of the standard normal."""
    return 0.5 * math.erfc(z / math.sqrt(2))


# Royston (1995) polynomial coefficients, lowest power first: corrections of
# the two largest coefficients (in u = 1/sqrt(n)), and the mean and log
# standard deviation of log(1 - W) for 4 <= n <= 11 (in n, with the gamma
# bound) and for n >= 12 (in log n).
_SW_C1 = (0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056)
_SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SW_MEAN_SMALL = (0.544, -0.39978, 0.025054, -6.714e-4)
_SW_LOGSD_SMALL = (1.3822, -0.77857, 0.062767, -0.0020322)
_SW_GAMMA = (-2.273, 0.459)
_SW_MEAN_LARGE = (-1.5861, -0.31082, -0.083751, 0.0038915)
_SW_LOGSD_LARGE = (-0.4803, -0.082676, 0.0030302)


def _poly(coef, x):
    return sum(c * x**i for i, c in enumerate(coef))


def shapiro_wilk_weights(n: int) -> np.ndarray:
    """Royston's approximation of the Shapiro-Wilk coefficients a_1..a_n."""
    if n == 3:
        h = math.sqrt(0.5)
        return np.array([-h, 0.0, h])
    m = np.array([norm_ppf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = float(np.sum(m * m))
    u = 1.0 / math.sqrt(n)
    a = m / math.sqrt(mm)
    an = a[-1] + _poly(_SW_C1, u)
    if n > 5:
        an1 = a[-2] + _poly(_SW_C2, u)
        phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
        w = m / math.sqrt(phi)
        w[-1], w[-2], w[0], w[1] = an, an1, -an, -an1
    else:
        phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an**2)
        w = m / math.sqrt(phi)
        w[-1], w[0] = an, -an
    return w


def shapiro_wilk(values) -> tuple[float | None, float | None]:
    """(W, p-value) for 3 <= n values; (None, None) for a constant sample."""
    x = np.sort(np.asarray(values, dtype=float))
    n = x.size
    if n < 3:
        return None, None
    if x[0] == x[-1]:
        return None, None
    a = shapiro_wilk_weights(n)
    centred = x - x.mean()
    w = float(np.dot(a, x) ** 2 / np.dot(centred, centred))
    w = min(w, 1.0)
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(0.0, min(1.0, p))
    y = math.log1p(-w) if w < 1.0 else -math.inf
    if n <= 11:
        gamma = _poly(_SW_GAMMA, n)
        if y >= gamma:
            return w, 1e-99
        mu = _poly(_SW_MEAN_SMALL, n)
        sd = math.exp(_poly(_SW_LOGSD_SMALL, n))
        z = (-math.log(gamma - y) - mu) / sd
    else:
        ln = math.log(n)
        mu = _poly(_SW_MEAN_LARGE, ln)
        sd = math.exp(_poly(_SW_LOGSD_LARGE, ln))
        z = (y - mu) / sd
    return w, norm_sf(z)
