"""Small numeric helpers used inside Pandas UDFs (numpy only).

The two-sided Student-t tail probability is computed from the regularised
incomplete beta function, evaluated with the modified Lentz continued
fraction: P(|T| >= |t|) = I_x(df/2, 1/2) with x = df / (df + t^2).
"""

from __future__ import annotations

import math

import numpy as np



def _lgamma(x: np.ndarray) -> np.ndarray:
    flat = np.ravel(np.asarray(x, dtype="float64"))
    return np.array([math.lgamma(v) for v in flat], dtype="float64").reshape(np.shape(x))


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray,
                             iterations: int = 300, eps: float = 1e-15) -> np.ndarray:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iterations + 1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < eps):
            break
    return h


def regularized_beta(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """I_x(a, b) for arrays with 0 <= x <= 1 and a, b > 0."""
    a, b, x = (np.asarray(v, dtype="float64") for v in (a, b, x))
    out = np.full(x.shape, np.nan)
    inside = (x > 0) & (x < 1)
    out[x <= 0] = 0.0
    out[x >= 1] = 1.0
    if inside.any():
        ai, bi, xi = a[inside], b[inside], x[inside]
        log_front = (_lgamma(ai + bi) - _lgamma(ai) - _lgamma(bi)).astype("float64") \
            + ai * np.log(xi) + bi * np.log1p(-xi)
        front = np.exp(log_front)
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty(xi.shape)
        if direct.any():
            res[direct] = front[direct] * _beta_continued_fraction(
                ai[direct], bi[direct], xi[direct]) / ai[direct]
        if (~direct).any():
            res[~direct] = 1.0 - front[~direct] * _beta_continued_fraction(
                bi[~direct], ai[~direct], 1.0 - xi[~direct]) / bi[~direct]
        out[inside] = res
    return out


def student_t_two_sided(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom (NaN in, NaN out)."""
    t = np.asarray(t, dtype="float64")
    df = np.asarray(df, dtype="float64")
    x = df / (df + t * t)
    p = regularized_beta(df / 2.0, np.full_like(df, 0.5), x)
    p[~np.isfinite(t) | ~np.isfinite(df)] = np.nan
    return p
