"""Least squares, ridge and lasso solved from distributed moments.

The table is reduced once to its mean vector and centred cross-product
matrix (``moments.Moments``); every fit below is then a small d x d problem
on the driver. Fold-wise fits reuse per-fold moments: the training moments
of fold f are the total minus fold f, and a fold's squared error follows from
its own moments, so k-fold validation costs one pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from .moments import Moments


@dataclass
class LinearFit:
    features: list[str]
    intercept: float
    coef: np.ndarray

    def predict(self) -> Column:
        expr = F.lit(float(self.intercept))
        for name, c in zip(self.features, self.coef):
            expr = expr + F.col(name).cast("double") * F.lit(float(c))
        return expr

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.intercept))] + [(f, float(c)) for f, c in zip(self.features, self.coef)]


def _blocks(m: Moments, features: list[str], target: str):
    idx = [m.columns.index(f) for f in features]
    t = m.columns.index(target)
    return m.m2[np.ix_(idx, idx)], m.m2[idx, t], m.mean[idx], m.mean[t], m.m2[t, t]


def ridge_from_moments(m: Moments, features: list[str], target: str, alpha: float = 0.0) -> LinearFit:
    """Minimise RSS + alpha * |coef|^2 with an unpenalised intercept (alpha 0: OLS)."""
    sxx, sxy, mx, my, _ = _blocks(m, features, target)
    a = sxx + alpha * np.eye(len(features))
    coef = np.linalg.lstsq(a, sxy, rcond=None)[0]
    return LinearFit(features, float(my - coef @ mx), coef)


def ols_from_moments(m: Moments, features: list[str], target: str) -> LinearFit:
    return ridge_from_moments(m, features, target, 0.0)


def lasso_from_moments(m: Moments, features: list[str], target: str, alpha: float, tol: float = 1e-13,
                       max_iter: int = 200_000) -> LinearFit:
    """Minimise RSS / (2n) + alpha * |coef|_1, intercept unpenalised, by
    cyclic coordinate descent on the Gram matrix."""
    sxx, sxy, mx, my, _ = _blocks(m, features, target)
    n = m.n
    d = len(features)
    b = np.zeros(d)
    thr = alpha * n
    diag = np.diag(sxx).copy()
    for _ in range(max_iter):
        change = 0.0
        for j in range(d):
            if diag[j] <= 0:
                continue
            rho = sxy[j] - sxx[j] @ b + diag[j] * b[j]
            new = np.sign(rho) * max(abs(rho) - thr, 0.0) / diag[j]
            change = max(change, abs(new - b[j]) * np.sqrt(diag[j]))
            b[j] = new
        if change < tol * max(1.0, np.sqrt(abs(sxy @ sxy))):
            break
    return LinearFit(features, float(my - b @ mx), b)


def sse_from_moments(fold: Moments, fit: LinearFit, target: str) -> float:
    """Sum of squared residuals of ``fit`` over the rows summarised by ``fold``."""
    sxx, sxy, mx, my, syy = _blocks(fold, fit.features, target)
    b = fit.coef
    mean_r = my - fit.intercept - b @ mx
    return float(syy - 2 * b @ sxy + b @ sxx @ b + fold.n * mean_r**2)


def sst_from_moments(fold: Moments, target: str) -> float:
    t = fold.columns.index(target)
    return float(fold.m2[t, t])


def r2_from_moments(fold: Moments, fit: LinearFit, target: str) -> float:
    sst = sst_from_moments(fold, target)
    return 1.0 - sse_from_moments(fold, fit, target) / sst if sst > 0 else float("nan")


def legendre_columns(x: Column, degree: int, prefix: str = "p") -> list[Column]:
    """Legendre polynomials P1..P_degree of ``x`` (expected in [-1, 1]).

    They span the same space as 1, x, ..., x^degree, so least-squares fits
    are identical, but their Gram matrix is far better conditioned.
    """
    cols = []
    p_prev, p_cur = F.lit(1.0), x
    for k in range(1, degree + 1):
        cols.append(p_cur.alias(f"{prefix}{k}"))
        p_next = ((2 * k + 1) * x * p_cur - k * p_prev) / (k + 1)
        p_prev, p_cur = p_cur, p_next
    return cols
