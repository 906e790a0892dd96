"""PCA explained variance and variance inflation factors.

Both work on the rows where every numeric column is present.  The only
distributed work is one pass of pair moments on those rows (see
:mod:`tablescope.operators.correlation`); it yields the p x p correlation
matrix, whose size depends on the column count alone, and the eigenvalues
and inverse of that matrix are computed on the driver with NumPy.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import numeric_columns
from tablescope.operators.correlation import pair_moments

# Share of variance the leading components must explain.
VARIANCE_TARGET = 0.95
# VIF levels: 'High' above 10, 'Moderate' above 5, else 'Low'.
VIF_HIGH = 10.0
VIF_MODERATE = 5.0


def complete_correlation(df: DataFrame, names: list[str] | None = None):
    """(names, n_rows, R, constant) on complete rows: R is the correlation
    matrix with zero rows and columns for constant columns."""
    names = list(names) if names is not None else numeric_columns(df)
    p = len(names)
    rows = pair_moments(df, names, complete_rows=True).collect()
    cov = np.zeros((p, p))
    n = 0
    constant = [True] * p
    for r in rows:
        i, j = r["i"], r["j"]
        cov[i, j] = cov[j, i] = r["cov"] or 0.0
        if i == j:
            n = r["n"]
            constant[i] = bool(r["const1"])
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
    corr = np.zeros((p, p))
    for i in range(p):
        for j in range(p):
            if not constant[i] and not constant[j] and sd[i] > 0 and sd[j] > 0:
                corr[i, j] = 1.0 if i == j else max(-1.0, min(1.0, cov[i, j] / (sd[i] * sd[j])))
    return names, n, corr, constant


def pca_variance(df: DataFrame, complete=None) -> DataFrame:
    """Variance ratio per principal component of the standardised columns;
    ``complete`` may hold the table's :func:`complete_correlation`."""
    spark = df.sparkSession
    schema = "component int, variance_ratio double, cumulative_ratio double, total_ratio double, components_95 int"
    names = numeric_columns(df)
    if len(names) < 2:
        return spark.createDataFrame([], schema)
    names, n, corr, _ = complete or complete_correlation(df, names)
    if n < 2:
        return spark.createDataFrame([], schema)
    eig = np.sort(np.clip(np.linalg.eigvalsh(corr), 0.0, None))[::-1]
    q = min(n, len(names))
    total = float(eig.sum())
    if total <= 0:
        return spark.createDataFrame([], schema)
    ratios = eig[:q] / total
    cumulative = np.cumsum(ratios)
    needed = 1 + int(np.sum(cumulative < VARIANCE_TARGET))
    out = [
        (k + 1, float(ratios[k]), float(cumulative[k]), float(ratios.sum()), needed) for k in range(q)
    ]
    return spark.createDataFrame(out, schema)


def _vif_values(corr: np.ndarray) -> np.ndarray:
    p = corr.shape[0]
    try:
        if np.linalg.cond(corr) < 1e12:
            return np.diag(np.linalg.inv(corr))
    except np.linalg.LinAlgError:
        pass
    out = np.empty(p)
    for j in range(p):
        others = [k for k in range(p) if k != j]
        sub = corr[np.ix_(others, others)]
        r = corr[others, j]
        beta, *_ = np.linalg.lstsq(sub, r, rcond=None)
        r2 = float(r @ beta)
        out[j] = math.inf if 1.0 - r2 <= 1e-10 else 1.0 / (1.0 - r2)
    return out


def vif(df: DataFrame, complete=None) -> DataFrame:
    """VIF of each non-constant numeric column against the others (with an
    intercept), on complete rows: the diagonal of the inverse correlation
    matrix; exact collinearity gives infinity.  ``complete`` may hold the
    table's :func:`complete_correlation`."""
    spark = df.sparkSession
    schema = "column_name string, vif double, level string, is_high boolean"
    names = numeric_columns(df)
    if len(names) < 2:
        return spark.createDataFrame([], schema)
    names, n, corr, constant = complete or complete_correlation(df, names)
    keep = [k for k in range(len(names)) if not constant[k]]
    if n < 2 or len(keep) < 2:
        return spark.createDataFrame([], schema)
    values = _vif_values(corr[np.ix_(keep, keep)])
    rows = []
    for k, v in zip(keep, values):
        v = float(v)
        if not math.isfinite(v) or v < 0:
            v = math.inf
        level = "High" if v > VIF_HIGH else ("Moderate" if v > VIF_MODERATE else "Low")
        rows.append((names[k], v, level, level == "High"))
    return spark.createDataFrame(rows, schema).select(
        "column_name", "vif", "level", F.col("is_high")
    )
