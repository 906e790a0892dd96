"""Pearson correlations over pairwise-complete rows, and the lists built on them.

One pass computes the moments of every column pair i <= j over the rows
where both values are present: each task folds its rows into p x p blocks of
sums (count, sums, squares, cross products, and min/max of both columns on
those rows) with NumPy, and one ``groupBy(i, j)`` adds the blocks up.  The
shuffle holds one block per task whatever the row count.  A pair
whose column is constant on its rows (min == max) has no correlation; this
test is exact, unlike a variance that merged partial sums leave at 1e-32.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import numeric_columns, numeric_value
from tablescope.functions.special import correlation_p_value

# Strength labels by absolute correlation: 'Strong' from 0.7, 'Moderate' from
# 0.5, 'Weak' from 0.3, else 'Very Weak'.
STRENGTHS = ((0.7, "Strong"), (0.5, "Moderate"), (0.3, "Weak"))
HIGH_LIMIT = 0.7
MODERATE_LIMIT = 0.5


_PARTIAL_SCHEMA = (
    "i int, j int, n long, sx double, sy double, sxx double, syy double, sxy double, "
    "minx double, maxx double, miny double, maxy double"
)


def _gram_partials(p: int, shift: list[float]):
    """Per-partition sums for every column pair over rows where both values
    are present, with values shifted by the column means: one p x p block of
    summaries per task, whatever its row count."""
    centre = np.asarray(shift, dtype=float)

    def partial(batches):
        n = np.zeros((p, p))
        sx = np.zeros((p, p))
        sxx = np.zeros((p, p))
        sxy = np.zeros((p, p))
        lo = np.full((p, p), np.inf)
        hi = np.full((p, p), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan) - centre
            m = ~np.isnan(x)
            mf = m.astype(float)
            x0 = np.where(m, x, 0.0)
            n += mf.T @ mf
            sx += x0.T @ mf
            sxx += (x0 * x0).T @ mf
            sxy += x0.T @ x0
            for j in range(p):
                both = m & m[:, [j]]
                lo[:, j] = np.minimum(lo[:, j], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
                hi[:, j] = np.maximum(hi[:, j], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
        ii, jj = np.triu_indices(p)
        yield pd.DataFrame({
            "i": ii.astype("int32"), "j": jj.astype("int32"), "n": n[ii, jj].astype("int64"),
            "sx": sx[ii, jj], "sy": sx[jj, ii], "sxx": sxx[ii, jj], "syy": sxx[jj, ii], "sxy": sxy[ii, jj],
            "minx": lo[ii, jj] + centre[ii], "maxx": hi[ii, jj] + centre[ii],
            "miny": lo[jj, ii] + centre[jj], "maxy": hi[jj, ii] + centre[jj],
        })

    return partial


def pair_moments(df: DataFrame, names: list[str] | None = None, complete_rows: bool = False) -> DataFrame:
    """``(i, j, feature1, feature2, n, cov, var1, var2, const1, const2)`` for
    numeric column pairs i <= j (positions among ``names``), over the rows
    where both are present (or, with ``complete_rows``, where all are).

    Each task folds its rows into p x p sums with NumPy (values centred on
    the exact column means so the sums do not cancel); only those blocks are
    shuffled and added up, so no per-row pair records are ever produced.
    """
    names = list(names) if names is not None else numeric_columns(df)
    schema = "i int, j int, feature1 string, feature2 string, n long, cov double, var1 double, var2 double, const1 boolean, const2 boolean"
    if not names:
        return df.sparkSession.createDataFrame([], schema)
    values = df.select(*[numeric_value(df, n).alias(f"v{k}") for k, n in enumerate(names)])
    if complete_rows:
        values = values.na.drop()
    means = values.agg(*[F.avg(f"v{k}").alias(f"m{k}") for k in range(len(names))]).first()
    shift = [float(means[f"m{k}"]) if means[f"m{k}"] is not None else 0.0 for k in range(len(names))]
    partials = values.mapInPandas(_gram_partials(len(names), shift), _PARTIAL_SCHEMA)
    total = _added_up(partials, ["i", "j"])
    labels = df.sparkSession.createDataFrame(list(enumerate(names)), "k int, name string")
    first = labels.select(F.col("k").alias("i"), F.col("name").alias("feature1"))
    second = labels.select(F.col("k").alias("j"), F.col("name").alias("feature2"))
    # Every pair of the schema, whether or not a row holds both values.
    pairs = first.join(F.broadcast(second), F.col("i") <= F.col("j"))
    return _with_moments(pairs.join(F.broadcast(total), ["i", "j"], "left"), [])


def grouped_pair_moments(rows: DataFrame, columns: DataFrame, key: str) -> DataFrame:
    """:func:`pair_moments` of many tables at once, with their ``key``.

    ``rows`` holds ``key`` and ``numbers``, one array per row with a number or
    null for each numeric column, centred on the column's mean; ``columns`` holds
    ``key, i, name``.  Tasks fold rows into sums per table and batch.
    """
    kind = rows.schema[key].dataType.simpleString()

    def partial(batches):
        for batch in batches:
            for table, found in batch.groupby(key):
                numbers = pd.DataFrame(np.array(found["numbers"].tolist(), dtype=float))
                for sums in _gram_partials(numbers.shape[1], [0.0] * numbers.shape[1])(iter([numbers])):
                    yield sums.assign(**{key: table})[[key, *sums.columns]]

    total = _added_up(rows.mapInPandas(partial, f"{key} {kind}, {_PARTIAL_SCHEMA}"), [key, "i", "j"])
    first = columns.select(key, "i", F.col("name").alias("feature1"))
    second = columns.select(key, F.col("i").alias("j"), F.col("name").alias("feature2"))
    pairs = first.join(second, key).where(F.col("i") <= F.col("j"))
    return _with_moments(pairs.join(total, [key, "i", "j"], "left"), [key])


def _added_up(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    return partials.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"), F.sum("sxx").alias("sxx"),
        F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy"), F.min("minx").alias("minx"),
        F.max("maxx").alias("maxx"), F.min("miny").alias("miny"), F.max("maxy").alias("maxy"),
    )


def _with_moments(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    n = F.expr("nullif(double(n), 0)")
    cov = (F.col("sxy") - F.col("sx") * F.col("sy") / n) / n
    var1 = F.greatest(F.lit(0.0), (F.col("sxx") - F.col("sx") * F.col("sx") / n) / n)
    var2 = F.greatest(F.lit(0.0), (F.col("syy") - F.col("sy") * F.col("sy") / n) / n)
    return sums.select(
        *by, "i", "j", "feature1", "feature2", F.coalesce("n", F.lit(0)).alias("n"),
        F.when(n.isNotNull(), cov).alias("cov"), F.when(n.isNotNull(), var1).alias("var1"),
        F.when(n.isNotNull(), var2).alias("var2"),
        F.coalesce(n.isNull() | (F.col("minx") == F.col("maxx")), F.lit(True)).alias("const1"),
        F.coalesce(n.isNull() | (F.col("miny") == F.col("maxy")), F.lit(True)).alias("const2"),
    )


def pearson(moments: DataFrame) -> Column:
    defined = (F.col("n") >= 2) & ~F.col("const1") & ~F.col("const2")
    r = F.try_divide(F.col("cov"), F.sqrt(F.col("var1") * F.col("var2")))
    r = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return F.when(defined, r)


def correlations(df: DataFrame, moments: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """``(i, j, feature1, feature2, n, r_raw, correlation)`` for pairs i <= j."""
    moments = moments if moments is not None else pair_moments(df)
    return moments.select(
        *by, "i", "j", "feature1", "feature2", "n", pearson(moments).alias("r_raw")
    ).withColumn("correlation", F.bround("r_raw", 3))


def correlation_matrix(df: DataFrame, corr: DataFrame | None = None) -> DataFrame:
    """Every ordered pair, diagonal included; empty with fewer than two columns."""
    if len(numeric_columns(df)) < 2:
        return df.sparkSession.createDataFrame(
            [], "feature1 string, feature2 string, correlation double, r_raw double")
    return both_ways(corr if corr is not None else correlations(df))


def both_ways(corr: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The whole matrix from its upper half."""
    upper = corr.select(*by, "i", "j", "feature1", "feature2", "correlation", "r_raw")
    lower = corr.where(F.col("i") != F.col("j")).select(
        *by, F.col("j").alias("i"), F.col("i").alias("j"), F.col("feature2").alias("feature1"),
        F.col("feature1").alias("feature2"), "correlation", "r_raw",
    )
    return upper.unionByName(lower).orderBy("i", "j").select(*by, "feature1", "feature2", "correlation", "r_raw")


def strength(value: Column) -> Column:
    a = F.abs(value)
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for limit, label in STRENGTHS:
        expr = expr.when(a >= limit, F.lit(label))
    return expr.otherwise(F.lit("Very Weak"))


def _ranked_pairs(corr: DataFrame, cond: Column, k: int, by: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(F.desc(F.abs("correlation")), "i", "j")
    return (
        corr.where((F.col("i") < F.col("j")) & F.col("correlation").isNotNull() & cond)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .orderBy("rank")
        .select(*by, F.col("rank").cast("int"), "feature1", "feature2", "correlation",
                strength(F.col("correlation")).alias("strength"))
    )


def high_correlations(df: DataFrame, corr: DataFrame | None = None, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Pairs with rounded abs(r) > 0.7, top ``k``."""
    corr = corr if corr is not None else correlations(df)
    return _ranked_pairs(corr, F.abs("correlation") > HIGH_LIMIT, k, by)


def moderate_correlations(df: DataFrame, corr: DataFrame | None = None, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Pairs with 0.5 < rounded abs(r) <= 0.7, top ``k``."""
    corr = corr if corr is not None else correlations(df)
    a = F.abs("correlation")
    return _ranked_pairs(corr, (a > MODERATE_LIMIT) & (a <= HIGH_LIMIT), k, by)


def most_correlated_features(df: DataFrame, corr: DataFrame | None = None, k: int = 10) -> DataFrame:
    """Columns by mean abs(rounded r) over their matrix row, diagonal included."""
    if len(numeric_columns(df)) < 2:
        return df.sparkSession.createDataFrame([], "rank int, column_name string, mean_abs_corr double")
    corr = corr if corr is not None else correlations(df)
    cells = corr.select(F.col("i").alias("k"), F.col("feature1").alias("column_name"), "correlation").unionByName(
        corr.where(F.col("i") != F.col("j")).select(
            F.col("j").alias("k"), F.col("feature2").alias("column_name"), "correlation")
    )
    means = cells.groupBy("k", "column_name").agg(F.avg(F.abs("correlation")).alias("mean_abs_corr"))
    w = Window.orderBy(F.desc_nulls_last("mean_abs_corr"), "k")
    return (
        means.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .orderBy("rank")
        .select(F.col("rank").cast("int"), "column_name", "mean_abs_corr")
    )


def correlation_significance(df: DataFrame, corr: DataFrame | None = None, k: int = 50) -> DataFrame:
    """Pairs with at least 3 complete rows: r, strength, two-sided p-value and
    significance, top ``k`` by rounded abs(r) with undefined r last."""
    corr = corr if corr is not None else correlations(df)
    w = Window.orderBy(F.desc_nulls_last(F.abs("correlation")), "i", "j")
    top = (
        corr.where((F.col("i") < F.col("j")) & (F.col("n") >= 3))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )
    p_value = _p_value_udf(F.col("r_raw"), F.col("n"))
    return top.orderBy("rank").select(
        F.col("rank").cast("int"),
        "feature1",
        "feature2",
        "correlation",
        strength(F.col("r_raw")).alias("strength"),
        p_value.alias("p_value"),
        F.coalesce(p_value < 0.05, F.lit(False)).alias("significant"),
        F.col("n").cast("long").alias("sample_size"),
    )


def _p_value_udf(r: Column, n: Column) -> Column:
    @F.pandas_udf(T.DoubleType())
    def p_values(rs: pd.Series, ns: pd.Series) -> pd.Series:
        return pd.Series(
            [correlation_p_value(None if pd.isna(a) else float(a), int(b)) for a, b in zip(rs, ns)],
            dtype="float64",
        )

    return p_values(r, n)
