"""Missing-value profiles.

Missing means null, or NaN in a floating column; empty text and tokens such
as 'NA' are values.  Everything here comes from the shared column
statistics pass plus one row-level flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import is_missing
from tablescope.functions.stats import column_stats

# Severity of a column's missing percentage: exactly 0 is 'None' (the text),
# below 5 'Low', below 20 'Moderate', below 50 'High', else 'Critical'.
SEVERITY_LIMITS = ((5.0, "Low"), (20.0, "Moderate"), (50.0, "High"))


def names_in_order(cond: Column) -> Column:
    """Aggregate: names of the columns meeting ``cond``, in table order."""
    picked = F.collect_list(F.when(cond, F.struct(F.col("position"), F.col("column_name"))))
    return F.transform(F.array_sort(picked), lambda s: s["column_name"])


def missing_pct(missing: Column, n_rows: Column) -> Column:
    return F.try_divide(missing * F.lit(100.0), n_rows.cast("double"))


def missing_by_column(df: DataFrame, stats: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    stats = stats if stats is not None else column_stats(df)
    return stats.orderBy("position").select(
        *by, "column_name", "missing", missing_pct(F.col("missing"), F.col("n_rows")).alias("missing_pct")
    )


def severity(pct: Column) -> Column:
    expr = F.when(pct.isNull(), F.lit(None).cast("string")).when(pct == 0, F.lit("None"))
    for limit, label in SEVERITY_LIMITS:
        expr = expr.when(pct < limit, F.lit(label))
    return expr.otherwise(F.lit("Critical"))


def missing_severity(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    pct = missing_by_column(df, stats)
    return pct.select("column_name", "missing_pct", severity(F.col("missing_pct")).alias("severity"))


def missing_totals(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """One row: missing cells, total cells, completeness % and gappy columns."""
    stats = stats if stats is not None else column_stats(df)
    n_cols = len(df.columns)
    rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    per_col = stats.agg(
        F.sum("missing").alias("missing_cells"),
        names_in_order(F.col("missing") > 0).alias("columns_with_missing"),
    )
    total = (F.col("n_rows") * F.lit(n_cols)).cast("long")
    missing = F.coalesce(F.col("missing_cells"), F.lit(0)).cast("long")
    return rows.crossJoin(per_col).select(
        missing.alias("missing_cells"),
        total.alias("total_cells"),
        F.try_divide((total - missing) * F.lit(100.0), total.cast("double")).alias("completeness_pct"),
        F.coalesce(F.col("columns_with_missing"), F.array().cast("array<string>")).alias("columns_with_missing"),
    )


def any_missing(df: DataFrame) -> Column:
    """Row-level flag: the row has at least one missing cell."""
    flags = [is_missing(df, c) for c in df.columns]
    if not flags:
        return F.lit(False)
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def missing_patterns(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    stats = stats if stats is not None else column_stats(df)
    rows = df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(any_missing(df)).alias("rows_with_missing")
    )
    cols = stats.agg(F.count_if(F.col("missing") > 0).alias("columns_with_missing"))
    return rows.crossJoin(cols).select(
        F.col("rows_with_missing").cast("long"),
        F.coalesce(F.col("columns_with_missing"), F.lit(0)).cast("int").alias("columns_with_missing"),
        (F.col("n_rows") - F.col("rows_with_missing")).cast("long").alias("complete_rows"),
    )
