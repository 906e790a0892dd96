"""Per-segment numeric summaries, robust to one segment holding a large share
of all rows: counts and moments use partial aggregation, and medians use the
bounded exact quantiles of :mod:`tablescope.functions.quantiles`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import col, join_on_keys, numeric_columns
from tablescope.functions.stats import column_stats, long_values, quantiles
from tablescope.operators.outliers import IQR_FACTOR, MIN_VALUES

BOUNDS = "__bounds"


def segment_profile(df: DataFrame, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """``by..., column_name, count, mean, std, min, median, max`` for every
    segment present and every chosen column."""
    by = list(by)
    stats = column_stats(df, by, names)
    med = quantiles(df, names, [0.5], by).select(*by, "position", F.col("q0").alias("median"))
    keys = [*by, "position"]
    joined = stats.join(med, [stats[k].eqNullSafe(med[k]) for k in keys], "left")
    return joined.select(
        *[stats[b] for b in by],
        stats["column_name"],
        stats["n"].alias("count"),
        stats["mean"],
        F.when(stats["min"] == stats["max"], F.when(stats["n"] >= 2, F.lit(0.0))).otherwise(stats["std"]).alias("std"),
        stats["min"],
        med["median"],
        stats["max"],
    )


def outlier_rows_by_segment(df: DataFrame, by: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """``id_cols..., by..., column_name, value, lower, upper`` for every cell
    outside the interquartile-range bounds of its own segment.

    A segment with fewer than three values in a column, or with a quartile that
    isn't finite, has no outliers there.  Values within a billionth of the
    range from a bound are inside, so rounding decides nothing.
    """
    by, names = list(by), numeric_columns(df)
    iqr = F.col("q1") - F.col("q0")
    bounds = quantiles(df, names, [0.25, 0.75], by).where((F.col("n") >= MIN_VALUES) & (F.abs(iqr) < float("inf")))
    bound = F.struct((F.col("q0") - IQR_FACTOR * iqr).alias("lower"), (F.col("q1") + IQR_FACTOR * iqr).alias("upper"),
                     (iqr * 1e-9).alias("margin"))
    of_segment = bounds.groupBy(*[col(b) for b in by]).agg(
        F.map_from_entries(F.collect_list(F.struct("position", bound))).alias(BOUNDS))
    # Only the bounds are held in memory; a large segment's rows stream past them.
    rows = join_on_keys(df, of_segment.hint("shuffle_hash"), by)
    values = long_values(rows, names, by, [*id_cols, BOUNDS]).withColumn(BOUNDS, F.try_element_at(BOUNDS, "position"))
    lower, upper, margin = (F.col(BOUNDS)[part] for part in ("lower", "upper", "margin"))
    outside = (F.col("value") < lower - margin) | (F.col("value") > upper + margin)
    return values.where(outside).select(*id_cols, *by, "column_name", "value", lower.alias("lower"), upper.alias("upper"))
