"""Outliers by the IQR rule, z-score and modified z-score, and their consensus.

Per numeric column with at least 3 present values.  Statistics come from the
shared passes (one aggregate, exact quartiles, and one more exact median for
the MAD); flags are then counted in a single pass over the columns' distinct
values and their frequencies, joined to the per-column statistics, which are
one row per column and so always small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import numeric_columns
from tablescope.functions.quantiles import grouped_quantiles
from tablescope.functions.stats import column_stats, counted_numbers, long_values, with_moments
from tablescope.operators.summary import numeric_summary

# IQR rule: values beyond 1.5 IQR outside the quartiles.
IQR_FACTOR = 1.5
# z-score rule with the population standard deviation.
Z_LIMIT = 3.0
# Modified z-score 0.6745 * (x - median) / MAD, beyond 3.5 in absolute value.
MODIFIED_Z_SCALE = 0.6745
MODIFIED_Z_LIMIT = 3.5
MIN_VALUES = 3


def iqr_bounds(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Columns with enough values, with the limits of the IQR rule."""
    iqr = F.col("q75") - F.col("q25")
    return summary.where(F.col("n") >= MIN_VALUES).select(
        *by, "position", "column_name", "n", "q25", "q75",
        (F.col("q25") - IQR_FACTOR * iqr).alias("lower"),
        (F.col("q75") + IQR_FACTOR * iqr).alias("upper"),
        "mean", "sd_pop", "median", (F.col("min") == F.col("max")).alias("constant"),
    )


def outlier_stats(df: DataFrame, counted: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Per column: n, q25, q75, bounds, mean, sd (population), median, mad, from
    the table's :func:`counted_numbers`."""
    base = iqr_bounds(summary if summary is not None else numeric_summary(df, counted=counted))
    return with_deviation(F.broadcast(base), counted, ["position"])


def with_deviation(base: DataFrame, values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``base`` with ``mad``, the median distance of each key's ``values`` from
    their ``median``.  Values with a ``weight`` count that often."""
    distance = F.abs(F.col("value") - F.col("median")).alias("value")
    far = values.join(base.select(*keys, "median"), list(keys)).select(*keys, distance, _weight(values).alias("weight"))
    freq = far.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))
    mad = grouped_quantiles(freq, keys, [0.5]).select(*keys, F.col("q0").alias("mad"))
    return base.join(mad, list(keys), "left")


def _weight(values: DataFrame) -> Column:
    return F.col("weight") if "weight" in values.columns else F.lit(1)


def _z_flag(value: Column) -> Column:
    # Infinite values leave scores undefined (NaN), which are not outliers.
    z = F.nanvl(F.try_divide(value - F.col("mean"), F.col("sd_pop")), F.lit(None).cast("double"))
    return F.coalesce(~F.col("constant") & (F.abs(z) > Z_LIMIT), F.lit(False))


def _flags(value: Column) -> tuple[Column, Column, Column]:
    iqr_flag = (value < F.col("lower")) | (value > F.col("upper"))
    undefined = F.lit(None).cast("double")
    mz = F.nanvl(F.try_divide(MODIFIED_Z_SCALE * (value - F.col("median")), F.col("mad")), undefined)
    mz_flag = (F.col("mad") != 0) & (F.abs(mz) > MODIFIED_Z_LIMIT)
    return iqr_flag, _z_flag(value), F.coalesce(mz_flag, F.lit(False))


def outlier_counts(df: DataFrame, counted: DataFrame | None = None, summary: DataFrame | None = None) -> DataFrame:
    """Per column: the statistics plus iqr, z, modified-z and consensus counts."""
    counted = counted if counted is not None else counted_numbers(df, numeric_columns(df))
    stats = outlier_stats(df, counted, summary)
    return flag_counts(F.broadcast(stats), counted, ["position"]).orderBy("position")


def flag_counts(stats: DataFrame, values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``stats`` with how many of each key's ``values`` every rule flags.
    Values with a ``weight`` count that often."""
    compared = values.select(*keys, "value", _weight(values).alias("_times")).join(stats.drop("column_name"), list(keys))
    iqr_flag, z_flag, mz_flag = _flags(F.col("value"))
    flags = {"iqr_count": iqr_flag, "z_count": z_flag, "modified_z_count": mz_flag,
             "consensus_count": iqr_flag & z_flag & mz_flag}
    counts = compared.groupBy(*keys).agg(
        *[F.sum(F.when(flag, F.col("_times")).otherwise(0)).cast("long").alias(name) for name, flag in flags.items()]
    )
    return stats.join(counts, list(keys), "left")


def _pct(count: str) -> Column:
    return F.col(count) * 100.0 / F.col("n")


def outliers_iqr(df: DataFrame, counts: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    c = counts if counts is not None else outlier_counts(df)
    return c.select(*by, "column_name", "lower", "upper", F.col("iqr_count").alias("count"), _pct("iqr_count").alias("pct"))


def _z_counts(df: DataFrame) -> DataFrame:
    """Means, spreads and z-score outliers, which need no quantile."""
    names = numeric_columns(df)
    stats = with_moments(column_stats(df, names=names).where(F.col("role") == "numeric")).where(F.col("n") >= MIN_VALUES)
    stats = stats.select("position", "column_name", "n", "mean", "sd_pop", (F.col("min") == F.col("max")).alias("constant"))
    values = long_values(df, names).join(F.broadcast(stats.drop("column_name")), "position")
    counts = values.groupBy("position").agg(F.count_if(_z_flag(F.col("value"))).alias("z_count"))
    return stats.join(counts, "position", "left").orderBy("position")


def outliers_zscore(df: DataFrame, counts: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    c = counts if counts is not None else _z_counts(df)
    return c.select(*by, "column_name", "mean", F.col("sd_pop").alias("sd"), F.col("z_count").alias("count"),
                    _pct("z_count").alias("pct"))


def outliers_modified_z(df: DataFrame, counts: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    c = counts if counts is not None else outlier_counts(df)
    return c.select(*by, "column_name", "median", "mad", F.col("modified_z_count").alias("count"),
                    _pct("modified_z_count").alias("pct"))


def outliers_consensus(df: DataFrame, counts: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    c = counts if counts is not None else outlier_counts(df)
    return c.select(*by, "column_name", "iqr_count", "z_count", "modified_z_count", "consensus_count")


def outlier_rows(df: DataFrame, id_cols: Sequence[str], stats: DataFrame | None = None) -> DataFrame:
    """Every (row, column) cell outside that column's IQR bounds, identified by
    ``id_cols``; unbounded and never collected."""
    stats = stats if stats is not None else iqr_bounds(numeric_summary(df))
    bounds = stats.select("position", "lower", "upper")
    values = long_values(df, numeric_columns(df), extra=id_cols).join(F.broadcast(bounds), "position")
    out = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    return values.where(out).select(*id_cols, "column_name", "value")
