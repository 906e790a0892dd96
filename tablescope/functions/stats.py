"""Shared passes over a table: column statistics, long form and frequencies.

Nearly every profiling result derives from three passes, none of which runs a
job per column:

* :func:`column_stats` - one wide aggregate (partial aggregation on every
  executor) reshaped to one row per column, optionally per group;
* :func:`long_values` - numeric columns stacked as ``(position, column_name,
  value)`` for quantiles, frequencies and outlier flags;
* :func:`frequencies` - ``groupBy(column, value).count()`` over the stacked
  form, which collapses repeated values before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import (
    col,
    is_missing,
    numeric_value,
    role_of,
    text_form,
    type_name,
)
from tablescope.functions.quantiles import frequency_table, grouped_quantiles
from tablescope.functions.ranges import in_ranges

# Most scans that counting the values of one table is spread over.
COLUMN_SCANS = 16


def _null_double() -> Column:
    return F.lit(None).cast("double")


def _defined(value: Column) -> Column:
    """Null in place of NaN, which Spark orders above every number."""
    return F.nanvl(value, _null_double())


def column_stats(df: DataFrame, by: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """One row per (group, column) from a single pass over the table.

    Every row is stacked into one record per column holding the value as a
    double (numeric columns), its text form (string, boolean and temporal
    columns) and a missing flag; one ``groupBy(by..., position)`` aggregates
    them.  Partial aggregation leaves at most one record per column and group
    per task before the shuffle, and the generated code stays the same size
    however many columns the table has.

    ``names`` limits the columns (default: all, grouping columns included,
    since a group is still a table holding them); ``position`` is always the
    column's place in ``df``.

    Columns: ``by``..., position, column_name, spark_type, role, n_rows,
    non_null, missing, n (numeric non-null count), mean, std, variance,
    sd_pop, min, max, g1, g2 (population skewness and excess kurtosis as
    Spark computes them), has_negative, has_zero, is_integer, min_length,
    max_length, text_bytes.
    """
    by = list(by)
    fields = [(i, f) for i, f in enumerate(df.schema.fields) if names is None or f.name in names]
    structs = []
    for i, f in fields:
        role = role_of(f.dataType)
        structs.append(
            F.struct(
                F.lit(i).alias("position"),
                (numeric_value(df, f.name) if role == "numeric" else _null_double()).alias("x"),
                (text_form(df, f.name) if role in ("categorical", "temporal") else F.lit(None).cast("string")).alias("t"),
                is_missing(df, f.name).alias("m"),
            )
        )
    schema = column_schema_frame(df, [f.name for _, f in fields])
    if not structs:
        return schema.withColumn("n_rows", F.lit(0).cast("long")).limit(0)
    long = df.select(*[col(b) for b in by], F.inline(F.array(*structs)))
    agg = cell_stats(long, [*by, "position"])
    numeric = F.col("role") == "numeric"
    if by:
        every = agg.join(F.broadcast(schema), "position")
    else:  # a table without rows still has its columns
        every = schema.join(agg, "position", "left").fillna(0, subset=["n_rows", "missing", "n"])
    return every.select(
        *[col(b) for b in by],
        "position",
        "column_name",
        "spark_type",
        "role",
        "n_rows",
        (F.col("n_rows") - F.col("missing")).alias("non_null"),
        "missing",
        F.when(numeric, F.col("n")).alias("n"),
        "mean", "std", "variance", "sd_pop", "min", "max", "g1", "g2",
        "has_negative", "has_zero", "is_integer", "min_length", "max_length", "text_bytes",
    )


def cell_stats(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Statistics per key of cells that hold a number ``x`` or a text ``t``, or
    nothing and then a true ``m``; named as :func:`column_stats` names them."""
    x, t = F.col("x"), F.col("t")
    agg = cells.groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("m").alias("missing"),
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.var_pop(x).alias("_m2"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.skewness(x).alias("g1"),
        F.kurtosis(x).alias("g2"),
        F.bool_or(x < 0).alias("has_negative"),
        F.bool_or(x == 0).alias("has_zero"),
        F.bool_and(x % 1 == 0).alias("is_integer"),
        F.min(F.char_length(t)).alias("min_length"),
        F.max(F.char_length(t)).alias("max_length"),
        F.sum(F.octet_length(t)).cast("long").alias("text_bytes"),
    )
    nd = F.col("n").cast("double")
    # sample variance from the population one: one central-moment buffer per column
    variance = F.when(F.col("n") >= 2, F.col("_m2") * nd / (nd - 1))
    return agg.withColumns({"variance": variance, "std": F.sqrt(variance), "sd_pop": F.sqrt("_m2")}).drop("_m2")


def corrected_skewness(n: Column, g1: Column, constant: Column) -> Column:
    """Adjusted Fisher-Pearson skewness; null for n < 3, 0 for a constant column."""
    nd = n.cast("double")
    adj = g1 * F.sqrt(nd * (nd - 1)) / (nd - 2)
    return F.when(n < 3, _null_double()).when(constant, F.lit(0.0)).otherwise(_defined(adj))


def corrected_kurtosis(n: Column, g2: Column, constant: Column) -> Column:
    """Bias-corrected excess kurtosis; null for n < 4, 0 for a constant column."""
    nd = n.cast("double")
    adj = ((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3))
    return F.when(n < 4, _null_double()).when(constant, F.lit(0.0)).otherwise(_defined(adj))


def with_moments(stats: DataFrame) -> DataFrame:
    """Add skewness, kurtosis and guarded variance/std to column_stats rows.

    A constant column is recognised by ``min == max``, never by a zero
    variance: merged partial aggregates leave rounding residue that depends
    on the partitioning.
    """
    constant = F.col("min") == F.col("max")
    return (
        stats.withColumn("skewness", corrected_skewness(F.col("n"), F.col("g1"), constant))
        .withColumn("kurtosis", corrected_kurtosis(F.col("n"), F.col("g2"), constant))
        .withColumn("variance", F.when(constant & (F.col("n") >= 2), F.lit(0.0)).otherwise(F.col("variance")))
        .withColumn("std", F.when(constant & (F.col("n") >= 2), F.lit(0.0)).otherwise(F.col("std")))
        .withColumn("sd_pop", F.when(constant, F.lit(0.0)).otherwise(F.col("sd_pop")))
    )


def long_values(df: DataFrame, names: Sequence[str], by: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """Numeric columns stacked as ``(by..., extra..., position, column_name, value)``.

    ``position`` is the column's place in ``df``; NaN becomes null and nulls
    are dropped, so only present values flow on.
    """
    positions = {f.name: i for i, f in enumerate(df.schema.fields)}
    structs = [
        F.struct(
            F.lit(positions[n]).alias("position"),
            F.lit(n).alias("column_name"),
            numeric_value(df, n).alias("value"),
        )
        for n in names
    ]
    keep = [col(c) for c in list(by) + list(extra)]
    if not structs:
        return df.select(*keep, F.lit(0).alias("position"), F.lit("").alias("column_name"),
                         _null_double().alias("value")).limit(0)
    return df.select(*keep, F.inline(F.array(*structs))).where(F.col("value").isNotNull())


def long_text(df: DataFrame, names: Sequence[str], by: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """Categorical columns stacked as ``(by..., extra..., position, column_name, value)``
    with the value's text form; nulls dropped."""
    positions = {f.name: i for i, f in enumerate(df.schema.fields)}
    structs = [
        F.struct(
            F.lit(positions[n]).alias("position"),
            F.lit(n).alias("column_name"),
            text_form(df, n).alias("value"),
        )
        for n in names
    ]
    keep = [col(c) for c in list(by) + list(extra)]
    if not structs:
        return df.select(*keep, F.lit(0).alias("position"), F.lit("").alias("column_name"),
                         F.lit(None).cast("string").alias("value")).limit(0)
    return df.select(*keep, F.inline(F.array(*structs))).where(F.col("value").isNotNull())


def column_by_column(stack: Callable[..., DataFrame], df: DataFrame, names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The rows of ``stack`` (:func:`long_values` or :func:`long_text`), with
    every task reading one column, or a few of a wide table.

    Ids, amounts and times hardly repeat, so a task that counts values keeps
    nearly all it reads in memory; of one column that is little.
    """
    parts = [names[i::COLUMN_SCANS] for i in range(min(len(names), COLUMN_SCANS))]
    return reduce(DataFrame.unionAll, [stack(df, part, by) for part in parts or [[]]])


def frequencies(long_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., position, column_name, value, weight)`` frequency table."""
    return frequency_table(long_df, [*by, "position", "column_name"], "value")


def counted_numbers(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """:func:`frequencies` of numeric columns, stored in ranges of values.

    Quantiles, outliers, distinct values and modes all follow from it, so a
    report counts the values of its table once."""
    freq = frequencies(column_by_column(long_values, df, names))
    return in_ranges(freq, ["position", "column_name"], "value")


def quantiles(
    df: DataFrame,
    names: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
    prefix: str = "q",
) -> DataFrame:
    """Exact interpolated quantiles of numeric columns, per group.

    Returns ``by..., position, column_name, n, {prefix}0...``; columns
    without values are absent.
    """
    freq = frequencies(column_by_column(long_values, df, names, by), by)
    return grouped_quantiles(freq, [*by, "position", "column_name"], probs, prefix=prefix)


def column_schema_frame(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """A small frame of ``(position, column_name, spark_type, role)`` from the
    schema alone; used to keep every column in a result, even empty ones."""
    rows = [
        (i, f.name, type_name(f.dataType), role_of(f.dataType))
        for i, f in enumerate(df.schema.fields)
        if names is None or f.name in names
    ]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("spark_type", T.StringType(), False),
            T.StructField("role", T.StringType(), False),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)
