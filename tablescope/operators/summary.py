"""Table shape, size and per-column summaries.

All results have one row per column (or per column and rank) and a schema
that never depends on the input, so they stack into reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import categorical_columns, numeric_columns
from tablescope.functions.quantiles import ranged_quantiles
from tablescope.functions.stats import (
    column_schema_frame,
    column_stats,
    frequencies,
    long_text,
    long_values,
    quantiles,
    with_moments,
)

# Row-count limits of the size classes: below 1,000 Small, below 10,000
# Medium, below 100,000 Large, else Very Large.
SIZE_CLASSES = ((1_000, "Small"), (10_000, "Medium"), (100_000, "Large"))

# Bytes per value of fixed-width types, used for the logical size estimate.
FIXED_WIDTHS = {
    "boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "bigint": 8,
    "float": 4, "double": 8, "date": 4, "timestamp": 8, "timestamp_ntz": 8,
}


def size_class(n_rows):
    expr = F.when(n_rows.isNull(), F.lit(None).cast("string"))
    for limit, label in SIZE_CLASSES:
        expr = expr.when(n_rows < limit, F.lit(label))
    return expr.otherwise(F.lit("Very Large"))


def basic_info(df: DataFrame) -> DataFrame:
    """One row: n_rows, n_columns, n_cells, column_names, size_class."""
    names = df.columns
    n = F.count(F.lit(1))
    return df.agg(n.alias("n_rows")).select(
        F.col("n_rows"),
        F.lit(len(names)).cast("int").alias("n_columns"),
        (F.col("n_rows") * F.lit(len(names))).cast("long").alias("n_cells"),
        F.array(*[F.lit(c) for c in names]).cast("array<string>").alias("column_names"),
        size_class(F.col("n_rows")).alias("size_class"),
    )


def size_estimate(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Logical size per column in KB, plus a total row (position -1) in KB and MB.

    Fixed-width types count their width for every row, nulls included;
    strings count the UTF-8 bytes of their non-null values.
    """
    stats = stats if stats is not None else column_stats(df)
    width = F.lit(None).cast("long")
    for t, w in FIXED_WIDTHS.items():
        width = F.when(F.col("spark_type") == t, F.lit(w)).otherwise(width)
    per_col = stats.select(
        "position",
        "column_name",
        F.coalesce(
            F.when(F.col("spark_type") == "string", F.coalesce(F.col("text_bytes"), F.lit(0))),
            (width * F.col("n_rows")),
            F.lit(0),
        ).cast("double").alias("_bytes"),
    )
    cols = per_col.select(
        F.col("position").cast("int"), "column_name",
        (F.col("_bytes") / 1024).alias("size_kb"), F.lit(None).cast("double").alias("size_mb"),
    )
    total = per_col.agg(F.sum("_bytes").alias("_b")).select(
        F.lit(-1).alias("position"), F.lit(None).cast("string").alias("column_name"),
        (F.coalesce(F.col("_b"), F.lit(0.0)) / 1024).alias("size_kb"),
        (F.coalesce(F.col("_b"), F.lit(0.0)) / 1048576).alias("size_mb"),
    )
    return cols.unionByName(total)


def numeric_summary(df: DataFrame, by: Sequence[str] = (), names: Sequence[str] | None = None,
                    stats: DataFrame | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Statistics, moments and quartiles of numeric columns, one row per
    (group, column); the common source of describe, moments and outliers.
    For a whole table, ``counted`` may hold its :func:`counted_numbers`."""
    names = list(names) if names is not None else [c for c in numeric_columns(df) if c not in by]
    stats = stats if stats is not None else column_stats(df, by, names)
    stats = with_moments(stats.where(F.col("column_name").isin(names)))
    keys = [*by, "position", "column_name"]
    probs = [0.25, 0.5, 0.75]
    q = quantiles(df, names, probs, by) if counted is None else ranged_quantiles(counted, keys, probs)
    return stats.join(q.drop("n"), keys, "left").select(
        *stats.columns, F.col("q0").alias("q25"), F.col("q1").alias("median"), F.col("q2").alias("q75")
    )


def shape_moments(df: DataFrame) -> DataFrame:
    """``column_name, n, skewness, kurtosis`` per numeric column, from one
    aggregate without any quantile."""
    stats = with_moments(column_stats(df, names=numeric_columns(df)).where(F.col("role") == "numeric"))
    return stats.orderBy("position").select("column_name", "n", "skewness", "kurtosis")


def numeric_describe(df: DataFrame, summary: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    s = summary if summary is not None else numeric_summary(df)
    return s.orderBy("position").select(
        *by,
        "column_name",
        F.col("n").alias("count"),
        "mean",
        "std",
        "min",
        "q25",
        "median",
        "q75",
        "max",
    )


def numeric_moments(df: DataFrame, summary: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Variance, bias-corrected skewness and kurtosis, median, range, IQR and cv."""
    s = summary if summary is not None else numeric_summary(df)
    return s.orderBy("position").select(
        *by,
        "column_name",
        "n",
        "variance",
        "skewness",
        "kurtosis",
        "median",
        (F.col("max") - F.col("min")).alias("value_range"),
        (F.col("q75") - F.col("q25")).alias("iqr"),
        F.when(F.col("mean") == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("std"), F.col("mean"))).alias("cv"),
    )


def numeric_frequencies(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return frequencies(long_values(df, [c for c in numeric_columns(df) if c not in by], by), by)


def categorical_frequencies(df: DataFrame, by: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    names = list(names) if names is not None else [c for c in categorical_columns(df) if c not in by]
    return frequencies(long_text(df, names, by), by)


def numeric_mode(df: DataFrame, freq: DataFrame | None = None) -> DataFrame:
    """Most frequent value per numeric column; the smallest wins a tie."""
    freq = freq if freq is not None else numeric_frequencies(df)
    modes = freq.groupBy("position").agg(
        F.max_by("value", F.struct(F.col("weight"), -F.col("value"))).alias("mode"),
        F.max("weight").alias("mode_count"),
    )
    cols = column_schema_frame(df, numeric_columns(df))
    return (
        cols.join(modes, "position", "left")
        .orderBy("position")
        .select("column_name", "mode", F.coalesce("mode_count", F.lit(0)).cast("long").alias("mode_count"))
    )


def categorical_counts(df: DataFrame, freq: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per categorical column: n_unique, most and least frequent values and
    counts, non-null count and the entropy sum, from the frequency table.

    Values are ordered by count descending, then by value ascending (code
    point order, which is Spark's byte order for UTF-8); the most frequent
    value is first, the least frequent last.
    """
    freq = freq if freq is not None else categorical_frequencies(df, by)
    order = F.struct(-F.col("weight"), F.col("value"))
    return freq.groupBy(*by, "position").agg(
        F.count(F.lit(1)).alias("n_unique"),
        F.min_by("value", order).alias("most_frequent"),
        F.max("weight").alias("most_frequent_count"),
        F.max_by("value", order).alias("least_frequent"),
        F.min("weight").alias("least_frequent_count"),
        F.sum("weight").alias("n_values"),
        F.sum(F.col("weight") * F.log2(F.col("weight"))).alias("_klogk"),
    )


def categorical_summary(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    counts = counts if counts is not None else categorical_counts(df)
    return summary_of_counts(column_schema_frame(df, categorical_columns(df)), counts)


def summary_of_counts(columns: DataFrame, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct, most and least frequent values of ``columns``, from their counts."""
    return (
        columns.join(counts, [*by, "position"], "left")
        .orderBy("position")
        .select(
            *by,
            "column_name",
            F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
            "most_frequent",
            "most_frequent_count",
            "least_frequent",
            "least_frequent_count",
        )
    )


def entropy_expr():
    n = F.col("n_values").cast("double")
    h = F.log2(n) - F.col("_klogk") / n
    return F.when(F.col("n_unique") == 1, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), h))


def categorical_entropy(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Shannon entropy in bits of each categorical column's non-null values."""
    counts = counts if counts is not None else categorical_counts(df)
    cols = column_schema_frame(df, categorical_columns(df))
    return (
        cols.join(counts, "position", "left")
        .orderBy("position")
        .select("column_name", entropy_expr().alias("entropy"))
    )


def top_values(freq: DataFrame, k: int, keys: Sequence[str] = ("position",)) -> DataFrame:
    """The ``k`` most frequent values per key, ranked by count descending then
    value ascending.  Spark plans the rank filter as a per-partition group
    limit before the shuffle, so no key sends more than ``k`` rows per task."""
    w = Window.partitionBy(*keys).orderBy(F.desc("weight"), F.asc("value"))
    return freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_categories(df: DataFrame, freq: DataFrame | None = None, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    freq = freq if freq is not None else categorical_frequencies(df)
    return (
        top_values(freq, k, [*by, "position"])
        .orderBy("position", "rank")
        .select(*by, "column_name", F.col("rank").cast("int"), "value", F.col("weight").alias("count"))
    )

