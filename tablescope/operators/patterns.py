"""Column patterns: constant, highly skewed and high-cardinality columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.stats import column_schema_frame
from tablescope.functions.columns import string_columns
from tablescope.operators.coltypes import distinct_counts, distinct_values
from tablescope.operators.summary import shape_moments

# A numeric column is highly skewed when abs(skewness) exceeds this.
SKEW_LIMIT = 5.0
# A text column has high cardinality with more distinct values than this.
CARDINALITY_LIMIT = 100


def constant_columns(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Columns holding exactly one distinct non-null value, with that value as text."""
    counts = counts if counts is not None else distinct_counts(df)
    return (
        column_schema_frame(df)
        .join(counts.where(F.col("n_unique") == 1), "position")
        .orderBy("position")
        .select("column_name", F.col("single_value").alias("value"))
    )


def skewed_columns(df: DataFrame, moments: DataFrame | None = None, limit: float = SKEW_LIMIT) -> DataFrame:
    moments = moments if moments is not None else shape_moments(df)
    return moments.where(F.abs(F.col("skewness")) > limit).select("column_name", "skewness")


def high_cardinality_columns(df: DataFrame, counts: DataFrame | None = None,
                             limit: int = CARDINALITY_LIMIT) -> DataFrame:
    names = string_columns(df)
    if counts is None:
        counts = distinct_counts(df, distinct_values(df, names))
    return (
        column_schema_frame(df, names)
        .join(counts.where(F.col("n_unique") > limit), "position")
        .orderBy("position")
        .select("column_name", F.col("n_unique").cast("long"))
    )
