"""Approximate statistics for tables too large for exact ones: bounded-memory
sketches merged across tasks (Greenwald-Khanna quantiles, HyperLogLog++
distinct counts)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import numeric_columns
from tablescope.functions.stats import column_schema_frame, long_values
from tablescope.operators.coltypes import value_key

# Probabilities reported by approx_quantiles and the sketch accuracy: the
# rank error is at most n / accuracy (here 1e-4 of the values).
PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, probs: Sequence[float] = PROBABILITIES,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    names = numeric_columns(df)
    sketch = long_values(df, names).groupBy("position").agg(
        F.percentile_approx("value", list(probs), accuracy).alias("_q")
    )
    cols = column_schema_frame(df, names)
    probs_df = df.sparkSession.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], "k int, p double")
    return (
        cols.crossJoin(F.broadcast(probs_df))
        .join(sketch, "position", "left")
        .orderBy("position", "k")
        .select("column_name", "p", F.col("_q")[F.col("k")].alias("value"))
    )


def approx_distinct_counts(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    positions = {f.name: i for i, f in enumerate(df.schema.fields)}
    structs = [
        F.struct(F.lit(positions[n]).alias("position"), value_key(df, n).alias("value"))
        for n in df.columns
    ]
    counts = (
        df.select(F.inline(F.array(*structs)))
        .groupBy("position")
        .agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    )
    return (
        column_schema_frame(df)
        .join(counts, "position", "left")
        .orderBy("position")
        .select("column_name", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"))
    )
