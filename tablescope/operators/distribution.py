"""Distribution shape: modality, skew/tail class and Shapiro-Wilk normality."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import col, join_on_keys, numeric_columns
from tablescope.functions.special import shapiro_wilk
from tablescope.functions.stats import long_values
from tablescope.operators.summary import numeric_frequencies, shape_moments, top_values

# Modality from the three highest exact-value counts k1 >= k2 >= k3:
# 'Bimodal' if k2 > 0.8 k1, else 'Multimodal' if k3 > 0.6 k1, else 'Unimodal'.
BIMODAL_SHARE = 0.8
MULTIMODAL_SHARE = 0.6
MIN_VALUES = 3
# Groups this large or larger are not tested for normality.
NORMALITY_MAX_N = 5000
NORMALITY_ALPHA = 0.05


def modality(df: DataFrame, freq: DataFrame | None = None) -> DataFrame:
    freq = freq if freq is not None else numeric_frequencies(df)
    # Only the counts matter, and few differ: how often each occurs is a small table.
    alike = freq.groupBy("position", "column_name", "weight").agg(F.count(F.lit(1)).alias("_values"))
    copies = F.array_repeat("weight", F.least("_values", F.lit(3)).cast("int"))
    top = top_values(alike.select("position", "column_name", F.explode(copies).alias("weight"), F.lit(0).alias("value")), 3)
    k = top.groupBy("position", "column_name").agg(
        *[F.coalesce(F.max(F.when(F.col("rank") == r, F.col("weight"))), F.lit(0)).alias(f"k{r}") for r in (1, 2, 3)],
    )
    counts = alike.groupBy("position").agg(F.sum(F.col("weight") * F.col("_values")).alias("n"))
    label = (
        F.when(F.col("k2") > BIMODAL_SHARE * F.col("k1"), F.lit("Bimodal"))
        .when(F.col("k3") > MULTIMODAL_SHARE * F.col("k1"), F.lit("Multimodal"))
        .otherwise(F.lit("Unimodal"))
    )
    return (
        k.join(counts, "position")
        .where(F.col("n") >= MIN_VALUES)
        .orderBy("position")
        .select("column_name", F.col("k1").cast("long"), F.col("k2").cast("long"), F.col("k3").cast("long"),
                label.alias("modality"))
    )


def distribution_type(df: DataFrame, moments: DataFrame | None = None) -> DataFrame:
    m = moments if moments is not None else shape_moments(df)
    s, k = F.col("skewness"), F.col("kurtosis")
    label = (
        F.when((F.abs(s) < 0.5) & (F.abs(k) < 1), F.lit("Normal"))
        .when(s > 1, F.lit("Right Skewed"))
        .when(s < -1, F.lit("Left Skewed"))
        .when(k > 3, F.lit("Heavy-tailed"))
        .when(k < -1, F.lit("Light-tailed"))
        .otherwise(F.lit("Unknown"))
    )
    return m.where(F.col("n") >= MIN_VALUES).select(
        "column_name", "skewness", "kurtosis", label.alias("distribution"),
        F.coalesce(F.abs(k) > 3, F.lit(False)).alias("has_heavy_tails"),
    )


def normality_test(df: DataFrame, by: Sequence[str], names: Sequence[str] | None = None,
                   counted: DataFrame | None = None) -> DataFrame:
    """Shapiro-Wilk test of every numeric column within each group.

    Group sizes are counted first; only (group, column) sets with
    3 <= n < 5,000 values are shipped to a grouped pandas function, so no
    task ever holds more than 5,000 values of one set, however skewed the
    groups.  Larger sets are reported untested without moving their values.
    For a whole table, ``counted`` may hold its :func:`counted_numbers`.
    """
    by = list(by)
    names = list(names) if names is not None else [c for c in numeric_columns(df) if c not in by]
    long = (long_values(df, names, by) if counted is None else counted).withColumn(
        "_times", F.lit(1) if counted is None else F.col("weight"))
    keys = [*by, "position", "column_name"]
    sizes = long.groupBy(*keys).agg(F.sum("_times").alias("n")).where(F.col("n") >= MIN_VALUES)
    small = sizes.where(F.col("n") < NORMALITY_MAX_N)
    by_fields = [df.schema[b] for b in by]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in by_fields]
        + [
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("w", T.DoubleType()),
            T.StructField("p_value", T.DoubleType()),
        ]
    )

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        w, p = shapiro_wilk(pdf["value"].repeat(pdf["_times"]).to_numpy())
        row = {b: [pdf[b].iloc[0]] for b in by}
        row.update({"position": [int(pdf["position"].iloc[0])], "column_name": [pdf["column_name"].iloc[0]],
                    "w": [w], "p_value": [p]})
        return pd.DataFrame(row)

    tested = (
        join_on_keys(long, small, keys, "left_semi")
        .groupBy(*[col(k) for k in keys])
        .applyInPandas(test, out_schema)
    )
    joined = join_on_keys(sizes, tested, keys, "left")
    is_tested = F.col("n") < NORMALITY_MAX_N
    return joined.select(
        *by,
        "column_name",
        F.col("n").cast("long"),
        F.when(is_tested, F.col("w")).alias("w"),
        F.when(is_tested, F.col("p_value")).alias("p_value"),
        is_tested.alias("tested"),
        F.coalesce(is_tested & (F.col("p_value") > NORMALITY_ALPHA), F.lit(False)).alias("is_normal"),
    )
