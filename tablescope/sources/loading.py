"""Admission and loading steps: limits, row caps, samples, previews and
column or row filters applied before profiling or training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import col, is_missing
from tablescope.functions.selection import first_rows, kth_smallest
from tablescope.functions.stats import column_stats
from tablescope.operators.summary import size_estimate

# Admission limits: rows, columns and logical size in MB (each a strict >).
MAX_ROWS = 1_000_000
MAX_COLUMNS = 1_000
MAX_MB = 2_048.0
# Row cap of training input, and the size and seed of its sample.
SAMPLE_CAP = 100_000
SEED = 42
PREVIEW_ROWS = 10


def validate_dataset(df: DataFrame, max_rows: int = MAX_ROWS, max_columns: int = MAX_COLUMNS,
                     max_mb: float = MAX_MB) -> DataFrame:
    """One row: n_rows, n_columns, size_mb, ok and the first limit exceeded."""
    size = size_estimate(df).where(F.col("position") == -1).select("size_mb")
    rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    n_cols = len(df.columns)
    failed = (
        F.when(F.col("n_rows") > max_rows, F.lit("rows"))
        .when(F.lit(n_cols) > max_columns, F.lit("columns"))
        .when(F.col("size_mb") > max_mb, F.lit("memory"))
    )
    return rows.crossJoin(size).select(
        F.col("n_rows").cast("long"),
        F.lit(n_cols).cast("long").alias("n_columns"),
        "size_mb",
        failed.isNull().alias("ok"),
        failed.alias("failed_check"),
    )


def empty_columns(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """``(position, column_name, non_null, kept)``: kept is false only for a
    column that holds no value in any row."""
    stats = stats if stats is not None else column_stats(df)
    return stats.orderBy("position").select(
        F.col("position").cast("int"), "column_name", F.col("non_null").cast("long"),
        (F.col("non_null") > 0).alias("kept"),
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """``df`` without the columns that hold no value; rows unchanged."""
    kept = [r["column_name"] for r in empty_columns(df).where("kept").collect()]
    return df.select(*[col(c) for c in kept])


def complete_cases(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Rows with no gap (null or NaN) in ``subset``; repeats kept."""
    cond = F.lit(True)
    for c in subset:
        cond = cond & ~is_missing(df, c)
    return df.where(cond)


def capped_load(df: DataFrame, order: tuple[str, str], cap: int = MAX_ROWS) -> DataFrame:
    """The first ``min(cap, N)`` rows in ``order`` with every column that is
    empty in those rows removed."""
    kept = first_rows(df, order, cap)
    return drop_empty_columns(kept)


def non_null_cells(df: DataFrame) -> Column:
    total = F.lit(0)
    for c in df.columns:
        total = total + F.when(is_missing(df, c), 0).otherwise(1)
    return total.cast("int")


def row_identity(df: DataFrame) -> DataFrame:
    """Adds ``__row``, a hash of the row's values, and ``__copy``, which numbers
    equal rows from 1: together they tell all rows apart and depend neither on
    files nor on partitions."""
    columns = [col(c) for c in df.columns]
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    return counted.select(
        *columns, F.xxhash64(*columns).alias("__row"), F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy")
    )


def sampling_key(seed: int, identity: Sequence[str]) -> Column:
    """A uniform 52-bit key per row from the seed and the row's identity."""
    h = F.xxhash64(F.lit(seed), *[col(c) for c in identity])
    return F.pmod(h, F.lit(1 << 52))


def sample_rows(df: DataFrame, cap: int = SAMPLE_CAP, seed: int = SEED,
                identity: Sequence[str] = ("__row", "__copy")) -> DataFrame:
    """Exactly ``min(cap, N)`` rows without replacement, each row (copies
    counted separately) equally likely.

    Every row gets a key hashed from the seed and its identity columns; the
    rows with the ``cap`` smallest keys are kept.  The cut key is found by
    histogram refinement rather than a global sort, so the result is the same
    under any partitioning and no task holds more than a bucket of keys.
    """
    keyed = df.withColumn("__key", sampling_key(seed, identity))
    n = keyed.count()
    if n <= cap:
        return keyed.drop("__key")
    cut = kth_smallest(keyed, "__key", cap - 1)
    below = keyed.where(F.col("__key") < F.lit(cut))
    taken = below.count()
    ties = keyed.where(F.col("__key") == F.lit(cut)).orderBy(*[col(c) for c in identity]).limit(cap - taken)
    return below.unionByName(ties).drop("__key")


def preview(df: DataFrame, order: Sequence[str], k: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``preview_rank`` 1..k (each task
    keeps only its own first ``k`` rows before they are merged)."""
    top = df.orderBy(*[col(c) for c in order]).limit(k)
    ranked = top.withColumn("preview_rank", F.row_number().over(Window.orderBy(*[col(c) for c in order])))
    return ranked.select(F.col("preview_rank").cast("int"), *[col(c) for c in df.columns])
