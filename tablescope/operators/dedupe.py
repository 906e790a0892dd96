"""Exact duplicate rows.

Two rows are the same when every column is equal, null equal to null and NaN
equal to NaN, text compared exactly; this is Spark's grouping equality.
Grouping by all columns is one shuffle, and partial aggregation folds the
copies of a hot row on each map task first, so even a row repeated across a
third of the table costs one record per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import col
from tablescope.sources.storage import stored

HASH = "__hash"
# So many repeated hashes are sent to every task; more are shuffled with the rows.
MAX_SENT_HASHES = 4_000_000


def row_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row with all original columns plus ``copies``."""
    return df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., n_rows, n_distinct, duplicates, duplicate_pct`` (one row per group,
    exactly one row for the whole table).

    Only hashes are counted for all rows.  Those that occur twice pick the rows
    that are compared in full, and other rows are never shuffled."""
    by = list(by)
    groups = [col(b) for b in by]
    hashed = df.withColumn(HASH, F.xxhash64(*[col(c) for c in df.columns]))
    repeated = stored(hashed.groupBy(HASH).count().where("count > 1").select(HASH), "repeated_hashes")
    how = "broadcast" if repeated.count() <= MAX_SENT_HASHES else "shuffle_hash"
    compared = row_copies(hashed.join(repeated.hint(how), HASH, "left_semi").drop(HASH))
    rows = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n_rows"), F.lit(0).cast("long").alias("again"))
    again = compared.groupBy(*groups).agg(
        F.lit(0).cast("long").alias("n_rows"), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("again"))
    sums = rows.unionAll(again).groupBy(*groups).agg(F.sum("n_rows").alias("n_rows"), F.sum("again").alias("again"))
    agg = sums.select(*groups, "n_rows", (F.col("n_rows") - F.col("again")).alias("n_distinct"))
    dup = F.col("n_rows") - F.col("n_distinct")
    return agg.select(
        *by,
        F.col("n_rows").cast("long"),
        F.col("n_distinct").cast("long"),
        dup.cast("long").alias("duplicates"),
        F.try_divide(dup * F.lit(100.0), F.col("n_rows").cast("double")).alias("duplicate_pct"),
    )


def dedupe(df: DataFrame) -> DataFrame:
    """The table with exact repeats removed (one copy kept) and a ``copies``
    column counting how often each kept row occurred."""
    return row_copies(df)
