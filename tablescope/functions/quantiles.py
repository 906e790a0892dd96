"""Exact, interpolated quantiles that stay bounded per task.

Quantiles follow the linear rule: position ``p * (n - 1)`` in the sorted
values (0-based), interpolating between the two closest ranks.

Spark's exact ``percentile`` keeps a map of distinct values per group, so a
group with billions of them would have to fit in one task.  Here the values'
frequency table is stored in ranges; the ranges' totals say which range holds
each wanted rank, and only those ranges are read again and summed up.  No task
sees more than a range and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import col
from tablescope.functions.ranges import in_ranges, range_starts, running_in_range


def frequency_table(long_df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """``(keys, value, weight)``: how often each non-null value occurs per key.

    Partial aggregation collapses repeated values before the shuffle, so a hot
    value or key costs one row per map task, not one row per occurrence.
    """
    return (
        long_df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def grouped_quantiles(
    freq: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str = "value", prefix: str = "q"
) -> DataFrame:
    """Exact quantiles per key from a frequency table with a ``weight``.

    Returns ``keys`` plus ``n`` (total weight) and one double column per
    probability, named ``{prefix}0``, ``{prefix}1``, ... in the order given.
    Keys with no values do not appear.
    """
    ranged = in_ranges(freq.select(*[col(k) for k in keys], F.col(value).alias("_value"), "weight"), keys, "_value")
    return ranged_quantiles(ranged, keys, probs, "_value", prefix)


def ranged_quantiles(
    ranged: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str = "value", prefix: str = "q"
) -> DataFrame:
    """:func:`grouped_quantiles` of a frequency table that is already stored in
    ranges of ``keys`` and ``value``."""
    keys = list(keys)
    starts = range_starts(ranged, keys, ["weight"])
    last = F.col("all_weight") - 1
    places = [F.lit(float(p)) * last for p in probs]
    ranks = [(F.floor(place), F.least(F.ceil(place), last)) for place in places]

    def within(rank: Column, first: Column, beyond: Column) -> Column:
        return (rank >= first) & (rank < beyond)

    def any_within(first: Column, beyond: Column) -> Column:
        return F.exists(F.array(*[r for pair in ranks for r in pair]), lambda r: within(r, first, beyond))

    needed = starts.where(any_within(F.col("start_weight"), F.col("start_weight") + F.col("in_weight")))
    rows = running_in_range(ranged, needed, keys, value, ["weight"])
    first, beyond = F.col("up_to_weight") - F.col("weight"), F.col("up_to_weight")
    picked = rows.where(any_within(first, beyond))
    ends = [
        F.max(F.when(within(rank, first, beyond), col(value))).cast("double").alias(f"_{side}{i}")
        for i, pair in enumerate(ranks) for side, rank in zip(("low", "high"), pair)
    ]
    found = picked.groupBy(*[col(k) for k in keys], F.col("all_weight").alias("n")).agg(*ends)

    def between(i: int) -> Column:
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        place = F.lit(float(probs[i])) * (F.col("n") - 1)
        # Equal ends may both be infinite, and then have no difference.
        return F.when(low == high, low).otherwise(low + (place - F.floor(place)) * (high - low)).alias(f"{prefix}{i}")

    return found.select(*[col(k) for k in keys], "n", *map(between, range(len(probs))))
