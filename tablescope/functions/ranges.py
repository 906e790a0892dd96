"""Running totals over tables of any size.

A window over a whole group puts the group into one task.  Here the rows are
range-partitioned by group and order and stored once with the number of their
range; the ranges' totals are few, so running sums over them are cheap, and
inside a range a window sees no more rows than one partition holds.  Input rows
have to differ in their keys and order, as those of a frequency table do, or
equal ones would share a range however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import col, join_on_keys
from tablescope.sources.storage import stored

RANGE = "_range"


def in_ranges(table: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """``table`` stored in ranges of ``keys`` and ``order``, numbered upwards."""
    ranged = table.repartitionByRange(*[col(k) for k in keys], col(order))
    return stored(ranged.withColumn(RANGE, F.spark_partition_id()), "ranges")


def range_starts(ranged: DataFrame, keys: Sequence[str], weights: Sequence[str]) -> DataFrame:
    """Per group and range: ``start_<weight>``, the group's total in all earlier
    ranges, ``in_<weight>``, that inside the range, and ``all_<weight>``."""
    groups = [col(k) for k in keys]
    sums = ranged.groupBy(*groups, RANGE).agg(*[F.sum(w).alias(f"in_{w}") for w in weights])
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = []
    for w in weights:
        totals += [F.coalesce(F.sum(f"in_{w}").over(earlier), F.lit(0)).alias(f"start_{w}"), F.sum(f"in_{w}").over(whole).alias(f"all_{w}")]
    return sums.select(*groups, RANGE, *[f"in_{w}" for w in weights], *totals)


def running_in_range(ranged: DataFrame, starts: DataFrame, keys: Sequence[str], order: str, weights: Sequence[str]) -> DataFrame:
    """Rows of the ranges in ``starts`` with its columns and ``up_to_<weight>``:
    the group's total of all rows up to this one."""
    rows = join_on_keys(ranged, starts, [*keys, RANGE])
    here = Window.partitionBy(*[col(k) for k in keys], RANGE).orderBy(col(order)).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({f"up_to_{w}": F.col(f"start_{w}") + F.sum(w).over(here) for w in weights})


def running_totals(table: DataFrame, keys: Sequence[str], order: str, weights: Sequence[str]) -> DataFrame:
    """``table`` with ``up_to_<weight>`` and ``all_<weight>`` of every row's group."""
    ranged = in_ranges(table, keys, order)
    found = running_in_range(ranged, range_starts(ranged, keys, weights), keys, order, weights)
    return found.drop(RANGE, *[f"{kind}_{w}" for w in weights for kind in ("in", "start")])
