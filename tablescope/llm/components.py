"""Connected components: of links within one task, and of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def link_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``groups[i]`` is the smallest index linked to i so far; the same after
    also linking every ``a[k]`` with ``b[k]``."""
    while len(a):
        apart = groups[a] != groups[b]
        a, b = a[apart], b[apart]
        low, high = np.minimum(groups[a], groups[b]), np.maximum(groups[a], groups[b])
        np.minimum.at(groups, high, low)
        while not np.array_equal(groups, onward := groups[groups]):
            groups = onward
    return groups


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a long, b long)``; the
    component is its smallest node.  Nodes linked only to themselves and null
    ends are left out.

    Rounds of large-star and small-star steps (Kiveris et al., 2014): each
    re-attaches neighbours to the smallest node around them, so the number of
    rounds grows with the logarithm of the longest chain, and no neighbourhood
    is gathered in one place.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        links = stored(small.union(lowest).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        seen = state
