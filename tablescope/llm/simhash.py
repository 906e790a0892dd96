"""Near-duplicate documents by SimHash fingerprints in vantage-point shards.

Every document gets a 64-bit fingerprint of its word shingles.  Distinct
fingerprints are dealt to shards by a vantage-point tree: at each node a
fingerprint goes inside or outside by its Hamming distance to the node's
vantage point.  One that lies so near a boundary that a partner may be on the
other side also visits that side, so every pair within the distance is
compared in exactly one shard and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components, link_groups
from .stored import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
#: Shingles whose bits are counted at once.
_BLOCK = 1 << 15
#: Fingerprints a shard is meant to hold, and those the tree is fitted on.
SHARD_SIZE, TREE_SAMPLE = 4096, 100_000


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half of the shingles' XXH64 hashes.
    Words are split at ASCII white space after lower-casing A-Z; fewer words
    than a shingle count as one shingle, and none give zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    spans = zip(starts.tolist(), last.tolist(), strict=False)
    counts = np.zeros(64, np.int64)
    hashed = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in spans), np.uint64, len(last))
    for i in range(0, len(hashed), _BLOCK):
        bits = np.unpackbits(hashed[i : i + _BLOCK].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashed), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint's 64 bits as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprints(text)


class VantageTree:
    """A complete binary tree; node i has children 2i+1 (inside) and 2i+2."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth = depth
        self.vantage = np.zeros((1 << depth) - 1, np.uint64)
        self.radius = np.zeros((1 << depth) - 1, np.int16)
        held = {0: sample}
        for node in range(len(self.vantage)):
            points = held.pop(node)
            self.vantage[node] = rng.choice(points) if len(points) else rng.integers(1 << 63, dtype=np.uint64)
            away = np.bitwise_count(points ^ self.vantage[node])
            self.radius[node] = np.median(away) if len(points) else 32
            held[2 * node + 1], held[2 * node + 2] = points[away <= self.radius[node]], points[away > self.radius[node]]

    def route(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of a point, shard and whether it lives there, for every shard
        that it lives in or visits."""
        index, node, home = np.arange(len(points)), np.zeros(len(points), np.int64), np.ones(len(points), bool)
        for _ in range(self.depth):
            away = np.bitwise_count(points[index] ^ self.vantage[node]).astype(np.int16)
            radius = self.radius[node]
            inside = np.where(home, away <= radius, away - reach <= radius)
            outside = away + reach > radius
            stays = np.concatenate([home[inside], home[outside] & ~inside[outside]])
            index = np.concatenate([index[inside], index[outside]])
            node = np.concatenate([2 * node[inside] + 1, 2 * node[outside] + 2])
            home = stays
        return index, node, home


def _shard_links(shard: pd.DataFrame, reach: int) -> pd.DataFrame:
    """Links that join the shard's residents and visitors into the groups that
    all pairs within reach would form."""
    shard = shard.sort_values("home", ascending=False)
    points, residents = shard["fingerprint"].to_numpy().view(np.uint64), int(shard["home"].sum())
    groups = np.arange(len(points))
    step = max(1, (1 << 22) // max(1, len(points)))
    for i in range(0, residents, step):
        near = np.bitwise_count(points[i : min(i + step, residents), None] ^ points[None, i:]) <= reach
        a, b = np.nonzero(near)
        groups = link_groups(groups, a + i, b + i)
    linked = np.flatnonzero(groups != np.arange(len(points)))
    signed = points.view(np.int64)
    return pd.DataFrame({"a": signed[linked], "b": signed[groups[linked]]})


def near_fingerprints(distinct: DataFrame, reach: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all values of ``distinct(fingerprint)`` at
    most ``reach`` bits apart."""
    n = distinct.count()
    depth = max(0, int(np.ceil(np.log2(max(1, n) / SHARD_SIZE))))
    depth = min(depth, int(np.log2(TREE_SAMPLE / 8)))
    sample = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(n)) < TREE_SAMPLE) if n > TREE_SAMPLE else distinct
    points = sample.toPandas()["fingerprint"].to_numpy(np.int64) if depth else np.zeros(0, np.int64)
    tree = VantageTree(np.sort(points).view(np.uint64), depth)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            index, shard, home = tree.route(values.view(np.uint64), reach)
            yield pd.DataFrame({"shard": shard, "fingerprint": values[index], "home": home})

    routed = distinct.select("fingerprint").mapInPandas(route, "shard long, fingerprint long, home boolean")
    return routed.groupBy("shard").applyInPandas(lambda shard: _shard_links(shard, reach), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest id among the documents that chains of fingerprints at most
    ``max_bits`` apart connect.

    Null and blank texts have fingerprint zero and link like any other.  A
    repeated row is returned as often as it occurs; a null id never names a
    component unless its component has no other.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    groups = connected_components(near_fingerprints(distinct, max_bits))
    grouped = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(first, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
