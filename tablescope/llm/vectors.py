"""Near-duplicate embeddings by cross-polytope hashing.

A pseudo-random rotation (sign flips and Hadamard transforms) maps a vector to
its nearest signed axis; near vectors mostly share it.  Each of several tables
joins a few rotations into a bucket.  A vector lives in its own bucket and
visits the next most likely ones, and within a bucket cosines are computed for
every resident and visitor, so each reported link is exact.

Buckets report one row per member, its number of links and the smallest member
linked to it, never the pairs; a pair that meets in several buckets counts in
the first.  Equal vectors are compared once, with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components, link_groups
from .stored import stored

MIN_COSINE = 0.95
#: Independent tables with one rotation each, and buckets of each that a vector enters.
TABLES, PROBES = 4, 3
#: Random pairs that tell how many tables more rotations need.
_TRIALS = 1_000
#: Vectors a bucket is meant to hold; a fuller one is compared in several tasks.
BUCKET_SIZE = 2_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; its length is a power of two."""
    n, size = x.shape
    step = 1
    while step < size:
        pairs = x.reshape(n, size // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
        step *= 2
    return x / np.sqrt(size)


@lru_cache(maxsize=1024)
def _signs(table: int, rotation: int, size: int) -> np.ndarray:
    return np.random.default_rng([table, rotation, size]).choice([-1.0, 1.0], (3, size))


def buckets(vectors: np.ndarray, rotations: int, tables: int = TABLES) -> np.ndarray:
    """Bucket codes by vector, table and probe; the first probe is home."""
    n, width = vectors.shape
    size = 1 << max(1, (width - 1).bit_length())
    padded = np.zeros((n, size))
    padded[:, :width] = vectors
    codes = np.zeros((n, tables, PROBES), np.int64)
    rows = np.arange(n)
    for table in range(tables):
        home, options, costs = np.zeros(n, np.int64), [], []
        for rotation in range(rotations):
            turned = padded
            for signs in _signs(table, rotation, size):
                turned = hadamard(turned * signs)
            best = np.argpartition(-np.abs(turned), min(PROBES, size) - 1, axis=1)[:, :PROBES]
            order = np.argsort(-np.abs(turned[rows[:, None], best]), axis=1, kind="stable")
            best = best[rows[:, None], order]
            value = turned[rows[:, None], best]
            axis = (2 * best + (value < 0)) * (2 * size) ** rotation
            home += axis[:, 0]
            for probe in range(1, best.shape[1]):
                options.append(axis[:, probe] - axis[:, 0])
                costs.append(np.abs(value[:, 0]) - np.abs(value[:, probe]))
        likely = np.argsort(np.stack(costs, 1), axis=1, kind="stable")[:, : PROBES - 1]
        codes[:, table, :] = home[:, None]
        codes[:, table, 1 : 1 + likely.shape[1]] += np.stack(options, 1)[rows[:, None], likely]
    return codes


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _enter(rotations: int, tables: dict[int, int]):
    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["embedding"].map(len)):
                codes = buckets(_unit(part["embedding"]), rotations, tables[width])
                for table in range(tables[width]):
                    for probe in range(PROBES):
                        if probe and not (new := codes[:, table, probe] != codes[:, table, 0]).any():
                            continue
                        rows = part[new] if probe else part
                        code = codes[new, table, probe] if probe else codes[:, table, 0]
                        yield rows.assign(width=width, table_no=table, bucket=code, home=probe == 0)

    return enter


def _met(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether vectors with codes a visit the homes of those with codes b, by table."""
    return (a == b[..., :1]).any(axis=-1)


@lru_cache(maxsize=1024)
def tables_for(width: int, rotations: int, min_cosine: float = MIN_COSINE) -> int:
    """Tables that find as large a share of the pairs at ``min_cosine`` as
    ``TABLES`` do with one rotation, by trial on random pairs."""
    if rotations == 1:
        return TABLES
    a, b = np.random.default_rng(width).standard_normal((2, _TRIALS, max(2, width)))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b *= np.sqrt(1 - min_cosine**2) / np.linalg.norm(b, axis=1, keepdims=True)
    missed = []
    for n in (1, rotations):
        ours, theirs = buckets(a, n), buckets(min_cosine * a + b, n)
        met = _met(ours, theirs) | _met(theirs, ours)
        missed.append(np.clip(1 - met.mean(), 1 / met.size, 1 - 1 / met.size))
    return max(TABLES, int(np.ceil(TABLES * np.log(missed[0]) / np.log(missed[1]))))


def _compare(members: pd.DataFrame, rotations: int, tables: dict[int, int], min_cosine: float) -> pd.DataFrame:
    """Links among the members of a bucket, or of one cell of a full bucket."""
    table, bucket, cell = (int(members[c].iloc[0]) for c in ("table_no", "bucket", "cell"))
    members = members.sort_values("vec_id").reset_index(drop=True)
    vectors = _unit(members["embedding"])
    n_tables = tables[int(members["width"].iloc[0])]
    codes = buckets(vectors, rotations, n_tables)
    ids, weight, home = members["vec_id"].to_numpy(), members["copies"].to_numpy(), members["home"].to_numpy()
    salt = members["salt"].to_numpy()
    groups, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    step = max(1, 256 * TABLES // n_tables)
    for i in range(0, len(ids), step):
        a, b = np.nonzero(vectors[i : i + step] @ vectors[i:].T >= min_cosine)
        a, b = a + i, b + i
        here = (a < b) & (home[a] | home[b])
        # Both salts and the cell agree in one cell of the bucket only.
        here &= np.minimum(salt[a], salt[b]) * (1 << 20) + np.maximum(salt[a], salt[b]) == cell
        a, b = a[here], b[here]
        groups = link_groups(groups, a, b)
        forth, back = _met(codes[a], codes[b]), _met(codes[b], codes[a])
        first = (forth | back).argmax(axis=1) == table
        first &= np.where(forth[:, table], codes[b, table, 0], codes[a, table, 0]) == bucket
        np.add.at(links, a[first], weight[b[first]])
        np.add.at(links, b[first], weight[a[first]])
    linked = (links > 0) | (groups != np.arange(len(ids)))
    return pd.DataFrame({"vec_id": ids[linked], "links": links[linked], "near_id": ids[groups[linked]]})


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of
    ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other rows found with at least that cosine, copies
    included; ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the row that has it.  Vectors that are null or zero, or hold
    a null or a component that isn't finite, link with nothing, nor do vectors
    of different lengths.  Rows without an id link with nothing.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = F.coalesce(F.expr(f"vec_id is not null and {finite} and exists(embedding, x -> x <> 0)"), F.lit(False))
    keys = [F.xxhash64("embedding").alias("key"), F.xxhash64(F.lit(1), "embedding").alias("key2")]
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", usable.alias("usable"), *keys)
    distinct = stored(
        rows.where("usable").groupBy("key", "key2")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "vectors",
    )
    sizes = distinct.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n")).collect()
    rotations = max([1, *(int(np.ceil(np.log(r["n"] / BUCKET_SIZE) / np.log(2 * max(2, r["width"])))) for r in sizes)])
    tables = {r["width"]: tables_for(r["width"], rotations, min_cosine) for r in sizes}
    entered = distinct.select("vec_id", "copies", "embedding").mapInPandas(
        _enter(rotations, tables),
        "vec_id long, copies long, embedding array<float>, width int, table_no int, bucket long, home boolean",
    )
    bucket = ["width", "table_no", "bucket"]
    full = stored(entered.drop("embedding"), "buckets").groupBy(bucket).agg(F.count("*").alias("n")).where(F.col("n") > BUCKET_SIZE)
    full = full.select(*bucket, F.ceil(F.col("n") / BUCKET_SIZE).alias("parts"))
    spread = entered.join(full, bucket, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    spread = spread.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    cell = F.explode(F.expr("transform(sequence(0, parts - 1), p -> least(p, salt) * 1048576 + greatest(p, salt))"))
    met = spread.withColumn("cell", cell).groupBy(*bucket, "cell")
    links = stored(
        met.applyInPandas(lambda m: _compare(m, rotations, tables, min_cosine), "vec_id long, links long, near_id long"), "links"
    )
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("near_id").alias("b")))
    found = (
        distinct.select("key", "key2", "vec_id", "copies")
        .join(links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("key", "key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("found"), F.coalesce("component", "vec_id").alias("lowest"))
    )
    joined = rows.select("vec_id", "usable", "key", "key2").join(found, ["key", "key2"], "left")
    component = F.when(F.col("usable"), F.col("lowest")).otherwise(F.col("vec_id"))
    return joined.select(
        "vec_id",
        F.when(F.col("usable"), F.col("found")).otherwise(0).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def find_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.95."""
    return near_vectors(read_table(spark, folder, "embeddings"))
