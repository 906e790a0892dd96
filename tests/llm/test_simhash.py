import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablescope.llm import simhash
from tablescope.llm.components import connected_components, link_groups


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_texts(odd_texts):
    assert [simhash.text_fingerprint(t) for t in odd_texts] == [plain_fingerprint(t) for t in odd_texts]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (9, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r["node"], r["component"]) for r in found} == {(i, 0) for i in range(31)} | {(i, 100) for i in range(100, 140)}
    assert len(found) == 71
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("shard_size", [20, 4096])
def test_shards_miss_no_near_pair(spark, monkeypatch, shard_size):
    monkeypatch.setattr(simhash, "SHARD_SIZE", shard_size)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    near = base[:100] ^ (np.uint64(1) << rng.integers(0, 64, 100).astype(np.uint64))
    near[:50] ^= np.uint64(1) << rng.integers(0, 64, 50).astype(np.uint64)
    points = np.unique(np.concatenate([base, near]).view(np.int64))
    a, b = np.nonzero(np.bitwise_count((points[:, None] ^ points[None]).view(np.uint64)) <= 2)
    expected = points[link_groups(np.arange(len(points)), a, b)]
    rows = spark.createDataFrame([(int(p),) for p in points], "fingerprint long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.near_fingerprints(rows)).collect()}
    assert [found.get(int(p), int(p)) for p in points] == expected.tolist()


def test_documents(documents, prose):
    long = prose(5, 800)
    rows = [(9, long), (3, long.upper()), (4, long + " end"), (5, prose(6, 800)), (7, None), (6, " "), (None, ""), (5, prose(6, 800))]
    docs = documents(rows).withColumn("fingerprint", F.lit("clash")).withColumn("component_id", F.lit(1))
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found >= {(9, 3), (3, 3), (5, 5), (7, 6), (6, 6), (None, 6)}
    assert simhash.near_duplicates(documents([])).count() == 0
