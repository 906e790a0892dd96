import numpy as np
import pytest

from tablescope.llm import vectors
from tablescope.llm.components import link_groups


@pytest.mark.parametrize("bucket_size", [40, 2000])
def test_links_equal_brute_force(spark, monkeypatch, bucket_size):
    monkeypatch.setattr(vectors, "BUCKET_SIZE", bucket_size)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(120, 32))
    points = np.concatenate([base, base[:60] + 0.15 * rng.normal(size=(60, 32)), base[:1] + 0.05 * rng.normal(size=(90, 32)), base[:9]])
    points = points.astype(np.float32)
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    groups = link_groups(np.arange(len(points)), *np.nonzero(near))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = sorted(map(tuple, vectors.near_vectors(rows).collect()))
    links = np.array([r[1] for r in found])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.98 * near.sum()
    assert np.mean([r[2] == g for r, g in zip(found, groups)]) > 0.98
    assert all(r[3] == (r[0] == r[2]) for r in found)


def test_unusable_vectors_link_with_nothing(spark):
    bad = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 1.0, 0.0]]
    rows = [(i, v) for i, v in enumerate([*bad, *bad])][:13] + [(20, [1.0, 1.0]), (21, [2.0, 2.0]), (None, [1.0, 1.0])]
    found = {r[0]: tuple(r)[1:] for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert len(found) == 16 and found[20] == (1, 20, True) and found[21] == (1, 20, False)
    assert all(found[i] == (0, i, True) for i in range(13))
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_more_rotations_find_as_many_pairs():
    rng = np.random.default_rng(5)
    a, b = rng.standard_normal((2, 5_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    for rotations in (1, 2, 3):
        tables = vectors.tables_for(64, rotations)
        ours, theirs = (vectors.buckets(v, rotations, tables) for v in (a, b))
        found = (vectors._met(ours, theirs) | vectors._met(theirs, ours)).any(axis=1)
        assert found.mean() > 0.999, (rotations, tables)
