"""A key holding a third of all rows and a row copied many times: results
stay exact (checked against pandas) and do not depend on partitioning."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablescope.operators import dedupe
from tablescope.operators.dedupe import duplicate_rows
from tablescope.operators.segments import segment_profile


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(5)
    n = 6000
    keys = np.where(rng.random(n) < 1 / 3, "HOT", np.char.add("k", rng.integers(0, 200, n).astype(str)))
    values = rng.lognormal(size=n).round(3)
    values[rng.random(n) < 0.05] = np.nan
    pdf = pd.DataFrame({"key": keys, "x": values})
    copies = pd.DataFrame({"key": ["COPY"] * 2000, "x": [1.5] * 2000})
    pdf = pd.concat([pdf, copies], ignore_index=True)
    return pdf, spark.createDataFrame(pdf).repartition(7)


def test_segment_profile_is_exact(skewed):
    pdf, df = skewed
    got = {r["key"]: r for r in segment_profile(df, ["key"], ["x"]).collect()}
    for key, group in pdf.groupby("key"):
        vals = group["x"].dropna()
        row = got[key]
        assert row["count"] == len(vals)
        if len(vals):
            assert row["median"] == pytest.approx(float(np.median(vals)), rel=1e-12)
            assert row["mean"] == pytest.approx(float(vals.mean()), rel=1e-9)


def test_duplicates_with_a_hot_copy(skewed):
    pdf, df = skewed
    r = duplicate_rows(df).first()
    expected = len(pdf) - len(pdf.drop_duplicates())
    assert r["duplicates"] == expected
    assert duplicate_rows(df.repartition(3)).first()["duplicates"] == expected


def test_only_rows_with_a_repeated_hash_are_compared(spark, capsys, monkeypatch):
    rows = [(None, 1.0), (None, 1.0), (None, float("nan")), ("a", float("nan")), ("a", float("nan")), ("a", -0.0), ("a", 0.0), ("b", None)]
    df = spark.createDataFrame(rows, "key string, x double")
    expected = {(None, 3, 2, 1), ("a", 4, 2, 2), ("b", 1, 1, 0)}
    names = ["key", "n_rows", "n_distinct", "duplicates"]
    counted = duplicate_rows(df, ["key"]).select(names)
    assert {tuple(r) for r in counted.collect()} == expected
    counted.explain()
    assert "LeftSemi" in capsys.readouterr().out
    monkeypatch.setattr(dedupe, "MAX_SENT_HASHES", 0)
    assert {tuple(r) for r in duplicate_rows(df, ["key"]).select(names).collect()} == expected
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(7).cast("long"))
    assert {tuple(r) for r in duplicate_rows(df, ["key"]).select(names).collect()} == expected
    assert tuple(duplicate_rows(df.limit(0)).first())[:3] == (0, 0, 0)
