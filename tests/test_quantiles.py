import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.functions.columns import numeric_columns
from tablescope.functions.quantiles import frequency_table, grouped_quantiles
from tablescope.functions.ranges import RANGE, in_ranges, running_totals
from tablescope.functions.stats import quantiles


@pytest.fixture(params=["true", "false"], ids=["few ranges", "many ranges"])
def ranges(spark, request):
    """Small inputs end up in one range unless partitions stay apart."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, request.param)
    yield
    spark.conf.set(setting, before)


def test_quantiles_equal_numpy(spark, ranges):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(size=3000), np.repeat(2.5, 500)])
    groups = {"a": values, "b": values[:7], None: np.arange(50.0), "one": np.array([3.0])}
    rows = [(k, float(v)) for k, group in groups.items() for v in group] + [("empty", None)]
    freq = frequency_table(spark.createDataFrame(rows, "k string, value double"), ["k"])
    probs = [0.0, 0.1, 0.5, 0.99, 1.0]
    found = {r["k"]: tuple(r)[1:] for r in grouped_quantiles(freq, ["k"], probs).collect()}
    assert found.keys() == groups.keys()
    for key, group in groups.items():
        assert found[key] == pytest.approx((len(group), *np.quantile(group, probs)), rel=1e-12)


def test_infinite_values(spark, ranges):
    rows = [(float(v),) for v in range(99)] + [(math.inf,), (math.inf,), (-math.inf,)]
    freq = frequency_table(spark.createDataFrame(rows, "value double"), [])
    found = grouped_quantiles(freq, [], [0.0, 0.5, 1.0]).first()
    assert tuple(found) == (102, -math.inf, 49.5, math.inf)


def test_a_large_column_is_spread_over_ranges(spark):
    values = spark.range(1_200_000).select((F.col("id") * 7919 % 1_200_007).cast("double").alias("value"))
    values = values.union(spark.createDataFrame([(math.inf,)], "value double"))
    ranged = in_ranges(frequency_table(values, []), [], "value")
    sizes = [r["count"] for r in ranged.groupBy(RANGE).count().collect()]
    assert len(sizes) > 2 and max(sizes) < 400_000
    median = grouped_quantiles(frequency_table(values, []), [], [0.5]).first()["q0"]
    assert median == np.median(np.append(np.arange(1_200_000) * 7919 % 1_200_007, np.inf))


def test_quantiles_of_a_real_table(spark, small_dir, ranges):
    df = spark.read.parquet(os.path.join(small_dir, "respondents.parquet"))
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    found = {r["column_name"]: [r[f"q{i}"] for i in range(5)] for r in quantiles(df, numeric_columns(df), probs).collect()}
    pdf = df.select(*numeric_columns(df)).toPandas()
    for name in pdf.columns:
        values = pdf[name].dropna().astype(float)
        assert (name in found) == bool(len(values))
        if len(values):
            assert found[name] == pytest.approx(list(np.quantile(values, probs)), rel=1e-12)


def test_running_totals(spark, ranges):
    rows = [(k, float(v), v % 3, 1) for k in ("x", None) for v in range(40)]
    found = running_totals(spark.createDataFrame(rows, "k string, v double, a long, b long"), ["k"], "v", ["a", "b"]).collect()
    assert len(found) == 80
    for r in found:
        assert r["up_to_a"] == sum(v % 3 for v in range(int(r["v"]) + 1)) and r["up_to_b"] == r["v"] + 1
        assert (r["all_a"], r["all_b"]) == (39, 40)
