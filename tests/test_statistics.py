"""Small hand-built tables with known statistics (worked out with NumPy and
the formulas), including empty, constant and gappy columns."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.functions.quantiles import frequency_table, grouped_quantiles
from tablescope.functions.special import betainc, correlation_p_value, norm_ppf, shapiro_wilk
from tablescope.operators import correlation, distribution, missing, multivariate, outliers, quality, summary


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def by_name(df):
    return {r["column_name"]: r for r in df.collect()}


def test_describe_and_moments(spark):
    xs = [1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10, 100]
    df = frame(spark, [(float(x),) for x in xs], "x double")
    d = by_name(summary.numeric_describe(df))["x"]
    assert d["count"] == 12
    assert d["mean"] == pytest.approx(13.083333, abs=1e-6)
    assert d["std"] == pytest.approx(27.526709, abs=1e-6)
    assert (d["q25"], d["median"], d["q75"]) == pytest.approx((2.75, 5.5, 8.25))
    m = by_name(summary.numeric_moments(df))["x"]
    assert m["skewness"] == pytest.approx(3.394527, abs=1e-6)
    assert m["kurtosis"] == pytest.approx(11.651373, abs=1e-6)


def test_constant_and_short_columns(spark):
    df = frame(spark, [(5.0, 1.0, 1.0)] * 2 + [(5.0, 2.0, 2.0)] * 1 + [(5.0, None, 4.0)] * 3,
               "k double, two double, three double")
    m = by_name(summary.numeric_moments(df))
    assert m["k"]["skewness"] == 0 and m["k"]["kurtosis"] == 0 and m["k"]["variance"] == 0


def test_constant_under_partitionings(spark):
    df = spark.range(10000).select(F.lit(0.1).alias("k"), (F.col("id") % 7).cast("double").alias("x"))
    for parts in (1, 3, 8):
        m = by_name(summary.numeric_moments(df.repartition(parts)))["k"]
        assert m["skewness"] == 0 and m["kurtosis"] == 0
        o = by_name(outliers.outliers_consensus(df.repartition(parts)))["k"]
        assert o["iqr_count"] == 0 and o["z_count"] == 0
        c = {(r["feature1"], r["feature2"]): r["r_raw"] for r in correlation.correlation_matrix(df).collect()}
        assert c[("k", "x")] is None


def test_empty_nan_and_no_rows(spark):
    df = frame(spark, [(None, None), (float("nan"), None), (float("inf"), "a")], "x double, c string")
    miss = by_name(missing.missing_by_column(df))
    assert miss["x"]["missing"] == 2
    empty = frame(spark, [], "x double, c string")
    q = quality.quality_report(empty).first()
    assert q["completeness"] is None and q["overall"] is None and q["grade"] is None


def test_entropy_and_tie_rule(spark):
    df = frame(spark, [(c,) for c in "zazab"], "c string")
    e = by_name(summary.categorical_entropy(df))["c"]["entropy"]
    assert e == pytest.approx(1.521928, abs=1e-6)
    s = by_name(summary.categorical_summary(df))["c"]
    assert s["most_frequent"] == "a" and s["least_frequent"] == "b"


def test_consistency_and_validity(spark):
    df = frame(spark, [(-1, 2e9, "Oslo"), (200, -3.0, "oslo")], "age int, price double, city string")
    assert quality.consistency(df).first()["consistency"] == 70
    assert quality.validity(df).first()["validity"] == 95


def test_correlation_p_value_and_vif(spark):
    df = frame(spark, [(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0), (5.0, 5.0)], "x double, y double")
    sig = correlation.correlation_significance(df).first()
    assert sig["correlation"] == pytest.approx(0.8)
    assert sig["p_value"] == pytest.approx(0.104088, abs=1e-6)
    v = by_name(multivariate.vif(df))
    assert v["x"]["vif"] == pytest.approx(2.777778, abs=1e-6)


def test_collinear_vif_is_infinite(spark):
    rows = [(float(a), float(b), float(a + b)) for a, b in [(1, 3), (2, 1), (5, 2), (3, 3), (4, 7)]]
    v = by_name(multivariate.vif(frame(spark, rows, "a double, b double, c double")))
    assert all(math.isinf(r["vif"]) and r["level"] == "High" for r in v.values())


def test_outliers_with_zero_mad(spark):
    df = frame(spark, [(0.0,), (0.0,), (0.0,), (0.0,), (9.0,)], "x double")
    c = by_name(outliers.outliers_consensus(df))["x"]
    assert c["iqr_count"] == 1 and c["modified_z_count"] == 0 and c["consensus_count"] == 0


def test_modality_labels(spark):
    for counts, label in [((10, 9), "Bimodal"), ((10, 8, 7), "Multimodal"), ((10, 8, 6), "Unimodal")]:
        rows = [(i,) for i, k in enumerate(counts) for _ in range(k)]
        m = by_name(distribution.modality(frame(spark, rows, "x int")))["x"]
        assert m["modality"] == label


def test_pca_ratios_sum_to_one(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=200)
    rows = [(float(x), float(2 * x + rng.normal()), float(rng.normal())) for x in a]
    p = multivariate.pca_variance(frame(spark, rows, "a double, b double, c double")).collect()
    assert sum(r["variance_ratio"] for r in p) == pytest.approx(1.0)
    assert p[0]["components_95"] == 1 + sum(r["cumulative_ratio"] < 0.95 for r in p)


def test_special_functions():
    assert betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-4)
    assert norm_ppf(0.975) == pytest.approx(1.959963985, abs=1e-9)
    assert correlation_p_value(1.0, 10) == 0.0
    w, p = shapiro_wilk(np.random.default_rng(0).normal(size=200))
    assert 0.9 < w <= 1 and p > 0.01
    w, p = shapiro_wilk(np.random.default_rng(0).exponential(size=200))
    assert p < 0.001
    assert shapiro_wilk([3.0, 3.0, 3.0]) == (None, None)
