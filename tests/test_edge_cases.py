"""Nulls, empty tables and infinite values in the profiling operators."""

import math

import pytest

from tablescope.functions.quantiles import frequency_table, grouped_quantiles
from tablescope.operators import correlation, distribution, missing, outliers, summary


def test_every_correlation_pair_is_returned(spark):
    rows = [(1.0, 2.0, None, None), (2.0, 4.5, None, None), (3.0, 6.0, None, None), (None, None, 5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    cells = {(r["feature1"], r["feature2"]): r["correlation"] for r in correlation.correlation_matrix(df).collect()}
    assert len(cells) == 16 and cells["a", "a"] == 1.0 and cells["a", "b"] == pytest.approx(0.99)
    assert all(v is None for pair, v in cells.items() if set(pair) & {"c", "d"})
    ranked = [r["column_name"] for r in correlation.most_correlated_features(df).collect()]
    assert ranked == ["a", "b", "c", "d"]


def test_an_empty_table_keeps_its_columns(spark):
    df = spark.createDataFrame([], "a double, b string")
    found = [tuple(r) for r in missing.missing_by_column(df).collect()]
    assert found == [("a", 0, None), ("b", 0, None)]
    assert [r["column_name"] for r in summary.numeric_describe(df).collect()] == ["a"]
    assert correlation.correlation_matrix(spark.createDataFrame([], "a double, b double")).count() == 4


def test_the_null_segment_is_tested_for_normality(spark):
    values = [math.sin(i) + i % 7 for i in range(40)]
    rows = [(None, v) for v in values] + [("x", v) for v in values]
    found = distribution.normality_test(spark.createDataFrame(rows, "part string, v double"), ["part"]).collect()
    by_part = {r["part"]: r["w"] for r in found}
    assert by_part[None] is not None and by_part[None] == by_part["x"]


def test_an_infinite_value_makes_no_outliers(spark):
    df = spark.createDataFrame([(float(i % 10),) for i in range(50)] + [(math.inf,)], "v double")
    row = outliers.outliers_zscore(df).first()
    assert row["count"] == 0
    assert distribution.distribution_type(df).first()["distribution"] != "Right Skewed"
