"""Properties on generated small tables: exact quantiles equal NumPy's
linear rule, and results do not depend on how rows are partitioned."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablescope.functions.stats import quantiles
from tablescope.operators import dedupe, missing, summary

values = st.lists(
    st.one_of(st.none(), st.just(float("nan")), st.integers(-5, 5).map(float),
              st.floats(-1e6, 1e6, allow_nan=False)),
    min_size=0, max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_quantiles_follow_linear_rule(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = quantiles(df, ["x"], [0.0, 0.1, 0.5, 0.9, 1.0]).collect()
    present = [x for x in xs if x is not None and not math.isnan(x)]
    if not present:
        assert got == []
        return
    expected = np.quantile(np.array(present), [0.0, 0.1, 0.5, 0.9, 1.0])
    row = got[0]
    assert [row[f"q{i}"] for i in range(5)] == pytest.approx(list(expected), rel=1e-9, abs=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.sampled_from(["a", "A", "b"]))),
                min_size=1, max_size=30),
       st.integers(1, 5))
def test_results_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, c string")
    again = df.repartition(parts)
    assert dedupe.duplicate_rows(df).collect() == dedupe.duplicate_rows(again).collect()
    assert sorted(missing.missing_by_column(df).collect()) == sorted(missing.missing_by_column(again).collect())
    assert summary.categorical_summary(df).collect() == summary.categorical_summary(again).collect()
