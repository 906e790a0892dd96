import datetime
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablescope.operators.drift import column_drift


def by_brute_force(pdf, time_col):
    """Both months' shares are worked out at every value."""
    months = pdf[time_col].dt.to_period("M")
    expected, earlier = {}, None
    for month in sorted(months.dropna().unique()):
        rows = pdf[months == month]
        for name in pdf.columns.drop(time_col):
            now = rows[name].dropna()
            old = earlier[name].dropna() if earlier is not None else now[:0]
            if not len(now) or not len(old):
                distance = None
            elif pd.api.types.is_numeric_dtype(pdf[name]):
                at = np.union1d(now, old)
                shares = [np.searchsorted(np.sort(x), at, side="right") / len(x) for x in (now, old)]
                distance = np.abs(shares[0] - shares[1]).max()
            else:
                distance = now.value_counts(normalize=True).sub(old.value_counts(normalize=True), fill_value=0).abs().sum() / 2
            expected[month.start_time.date(), name] = (len(now), 100 * (len(rows) - len(now)) / len(rows), distance)
        earlier = rows
    return expected


def distances(df, time_col="at"):
    return {(r["month"], r["column_name"]): (r["n"], r["missing_pct"], r["distance"]) for r in column_drift(df, time_col).collect()}


def assert_same(found, expected):
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert [x if x is None else pytest.approx(x, rel=1e-9, abs=1e-12) for x in row] == list(found[key]), key


def test_a_real_table_equals_brute_force(spark, small_dir):
    names = ["submitted_at", "age", "satisfaction_score", "legacy_score", "region_code", "city", "comment", "purchase_amount"]
    df = spark.read.parquet(os.path.join(small_dir, "respondents.parquet")).select(*names)
    assert_same(distances(df, "submitted_at"), by_brute_force(df.toPandas(), "submitted_at"))


def test_known_distances(spark):
    def at(month):
        return datetime.datetime(2024, month, 9)

    # March has no rows, so April is compared with February.
    rows = [(at(1), 1.0, "a", True), (at(1), 2.0, "b", None), (at(2), 3.0, "a", None), (at(2), float("nan"), "a ", None), (at(4), 3.0, None, True), (None, 9.0, "z", False)]
    df = spark.createDataFrame(rows, "at timestamp, `x.y` double, word string, flag boolean")
    jan, feb, apr = (datetime.date(2024, m, 1) for m in (1, 2, 4))
    expected = {
        (jan, "x.y"): (2, 0, None), (jan, "word"): (2, 0, None), (jan, "flag"): (1, 50, None),
        (feb, "x.y"): (1, 50, 1), (feb, "word"): (2, 0, 0.5), (feb, "flag"): (0, 100, None),
        (apr, "x.y"): (1, 0, 0), (apr, "word"): (0, 100, None), (apr, "flag"): (1, 0, None),
    }
    assert_same(distances(df), expected)
    copies = df.where(F.month("at") == 2)
    repeated = distances(df.union(copies).union(copies))
    assert {k: v[2] for k, v in repeated.items()} == {k: v[2] for k, v in distances(df).items()}
    assert distances(df.limit(0)) == {} and distances(df.select("at")) == {}
