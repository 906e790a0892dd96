"""Column reports on a small table whose answers were worked out by hand."""

import numpy as np
import pytest

from tablescope.operators import approx, coltypes, multivariate, summary
from tablescope.sources import loading


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        (1, 2.0, None, "2024-01-05", "7", "x", True),
        (2, 4.5, None, "2024-02-01", "8.5", "yé", None),
        (3, float("nan"), None, None, "-1", "x", False),
        (4, 8.0, None, "2023-12-31", None, "zzzz", True),
    ]
    return spark.createDataFrame(rows, "id long, `a.b` double, void double, day string, num string, txt string, flag boolean")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_shape_and_limits(table):
    names = ["id", "a.b", "void", "day", "num", "txt", "flag"]
    assert rows(summary.basic_info(table)) == [(4, 7, 28, names, "Small")]
    # 3 x 32 bytes of numbers, 30 + 6 + 9 of text and 4 of booleans.
    assert rows(loading.validate_dataset(table)) == [(4, 7, 145 / 1048576, True, None)]
    assert loading.validate_dataset(table, max_rows=3, max_columns=2).first()["failed_check"] == "rows"
    assert loading.validate_dataset(table, max_columns=6).first()["failed_check"] == "columns"
    assert loading.validate_dataset(table, max_mb=1e-4).first()["failed_check"] == "memory"
    assert loading.drop_empty_columns(table).columns == [n for n in names if n != "void"]


def test_column_types(table):
    assert [r[3] for r in rows(coltypes.column_roles(table))] == ["numeric"] * 3 + ["categorical"] * 4
    assert rows(coltypes.column_details(table)) == [
        ("id", "bigint", "numerical", 4, 1), ("a.b", "double", "numerical", 3, 2), ("void", "double", "numerical", 0, 2),
        ("day", "string", "categorical", 3, 3), ("num", "string", "categorical", 3, 3), ("txt", "string", "categorical", 3, 3),
        ("flag", "boolean", "categorical", 2, 1),
    ]
    assert rows(coltypes.string_lengths(table)) == [("day", 10, 10), ("num", 1, 3), ("txt", 1, 4), ("flag", 4, 5)]
    assert rows(coltypes.date_columns(table)) == [(3, "day", False, True)]
    advice = {r["column_name"]: r for r in coltypes.type_recommendations({"t": table}).collect()}
    assert set(advice) == {"day", "num"}
    assert "datetime" in str(advice["day"]) and "numeric" in str(advice["num"])


def test_sketches_stay_near_exact_values(spark):
    df = spark.range(20_000).selectExpr("double(id * 7 % 20000) as v", "string(id % 3000) as t")
    quantiles = {r["p"]: r["value"] for r in approx.approx_quantiles(df).collect()}
    assert len(quantiles) >= 5 and all(abs(v - 20_000 * p) <= 400 for p, v in quantiles.items())
    distinct = dict(rows(approx.approx_distinct_counts(df)))
    assert distinct["v"] == pytest.approx(20_000, rel=0.1) and distinct["t"] == pytest.approx(3_000, rel=0.1)


def test_components_and_inflation_match_numpy(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 3))
    x[:, 2] += 2 * x[:, 0]
    df = spark.createDataFrame(x.tolist() + [[None, 1.0, 1.0]], "a double, b double, c double")
    corr = np.corrcoef(x, rowvar=False)
    values = np.sort(np.linalg.eigvalsh(corr))[::-1] / 3
    assert [r["variance_ratio"] for r in multivariate.pca_variance(df).collect()] == pytest.approx(values.tolist())
    found = {r["column_name"]: r["vif"] for r in multivariate.vif(df).collect()}
    assert [found[c] for c in "abc"] == pytest.approx(np.diag(np.linalg.inv(corr)).tolist())
