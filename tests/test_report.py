"""The long report holds every cell of its sources once, with equal values."""

import datetime
import decimal
import os
import tempfile
from collections import Counter

import pytest

from tablescope.functions import stats
from tablescope.functions.columns import numeric_columns
from tablescope.operators import coltypes, correlation, distribution, outliers, quality, summary
from tablescope.plans import report


@pytest.fixture(scope="module")
def table(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "respondents.parquet"))


@pytest.fixture(scope="module")
def full(spark, table):
    return report.full_report(table, tempfile.mkdtemp(prefix="tablescope-report-")).collect()


def cells(rows, section):
    return {(r["item"], r["metric"]): (r["value_num"], r["value_text"]) for r in rows if r["section"] == section}


def test_keys_are_unique(full):
    keys = [(r["section"], r["item"], r["metric"]) for r in full]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("section,source,item_col", [
    ("numeric_describe", summary.numeric_describe, "column_name"),
    ("categorical_summary", summary.categorical_summary, "column_name"),
    ("column_details", coltypes.column_details, "column_name"),
    ("outliers_consensus", outliers.outliers_consensus, "column_name"),
])
def test_sections_equal_their_sources(full, table, section, source, item_col):
    got = cells(full, section)
    expected = source(table).collect()
    n_metrics = len(expected[0]) - 1 if expected else 0
    assert len(got) == len(expected) * n_metrics
    for row in expected:
        for metric, value in row.asDict().items():
            if metric == item_col:
                continue
            num, text = got[(row[item_col], metric)]
            if isinstance(value, str):
                assert text == value
            elif value is None:
                assert num is None and text is None
            else:
                assert num == pytest.approx(float(value), rel=1e-9, abs=1e-12)


def test_quality_and_pairs(full, table):
    q = quality.quality_report(table).first().asDict()
    got = cells(full, "quality_report")
    assert got[(None, "grade")][1] == q["grade"]
    assert got[(None, "overall")][0] == pytest.approx(q["overall"])
    pairs = correlation.correlation_matrix(table).collect()
    assert len(cells(full, "correlation_matrix")) == 2 * len(pairs)


def test_quality_reads_the_text_counts_of_the_report(spark, monkeypatch):
    df = spark.createDataFrame([("Ulm", "x", True), ("ulm", "y", False), (None, "x", None)], "city string, code string, ok boolean")
    expected = quality.quality_scores(df).collect()
    counted = summary.categorical_frequencies(df)
    monkeypatch.setattr(quality, "long_text", None)
    assert quality.quality_scores(df, text_freq=counted).collect() == expected
    assert expected[0]["inconsistent_columns"] == ["city"]


def test_numbers_are_counted_once(spark, monkeypatch):
    read = Counter()
    stack = stats.long_values

    def counting(df, names, *args, **kwargs):
        read.update(names)
        return stack(df, names, *args, **kwargs)

    for module in (stats, summary, outliers, distribution):
        monkeypatch.setattr(module, "long_values", counting)
    df = spark.createDataFrame([(i, i % 3 / 2, str(i)) for i in range(20)], "a long, b double, c string")
    report.full_report(df, tempfile.mkdtemp(prefix="tablescope-report-"))
    assert read == {"a": 1, "b": 1}


def test_distinct_values_follow_from_the_counts(spark):
    day, time = datetime.date(2024, 2, 29), datetime.datetime(2024, 2, 29, 12, 30)
    rows = [
        (2**53, 7, 0.0, decimal.Decimal("1.10"), day, time, time, "x", True, None),
        (2**53 + 1, 7, -0.0, decimal.Decimal("1.20"), day, time, None, "X", None, None),
        (None, None, float("nan"), None, None, None, None, None, True, None),
    ]
    df = spark.createDataFrame(rows, "large long, same int, zero float, money decimal(9,2), day date, at timestamp_ntz, "
                                     "zoned timestamp, word string, flag boolean, empty double")
    counted = stats.counted_numbers(df, numeric_columns(df))
    found = coltypes.known_distinct_counts(df, stats.column_stats(df), counted, summary.categorical_counts(df))
    assert sorted(found.collect()) == sorted(coltypes.distinct_counts(df).collect())
