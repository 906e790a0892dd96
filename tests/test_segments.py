"""Outliers within segments and the trend of quality scores."""

import math

import numpy as np
from pyspark.sql import functions as F

from tablescope.functions.stats import column_by_column, long_values
from tablescope.operators.quality import quality_trend
from tablescope.operators.segments import outlier_rows_by_segment


def test_outliers_follow_their_own_segment(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "abc"[i % 3], float(rng.normal(100 * (i % 3), 1))) for i in range(300)]
    rows += [(900, "a", 50.0), (900, "a", 50.0), (901, None, 1.0), (902, "few", 1.0), (903, "few", 99.0), (904, "b", None)]
    rows += [(910 + i, "inf", math.inf) for i in range(4)]
    expected = []
    for part in {r[1] for r in rows} - {"inf"}:
        for place, name in ((0, "id"), (2, "x")):
            values = np.array([r[place] for r in rows if r[1] == part and r[place] is not None], float)
            if len(values) < 3:
                continue
            low, high = np.quantile(values, [0.25, 0.75])
            reach = 1.5 * (high - low)
            expected += [(r[0], name, float(r[place])) for r in rows
                         if r[1] == part and r[place] is not None and not low - reach <= r[place] <= high + reach]
    df = spark.createDataFrame(rows, "id long, part string, x double")
    found = outlier_rows_by_segment(df, ["part"], ["id"])
    assert sorted((r["id"], r["column_name"], r["value"]) for r in found.collect()) == sorted(expected)
    assert (900, "x", 50.0) in expected


def test_rows_stream_past_the_bounds_of_their_segment(spark, capsys):
    df = spark.range(100).selectExpr("id", "id % 3 part", "double(id) x")
    outlier_rows_by_segment(df, ["part"], ["id"]).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort " not in plan.split("ShuffledHashJoin")[0]


def test_a_task_counts_the_values_of_one_column(spark):
    df = spark.range(100).selectExpr("id", "id * 2 a", "double(id) b").repartition(3)
    stacked = column_by_column(long_values, df, ["id", "a", "b"])
    per_task = stacked.groupBy(F.spark_partition_id()).agg(F.count_distinct("position").alias("columns"))
    assert {r["columns"] for r in per_task.collect()} == {1}
    assert sorted(stacked.collect()) == sorted(long_values(df, ["id", "a", "b"]).collect())
    wide = df.select(*[F.col("id").alias(f"c{i}") for i in range(40)])
    assert column_by_column(long_values, wide, wide.columns).count() == 4000
    assert column_by_column(long_values, df, []).count() == 0


def test_trend_flags_dropped_grades(spark):
    rows = [(1, *[90.0] * 6, "A"), (4, *[80.5] * 6, "B"), (5, *[80.0] * 6, "B"), (9, *[95.0] * 6, "A")]
    names = ["completeness", "uniqueness", "consistency", "validity", "accuracy", "overall"]
    scores = spark.createDataFrame(rows, "batch_no long, " + ", ".join(f"{n} double" for n in names) + ", grade string")
    found = quality_trend(scores, "batch_no").orderBy("batch_no").collect()
    assert [r["previous_batch_no"] for r in found] == [None, 1, 4, 5]
    assert [r["overall_change"] for r in found] == [None, -9.5, -0.5, 15.0]
    assert [r["grade_dropped"] for r in found] == [False, True, False, False]
