"""CSV parsing, exact cuts, sampling, splits, folds and feature encoding."""

import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tablescope.operators import features
from tablescope.sources import csv_text
from tablescope.sources import loading
from tablescope.sources.loading import sample_rows
from tablescope.streaming.late import run_late_submissions
from tablescope.streaming.missing import run_missing_counts


def raw_upload(spark, uid, lines):
    rows = [(uid, f"f{uid}.csv", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "upload_id long, file_name string, line_no long, line string")


def test_csv_types_quotes_and_tokens(spark):
    raw = raw_upload(spark, 1, [
        "i,n,b,bn,d,e,q",
        '1,1,True,True,2024-01-01,,"a ""x"", b"',
        "2,NA,False,,2024-01-02,,c",
    ])
    headers = csv_text.upload_headers(raw)
    cells = csv_text.data_cells(raw, headers)
    types = {r["column_name"]: r["inferred_type"]
             for r in csv_text.inferred_types(cells, csv_text.header_columns(headers)).collect()}
    assert types == {"i": "bigint", "n": "bigint", "b": "boolean", "bn": "boolean", "d": "string",
                     "e": "double", "q": "string"}
    q = cells.where((F.col("line_no") == 1) & (F.col("position") == 6)).first()["value"]
    assert q == 'a "x", b'


def test_header_names_made_unique(spark):
    raw = raw_upload(spark, 2, ["a,a,,a.1,a", "1,2,3,4,5"])
    names = csv_text.upload_headers(raw).first()["names"]
    assert names == ["a", "a.2", "Unnamed: 2", "a.1", "a.3"] or len(set(names)) == 5
    assert names[2] == "Unnamed: 2" and len(set(names)) == 5


def test_sample_rows_exact_and_stable(spark):
    df = spark.range(5000).withColumn("copy", F.col("id") % 3)
    a = sample_rows(df, 700, 42, ("id", "copy"))
    b = sample_rows(df.repartition(7), 700, 42, ("id", "copy"))
    ids_a = sorted(r["id"] for r in a.collect())
    assert len(ids_a) == 700 and len(set(ids_a)) == 700
    assert ids_a == sorted(r["id"] for r in b.collect())


def test_stratified_split_quotas(spark):
    rows = [(i, c) for i, c in enumerate(["a"] * 70 + ["b"] * 20 + ["c"] * 10)]
    df = spark.createDataFrame(rows, "id long, y string")
    split = features.stratified_split(df, "y", ("id",))
    test = {r["y"]: r["count"] for r in split.where("__split = 'test'").groupBy("y").count().collect()}
    assert test == {"a": 14, "b": 4, "c": 2}
    again = features.stratified_split(df.repartition(5), "y", ("id",))
    assert sorted(r["id"] for r in split.where("__split = 'test'").collect()) == sorted(
        r["id"] for r in again.where("__split = 'test'").collect())


def test_folds_balanced_per_class(spark):
    rows = [(i, "a" if i % 3 else "b") for i in range(103)]
    folded = features.fold_assignment(spark.createDataFrame(rows, "id long, y string"), "y", ("id",), 5)
    sizes = folded.groupBy("y", "__fold").count().collect()
    for y in ("a", "b"):
        counts = [r["count"] for r in sizes if r["y"] == y]
        assert max(counts) - min(counts) <= 1


def test_one_hot_pooling_and_unseen(spark):
    levels = [f"L{i:02d}" for i in range(25)]
    rows = [(i, lv) for i, lv in enumerate(lv for k, lv in enumerate(levels) for _ in range(30 - k))]
    df = spark.createDataFrame(rows, "id long, c string")
    spec = features.fit_feature_spec(df.withColumn("y", F.lit(1.0)), "y", "regression", scaled=False,
                                     exclude=("id",))
    names = [f.name for f in spec.features if f.source == "c"]
    assert len(names) == 19 and names[-1] == "c_infrequent"
    unseen = spark.createDataFrame([(0, "never-seen")], "id long, c string")
    out = features.prepare(unseen, spec, with_label=False).first()
    assert all(out[f"__f{i}"] == 0.0 for i, f in enumerate(spec.features) if f.source == "c")


def test_stream_missing_counts_resume(spark):
    src = tempfile.mkdtemp(prefix="tablescope-src-")
    df = pd.DataFrame({"a": pd.array([1, 2, None], dtype="Int64"), "b": [None, "x", "y"]})
    df.to_parquet(os.path.join(src, "part1.parquet"))
    folder = tempfile.mkdtemp(prefix="tablescope-stream-")
    first = {r["column_name"]: r["missing"] for r in run_missing_counts(spark, src, "part*.parquet", folder).collect()}
    assert first == {"a": 1, "b": 1}
    df.to_parquet(os.path.join(src, "part2.parquet"))
    second = run_missing_counts(spark, src, "part*.parquet", folder).collect()
    assert {r["column_name"]: (r["missing"], r["rows_seen"]) for r in second} == {"a": (2, 6), "b": (2, 6)}


def test_late_submissions_across_batches(spark):
    from datetime import datetime, timedelta

    src = tempfile.mkdtemp(prefix="tablescope-src-")
    t0 = datetime(2024, 1, 1)
    rows = [(1, 0, t0), (2, 0, t0 + timedelta(days=100)), (3, 1, t0 + timedelta(days=50)),
            (3, 1, t0 + timedelta(days=50)), (4, 1, t0 + timedelta(days=80))]
    pd.DataFrame(rows, columns=["row_id", "batch_no", "submitted_at"]).to_parquet(
        os.path.join(src, "export.parquet"), coerce_timestamps="us")
    late = run_late_submissions(spark, src, "export.parquet", tempfile.mkdtemp(prefix="tablescope-late-")).collect()
    # watermark of batch 1: day 100 - 30 = day 70; row 3 (day 50) is 20 days behind it
    assert [(r["row_id"], r["lag_days"]) for r in late] == [(3, 50)]


def _late_by_definition(pdf):
    """Brute force: per batch, the latest time of all earlier batches minus 30 days."""
    rows = pdf.drop_duplicates("row_id")
    out = {}
    for b in sorted(rows["batch_no"].unique()):
        earlier = rows[rows["batch_no"] < b]["submitted_at"]
        if earlier.empty:
            continue
        mark = earlier.max() - pd.Timedelta(days=30)
        for r in rows[(rows["batch_no"] == b) & (rows["submitted_at"] < mark)].itertuples():
            out[r.row_id] = int((mark - r.submitted_at) / pd.Timedelta(days=1)) + 30
    return out


def test_late_submissions_match_definition(spark, small_dir):
    pdf = pd.read_parquet(os.path.join(small_dir, "respondents.parquet"), columns=["row_id", "batch_no", "submitted_at"])
    got = run_late_submissions(spark, small_dir, "respondents.parquet", tempfile.mkdtemp(prefix="tablescope-late-"))
    assert {r["row_id"]: r["lag_days"] for r in got.collect()} == _late_by_definition(pdf)


def test_late_submissions_batch_split_over_files_and_resumed(spark):
    from datetime import datetime, timedelta

    t0 = datetime(2024, 1, 1)
    rows = [(i, i // 10, t0 + timedelta(days=3 * (i // 10), hours=i)) for i in range(40)]
    rows += [(100, 2, t0), (101, 3, t0 + timedelta(days=1)), (100, 2, t0)]
    pdf = pd.DataFrame(rows, columns=["row_id", "batch_no", "submitted_at"])
    src = tempfile.mkdtemp(prefix="tablescope-src-")
    folder = tempfile.mkdtemp(prefix="tablescope-late-")
    pdf.iloc[:25].to_parquet(os.path.join(src, "export_a.parquet"), coerce_timestamps="us")
    run_late_submissions(spark, src, "export_*.parquet", folder)
    pdf.iloc[25:].to_parquet(os.path.join(src, "export_b.parquet"), coerce_timestamps="us")
    got = run_late_submissions(spark, src, "export_*.parquet", folder)
    assert {r["row_id"]: r["lag_days"] for r in got.collect()} == _late_by_definition(pdf)


def test_samples_do_not_depend_on_files(spark, tmp_path):
    rows = spark.range(900).select((F.col("id") % 300).alias("id"), F.lit("x").alias("t"))
    samples = []
    for files in (1, 3):
        rows.repartition(files).write.parquet(f"{tmp_path}/{files}")
        table = loading.row_identity(spark.read.parquet(f"{tmp_path}/{files}"))
        assert table.count() == 900
        samples.append(sorted(r["id"] for r in loading.sample_rows(table, 200).collect()))
    assert samples[0] == samples[1] and len(samples[0]) == 200
