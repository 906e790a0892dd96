import os

import pytest
from pyspark.sql import functions as F

from tablescope.plans.report import profile_report
from tablescope.plans.uploads import csv_profile_by_upload, profile_uploads
from tablescope.sources import csv_text

RAW = "upload_id long, file_name string, line_no long, line string"


def made_up_uploads(spark, files):
    """Invented CSV files, as lines."""
    return spark.createDataFrame([(n, f"{n}.csv", i, line) for n, text in files.items() for i, line in enumerate(text.split("\n"))], RAW)


FILES = {
    1: "age,price,a.b,word,flag,none,word\n" + "\n".join(
        f"{i % 7},{i * i / 4},{'NA' if i % 5 == 0 else 3 - i},{'Ab' if i % 3 else 'ab'},{'True' if i % 2 else 'False'},,\"x, {i}\"" for i in range(40)
    ) + "\n1,2000000000,5\n1,2000000000,5",
    2: "only,same\nx,7\ny,7\n,7",
    3: "refused,because,empty",
}


def cells_of(rows):
    return {(r["section"], r["item"], r["metric"]): (r["value_num"], r["value_text"]) for r in rows}


def test_each_upload_equals_its_own_profile_report(spark, tmp_path):
    raw = made_up_uploads(spark, FILES)
    found = csv_profile_by_upload(raw).collect()
    assert {r["upload_id"] for r in found} == {1, 2}
    headers = csv_text.upload_headers(raw)
    cells = csv_text.data_cells(raw, headers)
    types = csv_text.inferred_types(cells, csv_text.header_columns(headers))
    for upload in (1, 2):
        table = csv_text.upload_table(cells, types, upload).drop("line_no")
        mine = [r for r in found if r["upload_id"] == upload]
        expected = cells_of(profile_report(table, f"{tmp_path}/{upload}").collect())
        assert len(mine) == len(expected) and cells_of(mine).keys() == expected.keys()
        for key, (number, text) in cells_of(mine).items():
            assert text == expected[key][1], key
            assert number == (expected[key][0] if expected[key][0] is None else pytest.approx(expected[key][0], rel=1e-9, abs=1e-9)), key


def test_a_restart_profiles_only_new_and_changed_uploads(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "raw_uploads.parquet")).select("upload_id", "file_name", "line_no", "line")
    folder = str(tmp_path)

    def written(name="reports"):
        found = {}
        for d in os.listdir(os.path.join(folder, name)):
            if d.startswith("upload_id="):
                found[int(d.split("=")[1])] = sorted(os.listdir(os.path.join(folder, name, d)))
        return found

    first = sorted(map(tuple, profile_uploads(raw, folder).collect()))
    accepted = {r[0] for r in first if r[4]}
    before = written()
    assert before.keys() == written("previews").keys() == accepted
    assert all(r[5] is None and r[8] in ("A", "B", "C", "D", "F") for r in first if r[4])
    assert sorted(map(tuple, profile_uploads(raw, folder).collect())) == first and written() == before

    changed = min(accepted)
    last = raw.where(F.col("upload_id") == changed).agg(F.max("line_no")).first()[0]
    other = raw.where((F.col("upload_id") != changed) | (F.col("line_no") < last)).union(made_up_uploads(spark, {-5: "a,b\n1,2\n3,4"}))
    profile_uploads(other, folder)
    after = written()
    assert {n for n in after if after[n] != before.get(n)} == {changed, -5}
    preview = spark.read.json(f"{folder}/previews/upload_id=-5").orderBy("line_no")
    assert [tuple(r) for r in preview.select("line_no", "a", "b").collect()] == [(1, 1, 2), (2, 3, 4)]
