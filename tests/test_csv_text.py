"""Uploaded CSV lines with quotes, short rows and very long lines."""

import pytest

from tablescope.plans import load_jobs
from tablescope.sources import csv_text

# Made-up files, held as lines.
FILES = {
    1: ['id,"name, full",id,,ok,when', '1,"Lee, ""Al""",2.5,x,True,2024-01-02', "2,NA,1e3,,False", '+3,"a\\b",,"",,'],
    2: ["a", "7"],
    3: ["q", ",".join(['"x,y"'] * 20_000)],
}


@pytest.fixture()
def folder(spark, tmp_path):
    rows = [(u, f"{u}.csv", n, line) for u, lines in FILES.items() for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "upload_id long, file_name string, line_no long, line string").write.parquet(f"{tmp_path}/raw_uploads.parquet")
    return str(tmp_path)


def test_union_of_uploads(spark, folder):
    found = {(r["upload_id"], r["line_no"], r["column_name"]): r["value"] for r in load_jobs.union_batches_job(spark, folder).collect()}
    assert found == {
        (1, 1, "id"): "1", (1, 1, "name, full"): 'Lee, "Al"', (1, 1, "id.1"): "2.5", (1, 1, "Unnamed: 3"): "x", (1, 1, "ok"): "True",
        (1, 1, "when"): "2024-01-02", (1, 2, "id"): "2", (1, 2, "id.1"): "1e3", (1, 2, "ok"): "False", (1, 3, "id"): "+3",
        (1, 3, "name, full"): "a\\b", (2, 1, "a"): "7", (3, 1, "q"): "x,y",
    }


def test_uploads_become_typed_tables(spark, folder, tmp_path):
    raw = spark.read.parquet(f"{folder}/raw_uploads.parquet")
    headers = csv_text.upload_headers(raw)
    cells = csv_text.data_cells(raw, headers)
    types = csv_text.inferred_types(cells, csv_text.header_columns(headers))
    csv_text.write_typed_tables(cells, types, f"{tmp_path}/tables")
    table = csv_text.read_typed_table(types, f"{tmp_path}/tables", 1).orderBy("line_no")
    assert [t for _, t in table.dtypes] == ["bigint", "bigint", "string", "double", "string", "boolean", "string"]
    assert [tuple(r) for r in table.collect()] == [
        (1, 1, 'Lee, "Al"', 2.5, "x", True, "2024-01-02"), (2, 2, None, 1000.0, None, False, None), (3, 3, "a\\b", None, None, None, None),
    ]
