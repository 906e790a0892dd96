import datetime

from tablescope.plans.stream_jobs import late_submissions_job, stream_missing_by_column_job
from tablescope.streaming.late import run_late_submissions
from tablescope.streaming.missing import run_missing_counts

SCHEMA = "row_id long, batch_no long, submitted_at timestamp_ntz, city string"


def test_results_follow_a_replaced_table(spark, tmp_path):
    def replace(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/respondents.parquet")

    def missing():
        return [tuple(r) for r in stream_missing_by_column_job(spark, str(tmp_path)).collect()]

    def late():
        return [r["row_id"] for r in late_submissions_job(spark, str(tmp_path)).collect()]

    may, old = datetime.datetime(2024, 5, 1), datetime.datetime(2024, 1, 1)
    replace([(1, 1, may, None), (2, 2, old, "x")])
    assert missing()[3] == ("city", 1, 50.0, 2) and missing()[3] == ("city", 1, 50.0, 2)
    assert late() == [2]
    replace([(1, 1, may, None), (2, 2, may, None), (3, 2, old, None), (4, 3, old, "y")])
    assert missing()[3] == ("city", 3, 75.0, 4) and sorted(late()) == [3, 4]
    replace([])
    assert missing() == [(name, 0, None, 0) for name in ("row_id", "batch_no", "submitted_at", "city")] and late() == []


def many_files(spark, tmp_path):
    rows = [(i, i // 4, datetime.datetime(2024, 1 if i == 11 else 5, 1), None) for i in range(12)]
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(f"{tmp_path}/export.parquet")
    return str(tmp_path), "export.parquet", f"{tmp_path}/run"


def test_small_files_share_a_batch_of_missing_counts(spark, tmp_path):
    source = many_files(spark, tmp_path)
    assert [r["missing"] for r in run_missing_counts(spark, *source).collect()] == [0, 0, 0, 12]
    assert len(list(tmp_path.glob("run/checkpoint/commits/[0-9]*"))) == 1


def test_small_files_share_a_batch_of_submissions(spark, tmp_path):
    source = many_files(spark, tmp_path)
    assert [r["row_id"] for r in run_late_submissions(spark, *source).collect()] == [11]
    assert len(list(tmp_path.glob("run/clean/micro_batch=*"))) == 1
