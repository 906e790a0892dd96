"""Streaming jobs over the export table of a folder of Parquet tables.

Each job keeps its checkpoint and outputs in a folder named by the job, the
source folder and what the table's files hold, so running it again resumes
instead of starting over, and a replaced table is read anew.
"""

from __future__ import annotations

from tablescope.sources.storage import stable_folder
from tablescope.sources.tables import read_table, table_version
from tablescope.streaming.late import run_late_submissions
from tablescope.streaming.missing import run_missing_counts

EXPORT = "respondents"
EXPORT_FILE = f"{EXPORT}.parquet"


def _folder(spark, data_dir, job):
    return stable_folder(spark, job, data_dir, table_version(read_table(spark, data_dir, EXPORT)))


def stream_missing_by_column_job(spark, data_dir):
    folder = _folder(spark, data_dir, "stream_missing_by_column")
    return run_missing_counts(spark, data_dir, EXPORT_FILE, folder)


def late_submissions_job(spark, data_dir):
    folder = _folder(spark, data_dir, "late_submissions")
    return run_late_submissions(spark, data_dir, EXPORT_FILE, folder)
