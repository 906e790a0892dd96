"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.storage import run_folder


def stored(table: DataFrame, job: str) -> DataFrame:
    """``table`` written to a new folder under the shared checkpoint folder
    and read back, so later steps neither recompute it nor depend on the
    executors that made it."""
    path = run_folder(table.sparkSession, job)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
