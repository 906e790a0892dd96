"""Structured Streaming jobs: missing counts kept current and late,
repeated submissions flagged as export batches arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Every micro-batch costs one task, one checkpoint file and one commit per part of
# the state, however few rows it brings, so small files share one.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, source_dir: str, file_glob: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of a table as a stream, with as many in a micro-batch as
    ``BATCH_BYTES`` hold, or else ``files_per_batch`` where given."""
    # A table may be one file or a folder of them.  Only a pattern, which braces
    # make of any name, lets a stream read both.
    source = os.path.join(source_dir, f"{{{file_glob}}}")
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)
