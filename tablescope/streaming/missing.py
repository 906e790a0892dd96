"""Missing-value counts kept current while export batches stream in.

A streaming aggregation over the stacked missing flags: state is one record
per column, kept in the checkpoint together with the source progress, so a
stopped and restarted query neither loses nor double-counts rows.  Each
micro-batch overwrites the result table with the full current counts
('complete' output), which makes a replayed batch harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import is_missing
from tablescope.functions.stats import column_schema_frame
from tablescope.streaming import table_stream


def missing_counts_stream(stream: DataFrame) -> DataFrame:
    """Streaming ``(position, column_name, missing, rows_seen)``."""
    structs = [
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                 is_missing(stream, c).cast("int").alias("m"))
        for i, c in enumerate(stream.columns)
    ]
    long = stream.select(F.inline(F.array(*structs)))
    return long.groupBy("position", "column_name").agg(
        F.sum("m").cast("long").alias("missing"), F.count(F.lit(1)).alias("rows_seen")
    )


def run_missing_counts(spark: SparkSession, source_dir: str, file_glob: str, folder: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Runs the stream over every file available now and returns the result.

    ``folder`` holds ``checkpoint`` (progress and state) and ``result``;
    running again over the same folder resumes where the last run stopped.
    """
    stream = table_stream(spark, source_dir, file_glob, files_per_batch)
    result_dir = os.path.join(folder, "result")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    query = (
        missing_counts_stream(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    counts = spark.read.schema("position int, missing long, rows_seen long").parquet(result_dir)
    columns = column_schema_frame(spark.createDataFrame([], stream.schema))
    result = columns.join(counts, "position", "left").fillna(0, ["missing", "rows_seen"])
    return result.orderBy("position").select(
        "column_name",
        "missing",
        F.try_divide(F.col("missing") * F.lit(100.0), F.col("rows_seen").cast("double")).alias("missing_pct"),
        "rows_seen",
    )
