"""Flag late submissions and drop repeated ones while export batches stream in.

Batches arrive in ``batch_no`` order.  For a row of batch b the watermark is
the latest ``submitted_at`` among all rows of batches before b, minus 30
days; a row is late when it was submitted before its watermark.

* Repeats (same ``row_id``; copies are exact) are dropped by the streaming
  ``dropDuplicates`` operator, whose seen-key state lives in the checkpoint.
* Each micro-batch computes one small row per ``batch_no`` (its maximum
  time), matches the batch numbers it holds against the stored maxima of
  earlier micro-batches, and joins the resulting watermark back to its rows.
* Outputs are written under folders named by micro-batch id, overwriting on
  replay, so a stop at any point followed by a restart neither loses nor
  duplicates rows: the checkpoint records which micro-batches committed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.streaming import table_stream

LATENESS = "30 days"
LATENESS_DAYS = 30


def flag_late(batch: DataFrame, seen_maxima: DataFrame | None, time_col: str = "submitted_at",
              batch_col: str = "batch_no") -> DataFrame:
    """``batch`` plus ``watermark`` and ``is_late``.

    ``seen_maxima`` holds ``(batch_no, max_time)`` of rows from earlier
    micro-batches.  The watermark of batch b is the latest time over all
    batches before b (earlier micro-batches and this one) minus the lateness,
    a running maximum over one row per batch number.
    """
    current = batch.groupBy(batch_col).agg(F.max(time_col).alias("max_time"))
    maxima = current
    if seen_maxima is not None:
        # Earlier batches than any of this micro-batch count as one.
        first = current.agg(F.min(batch_col)).first()[0]
        number = F.greatest(F.col(batch_col), F.lit(first) - 1) if first is not None else F.col(batch_col)
        maxima = current.unionByName(seen_maxima.select(number.alias(batch_col), "max_time"))
        maxima = maxima.groupBy(batch_col).agg(F.max("max_time").alias("max_time"))
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = maxima.select(
        batch_col, (F.max("max_time").over(earlier) - F.expr(f"INTERVAL {LATENESS}")).alias("watermark"))
    flagged = batch.join(F.broadcast(marks), batch_col)
    return flagged.withColumn("is_late", F.coalesce(F.col(time_col) < F.col("watermark"), F.lit(False)))


def run_late_submissions(spark: SparkSession, source_dir: str, file_glob: str, folder: str,
                         key: str = "row_id", files_per_batch: int | None = None) -> DataFrame:
    """Runs the stream over every file available now; writes on-time,
    deduplicated rows to ``folder/clean`` and late rows to ``folder/late``,
    and returns the late rows with their watermark and lag in days."""
    stream = table_stream(spark, source_dir, file_glob, files_per_batch)
    clean_dir = os.path.join(folder, "clean")
    late_dir = os.path.join(folder, "late")
    max_dir = os.path.join(folder, "batch_max")

    def seen_maxima(batch_id: int):
        path = spark._jvm.org.apache.hadoop.fs.Path(max_dir)
        if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            return None
        return spark.read.parquet(max_dir).where(F.col("micro_batch") < batch_id).drop("micro_batch")

    def process(batch: DataFrame, batch_id: int) -> None:
        # Kept, or every step below would look up and store the seen keys again.
        batch = batch.persist()
        try:
            flagged = flag_late(batch, seen_maxima(batch_id))
            flagged.where(~F.col("is_late")).drop("watermark", "is_late").write.mode("overwrite").parquet(
                os.path.join(clean_dir, f"micro_batch={batch_id}"))
            flagged.where(F.col("is_late")).select("row_id", "batch_no", "submitted_at", "watermark").write.mode(
                "overwrite").parquet(os.path.join(late_dir, f"micro_batch={batch_id}"))
            batch.groupBy("batch_no").agg(F.max("submitted_at").alias("max_time")).write.mode("overwrite").parquet(
                os.path.join(max_dir, f"micro_batch={batch_id}"))
        finally:
            batch.unpersist()

    query = (
        stream.dropDuplicates([key])
        .writeStream.option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    late = spark.read.schema("row_id bigint, batch_no bigint, submitted_at timestamp_ntz, watermark timestamp_ntz, "
                             "micro_batch int").parquet(late_dir)
    micros = F.expr("timestampdiff(MICROSECOND, submitted_at, watermark)")
    lag = F.floor(micros / F.lit(86_400_000_000.0)) + LATENESS_DAYS
    return late.select("row_id", "batch_no", "submitted_at", "watermark", lag.cast("long").alias("lag_days"))
