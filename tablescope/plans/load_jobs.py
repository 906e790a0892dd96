"""Loading, admission and CSV jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import approx, segments
from tablescope.operators.dedupe import dedupe
from tablescope.operators.quality import quality_scores
from tablescope.sources import csv_text, loading
from tablescope.sources.storage import run_folder
from tablescope.sources.tables import read_table

EXPORT = "respondents"
ROW_ORDER = ("batch_no", "row_id")
LABELLED = ("respondents", "passengers", "homes", "subscribers")


def _t(spark: SparkSession, data_dir: str, name: str = EXPORT) -> DataFrame:
    return read_table(spark, data_dir, name)


def validate_dataset_job(spark, data_dir):
    return loading.validate_dataset(_t(spark, data_dir))


def drop_empty_columns_job(spark, data_dir):
    return loading.empty_columns(_t(spark, data_dir))


def complete_cases_job(spark, data_dir):
    subset = ["age", "income", "education_years", "satisfaction_score"]
    return loading.complete_cases(_t(spark, data_dir), subset).select("row_id", *subset)


def capped_load_job(spark, data_dir, cap: int = loading.MAX_ROWS):
    kept = loading.capped_load(_t(spark, data_dir), ROW_ORDER, cap)
    return kept.select("row_id", loading.non_null_cells(kept).alias("non_null_cells"))


def sample_rows_job(spark, data_dir, cap: int = loading.SAMPLE_CAP):
    table = loading.row_identity(_t(spark, data_dir))
    return loading.sample_rows(table, cap, loading.SEED).select("row_id", "batch_no")


def preview_job(spark, data_dir):
    return loading.preview(_t(spark, data_dir), ROW_ORDER)


def segment_profile_job(spark, data_dir):
    return segments.segment_profile(_t(spark, data_dir), ["account_code"], ["age", "income", "purchase_amount"])


def outlier_rows_by_segment_job(spark, data_dir):
    return segments.outlier_rows_by_segment(_t(spark, data_dir), ["account_code"], ["row_id", "batch_no"])


def dedupe_rows_job(spark, data_dir):
    """Writes the table without exact repeats (all original columns plus
    ``copies``) and reports each kept row from the written copy."""
    out = run_folder(spark, "dedupe_rows")
    dedupe(_t(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out).select("row_id", "batch_no", "copies")


def approx_quantiles_job(spark, data_dir):
    return approx.approx_quantiles(_t(spark, data_dir))


def approx_distinct_counts_job(spark, data_dir):
    return approx.approx_distinct_counts(_t(spark, data_dir))


def profile_all_tables_job(spark, data_dir):
    """One quality row per dataset, each scored as a table of its own."""
    out = None
    for name in LABELLED:
        df = _t(spark, data_dir, name)
        s = quality_scores(df).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows").cast("long"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
            "duplicates",
            "missing_cells",
            F.bround("completeness_raw", 2).alias("completeness"),
            F.bround("uniqueness_raw", 2).alias("uniqueness"),
            F.bround("consistency", 2).alias("consistency"),
            F.bround("validity", 2).alias("validity"),
            F.bround("accuracy", 2).alias("accuracy"),
            F.bround("overall_raw", 2).alias("overall"),
            "grade",
        )
        out = s if out is None else out.unionByName(s)
    return out


def csv_scan_job(spark, data_dir):
    """Writes every upload as a typed table and reports the columns' types."""
    raw = _t(spark, data_dir, "raw_uploads")
    headers = csv_text.upload_headers(raw)
    cells = csv_text.data_cells(raw, headers)
    folder = run_folder(spark, "csv_scan")
    csv_text.inferred_types(cells, csv_text.header_columns(headers)).write.parquet(f"{folder}/types")
    types = spark.read.parquet(f"{folder}/types")
    csv_text.write_typed_tables(cells, types, f"{folder}/tables")
    return types.orderBy("upload_id", "position")


def union_batches_job(spark, data_dir):
    raw = _t(spark, data_dir, "raw_uploads")
    headers = csv_text.upload_headers(raw)
    cells = csv_text.data_cells(raw, headers).where(F.col("value").isNotNull())
    names = csv_text.header_columns(headers)
    return cells.join(names, ["upload_id", "position"]).select("upload_id", "line_no", "column_name", "value")




def profile_uploads_job(spark, data_dir):
    from tablescope.plans.uploads import profile_uploads
    from tablescope.sources.storage import stable_folder

    folder = stable_folder(spark, "profile_uploads", data_dir)
    return profile_uploads(_t(spark, data_dir, "raw_uploads"), folder)


def csv_profile_by_upload_job(spark, data_dir):
    from tablescope.plans.uploads import csv_profile_by_upload

    return csv_profile_by_upload(_t(spark, data_dir, "raw_uploads"))
