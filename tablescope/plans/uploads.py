"""Profile every uploaded CSV file: parse, admit or refuse, score and store.

The admission checks and the quality figures of all uploads are computed
together in long form, grouped by upload, so one upload holding most of
the lines is spread over all tasks like the rest.  Checks, first failure
wins: file text over 100 MB ('file_size'), no data rows ('empty'), more than
1,000,000 rows ('rows'), more than 1,000 columns ('columns'), logical size
over 2,048 MB ('memory').

Each accepted upload also gets a stored 10-row preview (empty columns
dropped) and its profile report under the job folder.  An upload whose
report is already there is skipped, so a restarted run repeats no work and
loses none, and the summary is always recomputed from the same input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.operators.quality import (
    ACCURACY_MISSING_PENALTY,
    ACCURACY_SKEW_LIMIT,
    ACCURACY_SKEW_PENALTY,
    ACCURACY_START,
    AGE_LIMIT,
    AGE_PENALTY,
    AGE_WORD,
    CASE_PENALTY,
    MONEY_LIMIT,
    MONEY_PENALTY,
    MONEY_WORDS,
    NEGATIVE_PENALTY,
    NON_NEGATIVE_WORDS,
    WEIGHTS,
    grade,
)
from tablescope.operators.summary import FIXED_WIDTHS
from tablescope.plans.upload_reports import upload_reports
from tablescope.sources import csv_text
from tablescope.sources.storage import stored

MAX_FILE_BYTES = 104_857_600
MAX_ROWS = 1_000_000
MAX_COLUMNS = 1_000
MAX_MB = 2_048.0
PREVIEW_ROWS = 10


def _contains_any(name, words):
    cond = F.lit(False)
    for w in words:
        cond = cond | name.contains(w)
    return cond


SUMMARY = ("upload_id", "file_name", "n_rows", "n_columns", "accepted", "reason", "completeness", "overall", "grade")


def upload_scores(raw: DataFrame, headers: DataFrame, cells: DataFrame, types: DataFrame) -> DataFrame:
    """One row per upload: file_name, n_rows, n_columns, accepted, reason, and
    for accepted ones the columns of a quality report."""

    files = raw.groupBy("upload_id").agg(
        F.first("file_name").alias("file_name"),
        (F.sum(F.octet_length("line")) + F.count(F.lit(1)) - 1).alias("file_bytes"),
        F.count_if((F.col("line_no") > 0) & (F.length("line") > 0)).alias("n_rows"),
    )
    widths = headers.select("upload_id", F.size("names").cast("long").alias("n_columns"))

    typed = cells.join(types.select("upload_id", "position", "column_name", "inferred_type"),
                       ["upload_id", "position"])
    t = F.col("inferred_type")
    x = F.when(t.isin("bigint", "double"), F.col("value").try_cast("double"))
    key = (
        F.when(t == "bigint", F.col("value").try_cast("bigint").cast("string"))
        .when(t == "double", (F.col("value").try_cast("double") + F.lit(0.0)).cast("string"))
        .otherwise(F.col("value"))
    )
    per_col = typed.groupBy("upload_id", "position", "column_name", "inferred_type").agg(
        F.count(x).alias("n"),
        F.min(x).alias("mn"),
        F.max(x).alias("mx"),
        F.skewness(x).alias("g1"),
        F.sum(F.when(t == "string", F.octet_length("value"))).alias("text_bytes"),
    )
    nd = F.col("n").cast("double")
    skew = F.when((F.col("n") >= 3) & (F.col("mn") != F.col("mx")),
                  F.col("g1") * F.sqrt(nd * (nd - 1)) / (nd - 2))
    name = F.lower(F.col("column_name"))
    neg = _contains_any(name, NON_NEGATIVE_WORDS) & (F.col("mn") < 0)
    age = name.contains(AGE_WORD) & (F.col("mx") > AGE_LIMIT)
    money = ~name.contains(AGE_WORD) & _contains_any(name, MONEY_WORDS) & (F.col("mx") > MONEY_LIMIT)
    penalty = (F.when(neg, NEGATIVE_PENALTY).otherwise(0.0) + F.when(age, AGE_PENALTY).otherwise(0.0)
               + F.when(money, MONEY_PENALTY).otherwise(0.0))
    width = F.lit(None).cast("long")
    for type_name, w in FIXED_WIDTHS.items():
        width = F.when(t == type_name, F.lit(w)).otherwise(width)
    col_scores = per_col.select(
        "upload_id",
        F.when(t.isin("bigint", "double"), penalty).otherwise(0.0).alias("_penalty"),
        F.when(~F.isnan(skew) & (skew > ACCURACY_SKEW_LIMIT), 1).otherwise(0).alias("_skewed"),
        F.coalesce(F.col("text_bytes"), F.lit(0)).alias("_text_bytes"),
        t.alias("_type"),
        F.when(t != "string", width).otherwise(0).alias("_width"),
    ).groupBy("upload_id").agg(
        F.sum("_penalty").alias("_penalty"),
        F.sum("_skewed").alias("_skewed"),
        F.sum("_text_bytes").alias("_text_bytes"),
        F.sum("_width").alias("_row_width"),
    )
    non_null = types.groupBy("upload_id").agg(F.sum("non_null").alias("_non_null"))

    strings = typed.where((t == "string") & F.col("value").isNotNull())
    collisions = (
        strings.groupBy("upload_id", "position", "value").count()
        .groupBy("upload_id", "position", F.lower("value").alias("_low")).count()
        .where(F.col("count") > 1)
        .select("upload_id", "position").distinct()
        .groupBy("upload_id").agg(F.count(F.lit(1)).alias("_case_cols"))
    )

    line_keys = typed.groupBy("upload_id", "line_no").agg(
        F.array_sort(F.collect_list(F.when(key.isNotNull(), F.struct("position", key.alias("k"))))).alias("_row"))
    dup = line_keys.groupBy("upload_id", "_row").count().groupBy("upload_id").agg(
        F.sum(F.col("count") - 1).alias("_dups"))

    s = (
        files.join(widths, "upload_id", "left")
        .join(col_scores, "upload_id", "left")
        .join(non_null, "upload_id", "left")
        .join(collisions, "upload_id", "left")
        .join(dup, "upload_id", "left")
        .fillna(0, subset=["_penalty", "_skewed", "_text_bytes", "_row_width", "_non_null", "_case_cols", "_dups"])
    )
    cells_total = (F.col("n_rows") * F.col("n_columns")).cast("double")
    missing = cells_total - F.col("_non_null")
    size_mb = (F.col("_row_width") * F.col("n_rows") + F.col("_text_bytes")) / 1048576.0
    reason = (
        F.when(F.col("file_bytes") > MAX_FILE_BYTES, F.lit("file_size"))
        .when(F.col("n_rows") == 0, F.lit("empty"))
        .when(F.col("n_rows") > MAX_ROWS, F.lit("rows"))
        .when(F.col("n_columns") > MAX_COLUMNS, F.lit("columns"))
        .when(size_mb > MAX_MB, F.lit("memory"))
    )
    completeness = F.try_divide((cells_total - missing) * 100.0, cells_total)
    uniqueness = F.try_divide((F.col("n_rows") - F.col("_dups")) * 100.0, F.col("n_rows").cast("double"))
    consistency = F.greatest(F.lit(0.0), 100.0 - F.col("_penalty"))
    validity = F.greatest(F.lit(0.0), 100.0 - CASE_PENALTY * F.col("_case_cols"))
    accuracy = F.greatest(F.lit(0.0), F.lit(ACCURACY_START)
                          - F.when(missing > 0, ACCURACY_MISSING_PENALTY).otherwise(0.0)
                          - ACCURACY_SKEW_PENALTY * F.col("_skewed"))
    overall = (WEIGHTS["completeness"] * completeness + WEIGHTS["uniqueness"] * uniqueness
               + WEIGHTS["consistency"] * consistency + WEIGHTS["validity"] * validity
               + WEIGHTS["accuracy"] * accuracy)
    accepted = reason.isNull()
    return s.select(
        "upload_id",
        "file_name",
        F.col("n_rows").cast("long"),
        F.col("n_columns").cast("long"),
        accepted.alias("accepted"),
        reason.alias("reason"),
        *[
            F.when(accepted, F.bround(score, 2)).alias(name)
            for name, score in (
                ("completeness", completeness), ("uniqueness", uniqueness), ("consistency", consistency),
                ("validity", validity), ("accuracy", accuracy), ("overall", overall),
            )
        ],
        F.when(accepted, grade(overall)).alias("grade"),
    )


class Uploads:
    """All uploads, parsed and stored once for every later pass."""

    def __init__(self, raw: DataFrame):
        headers = csv_text.upload_headers(raw)
        self.cells = stored(csv_text.data_cells(raw, headers), "upload_cells")
        self.types = stored(csv_text.inferred_types(self.cells, csv_text.header_columns(headers)), "upload_types")
        self.scores = stored(upload_scores(raw, headers, self.cells, self.types), "upload_scores")

    def report(self, uploads: DataFrame) -> DataFrame:
        """The profile reports of the accepted ones among ``uploads(upload_id)``."""
        chosen = self.scores.where("accepted").join(uploads, "upload_id", "left_semi")
        return upload_reports(self.cells, self.types, chosen)

    def previews(self, uploads: DataFrame) -> DataFrame:
        """``upload_id, value``: the first rows of ``uploads`` as JSON
        objects of their columns, without those that hold no value."""
        chosen = self.cells.join(uploads, "upload_id", "left_semi")
        lines = chosen.select("upload_id", "line_no").distinct()
        first = Window.partitionBy("upload_id").orderBy("line_no")
        lines = lines.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= PREVIEW_ROWS).drop("_place")
        return csv_text.typed_lines(chosen.join(lines, ["upload_id", "line_no"], "left_semi"), self.types.where("non_null > 0")).drop("line_no")


def csv_profile_by_upload(raw: DataFrame) -> DataFrame:
    """The profile report of every accepted upload, each taken alone as a table:
    ``upload_id, section, item, metric, value_num, value_text``."""
    uploads = Uploads(raw)
    return uploads.report(uploads.scores.select("upload_id"))


def profile_uploads(raw: DataFrame, folder: str) -> DataFrame:
    """Summary of every upload; stores a preview and a profile report for each
    accepted one under ``folder`` (skipping those already stored).  The number
    of Spark jobs doesn't depend on the number of uploads."""
    spark = raw.sparkSession
    uploads = Uploads(raw)
    reports, done = os.path.join(folder, "reports"), os.path.join(folder, "done")
    # An upload that came again with other lines is profiled again.
    content = raw.groupBy("upload_id").agg(F.bit_xor(F.xxhash64("line_no", "line")).alias("content"), F.count("*").alias("lines"))
    new = content.join(uploads.scores.where("accepted"), "upload_id", "left_semi")
    if _exists(spark, done):
        new = new.join(spark.read.schema(new.schema).parquet(done), new.columns, "left_anti")
    new = stored(new, "new_uploads")
    if not new.isEmpty():
        # Each upload has a folder, which a run after a broken one writes again.
        options = {"partitionOverwriteMode": "dynamic"}
        for table, name in ((uploads.report(new), reports), (uploads.previews(new), os.path.join(folder, "previews"))):
            by_upload = table.repartition("upload_id").write.mode("overwrite").options(**options).partitionBy("upload_id")
            by_upload.json(name) if name == reports else by_upload.text(name)
        new.write.mode("append").parquet(done)
    return uploads.scores.select(*SUMMARY)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)
