"""The profile report of many uploaded tables at once.

Uploads differ in their columns, so they are profiled as cells: ``(upload_id,
line_no, position, value)``.  Every section is the one of
:mod:`tablescope.plans.report`, grouped by upload, so the number of Spark jobs
is the same for one upload and for a million, and an upload that holds most of
the lines is spread over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.quantiles import frequency_table, grouped_quantiles
from tablescope.functions.stats import cell_stats, with_moments
from tablescope.operators import coltypes, correlation, missing, outliers, summary
from tablescope.plans.report import by_column, by_pair, stack_section, whole_table
from tablescope.sources.storage import stored

BY = ["upload_id"]
CELL = ["upload_id", "position"]


def _typed_cells(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Present cells with their value as a number ``x`` or a text ``t``."""
    kind, value = F.col("spark_type"), F.col("value")
    return cells.where(value.isNotNull()).join(columns.select(*CELL, "spark_type"), CELL).select(
        *CELL, "line_no", "spark_type",
        F.when(kind.isin("bigint", "double"), value.try_cast("double")).alias("x"),
        F.when(kind == "boolean", F.lower(value)).when(kind == "string", value).alias("t"),
        F.when(kind == "bigint", value.try_cast("bigint")).alias("whole"),
    )


def _pair_correlations(typed: DataFrame, columns: DataFrame, stats: DataFrame) -> DataFrame:
    """Correlations of the numeric columns of each upload with two or more."""
    numeric = columns.where("role = 'numeric'")
    place = F.row_number().over(Window.partitionBy(*BY).orderBy("position")) - 1
    width = F.count("*").over(Window.partitionBy(*BY))
    placed = numeric.select(*CELL, F.col("column_name").alias("name"), place.alias("i"), width.alias("width")).where("width > 1")
    means = stats.select(*CELL, "mean")
    centred = typed.join(placed.join(means, CELL), CELL).select(*BY, "line_no", "i", "width", (F.col("x") - F.col("mean")).alias("x"))
    # A row's numbers, at most as many as its table has columns, side by side.
    found = F.map_from_entries(F.collect_list(F.struct("i", "x")))
    rows = centred.groupBy(*BY, "line_no", "width").agg(found.alias("found")).select(
        *BY, F.transform(F.sequence(F.lit(0), F.col("width").cast("int") - 1), lambda i: F.try_element_at("found", i)).alias("numbers")
    )
    moments = correlation.grouped_pair_moments(rows, placed.select(*BY, "i", "name"), "upload_id")
    return stored(correlation.correlations(None, moments, by=BY), "upload_correlations")


def upload_reports(cells: DataFrame, types: DataFrame, uploads: DataFrame) -> DataFrame:
    """``upload_id, section, item, metric, value_num, value_text`` of every upload
    in ``uploads``, which has their numbers of rows and columns and the scores of
    a quality report.  ``cells`` and ``types`` are those of :mod:`csv_text`."""
    numeric = F.col("inferred_type").isin("bigint", "double")
    columns = types.join(uploads.select(*BY, "n_rows"), BY).select(
        *CELL, "column_name", F.col("inferred_type").alias("spark_type"),
        F.when(numeric, "numeric").otherwise("categorical").alias("role"), "n_rows", "non_null",
    )
    typed = stored(_typed_cells(cells, columns), "upload_values")

    found = cell_stats(typed.withColumn("m", F.lit(False)), CELL).drop("n_rows", "missing")
    stats = columns.join(found, CELL, "left").withColumns({
        "missing": F.col("n_rows") - F.col("non_null"),
        "n": F.when(F.col("role") == "numeric", F.coalesce("n", F.lit(0))),
    })
    stats = stored(stats, "upload_stats")
    numbers = typed.where("x is not null").select(*CELL, F.col("x").alias("value"))
    quartiles = grouped_quantiles(frequency_table(numbers, CELL), CELL, [0.25, 0.5, 0.75]).select(
        *CELL, F.col("q0").alias("q25"), F.col("q1").alias("median"), F.col("q2").alias("q75")
    )
    numeric_stats = stored(with_moments(stats.where("role = 'numeric'")).join(quartiles, CELL, "left"), "upload_numbers")

    texts = typed.where("t is not null").select(*CELL, F.col("t").alias("value"))
    frequencies = frequency_table(texts, CELL).join(columns.select(*CELL, "column_name"), CELL)
    frequencies = stored(frequencies, "upload_frequencies")
    counts = summary.categorical_counts(None, frequencies, BY)
    distinct = typed.groupBy(*CELL).agg(
        F.greatest(F.count_distinct("whole"), F.when(F.max("whole").isNull(), F.count_distinct("x")).otherwise(0), F.count_distinct("t")).alias("n_unique")
    )
    flags = outliers.with_deviation(outliers.iqr_bounds(numeric_stats, by=BY), numbers, CELL)
    flags = stored(outliers.flag_counts(flags, numbers, CELL), "upload_outliers")
    pairs = _pair_correlations(typed, columns, stats)

    per_upload = stats.groupBy(*BY).agg(
        missing.names_in_order(F.lit(True)).alias("column_names"), missing.names_in_order(F.col("missing") > 0).alias("columns_with_missing"),
        F.sum("missing").alias("missing_cells"),
    ).join(uploads, BY)
    total = F.col("n_rows") * F.col("n_columns")
    basic = per_upload.select(
        *BY, "n_rows", "n_columns", total.alias("n_cells"), "column_names", summary.size_class(F.col("n_rows")).alias("size_class")
    )
    totals = per_upload.select(
        *BY, "missing_cells", total.alias("total_cells"),
        F.try_divide((total - F.col("missing_cells")) * F.lit(100.0), total.cast("double")).alias("completeness_pct"), "columns_with_missing",
    )
    of_type = F.count("*").over(Window.partitionBy(*BY, "spark_type"))
    details = columns.join(distinct, CELL, "left").select(
        *BY, "column_name", "spark_type", F.when(F.col("role") == "numeric", "numerical").otherwise("categorical").alias("role"),
        F.coalesce("n_unique", F.lit(0)).alias("n_unique"), of_type.alias("type_column_count"),
    )
    scores = uploads.select(*BY, "completeness", "uniqueness", "consistency", "validity", "accuracy", "overall", "grade")
    ranked = F.concat_ws("#", "column_name", F.col("rank").cast("string"))
    sections = [
        whole_table("basic_info", basic, BY),
        by_column("numeric_describe", summary.numeric_describe(None, numeric_stats, BY), BY),
        by_column("numeric_moments", summary.numeric_moments(None, numeric_stats, BY), BY),
        by_column("categorical_summary", summary.summary_of_counts(columns.where("role = 'categorical'"), counts, BY), BY),
        stack_section("top_categories", summary.top_categories(None, frequencies, by=BY), ranked, ["column_name", "rank"], BY),
        by_column("missing_by_column", missing.missing_by_column(None, stats, BY), BY),
        whole_table("missing_totals", totals, BY),
        by_column("column_details", details, BY),
        by_column("numeric_flags", coltypes.numeric_flags(None, stats, BY), BY),
        by_column("string_lengths", coltypes.string_lengths(None, stats, BY), BY),
        by_pair("correlation_matrix", correlation.both_ways(pairs, BY), BY),
        by_pair("high_correlations", correlation.high_correlations(None, pairs, by=BY), BY),
        by_pair("moderate_correlations", correlation.moderate_correlations(None, pairs, by=BY), BY),
        whole_table("quality_report", scores, BY),
        by_column("outliers_iqr", outliers.outliers_iqr(None, flags, BY), BY),
        by_column("outliers_zscore", outliers.outliers_zscore(None, flags, BY), BY),
        by_column("outliers_modified_z", outliers.outliers_modified_z(None, flags, BY), BY),
        by_column("outliers_consensus", outliers.outliers_consensus(None, flags, BY), BY),
    ]
    return reduce(DataFrame.unionByName, sections)
