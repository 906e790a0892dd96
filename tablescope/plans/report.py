"""Composite profile reports in one long layout.

Every section is the output of one profiling function, stacked as rows of
``(section, item, metric, value_num, value_text)``: ``item`` is the column,
the column pair 'a|b', 'column#rank' for ranked lists, a component number,
or null for table-level rows; ``metric`` is the source's output column;
numbers and booleans (true = 1) go to ``value_num``, text (and arrays as
JSON) to ``value_text``.  The shared passes - column statistics, exact
quartiles, frequencies, pair moments and outlier statistics - are computed
once and cached for the duration of the report, which is written as JSON and
returned from the written copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import numeric_columns
from tablescope.functions.stats import column_stats, counted_numbers
from tablescope.operators import (
    coltypes,
    correlation,
    distribution,
    missing,
    multivariate,
    outliers,
    patterns,
    quality,
    summary,
)

REPORT_SCHEMA = "section string, item string, metric string, value_num double, value_text string"


def _value_columns(dtype: T.DataType, c: Column) -> tuple[Column, Column]:
    if isinstance(dtype, T.BooleanType):
        return c.cast("int").cast("double"), F.lit(None).cast("string")
    if isinstance(dtype, T.NumericType):
        return c.cast("double"), F.lit(None).cast("string")
    if isinstance(dtype, T.StringType):
        return F.lit(None).cast("double"), c
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.lit(None).cast("double"), F.to_json(c)
    return F.lit(None).cast("double"), c.cast("string")


def stack_section(section: str, df: DataFrame, item: Column | None, item_cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per (item, metric) of ``df``; ``item_cols`` are not metrics,
    nor are the leading columns ``by``."""
    metrics = [f for f in df.schema.fields if f.name not in (*item_cols, *by)]
    structs = []
    for f in metrics:
        num, text = _value_columns(f.dataType, F.col(f"`{f.name}`"))
        structs.append(F.struct(F.lit(f.name).alias("metric"), num.alias("value_num"), text.alias("value_text")))
    item = item if item is not None else F.lit(None).cast("string")
    if not structs:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    return df.select(*by, F.lit(section).alias("section"), item.alias("item"), F.inline(F.array(*structs)))


def by_column(section: str, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return stack_section(section, df, F.col("column_name"), ["column_name"], by)


def by_pair(section: str, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return stack_section(section, df, F.concat_ws("|", "feature1", "feature2"), ["feature1", "feature2"], by)


def whole_table(section: str, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return stack_section(section, df, None, [], by)


class _Shared:
    """The shared passes of one report, cached while it is written."""

    def __init__(self, df: DataFrame):
        self.df = df
        self.cached: list[DataFrame] = []
        self.stats = self.keep(column_stats(df))
        self.counted = counted_numbers(df, numeric_columns(df))
        self.numeric = self.keep(summary.numeric_summary(df, stats=self.stats, counted=self.counted))
        self.cat_freq = self.keep(summary.categorical_frequencies(df))
        self.cat_counts = self.keep(summary.categorical_counts(df, self.cat_freq))
        self.distinct = self.keep(coltypes.known_distinct_counts(df, self.stats, self.counted, self.cat_counts))
        self.corr = self.keep(correlation.correlations(df))
        self.outlier_counts = self.keep(outliers.outlier_counts(df, self.counted, self.numeric))

    def keep(self, frame: DataFrame) -> DataFrame:
        """Cache a shared pass and fill the cache now, so the sections that
        read it in parallel do not each compute it."""
        frame = frame.persist()
        frame.count()
        self.cached.append(frame)
        return frame

    def release(self) -> None:
        for frame in self.cached:
            frame.unpersist()


def profile_sections(s: _Shared) -> list[tuple[str, Callable[[], DataFrame]]]:
    df = s.df
    return [
        ("basic_info", lambda: whole_table("basic_info", summary.basic_info(df))),
        ("numeric_describe", lambda: by_column("numeric_describe", summary.numeric_describe(df, s.numeric))),
        ("numeric_moments", lambda: by_column("numeric_moments", summary.numeric_moments(df, s.numeric))),
        ("categorical_summary", lambda: by_column("categorical_summary", summary.categorical_summary(df, s.cat_counts))),
        ("top_categories", lambda: stack_section(
            "top_categories", summary.top_categories(df, s.cat_freq),
            F.concat(F.col("column_name"), F.lit("#"), F.col("rank").cast("string")), ["column_name", "rank"])),
        ("missing_by_column", lambda: by_column("missing_by_column", missing.missing_by_column(df, s.stats))),
        ("missing_totals", lambda: whole_table("missing_totals", missing.missing_totals(df, s.stats))),
        ("column_details", lambda: by_column("column_details", coltypes.column_details(df, s.distinct))),
        ("numeric_flags", lambda: by_column("numeric_flags", coltypes.numeric_flags(df, s.stats))),
        ("string_lengths", lambda: by_column("string_lengths", coltypes.string_lengths(df, s.stats))),
        ("correlation_matrix", lambda: by_pair("correlation_matrix", correlation.correlation_matrix(df, s.corr))),
        ("high_correlations", lambda: by_pair("high_correlations", correlation.high_correlations(df, s.corr))),
        ("moderate_correlations", lambda: by_pair("moderate_correlations",
                                                   correlation.moderate_correlations(df, s.corr))),
        ("quality_report", lambda: whole_table("quality_report", quality.quality_report(
            df, quality.quality_scores(df, stats=s.stats, text_freq=s.cat_freq)))),
        ("outliers_iqr", lambda: by_column("outliers_iqr", outliers.outliers_iqr(df, s.outlier_counts))),
        ("outliers_zscore", lambda: by_column("outliers_zscore", outliers.outliers_zscore(df, s.outlier_counts))),
        ("outliers_modified_z", lambda: by_column("outliers_modified_z",
                                                   outliers.outliers_modified_z(df, s.outlier_counts))),
        ("outliers_consensus", lambda: by_column("outliers_consensus",
                                                  outliers.outliers_consensus(df, s.outlier_counts))),
    ]


def extended_sections(s: _Shared) -> list[tuple[str, Callable[[], DataFrame]]]:
    df = s.df
    moments = summary.numeric_moments(df, s.numeric)
    complete = multivariate.complete_correlation(df)
    dates = s.keep(coltypes.text_recommendations(df, coltypes.text_shapes(df, s.cat_freq)))
    return [
        ("normality_test", lambda: by_column("normality_test", distribution.normality_test(df, [], counted=s.counted))),
        ("modality", lambda: by_column("modality", distribution.modality(df, s.counted))),
        ("distribution_type", lambda: by_column("distribution_type", distribution.distribution_type(df, moments))),
        ("correlation_significance", lambda: by_pair("correlation_significance",
                                                      correlation.correlation_significance(df, s.corr))),
        ("pca_variance", lambda: stack_section("pca_variance", multivariate.pca_variance(df, complete),
                                               F.col("component").cast("string"), ["component"])),
        ("vif", lambda: by_column("vif", multivariate.vif(df, complete))),
        ("date_columns", lambda: by_column("date_columns", coltypes.date_columns(df, dates))),
        ("date_range", lambda: whole_table("date_range", coltypes.date_range(df, dates))),
        ("constant_columns", lambda: by_column("constant_columns", patterns.constant_columns(df, s.distinct))),
        ("skewed_columns", lambda: by_column("skewed_columns", patterns.skewed_columns(df, moments))),
        ("high_cardinality_columns", lambda: by_column("high_cardinality_columns",
                                                        patterns.high_cardinality_columns(df, s.distinct))),
        ("column_roles", lambda: by_column("column_roles", coltypes.column_roles(df))),
    ]


def _write(df: DataFrame, sections, out_dir: str) -> DataFrame:
    stacked = None
    for _, build in sections:
        part = build()
        stacked = part if stacked is None else stacked.unionByName(part)
    stacked.write.mode("overwrite").json(out_dir)
    return df.sparkSession.read.schema(REPORT_SCHEMA).json(out_dir)


def profile_report(df: DataFrame, out_dir: str) -> DataFrame:
    """The seven-section profile, written as JSON to ``out_dir``."""
    shared = _Shared(df)
    try:
        return _write(df, profile_sections(shared), out_dir)
    finally:
        shared.release()


def full_report(df: DataFrame, out_dir: str) -> DataFrame:
    """The profile plus distributions, significance, PCA, VIF, dates,
    patterns and column roles, written as JSON to ``out_dir``."""
    shared = _Shared(df)
    try:
        return _write(df, profile_sections(shared) + extended_sections(shared), out_dir)
    finally:
        shared.release()
