"""Profiling jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding the tables, reads the
table(s) it profiles and returns a DataFrame.  The survey export
``respondents`` is the table profiled by default; ``homes`` serves the
correlation and multivariate jobs because it holds related numeric columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import (
    coltypes,
    correlation,
    distribution,
    drift,
    missing,
    multivariate,
    outliers,
    patterns,
    quality,
    summary,
)
from tablescope.operators.dedupe import duplicate_rows
from tablescope.sources.tables import read_table

PROFILED = "respondents"
ROW_ORDER = ("batch_no", "row_id")


def _t(spark: SparkSession, data_dir: str, name: str = PROFILED) -> DataFrame:
    return read_table(spark, data_dir, name)


def basic_info_job(spark, data_dir):
    return summary.basic_info(_t(spark, data_dir))


def size_estimate_job(spark, data_dir):
    return summary.size_estimate(_t(spark, data_dir))


def numeric_describe_job(spark, data_dir):
    return summary.numeric_describe(_t(spark, data_dir))


def numeric_moments_job(spark, data_dir):
    return summary.numeric_moments(_t(spark, data_dir))


def numeric_mode_job(spark, data_dir):
    return summary.numeric_mode(_t(spark, data_dir))


def categorical_summary_job(spark, data_dir):
    return summary.categorical_summary(_t(spark, data_dir))


def categorical_entropy_job(spark, data_dir):
    return summary.categorical_entropy(_t(spark, data_dir))


def top_categories_job(spark, data_dir):
    return summary.top_categories(_t(spark, data_dir))


def missing_by_column_job(spark, data_dir):
    return missing.missing_by_column(_t(spark, data_dir))


def missing_totals_job(spark, data_dir):
    return missing.missing_totals(_t(spark, data_dir))


def missing_patterns_job(spark, data_dir):
    return missing.missing_patterns(_t(spark, data_dir))


def missing_severity_job(spark, data_dir):
    return missing.missing_severity(_t(spark, data_dir))


def column_details_job(spark, data_dir):
    return coltypes.column_details(_t(spark, data_dir))


def column_roles_job(spark, data_dir):
    return coltypes.column_roles(_t(spark, data_dir))


def sample_values_job(spark, data_dir):
    return coltypes.sample_values(_t(spark, data_dir), ROW_ORDER)


def numeric_flags_job(spark, data_dir):
    return coltypes.numeric_flags(_t(spark, data_dir))


def string_lengths_job(spark, data_dir):
    return coltypes.string_lengths(_t(spark, data_dir))


def type_recommendations_job(spark, data_dir):
    return coltypes.type_recommendations(
        {"respondents": _t(spark, data_dir), "homes": _t(spark, data_dir, "homes")}
    )


def date_columns_job(spark, data_dir):
    return coltypes.date_columns(_t(spark, data_dir))


def date_range_job(spark, data_dir):
    return coltypes.date_range(_t(spark, data_dir))


def constant_columns_job(spark, data_dir):
    return patterns.constant_columns(_t(spark, data_dir))


def skewed_columns_job(spark, data_dir):
    return patterns.skewed_columns(_t(spark, data_dir))


def high_cardinality_columns_job(spark, data_dir):
    return patterns.high_cardinality_columns(_t(spark, data_dir))


def duplicate_rows_job(spark, data_dir):
    return duplicate_rows(_t(spark, data_dir))


def completeness_score_job(spark, data_dir):
    return quality.completeness_score(_t(spark, data_dir))


def uniqueness_score_job(spark, data_dir):
    return quality.uniqueness_score(_t(spark, data_dir))


def consistency_score_job(spark, data_dir):
    return quality.consistency_score(_t(spark, data_dir))


def validity_score_job(spark, data_dir):
    return quality.validity_score(_t(spark, data_dir))


def accuracy_score_job(spark, data_dir):
    return quality.accuracy_score(_t(spark, data_dir))


def quality_report_job(spark, data_dir):
    return quality.quality_report(_t(spark, data_dir))


def quality_by_batch_job(spark, data_dir):
    return quality.quality_by_group(_t(spark, data_dir), ["batch_no"], time_col="submitted_at")


def quality_trend_job(spark, data_dir):
    return quality.quality_trend(quality_by_batch_job(spark, data_dir), "batch_no")


def correlation_matrix_job(spark, data_dir):
    return correlation.correlation_matrix(_t(spark, data_dir, "homes"))


def high_correlations_job(spark, data_dir):
    return correlation.high_correlations(_t(spark, data_dir, "homes"))


def moderate_correlations_job(spark, data_dir):
    return correlation.moderate_correlations(_t(spark, data_dir, "homes"))


def most_correlated_features_job(spark, data_dir):
    return correlation.most_correlated_features(_t(spark, data_dir, "homes"))


def correlation_significance_job(spark, data_dir):
    return correlation.correlation_significance(_t(spark, data_dir, "homes"))


def pca_variance_job(spark, data_dir):
    return multivariate.pca_variance(_t(spark, data_dir, "homes"))


def vif_job(spark, data_dir):
    return multivariate.vif(_t(spark, data_dir, "homes"))


def outliers_iqr_job(spark, data_dir):
    return outliers.outliers_iqr(_t(spark, data_dir))


def outliers_zscore_job(spark, data_dir):
    return outliers.outliers_zscore(_t(spark, data_dir))


def outliers_modified_z_job(spark, data_dir):
    return outliers.outliers_modified_z(_t(spark, data_dir))


def outliers_consensus_job(spark, data_dir):
    return outliers.outliers_consensus(_t(spark, data_dir))


def outlier_rows_job(spark, data_dir):
    return outliers.outlier_rows(_t(spark, data_dir), ["row_id", "batch_no"])


def modality_job(spark, data_dir):
    return distribution.modality(_t(spark, data_dir))


def distribution_type_job(spark, data_dir):
    return distribution.distribution_type(_t(spark, data_dir))


def normality_test_job(spark, data_dir):
    return distribution.normality_test(_t(spark, data_dir, "homes"), ["neighborhood"])


def profile_report_job(spark, data_dir):
    from tablescope.plans import report
    from tablescope.sources.storage import run_folder

    return report.profile_report(_t(spark, data_dir), run_folder(spark, "profile_report"))


def full_report_job(spark, data_dir):
    from tablescope.plans import report
    from tablescope.sources.storage import run_folder

    return report.full_report(_t(spark, data_dir), run_folder(spark, "full_report"))


def column_drift_job(spark, data_dir):
    return drift.column_drift(_t(spark, data_dir), "submitted_at")
