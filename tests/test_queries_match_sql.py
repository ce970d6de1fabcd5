"""Tests that every query expressible in SQL returns the same rows as its DuckDB reference."""

import pytest

from prevalens.queries import (
    cleaning,
    evaluation,
    features,
    files,
    models,
    profiles,
    streams,
)
from tests.comparison import assert_same_rows, run_sql

REFERENCE_SQL = {
    cleaning.clean_basic: cleaning.CLEAN_BASIC_SQL,
    cleaning.clean_standard: cleaning.CLEAN_STANDARD_SQL,
    cleaning.clean_robust: cleaning.CLEAN_ROBUST_SQL,
    cleaning.distinct_estimates: cleaning.DISTINCT_ESTIMATES_SQL,
    cleaning.cleaning_funnel: cleaning.CLEANING_FUNNEL_SQL,
    cleaning.rejected_rows: cleaning.REJECTED_ROWS_SQL,
    cleaning.spelling_variants: cleaning.SPELLING_VARIANTS_SQL,
    cleaning.question_selection_audit: cleaning.QUESTION_SELECTION_AUDIT_SQL,
    cleaning.outlier_rule_comparison: cleaning.OUTLIER_RULE_COMPARISON_SQL,
    cleaning.recipe_comparison: cleaning.RECIPE_COMPARISON_SQL,
    cleaning.incremental_clean_merge: cleaning.INCREMENTAL_CLEAN_MERGE_SQL,
    profiles.row_counts: profiles.ROW_COUNTS_SQL,
    profiles.schema_profile: profiles.SCHEMA_PROFILE_SQL,
    profiles.missing_value_profile: profiles.MISSING_VALUE_PROFILE_SQL,
    profiles.describe_numeric: profiles.DESCRIBE_NUMERIC_SQL,
    profiles.rate_histogram: profiles.RATE_HISTOGRAM_SQL,
    profiles.rate_boxplot: profiles.RATE_BOXPLOT_SQL,
    profiles.location_robust_stats: profiles.LOCATION_ROBUST_STATS_SQL,
    profiles.approx_location_fence: profiles.LOCATION_FENCE_SQL,
    profiles.sorted_estimates: profiles.SORTED_ESTIMATES_SQL,
    profiles.top_estimates: profiles.TOP_ESTIMATES_SQL,
    profiles.state_statistics: profiles.STATE_STATISTICS_SQL,
    profiles.question_state_statistics: profiles.QUESTION_STATE_STATISTICS_SQL,
    profiles.education_trend: profiles.EDUCATION_TREND_SQL,
    profiles.state_ranking: profiles.STATE_RANKING_SQL,
    profiles.state_band_crosstab: profiles.STATE_BAND_CROSSTAB_SQL,
    profiles.exploration_job: profiles.EXPLORATION_OVERVIEW_SQL,
    features.risk_labels: features.RISK_LABELS_SQL,
    features.alphabetical_codes: features.ALPHABETICAL_CODES_SQL,
    features.frequency_codes: features.FREQUENCY_CODES_SQL,
    features.one_hot_features: features.ONE_HOT_FEATURES_SQL,
    features.minmax_scale: features.MINMAX_SCALE_SQL,
    features.standard_scale: features.STANDARD_SCALE_SQL,
    features.class_weights: features.CLASS_WEIGHTS_SQL,
    features.fit_apply_features: features.FIT_APPLY_FEATURES_SQL,
    files.survey_csv_load: files.SURVEY_CSV_LOAD_SQL,
    files.csv_upload_validation: files.CSV_UPLOAD_VALIDATION_SQL,
    files.csv_type_inference: files.CSV_TYPE_INFERENCE_SQL,
    files.state_statistics_job: files.UPLOAD_STATE_STATISTICS_SQL,
    files.upload_clean_job: files.CLEANED_UPLOADS_SQL,
    models.linear_coefficients: models.LINEAR_COEFFICIENTS_SQL,
    models.knn_area_bands: models.NEAREST_AREA_BANDS_SQL,
    models.linear_education_activity: models.EDUCATION_ACTIVITY_FIT_SQL,
    evaluation.regression_metrics: evaluation.REGRESSION_METRICS_SQL,
    evaluation.actual_vs_predicted: evaluation.ACTUAL_VS_PREDICTED_SQL,
    evaluation.classification_metrics: evaluation.CLASSIFICATION_METRICS_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.classification_report: evaluation.CLASSIFICATION_REPORT_SQL,
    evaluation.predicted_class_distribution: evaluation.PREDICTED_CLASS_DISTRIBUTION_SQL,
    evaluation.cluster_silhouette: evaluation.CLUSTER_SILHOUETTE_SQL,
    evaluation.cluster_profile: evaluation.CLUSTER_PROFILE_SQL,
    streams.stream_upload_ingest: streams.INGEST_SUMMARY_SQL,
    streams.stream_clean_standard: streams.CLEANED_FEED_SQL,
    streams.stream_state_statistics: streams.FEED_STATE_STATISTICS_SQL,
    streams.stream_education_trend: streams.FEED_EDUCATION_TREND_SQL,
    streams.stream_daily_quality: streams.FEED_DAILY_QUALITY_SQL,
    streams.stream_rate_scoring: streams.SCORED_FEED_SQL,
    streams.stream_classifier_accuracy: streams.DAILY_ACCURACY_SQL,
    files.csv_round_trip: files.ROUND_TRIP_SQL,
}
# Together, these queries cover every plan that has a large-data variant.
SIZE_DEPENDENT_QUERIES = [
    cleaning.rejected_rows,
    profiles.location_robust_stats,
    profiles.question_state_statistics,
    features.alphabetical_codes,
    features.fit_apply_features,
    evaluation.actual_vs_predicted,
    evaluation.cluster_silhouette,
    models.knn_area_bands,
    streams.stream_rate_scoring,
]
# These queries run a fit or lookup before building their result, so empty input is a separate edge case.
FITTED_QUERIES = [
    cleaning.cleaning_funnel,
    cleaning.incremental_clean_merge,
    profiles.describe_numeric,
    profiles.rate_boxplot,
    profiles.exploration_job,
    profiles.sorted_estimates,
    features.risk_labels,
    features.standard_scale,
    features.class_weights,
    features.fit_apply_features,
    files.state_statistics_job,
    models.linear_coefficients,
    models.linear_education_activity,
    models.knn_area_bands,
    streams.stream_clean_standard,
    streams.stream_state_statistics,
]


def assert_matches_sql(spark, query, data_dir):
    assert_same_rows(query(spark, data_dir), run_sql(REFERENCE_SQL[query], data_dir))


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_survey_data(spark, query, small_dir):
    assert_matches_sql(spark, query, small_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_edge_cases(spark, query, odd_dir):
    assert_matches_sql(spark, query, odd_dir)


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_data_plans(spark, query, odd_dir, large_data_plans):
    assert_matches_sql(spark, query, odd_dir)


@pytest.mark.parametrize("query", FITTED_QUERIES)
def test_matches_sql_on_empty_input(spark, query, empty_dir):
    assert_matches_sql(spark, query, empty_dir)
