"""Tests for queries with exact results, each paired with its reference SQL."""

import pyarrow as pa
import pytest

from airtoll.queries import (
    archives,
    evaluation,
    loading,
    mortality,
    preparation,
    profiles,
    readings,
    streams,
)

SQL_BY_QUERY = {
    archives.archive_year_coverage: archives.ARCHIVE_YEAR_COVERAGE_SQL,
    loading.load_tsv_observations: loading.TSV_OBSERVATIONS_SQL,
    loading.load_csv_observations: loading.CSV_OBSERVATIONS_SQL,
    loading.quarantine_bad_lines: loading.BAD_LINES_SQL,
    loading.check_observations: loading.OBSERVATION_PROBLEMS_SQL,
    profiles.class_profile: profiles.CLASS_PROFILE_SQL,
    profiles.class_feature_means: profiles.CLASS_FEATURE_MEANS_SQL,
    profiles.describe_features: profiles.FEATURE_SUMMARIES_SQL,
    profiles.class_balance: profiles.CLASS_BALANCE_SQL,
    profiles.preview_rows: profiles.FIRST_OBSERVATIONS_SQL,
    profiles.feature_correlations: profiles.FEATURE_CORRELATIONS_SQL,
    profiles.single_feature_auc: profiles.SINGLE_FEATURE_AUC_SQL,
    profiles.best_split_per_feature: profiles.BEST_SPLITS_SQL,
    profiles.feature_drift: profiles.FEATURE_DRIFT_SQL,
    preparation.assemble_features: preparation.FEATURE_VECTORS_SQL,
    preparation.index_labels: preparation.INDEXED_LABELS_SQL,
    preparation.index_categorical_features: preparation.INDEXED_FEATURES_SQL,
    evaluation.auc_score: evaluation.ROC_AUC_SQL,
    evaluation.tuning_gain_significance: evaluation.TUNING_GAINS_SQL,
    evaluation.auc_hard: evaluation.RECALLS_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.regression_metrics: evaluation.REGRESSION_METRICS_SQL,
    evaluation.write_metrics_report: evaluation.STUDY_REPORTS_SQL,
    evaluation.roc_curve: evaluation.ROC_CURVE_SQL,
    evaluation.best_threshold: evaluation.BEST_THRESHOLD_SQL,
    evaluation.score_calibration: evaluation.CALIBRATION_SQL,
    evaluation.errors_by_state: evaluation.ERRORS_BY_STATE_SQL,
    mortality.upsert_mortality_releases: mortality.MERGED_RATES_SQL,
    mortality.join_mortality: mortality.WIDE_PANEL_SQL,
    mortality.unmatched_county_years: mortality.UNMATCHED_COUNTY_YEARS_SQL,
    mortality.derive_mortality_class: mortality.MORTALITY_CLASSES_SQL,
    mortality.air_mortality_correlation: mortality.RATE_CORRELATIONS_SQL,
    mortality.within_county_slopes: mortality.WITHIN_COUNTY_SLOPES_SQL,
    mortality.lagged_exposure: mortality.LAGGED_EXPOSURE_SQL,
    mortality.state_year_rollup: mortality.AREA_ROLLUP_SQL,
    mortality.county_trends: mortality.COUNTY_TRENDS_SQL,
    mortality.worst_counties: mortality.WORST_COUNTIES_SQL,
    mortality.mortality_by_exposure: mortality.DEATHS_BY_EXPOSURE_SQL,
    mortality.fill_panel_gaps: mortality.FILLED_SERIES_SQL,
    readings.annual_summary_from_readings: readings.ANNUAL_SUMMARY_SQL,
    readings.pollution_episodes: readings.POLLUTION_EPISODES_SQL,
    streams.stream_class_profile: streams.LINE_PROFILE_SQL,
    streams.stream_annual_summary: streams.ANNUAL_RATINGS_SQL,
    streams.stream_model_monitor: streams.ERRORS_BY_YEAR_SQL,
}

# Expected row counts for queries that return rows even when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    profiles.class_balance: 1,
    profiles.describe_features: 15,
    profiles.feature_correlations: 105,
    profiles.single_feature_auc: 15,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def column_types(table: pa.Table) -> dict:
    return {
        field.name: (
            [field.type.value_type] if pa.types.is_list(field.type) else field.type
        )
        for field in table.schema
    }


@parametrize_queries
def test_query_handles_empty_tables(spark, empty_data, query):
    assert len(query(spark, empty_data).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        query, 0
    )
