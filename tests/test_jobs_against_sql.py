"""Compare every job whose result can be expressed in SQL against a DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickspark.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    incremental,
    incremental_sql,
    ingest,
    ingest_sql,
    reports,
    reports_sql,
)
from tests.support import TINY_LIMITS, assert_same_rows, run_sql, settings

EXPECTED_SQL_BY_JOB = {
    ingest.stage_click_files: ingest_sql.STAGED_RECORDS,
    ingest.quarantine_bad_lines: ingest_sql.REJECTED_LINES,
    ingest.infer_csv_schema: ingest_sql.INFERRED_TYPES,
    ingest.number_csv_records: ingest_sql.NUMBERED_RECORDS,
    ingest.store_clicks_by_date: ingest_sql.CLICKS_PER_DELIVERY_AND_DATE,
    ingest.validate_click_log: ingest_sql.RULE_VIOLATIONS,
    ingest.time_holdout_split: ingest_sql.HOLDOUT_SPLIT,
    reports.table_profile: reports_sql.TABLE_PROFILE,
    reports.column_cardinality: reports_sql.COLUMN_CARDINALITY,
    reports.describe_categories: reports_sql.CATEGORY_SUMMARY,
    reports.describe_timestamps: reports_sql.TIMESTAMP_SUMMARY,
    reports.class_balance: reports_sql.CLASS_BALANCE,
    reports.top_ips: reports_sql.TOP_IPS,
    reports.value_distributions: reports_sql.VALUE_DISTRIBUTIONS,
    reports.attribution_timeline: reports_sql.ATTRIBUTION_TIMELINE,
    reports.attributed_profile: reports_sql.DOWNLOAD_PROFILE,
    reports.click_preview: reports_sql.FIRST_CLICKS,
    reports.attributed_preview: reports_sql.FIRST_DOWNLOADS,
    reports.conversion_by_ip: reports_sql.CONVERSION_BY_IP,
    reports.conversion_by_app: reports_sql.CONVERSION_BY_APP,
    reports.conversion_by_os: reports_sql.CONVERSION_BY_OS,
    reports.conversion_by_device: reports_sql.CONVERSION_BY_DEVICE,
    reports.conversion_by_channel: reports_sql.CONVERSION_BY_CHANNEL,
    reports.top_channels_per_app: reports_sql.TOP_CHANNELS_PER_APP,
    reports.hourly_conversion: reports_sql.HOURLY_CONVERSION,
    reports.attribution_delay_summary: reports_sql.DELAY_SUMMARY,
    reports.attribution_delay_by_channel: reports_sql.DELAY_BY_CHANNEL,
    reports.ip_behaviour_profile: reports_sql.IP_PROFILES,
    reports.channel_suspect_share: reports_sql.SUSPECT_SHARE_BY_CHANNEL,
    exploration.explore_click_log: exploration_sql.COMBINED_REPORTS,
    exploration.explore_csv_log: exploration_sql.REPORTS_BY_DATASET,
    features.base_feature_table: features_sql.BASE_FEATURES,
    features.click_time_columns: features_sql.CLICK_TIME_COLUMNS,
    features.encode_categories: features_sql.CATEGORY_LEVELS,
    features.click_feature_table: features_sql.FEATURE_TABLE,
    features.narrow_feature_table: features_sql.DOWNCAST_FEATURE_TABLE,
    features.distinct_count_features: features_sql.DISTINCT_COUNTS,
    features.running_count_features: features_sql.RUNNING_COUNTS,
    features.group_size_features: features_sql.GROUP_SIZES,
    features.time_spread_features: features_sql.TIME_MOMENTS,
    features.test_features_with_history: features_sql.FEATURES_WITH_HISTORY,
    features.past_only_features: features_sql.POINT_IN_TIME_FEATURES,
    features.narrow_count_overflow: features_sql.COUNT_OVERFLOW,
    features.conversion_by_feature_band: features_sql.CONVERSION_BY_COUNT_BUCKET,
    features.feature_auc_ranking: features_sql.FEATURES_BY_AUC,
    features.test_key_coverage: features_sql.KEY_COVERAGE,
    features.feature_drift_report: features_sql.FEATURE_DRIFT,
    evaluation.stratified_folds: evaluation_sql.STRATIFIED_FOLDS,
    evaluation.fold_leaderboard: evaluation_sql.FOLD_LEADERBOARD,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.roc_auc_by_channel: evaluation_sql.AUC_BY_CHANNEL,
    evaluation.accuracy_by_threshold: evaluation_sql.ACCURACY_BY_THRESHOLD,
    evaluation.early_stopping_history: evaluation_sql.REFINEMENT_HISTORY,
    incremental.stream_hourly_conversion: reports_sql.HOURLY_CONVERSION,
    incremental.stream_ip_hour_clicks: incremental_sql.IP_HOUR_CLICKS,
    incremental.stream_ip_distinct_counts: incremental_sql.IP_DISTINCT_COUNTS,
    incremental.stream_running_counts: features_sql.RUNNING_COUNTS,
    incremental.stream_stage_click_files: incremental_sql.RECORDS_PER_FILE,
    incremental.stream_corrected_conversion: incremental_sql.CORRECTED_CONVERSION,
    incremental.upsert_click_log: incremental_sql.CORRECTED_LOG,
    incremental.refresh_click_features: incremental_sql.CORRECTED_FEATURE_TABLE,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__
)


def run_all_jobs(spark, data_dir):
    """Return a future per job. Jobs run concurrently, as query planning dominates their runtime."""

    def run_job(job):
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in reversed(EXPECTED_SQL_BY_JOB)}


@pytest.fixture(scope="module")
def on_given_tables(spark, small_dir):
    return run_all_jobs(spark, small_dir)


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir):
    with settings(spark, TINY_LIMITS):
        return run_all_jobs(spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir):
    return run_all_jobs(spark, empty_dir)


@parametrize_jobs
def test_matches_sql_on_small_dataset(on_given_tables, small_dir, job):
    assert_same_rows(
        on_given_tables[job].result(), run_sql(EXPECTED_SQL_BY_JOB[job], small_dir)
    )


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_hot_keys_sliced(on_odd_rows, odd_dir, job):
    assert_same_rows(
        on_odd_rows[job].result(), run_sql(EXPECTED_SQL_BY_JOB[job], odd_dir)
    )


@parametrize_jobs
def test_matches_sql_on_empty_tables(on_empty_tables, empty_dir, job):
    assert_same_rows(
        on_empty_tables[job].result(), run_sql(EXPECTED_SQL_BY_JOB[job], empty_dir)
    )
