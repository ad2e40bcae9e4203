"""Test that larger inputs get more tasks, not larger ones, even with low session parallelism."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, spark_partition_id

from clickspark.operators import ordering
from clickspark.operators.features import (
    IP_FEATURES,
    add_features,
    get_features_by_measure,
)
from clickspark.operators.group_stats import Measure
from clickspark.plans import features, reports, reports_sql
from clickspark.session import Limit
from clickspark.workspace import materialize
from tests.support import assert_same_rows, get_final_plan, run_sql, settings

FEATURE_JOBS = [
    features.past_only_features,
    features.click_feature_table,
    features.narrow_feature_table,
    features.conversion_by_feature_band,
    features.test_features_with_history,
    features.narrow_count_overflow,
    features.time_spread_features,
    features.distinct_count_features,
    features.running_count_features,
]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {"spark.clickspark.taskRows": 100}):
        yield


def max_shuffle_partitions(key: str, plan: str) -> int:
    partition_counts = re.findall(
        rf"hashpartitioning\({key}#[^)]*?(\d+)\), REPARTITION_BY_NUM", plan
    )
    return max(map(int, partition_counts), default=0)


def test_slice_size_is_capped_at_task_size(spark):
    with settings(spark, {"spark.clickspark.sliceRows": 25}):
        assert [ordering.get_rows_per_slice(spark, n) for n in (10**4, 10**6)] == [
            100,
            100,
        ]


@pytest.mark.parametrize("job", FEATURE_JOBS, ids=lambda job: job.__name__)
def test_group_feature_partitions_scale_with_row_count(
    spark, odd_dir, capsys, monkeypatch, job
):
    monkeypatch.setattr(features, "write_table", lambda df, path: df)
    job(spark, odd_dir).explain()
    assert max_shuffle_partitions("ip", capsys.readouterr().out) >= 15


def test_running_sum_partitions_scale_with_row_count(spark, tiny_limits):
    sums_df = ordering.add_running_sums(spark.range(2000), [], ["id"], seen=lit(1))
    assert max_shuffle_partitions(ordering.SLICE_COL, get_final_plan(sums_df)) == 20
    assert sorted(sums_df.collect()) == [(i, i + 1, 2000) for i in range(2000)]


def test_ip_profile_partitions_scale_with_row_count(spark, odd_dir, tiny_limits):
    profiles_df = reports.ip_behaviour_profile(spark, odd_dir)
    assert max_shuffle_partitions("ip", get_final_plan(profiles_df)) > 10
    assert_same_rows(profiles_df, run_sql(reports_sql.IP_PROFILES, odd_dir))


def test_hot_ip_slices_use_separate_partitions(spark, odd_clicks):
    with settings(spark, {Limit.SLICE_ROWS: 30, Limit.TASK_ROWS: 30}):
        features_df = add_features(odd_clicks.withColumn("ip", col("row_no") % 1))
        partition_sizes = (
            features_df.groupBy(spark_partition_id()).agg(count("x_osc")).collect()
        )
    assert [size for _, size in partition_sizes] == [30] * 50


@pytest.mark.parametrize(
    "job",
    [
        features.click_feature_table,
        features.narrow_feature_table,
        features.feature_drift_report,
        features.conversion_by_feature_band,
        features.test_features_with_history,
        features.narrow_count_overflow,
        features.time_spread_features,
        features.distinct_count_features,
        features.running_count_features,
    ],
    ids=lambda job: job.__name__,
)
def test_slices_are_repartitioned_by_id(spark, odd_dir, capsys, monkeypatch, job):
    monkeypatch.setattr(features, "write_table", lambda df, path: df)
    monkeypatch.setattr(
        features.feature_checks, "drift", lambda train_df, *args: train_df
    )
    with settings(spark, {Limit.SLICE_ROWS: 25}):
        job(spark, odd_dir).explain()
    window_plan, id_exchange, _ = capsys.readouterr().out.partition(
        "Exchange shufflepartitionidpassthrough"
    )
    assert id_exchange and "hashpartitioning(ip#" not in window_plan


def test_ips_just_below_slice_size_do_not_skew_partitions(spark, odd_clicks):
    row_number = F.row_number().over(Window.orderBy("row_no"))
    clicks = materialize(odd_clicks.withColumn("ip", row_number.cast("bigint") % 60))
    with settings(spark, {Limit.SLICE_ROWS: 30, Limit.TASK_ROWS: 30}):
        features_df = add_features(clicks, get_features_by_measure(Measure.OTHER_ROWS))
        partitions = (
            features_df.groupBy(spark_partition_id())
            .agg(collect_list("x_osc"))
            .collect()
        )
    assert max(len(counts) for _, counts in partitions) == 30
    assert sorted(n for _, counts in partitions for n in counts) == sorted(
        [*range(25)] * 60
    )


def test_hot_ip_group_partitions_scale_with_row_count(spark, odd_clicks, capsys):
    clicks = materialize(odd_clicks.withColumn("ip", col("row_no") % 1))
    with settings(spark, {Limit.SLICE_ROWS: 25}):
        add_features(clicks, IP_FEATURES).explain()
    plan = capsys.readouterr().out
    assert (
        "ENSURE_REQUIREMENTS" not in plan and max_shuffle_partitions("stat", plan) > 10
    )


@pytest.mark.parametrize(
    "name",
    [
        "narrow_feature_table",
        "feature_drift_report",
        "conversion_by_feature_band",
        "test_features_with_history",
        "narrow_count_overflow",
        "time_spread_features",
        "distinct_count_features",
        "running_count_features",
    ],
)
def test_hot_ip_aggregation_partitions_scale_with_row_count(
    spark, odd_dir, capsys, monkeypatch, name
):
    monkeypatch.setattr(
        features.feature_checks, "drift", lambda train_df, *args: train_df
    )
    with settings(spark, {Limit.SLICE_ROWS: 25, Limit.TASK_ROWS: 25}):
        getattr(features, name)(spark, odd_dir).explain()
    assert max_shuffle_partitions("stat", capsys.readouterr().out) > 10
