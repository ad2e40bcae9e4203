"""Test group feature values on a small, hand-checkable click log, and their query plans."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from clickspark.operators.features import (
    ALL_FEATURE_COLUMNS,
    GROUP_FEATURES,
    POINT_IN_TIME_FEATURES,
    add_features,
    build_feature_table,
    downcast_features,
)
from clickspark.schema import ID_COLUMNS, build_ddl_schema
from clickspark.session import Limit
from clickspark.sources.tables import create_small_df
from clickspark.workspace import materialize
from tests.support import assert_same_rows, get_final_plan, settings

# Row 7 is out of order (earliest click, late in the file); row 8 is the only row in its groups.
SAMPLE_CLICKS = [
    (0, 1, 10, 1, 5, 100, datetime(2024, 1, 1, 0, 30)),
    (1, 1, 10, 1, 5, 100, datetime(2024, 1, 1, 1, 30)),
    (2, 1, 10, 1, 6, 101, datetime(2024, 1, 1, 1, 45)),
    (3, 1, 11, 2, 5, 100, datetime(2024, 1, 1, 2, 30)),
    (4, 2, 10, 1, 5, 102, datetime(2024, 1, 1, 2, 30, 1)),
    (5, 2, 10, 1, 5, 102, datetime(2024, 1, 1, 2, 30, 1)),
    (6, 1, 10, 1, 5, 100, datetime(2024, 1, 2, 23, 30)),
    (7, 1, 11, 1, 5, 101, datetime(2024, 1, 1, 0, 10)),
    (8, 3, 12, 1, 7, 100, datetime(2024, 1, 2, 5, 29, 59)),
]
EXPECTED_FEATURES = {
    "x_channel": [2, 2, 2, 2, 1, 1, 2, 2, 1],
    "x_appc": [0, 1, 0, 0, 0, 1, 2, 3, 0],
    "x_hour": [3, 3, 3, 3, 1, 1, 1, 3, 1],
    "x_app": [2, 2, 2, 2, 1, 1, 2, 2, 1],
    "x_os": [2, 2, 2, 1, 1, 1, 2, 1, 1],
    "x_device": [2, 2, 2, 2, 1, 1, 2, 2, 1],
    "x_channelu": [3, 3, 3, 2, 3, 3, 3, 2, 1],
    "x_osc": [0, 1, 2, 3, 0, 1, 4, 5, 0],
    "x_appu": [2, 2, 1, 1, 1, 1, 2, 2, 1],
    "ip_totcount": [2, 2, 2, 1, 2, 2, 1, 2, 1],
    "ipapp_count": [4, 4, 4, 2, 2, 2, 4, 2, 1],
    "ipappos_count": [3, 3, 1, 2, 2, 2, 3, 2, 1],
    "ip_totchan_count": [1, 1, 0.5, 1, 0, 0, None, 0.5, None],
    "ipappos_var": [169, 169, None, 2, 0, 0, 169, 2, None],
    "ipappchannelvar_day": [1 / 3, 1 / 3, None, None, 0, 0, 1 / 3, None, None],
    "ipappchannelmean_hour": [8, 8, 1, 2, 2, 2, 8, 0, 5],
}


def test_builds_expected_features_for_unlabelled_clicks(spark):
    clicks_df = create_small_df(
        spark, SAMPLE_CLICKS, build_ddl_schema(["row_no", *ID_COLUMNS, "click_time"])
    )
    table = build_feature_table(clicks_df).toArrow().sort_by("row_no")
    assert table.column_names == ["row_no", *ALL_FEATURE_COLUMNS]
    assert table.select(list(EXPECTED_FEATURES)).to_pydict() == EXPECTED_FEATURES


def test_counts_overflow_only_when_downcast(odd_clicks):
    single_ip_df = odd_clicks.withColumns({"ip": lit(1), "app": F.hash("row_no")})
    features_df = build_feature_table(single_ip_df)
    assert features_df.select("x_app").distinct().collect() == [(1500,)]
    assert downcast_features(features_df).select("x_app").distinct().collect() == [
        (1500 % 256,)
    ]


def test_point_in_time_features_do_not_leak_future_clicks(odd_clicks):
    before_cutoff = col("row_no") < 2**60 + 31 * 5000
    assert_same_rows(
        add_features(odd_clicks, POINT_IN_TIME_FEATURES).filter(before_cutoff),
        add_features(odd_clicks.filter(before_cutoff), POINT_IN_TIME_FEATURES),
    )


def test_feature_plan_has_one_shuffle_and_no_python_udfs(odd_clicks):
    plan = get_final_plan(build_feature_table(odd_clicks))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "features, scans", [(GROUP_FEATURES, 4), (POINT_IN_TIME_FEATURES, 5)]
)
def test_scan_count_is_bounded_with_skewed_keys(spark, odd_clicks, features, scans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with settings(spark, {Limit.SLICE_ROWS: 25}):
        add_features(
            odd_clicks.mapInArrow(count_rows, odd_clicks.schema), features
        ).collect()
    assert rows_read.value == scans * 1500


@pytest.mark.parametrize(
    "features", [GROUP_FEATURES, POINT_IN_TIME_FEATURES], ids=["all", "past"]
)
@pytest.mark.parametrize("ip", [1, None])
def test_single_hot_ip_is_split_across_partitions(
    spark, odd_clicks, tiny_limits, features, ip
):
    clicks_df = materialize(odd_clicks.withColumn("ip", lit(ip).cast("bigint")))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        partition_ids_df = add_features(clicks_df, features).select(
            spark_partition_id().alias("task")
        )
        partition_sizes = [
            row[1] for row in partition_ids_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 1500
    assert max(partition_sizes) < 0.6 * 1500
