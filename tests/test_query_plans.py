"""Test the physical plan properties that the jobs rely on at scale."""

from pyspark.sql.functions import col, when

from clickspark.operators import baselines
from clickspark.operators.ordering import top_n_per_group
from clickspark.operators.splits import add_folds
from clickspark.plans import features, reports
from clickspark.sources.dated_log import PartitionedClickLog
from tests.support import get_final_plan


def test_conversion_report_prunes_columns_and_avoids_global_sort(spark, small_dir):
    plan = get_final_plan(reports.conversion_by_ip(spark, small_dir))
    assert "ReadSchema: struct<ip:bigint,is_attributed:int>" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_download_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(is_attributed,1)" in get_final_plan(
        reports.attributed_preview(spark, small_dir)
    )


def test_top_n_applies_group_limit_before_shuffle(odd_clicks):
    plan = get_final_plan(top_n_per_group(odd_clicks, ["ip"], ["row_no"], 2))
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_category_encoding_does_not_shuffle_test_clicks(spark, small_dir):
    assert "hashpartitioning" not in get_final_plan(
        features.encode_categories(spark, small_dir)
    )


def test_folds_are_assigned_without_shuffle(odd_clicks, tiny_limits):
    assert "Exchange" not in get_final_plan(add_folds(odd_clicks, fold=5))


def test_date_filter_prunes_partitions(spark, odd_clicks, tmp_path):
    click_log = PartitionedClickLog(spark, str(tmp_path / "log"))
    click_log.load(odd_clicks, "train")
    plan = get_final_plan(click_log.read().filter(col("click_date") == "2024-03-31"))
    assert "PartitionFilters: [isnotnull(click_date" in plan


def test_hierarchical_rates_do_not_expand_rows_per_round(spark):
    row_id = col("id")
    app = when(row_id < 60, 0).otherwise(row_id).alias("app")
    label = (row_id % 4 == 0).cast("int").alias("is_attributed")
    clicks = spark.range(100).select(app, (row_id % 2).alias("os"), label)
    counts_df = baselines.hierarchical_rates(clicks, clicks, ["app", "os"], min_rows=20)
    assert "Expand" not in get_final_plan(counts_df)
    last_round_df = counts_df.filter(
        "round_no = 2 AND side = 'valid' AND positives + negatives > 0"
    )
    actual = sorted(last_round_df.select("score", "positives", "negatives").collect())
    assert actual == [(0, 0, 30), (0.25, 10, 30), (0.5, 15, 15)]
