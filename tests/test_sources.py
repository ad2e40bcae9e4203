"""Test file ingestion, staging and table storage."""

import gzip

import pytest

from clickspark.plans import (
    exploration,
    exploration_sql,
    ingest,
    ingest_sql,
    reports_sql,
)
from clickspark.session import Limit
from clickspark.sources.keyed_table import KeyedTable
from clickspark.sources.tables import create_small_df
from tests.made_up_tables import make_edge_case_tables, write_tables
from tests.support import assert_same_rows, get_final_plan, run_sql, settings

CSV_HEADER = "ip,app,device,os,channel,click_time,is_attributed"


def test_csv_profile_infers_narrowest_types(spark, small_dir):
    sample = run_sql("FROM sample_clicks", small_dir)
    rows = ingest.profile_csv_export(spark, small_dir).collect()
    profile = {row.column_name: row for row in rows}
    assert list(profile) == sample.column_names
    for name, row in profile.items():
        values = sample[name].drop_null().to_pylist()
        integer_type = (
            "bigint" if "time" not in name and max(values) >= 2**31 else "int"
        )
        assert row.data_type == ("timestamp_ntz" if "time" in name else integer_type)
        assert (row.non_null, row.total_rows) == (len(values), sample.num_rows)


def test_exploration_writes_all_reports(spark, tmp_path):
    clicks = make_edge_case_tables()["sample_clicks"]
    downloads = [click for click in clicks if click["is_attributed"] == 1]
    (tmp_path / "downloads").mkdir()
    clicks_dir = write_tables(tmp_path, train_clicks=clicks, sample_clicks=clicks)
    downloads_dir = write_tables(tmp_path / "downloads", train_clicks=downloads)
    exploration.explore_click_log(spark, clicks_dir, out=str(tmp_path))

    summary_queries = {
        "timestamps": reports_sql.TIMESTAMP_SUMMARY,
        "columns": reports_sql.TABLE_PROFILE,
        "categories": reports_sql.CATEGORY_SUMMARY,
    }
    count_sql = "SELECT {0}, count(*) AS n_clicks FROM train_clicks WHERE {0} IS NOT NULL GROUP BY {0}"
    report_queries = summary_queries | {
        "delay": reports_sql.DELAY_SUMMARY,
        "class_balance": reports_sql.CLASS_BALANCE,
        "clicks_per_app": count_sql.format("app"),
        "clicks_per_ip": count_sql.format("ip"),
        "attribution_timeline": reports_sql.ATTRIBUTION_TIMELINE,
        "first_downloads": reports_sql.FIRST_DOWNLOADS,
    }
    expected = {name: run_sql(sql, clicks_dir) for name, sql in report_queries.items()}
    expected |= {
        f"download_{name}": run_sql(sql, downloads_dir)
        for name, sql in summary_queries.items()
    }
    for name, expected_table in expected.items():
        report_df = spark.read.parquet(str(tmp_path / "reports" / name))
        assert_same_rows(report_df.select(*expected_table.column_names), expected_table)


@pytest.mark.parametrize(
    "job, sql",
    [
        (ingest.stage_click_files, ingest_sql.STAGED_RECORDS),
        (exploration.explore_click_log, exploration_sql.COMBINED_REPORTS),
    ],
    ids=["staging", "exploration"],
)
def test_rerun_overwrites_previous_output(
    spark, small_dir, odd_dir, tmp_path, job, sql
):
    job(spark, odd_dir, out=str(tmp_path))
    assert_same_rows(job(spark, small_dir, out=str(tmp_path)), run_sql(sql, small_dir))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), ["key"], max_changes=2)


def create_key_value_df(spark, values):
    return create_small_df(spark, values.items(), "key int, value string")


def test_upserts_match_dict_reference_across_compaction(spark, table, tmp_path):
    snapshots = [{}]
    for version in range(6):
        updates = {version: "new", 0: f"version {version}", version // 2 + 1: None}
        table.upsert(create_key_value_df(spark, updates))
        snapshots.append(snapshots[-1] | updates)
        assert sorted(table.read().collect()) == sorted(snapshots[-1].items())
    assert dict(table.read(before=3).collect()) == snapshots[3]
    assert len(list((tmp_path / "table" / "data").iterdir())) > 6


def test_small_upsert_is_merged_on_read_without_shuffling_base(spark, table, tmp_path):
    base_rows = dict.fromkeys(range(800), "old")
    table.create(create_key_value_df(spark, base_rows))
    table.upsert(create_key_value_df(spark, {5: "new"}))
    assert len(list((tmp_path / "table").glob("data/*01-*/*=*"))) == 1
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(table.read())
    # The only shuffle deduplicates the changes, keeping the latest per key.
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan
    assert dict(table.read().collect()) == base_rows | {5: "new"}
    bucket_rows = dict(table.read(near=create_key_value_df(spark, {5: None})).collect())
    assert bucket_rows[5] == "new" and len(bucket_rows) < 200


def test_upsert_over_broadcast_limit_rewrites_only_affected_buckets(spark, table):
    table.create(create_key_value_df(spark, dict.fromkeys(range(800), "old")))
    with settings(spark, {Limit.BROADCAST_ROWS: 0}):
        table.upsert(create_key_value_df(spark, {5: "new"}))
    versions = [path.split("/data/")[1][:12] for path in table.read().inputFiles()]
    assert sorted(map(int, versions)) == [0] * 7 + [1]
    assert "Join" not in get_final_plan(table.read())


def test_bucket_count_grows_with_table_size(spark, table):
    with settings(spark, {Limit.BUCKET_ROWS: 25}):
        table.upsert(create_key_value_df(spark, {0: "first"}))
        table.upsert(create_key_value_df(spark, dict.fromkeys(range(1, 800), "later")))
    assert len(table.read().inputFiles()) == 32 and table.read().count() == 800
    assert (
        table.read(near=create_key_value_df(spark, {0: None}))
        .filter("key = 0")
        .first()
        .value
        == "first"
    )


def test_upsert_skips_already_committed_version(spark, table):
    assert table.upsert(create_key_value_df(spark, {1: "first"}), version=0)
    assert not table.upsert(create_key_value_df(spark, {1: "again"}), version=0)
    assert table.read().collect() == [(1, "first")]


def test_uncommitted_version_is_ignored(spark, table, tmp_path):
    table.create(create_key_value_df(spark, {1: "old"}))
    table.upsert(create_key_value_df(spark, {1: "lost", 2: "lost"}))
    max((tmp_path / "table").glob("versions/*.json")).unlink()
    assert table.read().collect() == [(1, "old")]
    table.upsert(create_key_value_df(spark, {1: "new"}), version=1)
    assert table.read().collect() == [(1, "new")]
