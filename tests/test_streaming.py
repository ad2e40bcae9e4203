"""Test that streams and merges stay correct after crashes, replays and out-of-order input."""

import itertools

import pytest
from pyspark.sql.functions import col

from clickspark.ml.model import TreeEnsemble
from clickspark.operators.corrections import with_null_update_no
from clickspark.operators.features import add_time_parts, build_feature_table
from clickspark.plans import features_sql, incremental, incremental_sql
from clickspark.plans.catalog import JOBS
from clickspark.schema import LOG_COLUMNS, UPDATE_COLUMNS, build_ddl_schema
from clickspark.session import Limit
from clickspark.sources.keyed_table import KeyedTable
from clickspark.sources.tables import read_table, create_small_df
from clickspark.streaming import counters, maintenance
from clickspark.streaming.inbox import ParquetStreamSource, run_available_now
from clickspark.streaming.sinks import for_each_batch
from clickspark.workspace import run_concurrently
from tests.made_up_tables import make_edge_case_tables, write_tables
from tests.support import assert_same_rows, get_final_plan, run_sql, settings

INCREMENTAL_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == incremental.__name__
]

# Each entry is (job, expected SQL, write method, number of calls to that method before the crash).
CRASH_SCENARIOS = [
    (
        incremental.stream_ip_distinct_counts,
        incremental_sql.IP_DISTINCT_COUNTS,
        "upsert",
        2,
    ),
    (incremental.stream_running_counts, features_sql.RUNNING_COUNTS, "upsert", 2),
    (
        incremental.stream_corrected_conversion,
        incremental_sql.CORRECTED_CONVERSION,
        "upsert",
        5,
    ),
    (incremental.stream_stage_click_files, incremental_sql.RECORDS_PER_FILE, "load", 2),
]


def test_state_store_uses_rocksdb(spark):
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_backlog_is_processed_in_bounded_micro_batches(spark, odd_clicks, tmp_path):
    source = ParquetStreamSource(spark, str(tmp_path / "inbox"), LOG_COLUMNS)
    batch_sizes = []
    source.deliver(odd_clicks.repartition(3), "backlog")
    with settings(spark, {Limit.BATCH_BYTES: 1}):
        stream_df = source.stream()
        checkpoint_dir = str(tmp_path / "checkpoint")
    run_available_now(
        for_each_batch(
            stream_df, lambda df, _: batch_sizes.append(df.count()), checkpoint_dir
        )
    )
    assert batch_sizes == [500, 500, 500]


@pytest.fixture(scope="module")
def finished_runs(spark, tmp_path_factory):
    """Run each incremental job on a subset of the edge-case tables and return the output root."""
    root_dir = tmp_path_factory.mktemp("reruns")
    data_dir = write_tables(
        root_dir, **{name: rows[:40] for name, rows in make_edge_case_tables().items()}
    )
    run_concurrently(
        spark,
        lambda name: JOBS[name](spark, data_dir, f"{root_dir}/{name}"),
        INCREMENTAL_JOBS,
    )
    return root_dir


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_rerun_with_changed_input_is_rejected(spark, odd_dir, finished_runs, name):
    with pytest.raises(ValueError, match="other input"):
        JOBS[name](spark, odd_dir, f"{finished_runs}/{name}")


def test_streaming_scores_match_saved_model(spark, odd_dir, tmp_path):
    incremental.stream_score_clicks(spark, odd_dir, out=str(tmp_path))
    after_restart_df = incremental.stream_score_clicks(
        spark, odd_dir, out=str(tmp_path)
    )
    model = TreeEnsemble.load(spark, str(tmp_path / "model"))
    expected_df = model.transform(
        add_time_parts(read_table(spark, odd_dir, "test_clicks"))
    )
    assert_same_rows(
        after_restart_df, expected_df.select("click_id", "app", "probability")
    )


def test_stale_update_does_not_overwrite_newer_update(
    spark, odd_dir, odd_clicks, tmp_path
):
    click_log = KeyedTable(spark, str(tmp_path / "log"), ["row_no"])
    click_log.create(with_null_update_no(odd_clicks))
    updates_df = read_table(spark, odd_dir, "click_updates")
    is_newer = col("update_no") > 300
    for batch_filter in (is_newer, ~is_newer, ~is_newer):
        maintenance.merge_updates(click_log, updates_df.filter(batch_filter))
    assert_same_rows(click_log.read(), run_sql(incremental_sql.CORRECTED_LOG, odd_dir))


def test_refresh_rewrites_only_affected_clicks(spark, tmp_path):
    def make_click(row_no, ip, app, channel):
        return row_no, ip, app, 0, 0, channel, None, None, 0

    # The update moves click 1 from IP 10 to IP 20 and gives app 1 a second channel.
    other_clicks = [
        make_click(2, 10, 2, 5),
        make_click(3, 20, 2, 5),
        make_click(4, 30, 1, 5),
        make_click(5, 40, 2, 5),
    ]
    before_df, after_df = (
        create_small_df(
            spark, [first_click, *other_clicks], build_ddl_schema(LOG_COLUMNS)
        )
        for first_click in (make_click(1, 10, 1, 5), make_click(1, 20, 1, 6))
    )
    update_df = create_small_df(
        spark, [(9, *make_click(1, 20, 1, 6))], build_ddl_schema(UPDATE_COLUMNS)
    )
    table = KeyedTable(
        spark, str(tmp_path / "features"), ["row_no"], max_change_share=9
    )
    table.create(with_null_update_no(build_feature_table(before_df)))
    for _ in range(2):
        maintenance.refresh_features(table, update_df)

    assert_same_rows(table.read().drop("update_no"), build_feature_table(after_df))
    keys_per_version = [
        sorted(
            row[0]
            for row in spark.read.schema("row_no long")
            .parquet(str(version_dir))
            .collect()
        )
        for version_dir in sorted((tmp_path / "features" / "data").iterdir())[1:]
    ]
    assert keys_per_version == [[1, 2, 3, 4], []]


def test_large_refresh_writes_each_click_once(spark, odd_dir, odd_clicks, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["row_no"])
    with settings(spark, {Limit.BROADCAST_ROWS: 30, "spark.clickspark.taskRows": 500}):
        table.create(
            with_null_update_no(build_feature_table(odd_clicks)), odd_clicks.count()
        )
        maintenance.refresh_features(table, read_table(spark, odd_dir, "click_updates"))
    assert len(list((tmp_path / "data").iterdir())) == 2
    expected = run_sql(incremental_sql.CORRECTED_FEATURE_TABLE, odd_dir)
    assert_same_rows(table.read().drop("update_no"), expected)


def test_stored_counters_are_applied_without_join(spark, tmp_path, monkeypatch):
    counter_table = KeyedTable(spark, str(tmp_path), ["group"])
    written_dfs = []
    monkeypatch.setattr(
        counters, "write_table", lambda df, path: written_dfs.append(df)
    )
    first_batch = [(1, -7, 1, 2), (2, -7, 1, None), (3, None, 1, 2)]
    second_batch = [
        (7, -7, 1, 2),
        (4, -7, 1, 2),
        (5, None, 1, 2),
        (6, -7, None, 2),
        (8, 9, 1, 2),
    ]
    for batch_id, rows in enumerate([first_batch, second_batch]):
        clicks = create_small_df(
            spark, rows, build_ddl_schema(["row_no", "ip", "device", "os"])
        )
        counters.number_batch(counter_table, str(tmp_path), clicks, batch_id)
    assert "Join" not in get_final_plan(written_dfs[1])
    expected = [(4, 2, 1), (5, None, None), (6, 3, None), (7, 4, 2), (8, 0, 0)]
    assert (
        sorted(written_dfs[1].select("row_no", "x_osc", "x_appc").collect()) == expected
    )
