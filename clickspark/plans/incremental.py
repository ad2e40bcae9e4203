"""Jobs that incrementally update tables as clicks, files and corrections arrive.

The streaming jobs replay a stored table in several batches. They stop after each batch and
restart from their checkpoint, as a scheduled job would. All jobs resume from the state in the
given ``out`` directory, and reject a directory that was initialised with different input.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from clickspark.functions.clicks import is_download
from clickspark.ml import presets, steps
from clickspark.ml.model import TreeEnsemble
from clickspark.operators.conversion import hourly_conversion
from clickspark.operators.corrections import with_null_update_no
from clickspark.operators.features import add_time_parts, build_feature_table
from clickspark.sources.delivered_files import PATH_TABLE, export_lines
from clickspark.sources.folders import list_committed_dirs
from clickspark.sources.keyed_table import KeyedTable
from clickspark.sources.resumable import resumable_folder
from clickspark.sources.staging import StagingArea
from clickspark.sources.tables import read_table
from clickspark.streaming import counters, maintenance
from clickspark.streaming.deliveries import stage_new_files
from clickspark.streaming.inbox import (
    REPLAY_DELIVERY_COUNT,
    run_available_now,
    split_into_deliveries,
    replay_as_stream,
)
from clickspark.streaming.sinks import (
    create_append_writer,
    for_each_batch,
    create_upsert_writer,
)


def stream_hourly_conversion(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the hourly click counts and conversion rates."""
    return _maintain_streaming_aggregate(
        spark, data_dir, out, hourly_conversion, ["click_rnd"]
    )


def stream_ip_hour_clicks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update hourly click counts per IP to detect click flooding as it happens."""
    return _maintain_streaming_aggregate(
        spark, data_dir, out, counters.ip_hour_clicks, ["ip", "day", "hour"]
    )


def stream_ip_distinct_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the exact distinct counts of channels, apps and devices per IP."""
    return _maintain_streaming_aggregate(
        spark, data_dir, out, counters.ip_distinct_counts, ["ip"]
    )


def stream_running_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute running counts for incoming clicks, persisting the counter state across batches."""
    out = resumable_folder(spark, out, data_dir, "train_clicks")
    state_table = KeyedTable(spark, f"{out}/counters", ["group"])
    process_batch = partial(counters.number_batch, state_table, f"{out}/result")
    build_writer = partial(
        for_each_batch, action=process_batch, checkpoint=f"{out}/checkpoint"
    )
    clicks = read_table(spark, data_dir, "train_clicks")
    replay_as_stream(
        clicks, "row_no", f"{out}/inbox", build_writer, whole_deliveries=True
    )
    return spark.read.parquet(f"{out}/result").select("row_no", "x_osc", "x_appc")


def stream_score_clicks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score incoming test clicks with a saved model that uses only row-level features."""
    out = resumable_folder(spark, out, data_dir, "train_clicks", "test_clicks")
    if "model" not in list_committed_dirs(spark, out):
        train_df = read_table(spark, data_dir, "train_clicks")
        steps.fit_base_model(train_df, presets.GRADIENT_BOOSTING, out)

    def build_writer(clicks: DataFrame) -> DataStreamWriter:
        scored_df = TreeEnsemble.load(spark, f"{out}/model").transform(
            add_time_parts(clicks)
        )
        scores = scored_df.select("click_id", "app", "probability")
        return create_append_writer(scores, f"{out}/result", f"{out}/checkpoint")

    replay_as_stream(
        read_table(spark, data_dir, "test_clicks"),
        "click_id",
        f"{out}/inbox",
        build_writer,
    )
    return spark.read.parquet(f"{out}/result")


def stream_stage_click_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage CSV files as they arrive and report the accepted and rejected records per file."""
    out = resumable_folder(spark, out, data_dir, "click_csv_lines")
    inbox_dir = f"{out}/inbox"
    staging = StagingArea(spark, f"{out}/staged")
    lines = read_table(spark, data_dir, "click_csv_lines").withColumn(
        "turn", F.hash("file_path")
    )
    for batch_name, batch_df in split_into_deliveries(
        lines, "turn", REPLAY_DELIVERY_COUNT
    ):
        if not list_committed_dirs(spark, f"{inbox_dir}/{batch_name}/{PATH_TABLE}"):
            export_lines(batch_df.drop("turn"), f"{inbox_dir}/{batch_name}")
        run_available_now(stage_new_files(inbox_dir, staging, f"{out}/checkpoint"))
    all_records = staging.records().unionByName(
        staging.quarantine(), allowMissingColumns=True
    )
    return all_records.groupBy("file_path").agg(
        count_if(col("reason").isNull()).alias("accepted"),
        count("reason").alias("rejected"),
        count_if(is_download()).alias("downloads"),
        F.min("click_time").alias("first_click"),
        F.max("click_time").alias("last_click"),
    )


def stream_corrected_conversion(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update click counts and conversion rates per dimension value from a stream of corrections."""
    out = resumable_folder(spark, out, data_dir, "train_clicks", "click_updates")
    conversion = maintenance.CorrectedConversion.at(spark, out)
    conversion.create(read_table(spark, data_dir, "train_clicks"))
    build_writer = partial(
        for_each_batch, action=conversion.apply, checkpoint=f"{out}/checkpoint"
    )
    replay_as_stream(
        read_table(spark, data_dir, "click_updates"),
        "update_no",
        f"{out}/inbox",
        build_writer,
    )
    return conversion.report()


def upsert_click_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the training log, then upsert the late and corrected clicks in two batches."""
    out = resumable_folder(spark, out, data_dir, "train_clicks", "click_updates")
    clicks = read_table(spark, data_dir, "train_clicks")
    click_log = KeyedTable(spark, f"{out}/click_log", ["row_no"])
    click_log.create(with_null_update_no(clicks), clicks.count())
    for _, updates in split_into_deliveries(
        read_table(spark, data_dir, "click_updates"), "update_no", 2
    ):
        maintenance.merge_updates(click_log, updates)
    return click_log.read()


def refresh_click_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the feature table, then recompute the updated clicks and any others they affect."""
    out = resumable_folder(spark, out, data_dir, "train_clicks", "click_updates")
    clicks = read_table(spark, data_dir, "train_clicks")
    feature_table = KeyedTable(spark, f"{out}/current_features", ["row_no"])
    feature_table.create(
        with_null_update_no(build_feature_table(clicks)), clicks.count()
    )
    maintenance.refresh_features(
        feature_table, read_table(spark, data_dir, "click_updates")
    )
    return feature_table.read().drop("update_no")


def _maintain_streaming_aggregate(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    out = resumable_folder(spark, out, data_dir, "train_clicks")
    result_table = KeyedTable(spark, f"{out}/result", keys)

    def build_writer(clicks: DataFrame) -> DataStreamWriter:
        return create_upsert_writer(
            aggregate(clicks), result_table, f"{out}/checkpoint"
        )

    replay_as_stream(
        read_table(spark, data_dir, "train_clicks"),
        "row_no",
        f"{out}/inbox",
        build_writer,
    )
    return result_table.read()
