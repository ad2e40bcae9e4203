"""Streaming table sinks with exactly-once semantics across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clickspark.sources.keyed_table import KeyedTable


def for_each_batch(
    stream: DataFrame, action: Callable[[DataFrame, int], None], checkpoint: str
) -> DataStreamWriter:
    """Pass each micro-batch and its ID to ``action``, which must be idempotent to allow replays."""
    return stream.writeStream.foreachBatch(action).option(
        "checkpointLocation", checkpoint
    )


def create_upsert_writer(
    aggregates: DataFrame, table: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Create a writer that upserts the aggregates updated by each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, version=batch_id):
            # A replayed batch must still be computed, or Spark would not commit its state.
            batch_df.write.format("noop").mode("append").save()

    return for_each_batch(aggregates, upsert_batch, checkpoint).outputMode("update")


def create_append_writer(
    stream: DataFrame, path: str, checkpoint: str
) -> DataStreamWriter:
    """Create a writer that appends rows to a Parquet table."""
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint
    )
