"""File-based streaming sources and helpers to replay a stored table as a stream."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from clickspark.schema import build_ddl_schema
from clickspark.session import Limit
from clickspark.sources.folders import list_committed_dirs
from clickspark.sources.tables import write_table

REPLAY_DELIVERY_COUNT = 3


@dataclass(frozen=True)
class ParquetStreamSource:
    """A landing directory for Parquet files with the given log columns."""

    spark: SparkSession
    folder: str
    columns: Sequence[str]

    def deliver(self, df: DataFrame, name: str) -> None:
        """Write a delivery, unless one with the same name is already committed."""
        if name not in list_committed_dirs(self.spark, self.folder):
            write_table(df.select(*self.columns), f"{self.folder}/{name}")

    def stream(self, whole_deliveries: bool = False) -> DataFrame:
        """Stream incoming rows with the declared schema, in size-limited micro-batches.

        Jobs that depend on row order must set ``whole_deliveries`` to disable the size limit,
        because the files within a delivery are unordered.
        """
        reader = (
            self.spark.readStream
            if whole_deliveries
            else create_rate_limited_reader(self.spark)
        )
        reader = reader.schema(build_ddl_schema(self.columns)).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.folder)


def create_rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that limits each micro-batch to ``Limit.BATCH_BYTES``."""
    return spark.readStream.option("maxBytesPerTrigger", Limit.BATCH_BYTES.of(spark))


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query from its checkpoint until all available data is processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def split_into_deliveries(
    df: DataFrame, order_col: str, n_deliveries: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split ``df`` into named, consecutive deliveries by equal ranges of an integer column."""
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(order_col), F.max(order_col)).first()
    )
    boundaries = [
        min_value + (max_value - min_value + 1) * i // n_deliveries
        for i in range(n_deliveries + 1)
    ]
    for i, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
        yield f"delivery-{i:04d}", df.filter(col(order_col).between(start, stop - 1))


def replay_as_stream(
    df: DataFrame,
    order_col: str,
    input_dir: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    whole_deliveries: bool = False,
) -> None:
    """Replay a stored table through a streaming query, restarting it for each delivery."""
    source = ParquetStreamSource(df.sparkSession, input_dir, df.columns)
    for name, delivery_df in split_into_deliveries(
        df, order_col, REPLAY_DELIVERY_COUNT
    ):
        source.deliver(delivery_df, name)
        run_available_now(build_writer(source.stream(whole_deliveries)))
