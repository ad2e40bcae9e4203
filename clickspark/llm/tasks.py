"""Helpers for passing size-bounded Arrow batches to an operator's Python workers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickspark.llm.arrays import slices_by_size, run_offsets
from clickspark.session import add_package_to_worker_path

RecordBatches = Iterable[pa.RecordBatch]
ColumnBatches = Iterator[Sequence]

_CHUNK_BYTES = 1 << 21
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Make this package importable on workers and cap the Arrow batch size if it is not set.

    Spark's default suits narrow rows. With text columns, each task would hold several copies of a
    batch that large, all of them off-heap.
    """
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * _CHUNK_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[RecordBatches], ColumnBatches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield batches as columns in ``schema`` order."""
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: RecordBatches) -> RecordBatches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(c, dtype)
                for c, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def chunks(
    batches: RecordBatches, column: str, max_bytes: int = _CHUNK_BYTES
) -> RecordBatches:
    """Split batches so ``column`` holds at most ``max_bytes``. Larger values are yielded alone."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def coalesce_chunks(
    batches: RecordBatches, column: str, max_bytes: int, most_rows: int
) -> RecordBatches:
    """Like ``chunks``, but fill each chunk across batches, up to ``max_bytes`` or ``most_rows``."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(chunk := next(chunks([buffer[:most_rows]], column, max_bytes))) < len(
            buffer
        ):
            yield chunk
            buffer = buffer[len(chunk) :]
    if buffer is not None:
        yield buffer


def group_batches(batches: RecordBatches, key: str) -> RecordBatches:
    """Yield one batch per run of equal ``key`` values. The caller must bound the run length."""
    buffer: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in pairwise(run_offsets(keys).tolist()):
            if buffer and keys[start] != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            current_key = keys[start]
            buffer.append(batch[start:stop])
    if buffer:
        yield pa.concat_batches(buffer)
