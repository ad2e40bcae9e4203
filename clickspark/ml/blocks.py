"""Cache training rows as NumPy blocks for iterative learners.

A learner makes up to a few thousand passes over the data. On a small click log, planning a query
for each pass would cost more than the pass itself, so this is the library's only use of RDDs.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from clickspark.session import Limit, add_package_to_worker_path
from clickspark.workspace import get_shared_dir

_ROWS_PER_LARGE_TASK = 4_000_000
_MIN_ROWS_PER_RESULT = 2_500
_MERGE_FAN_IN = 32
_CHECKPOINT_INTERVAL = 8


def _add_elementwise(
    first: Sequence[np.ndarray], second: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [a + b for a, b in zip(first, second)]


def repartition_by_hash(rows: DataFrame, n_rows: int, key: str) -> DataFrame:
    """Hash-partition by a unique key and sort each partition, so task retries are deterministic."""
    n_partitions = choose_partition_count(rows.sparkSession, n_rows)
    return rows.repartition(n_partitions, key).sortWithinPartitions(key)


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of partitions to use for a table with ``n_rows`` rows.

    Large tables get partitions of bounded size, in a multiple of the core count so that no core
    idles at the end of a pass. For small tables, each extra partition shortens a pass but adds a
    result to merge, and the square root balances the two costs.
    """
    cores = spark.sparkContext.defaultParallelism
    small_table_partitions = min(cores, math.sqrt(n_rows / _MIN_ROWS_PER_RESULT))
    partitions_per_core = round(n_rows / (cores * _ROWS_PER_LARGE_TASK))
    return math.ceil(max(2, small_table_partitions, cores * partitions_per_core))


class RowBlocks:
    """A cached RDD of blocks, each built by applying ``pack_fn`` to a slice of a partition.

    Rows stay on the executors, and a pass returns only fixed-size aggregates. A lost block is
    recomputed deterministically from the last checkpoint in shared storage. If each input row
    packs several training rows, ``flatten_fn`` expands a batch into individual rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        pack_fn: Callable[[pa.Table], Any],
        flatten_fn: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    ) -> None:
        spark = rows.sparkSession
        add_package_to_worker_path(spark)
        get_shared_dir(spark)
        rows_per_block = Limit.BLOCK_ROWS.of(spark)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _rebatch(
                map(flatten_fn, batches) if flatten_fn else batches, rows_per_block
            ):
                yield pa.record_batch({"block": [pickle.dumps(pack_fn(table))]})

        blocks = rows.mapInArrow(pack_partition, "block binary").rdd.map(
            lambda row: pickle.loads(row[0])
        )
        merge_depth = math.log(max(2, blocks.getNumPartitions()), _MERGE_FAN_IN)
        self._merge_depth = math.ceil(merge_depth)
        self._versions: list[RDD] = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._updates = 0
        blocks.checkpoint()

    def total(
        self,
        map_fn: Callable[[Any], Any],
        reduce_fn: Callable[[Any, Any], Any] = _add_elementwise,
    ) -> Any:
        """Apply ``map_fn`` to every block and tree-reduce the results with ``reduce_fn``.

        By default, each result is a list of arrays, and results are summed elementwise.
        """
        partials = self._versions[-1].map(lambda block: _CompressedSums(map_fn(block)))
        total = partials.treeReduce(
            lambda a, b: _CompressedSums(reduce_fn(a.sums, b.sums)), self._merge_depth
        )
        self._release(keep=1)
        return total.sums

    def update(self, update_fn: Callable[[Any], Any]) -> None:
        """Lazily replace every block with ``update_fn(block)``, evaluated during the next pass."""
        blocks = (
            self._versions[-1]
            .map(update_fn)
            .persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )
        self._versions.append(blocks)
        self._updates += 1
        if self._updates % _CHECKPOINT_INTERVAL == 0:
            blocks.checkpoint()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._versions) > keep:
            self._versions.pop(0).unpersist()


class _CompressedSums:
    """Wrapper that compresses partial aggregates when they are serialized.

    The values are mostly 8-byte numbers with few significant bytes, so a byte shuffle groups the
    bytes by position to improve compression.
    """

    def __init__(self, sums: Any) -> None:
        self.sums = sums

    def __getstate__(self) -> tuple[bytes, int]:
        pickled = pickle.dumps(self.sums)
        words = np.frombuffer(pickled + bytes(-len(pickled) % 8), np.uint8).reshape(
            -1, 8
        )
        return pa.compress(words.T.tobytes(), "zstd", asbytes=True), words.size

    def __setstate__(self, state: tuple[bytes, int]) -> None:
        byte_planes = np.frombuffer(pa.decompress(*state, "zstd"), np.uint8).reshape(
            8, -1
        )
        self.sums = pickle.loads(np.stack(list(byte_planes), axis=1))


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer is not None and buffer.num_rows:
        yield buffer
