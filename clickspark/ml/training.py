"""The training set and base class shared by all learners."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from pathlib import Path
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from clickspark.functions.clicks import is_labelled
from clickspark.ml.binning import InputBins, encode, learn_bins
from clickspark.ml.blocks import RowBlocks, repartition_by_hash, choose_partition_count
from clickspark.ml.model import TreeEnsemble
from clickspark.ml.trees import Tree
from clickspark.operators.splits import add_folds
from clickspark.schema import BASE_FEATURE_COLUMNS, LABEL
from clickspark.session import add_package_to_worker_path
from clickspark.sources.folders import get_absolute_path, full_address, scratch_folder
from clickspark.workspace import get_shared_dir

NO_FOLD = -1

_BUNDLE_SCHEMA = "task int, first bigint, records binary"


class Block(NamedTuple):
    """A block of training rows. ``tickets`` holds the row key hashes used for sampling."""

    codes: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    tickets: np.ndarray


class _MappedBlock(Block):
    """A memory-mapped block. Spark caches and serializes only its ``address``."""

    address: tuple[str, int, int]

    def __reduce__(self) -> tuple:
        return _memory_map_block, self.address


@dataclass(frozen=True)
class TrainingSet:
    """All clicks labelled 0 or 1, with their unique ``key``, features, label and ``fold``."""

    rows: DataFrame
    n_rows: int
    n_folds: int
    key: str
    bins: tuple[InputBins, ...]

    @classmethod
    def of(
        cls,
        clicks: DataFrame,
        feature_cols: Sequence[str] = BASE_FEATURE_COLUMNS,
        categories: Sequence[str] = (),
        folds: int | None = None,
        key: str = "row_no",
    ) -> "TrainingSet":
        """Prepare clicks for training. Features not in ``categories`` are treated as numeric.

        ``clicks`` is scanned several times, so materialize a feature table before passing it.
        """
        rows = clicks.filter(is_labelled()).select(key, *feature_cols, LABEL)
        rows = (
            add_folds(rows, key, fold=folds)
            if folds
            else rows.withColumn("fold", lit(0))
        )
        n_rows = rows.count()
        if not n_rows:
            raise ValueError("There are no clicks labelled 0 or 1 to train on")
        bins = learn_bins(
            rows, feature_cols, [c for c in categories if c in feature_cols]
        )
        return cls(rows, n_rows, folds or 1, key, bins)

    def with_inputs(self, feature_cols: Sequence[str]) -> "TrainingSet":
        """Return a copy with a subset of the features, reusing their fitted bins."""
        bins_by_name = {b.name: b for b in self.bins}
        rows = self.rows.select(self.key, *feature_cols, LABEL, "fold")
        return replace(
            self, rows=rows, bins=tuple(bins_by_name[name] for name in feature_cols)
        )

    def spread(self) -> DataFrame:
        """Return the rows hash-partitioned evenly across tasks."""
        return repartition_by_hash(self.rows, self.n_rows, self.key)

    @contextmanager
    def blocks(self) -> Iterator[RowBlocks]:
        """Yield the binned rows as ``Block``s.

        Spark copies all cached data to Python on every pass. The rows are immutable, so if the
        shared folder is on a mounted filesystem, they are written there once and memory-mapped.
        """
        spark = self.rows.sparkSession
        record = _record_dtype(self.bins)
        pack = partial(_build_block, record)
        with scratch_folder(spark, get_shared_dir(spark)) as folder:
            if full_address(spark, folder).startswith("file:"):
                pack = partial(_write_block, pack, get_absolute_path(spark, folder))
            with RowBlocks(
                self._bundles(), pack, partial(_deserialize_bundles, record)
            ) as blocks:
                yield blocks

    def _bundles(self) -> DataFrame:
        """Bin the rows map-side, then shuffle them evenly across tasks as serialized bundles.

        A row's partition depends only on its key, so a task retry cannot drop or duplicate it.
        """
        spark = self.rows.sparkSession
        add_package_to_worker_path(spark)
        tasks = choose_partition_count(spark, self.n_rows)
        key_hash = xxhash64(self.key).alias("_ticket")
        rows = self.rows.select(*(b.name for b in self.bins), LABEL, "fold", key_hash)
        bundles = rows.mapInArrow(
            partial(_serialize_bundles, self.bins, tasks), _BUNDLE_SCHEMA
        )
        return bundles.repartitionById(tasks, "task").sortWithinPartitions("first")


@dataclass(frozen=True, kw_only=True)
class Learner(ABC):
    """Base class for tree ensemble learners, holding their hyperparameters.

    A model with fewer ``trees`` is a prefix of one with more, so a search fits only the largest.
    """

    averaged: ClassVar[bool]
    takes_categories: ClassVar[bool] = False

    trees: int
    seed: int = 0

    def __post_init__(self) -> None:
        if self.trees < 1:
            raise ValueError("An ensemble needs at least one tree")

    @abstractmethod
    def grow(self, data: TrainingSet, held_out: Sequence[int]) -> list[Sequence[Tree]]:
        """Grow the trees of one model per fold in ``held_out``, each trained without that fold."""

    def fit(self, data: TrainingSet) -> TreeEnsemble:
        """Train one model on all rows."""
        return self.fit_folds(data, [NO_FOLD])[0]

    def fit_folds(
        self, data: TrainingSet, held_out: Sequence[int]
    ) -> list[TreeEnsemble]:
        """Train one model per held-out fold; ``NO_FOLD`` trains on all rows."""
        if not self.takes_categories and any(bins.categorical for bins in data.bins):
            raise ValueError(f"{type(self).__name__} takes all inputs as numbers")
        return [self.assemble(data, trees) for trees in self.grow(data, held_out)]

    def assemble(self, data: TrainingSet, trees: Sequence[Tree]) -> TreeEnsemble:
        """Build an ensemble from trees grown by this learner."""
        params = {"learner": type(self).__name__} | asdict(self)
        return TreeEnsemble(data.bins, tuple(trees), self.averaged, params).first(
            len(trees)
        )


def _record_dtype(bins: Sequence[InputBins]) -> np.dtype:
    """Return the structured dtype for one row of a ``Block``."""
    formats = (np.uint8, (len(bins),)), bool, np.int16, np.uint32
    return np.dtype(list(zip(Block._fields, formats)))


def _serialize_bundles(
    bins: Sequence[InputBins], tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        key_hashes, records = batch["_ticket"].to_numpy(), np.empty(
            len(batch), _record_dtype(bins)
        )
        records["codes"], records["labels"] = (
            encode(bins, batch).T,
            batch[LABEL].to_numpy(),
        )
        records["folds"], records["tickets"] = batch["fold"].to_numpy(), key_hashes
        partition_ids = (key_hashes % tasks).astype(np.int32)
        order = partition_ids.argsort(kind="stable")
        target_partitions, starts = np.unique(partition_ids[order], return_index=True)
        payloads = [
            chunk.tobytes() for chunk in np.split(records.take(order), starts[1:])
        ]
        first_hashes = key_hashes[order[starts]]
        yield pa.record_batch(
            {"task": target_partitions, "first": first_hashes, "records": payloads}
        )


def _deserialize_bundles(record: np.dtype, bundles: pa.RecordBatch) -> pa.RecordBatch:
    buffer = pa.py_buffer(b"".join(bundles["records"].to_pylist()))
    width = record.itemsize
    records = pa.Array.from_buffers(
        pa.binary(width), buffer.size // width, [None, buffer]
    )
    return pa.record_batch({"record": records})


def _build_block(record: np.dtype, rows: pa.Table) -> Block:
    serialized = pa.concat_arrays(rows["record"].chunks)
    records = np.frombuffer(serialized.buffers()[1], record, len(serialized))
    return Block(*(records[name].T.copy() for name in Block._fields))


def _write_block(
    pack: Callable[[pa.Table], Block], folder: str, rows: pa.Table
) -> Block:
    """Write and memory-map a block. Files are unique per task attempt, so none changes in use."""
    block = pack(rows)
    path = Path(folder, uuid.uuid4().hex)
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write the widest dtypes first to keep every array aligned.
    path.write_bytes(b"".join(array.tobytes() for array in reversed(block)))
    return _memory_map_block(str(path), *block.codes.shape)


def _memory_map_block(path: str, n_inputs: int, n_rows: int) -> Block:
    with pa.memory_map(path) as file:
        buffer = file.read_buffer()
    block = _MappedBlock(
        tickets=np.frombuffer(buffer, np.uint32, n_rows),
        folds=np.frombuffer(buffer, np.int16, n_rows, 4 * n_rows),
        labels=np.frombuffer(buffer, bool, n_rows, 6 * n_rows),
        codes=np.frombuffer(buffer, np.uint8, offset=7 * n_rows).reshape(
            n_inputs, n_rows
        ),
    )
    block.address = path, n_inputs, n_rows
    return block
