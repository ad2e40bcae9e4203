"""Merge-on-read upserts on plain Parquet directories."""

import math
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from clickspark.operators.ordering import top_n_per_group
from clickspark.session import Limit
from clickspark.sources.folders import (
    list_visible_entries,
    read_json,
    write_json_atomic,
)
from clickspark.sources.tables import write_table

_BUCKET_COL = "key_bucket"
_MIN_BUCKETS = 8
_REHASH_GROWTH_FACTOR = 4
_MAX_FILES_PER_TASK = 32


class _Layer(NamedTuple):
    """The rows added to a bucket by one write. The first layer is the base; the rest are deltas."""

    folder: str
    rows: int


class _Snapshot(NamedTuple):
    schema: StructType
    buckets: list[list[_Layer]]


@dataclass(frozen=True)
class KeyedTable:
    """A hash-bucketed, merge-on-read table with one row per non-null key.

    Each bucket has a base layer plus delta layers, and an upsert writes only the incoming rows. A
    bucket is compacted when its deltas exceed ``max_change_share`` of its base rows or
    ``max_changes`` layers, or when the table's pending deltas exceed the broadcast limit. Reads
    therefore never shuffle a base layer.

    A version is committed when its manifest is written, so a failed write leaves the table
    unchanged. The caller must clean up files that recent versions no longer reference. Concurrent
    writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_changes: int = 16
    max_change_share: float = 0.25

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self._numbers(), default=-1) + 1

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Insert new rows and replace rows with matching keys. Return whether a write occurred.

        Streaming jobs pass a ``version`` derived from the batch ID. Versions that are already
        committed are skipped, which makes batch replays idempotent.
        """
        next_version = self.next_version()
        if version is not None and version < next_version:
            return False
        snapshot = self._version() if next_version else self._blank(df, 0)
        self._commit(snapshot, df, next_version if version is None else version)
        return True

    def create(self, df: DataFrame, expected_rows: int = 0) -> None:
        """Write ``df`` as version 0 unless the table exists. ``expected_rows`` avoids a rehash."""
        if not self.next_version():
            self._commit(self._blank(df, expected_rows), df, 0, expected_rows)

    def overwrite(self, df: DataFrame) -> None:
        """Commit a new version containing only ``df``, assuming a similar row count."""
        snapshot = self._version()
        n_rows = _count_stored_rows(snapshot)
        empty_snapshot = self._blank(df, n_rows)._replace(schema=snapshot.schema)
        self._commit(empty_snapshot, df, self.next_version(), n_rows)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the last one committed before version ``before``.

        If ``near`` is given, prune the scan to the buckets that its keys hash to.
        """
        snapshot = self._version(before)
        if near is None:
            return self._merge(snapshot, range(len(snapshot.buckets)))
        bucket_ids_df = near.select(self._bucket(snapshot)).distinct()
        return self._merge(snapshot, [row[0] for row in bucket_ids_df.collect()])

    def _numbers(self) -> list[int]:
        names = list_visible_entries(self.spark, f"{self.path}/versions")
        return [int(name.removesuffix(".json")) for name in names]

    def _manifest(self, version_id: int) -> str:
        return f"{self.path}/versions/{version_id:012d}.json"

    def _version(self, before: int | None = None) -> _Snapshot:
        version_ids = [v for v in self._numbers() if before is None or v < before]
        if not version_ids:
            raise FileNotFoundError(f"No finished version in {self.path}")
        manifest = read_json(self.spark, self._manifest(version_ids[-1]))
        buckets = [
            [_Layer(*layer) for layer in layers] for layers in manifest["buckets"]
        ]
        return _Snapshot(StructType.fromJson(manifest["schema"]), buckets)

    def _blank(self, template_df: DataFrame, n_rows: int) -> _Snapshot:
        n_buckets = max(
            _MIN_BUCKETS, math.ceil(n_rows / Limit.BUCKET_ROWS.of(self.spark))
        )
        return _Snapshot(template_df.schema, [[] for _ in range(n_buckets)])

    def _commit(
        self, version: _Snapshot, df: DataFrame, version_id: int, n_rows: int = 0
    ) -> None:
        self._add_layer(version, df, version_id, n_rows)
        resized_snapshot = self._blank(df, _count_stored_rows(version))
        if len(resized_snapshot.buckets) >= _REHASH_GROWTH_FACTOR * len(
            version.buckets
        ):
            full_df = self._merge(version, range(len(version.buckets)))
            version = version._replace(buckets=resized_snapshot.buckets)
            self._add_layer(version, full_df, version_id)
        elif buckets_to_compact := self._due_for_rewrite(version):
            compacted_df = self._merge(version, buckets_to_compact)
            for bucket_id in buckets_to_compact:
                version.buckets[bucket_id].clear()
            self._add_layer(version, compacted_df, version_id)
        manifest = {"schema": version.schema.jsonValue(), "buckets": version.buckets}
        write_json_atomic(self.spark, self._manifest(version_id), manifest)

    def _due_for_rewrite(self, version: _Snapshot) -> list[int]:
        dirty_buckets = {
            i: layers for i, layers in enumerate(version.buckets) if layers[1:]
        }
        deferrable = sorted(
            (_count_delta_rows([layers]), i)
            for i, layers in dirty_buckets.items()
            if len(layers) <= 1 + self.max_changes
            and _count_delta_rows([layers]) <= self.max_change_share * layers[0].rows
        )
        running_totals = accumulate(n_rows for n_rows, _ in deferrable)
        limit = Limit.BROADCAST_ROWS.of(self.spark)
        return sorted(
            dirty_buckets.keys()
            - {i for (_, i), n in zip(deferrable, running_totals) if n <= limit}
        )

    def _bucket(self, version: _Snapshot) -> Column:
        keys = (col(key).cast(version.schema[key].dataType) for key in self.keys)
        return pmod(xxhash64(*keys), lit(len(version.buckets))).alias(_BUCKET_COL)

    def _add_layer(
        self, version: _Snapshot, df: DataFrame, version_id: int, n_rows: int = 0
    ) -> None:
        """Write a new layer, rebalancing by bucket only when needed to avoid many small files."""
        layer_dir = f"data/{version_id:012d}-{uuid.uuid4().hex[:8]}"
        bucketed_df = df.select(*version.schema.names, self._bucket(version))
        if (
            n_rows <= Limit.TASK_ROWS.of(self.spark)
            or len(version.buckets) > _MAX_FILES_PER_TASK
        ):
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COL)
        written_df = write_table(bucketed_df, f"{self.path}/{layer_dir}", [_BUCKET_COL])
        for bucket_id, count in written_df.groupBy(_BUCKET_COL).count().collect():
            version.buckets[bucket_id].append(
                _Layer(f"{layer_dir}/{_BUCKET_COL}={bucket_id}", count)
            )

    def _merge(self, version: _Snapshot, bucket_ids: Iterable[int]) -> DataFrame:
        def read_layers(layers: Iterable[_Layer]) -> DataFrame:
            paths = (f"{self.path}/{layer.folder}" for layer in layers)
            return self.spark.read.schema(version.schema).parquet(*paths)

        buckets = [version.buckets[bucket_id] for bucket_id in bucket_ids]
        compacted_df = read_layers(layers[0] for layers in buckets if len(layers) == 1)
        if not (n_delta_rows := _count_delta_rows(buckets)):
            return compacted_df
        keys = list(self.keys)
        delta_df = read_layers(layer for layers in buckets for layer in layers[1:])
        # Directory names start with the version, so the max path holds each key's latest row.
        versioned_df = delta_df.withColumn("_file", col("_metadata.file_path"))
        latest_df = top_n_per_group(versioned_df, keys, [desc("_file")], 1).select(
            *compacted_df.columns
        )
        delta_keys_df = delta_df.select(*keys)
        if n_delta_rows <= Limit.BROADCAST_ROWS.of(self.spark):
            delta_keys_df = broadcast(delta_keys_df)
        base_df = read_layers(layers[0] for layers in buckets if len(layers) > 1)
        return compacted_df.unionByName(
            base_df.join(delta_keys_df, keys, "left_anti")
        ).unionByName(latest_df)


def _count_stored_rows(version: _Snapshot) -> int:
    return sum(layer.rows for layers in version.buckets for layer in layers)


def _count_delta_rows(buckets: Iterable[list[_Layer]]) -> int:
    return sum(layer.rows for layers in buckets for layer in layers[1:])
