"""Ranks and running totals that avoid sending an entire group to a single task.

A plain window puts all rows of a group in one partition. This module range-partitions the sort
order into slices of similar size, evaluates the window within each slice, and then adds the
totals of the preceding slices.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from clickspark.session import Limit, get_shuffle_partitions

SLICE_COL = "_slice"
UNSLICED_ID = -1

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 40
_HOT_KEY_FRACTION = 0.25
_DEFAULT_MAX_TASKS = 20_000


def get_task_count(spark: SparkSession, total_rows: int) -> int:
    """Return the number of tasks needed at ``Limit.TASK_ROWS`` rows per task.

    The result is capped at 20,000 or the shuffle partition count, whichever is larger.
    """
    max_tasks = max(_DEFAULT_MAX_TASKS, get_shuffle_partitions(spark))
    return min(max_tasks, math.ceil(total_rows / Limit.TASK_ROWS.of(spark)))


def deal(rows: DataFrame, total_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the row count to bound task size.

    Spark sizes tasks by compressed bytes, which is a poor estimate of the memory a sort needs.
    """
    spark = rows.sparkSession
    num_tasks = get_task_count(spark, total_rows)
    if num_tasks <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_tasks, spark.sparkContext.defaultParallelism), *keys
    )


def get_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Return the target slice size: a quarter of a shuffle partition, or one task if smaller.

    The result is at least ``Limit.SLICE_ROWS``.
    """
    max_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    max_slices = max(max_slices, get_task_count(spark, total_rows))
    return max(Limit.SLICE_ROWS.of(spark), math.ceil(total_rows / max_slices))


@dataclass(frozen=True)
class Slices:
    """Range boundaries, as JSON objects, that split a sort order into slices of similar size.

    The boundaries are literals in the query plan, so slice assignment is deterministic across
    task retries. They only affect how work is distributed, never the result.
    """

    order: tuple[str, ...]
    cuts: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, order: Sequence[str], total_rows: int | None = None
    ) -> "Slices":
        """Compute boundaries from a sample whose size depends only on the number of slices."""
        total_rows = rows.count() if total_rows is None else total_rows
        if total_rows <= get_rows_per_slice(rows.sparkSession, total_rows):
            return cls(tuple(order))
        return SliceSample.of(rows.select(*order), total_rows).slices(order)

    def assign(self, rows: DataFrame, only: Column | bool = True) -> DataFrame:
        """Add each row's slice ID, using a binary search that runs entirely in generated code.

        Rows that do not match the ``only`` condition get ``UNSLICED_ID``.
        """
        sort_key = col("_key")
        slice_id = col(SLICE_COL)
        rows = rows.withColumn("_key", when(lit(only), struct(*self.order)))
        bounds_type = ArrayType(rows.schema["_key"].dataType)
        rows = rows.withColumn(SLICE_COL, lit(0))
        # Each step resolves one bit and embeds only that level's boundaries, to keep tasks small.
        for bit in reversed(range(len(self.cuts).bit_length())):
            level_bounds = ",".join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            in_upper_half = sort_key >= get(
                from_json(lit(f"[{level_bounds}]"), bounds_type), slice_id
            )
            rows = rows.withColumn(
                SLICE_COL, 2 * slice_id + when(in_upper_half, 1).otherwise(0)
            )
        return rows.withColumn(
            SLICE_COL, when(sort_key.isNull(), UNSLICED_ID).otherwise(slice_id)
        ).drop("_key")

    def deal(self, sliced_df: DataFrame, total_rows: int, key: str) -> DataFrame:
        """Put each slice in its own partition and hash-partition the unsliced rows by ``key``.

        Unsliced rows go to separate partitions, via a negative slice ID derived from their key.
        Hashing the slices as well would put several in one partition, and such collisions get
        worse as the table grows.
        """
        spark = sliced_df.sparkSession
        num_buckets = max(
            get_task_count(spark, total_rows), spark.sparkContext.defaultParallelism
        )
        bucket_id = UNSLICED_ID - pmod(F.hash(key), lit(num_buckets))
        partition_id = when(col(SLICE_COL) == UNSLICED_ID, bucket_id).otherwise(
            col(SLICE_COL)
        )
        return sliced_df.withColumn(SLICE_COL, partition_id).repartitionById(
            len(self.cuts) + 1 + num_buckets, SLICE_COL
        )


@dataclass(frozen=True)
class SliceSample:
    """A table sample with approximately ``per_slice`` sampled rows per slice."""

    rows: DataFrame
    per_slice: int

    @classmethod
    def of(cls, rows: DataFrame, total_rows: int) -> "SliceSample":
        """Sample a table that has ``total_rows`` rows."""
        slice_size = get_rows_per_slice(rows.sparkSession, total_rows)
        samples_per_slice = min(slice_size, _SAMPLES_PER_SLICE)
        return cls(
            rows.sample(samples_per_slice / slice_size, seed=0), samples_per_slice
        )

    def busy_keys(self, key: str) -> list:
        """Return the values of ``key``, including null, that look too skewed to hash-partition.

        A hot key fills more than a quarter of a slice. Hot keys are returned only if together they
        exceed one slice. Larger tables have more of them, so more would collide in a single task.
        """
        counts = self.rows.groupBy(key).count()
        hot_key_counts = counts.filter(
            col("count") > _HOT_KEY_FRACTION * self.per_slice
        ).collect()
        exceeds_slice = sum(count for _, count in hot_key_counts) > self.per_slice
        return [value for value, _ in hot_key_counts] if exceeds_slice else []

    def slices(self, order: Sequence[str], only: Column | bool = True) -> Slices:
        """Compute slice boundaries for the rows that match the ``only`` condition."""
        sorted_df = (
            self.rows.filter(lit(only)).repartition(1).sortWithinPartitions(*order)
        )
        keys = sorted_df.select(to_json(struct(*order))).collect()
        step = (
            math.ceil(len(keys) / math.ceil(len(keys) / self.per_slice)) if keys else 1
        )
        return Slices(tuple(order), tuple(row[0] for row in keys[step::step]))


def add_running_sums(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """For each keyword, add an inclusive running sum ``name`` and a group total ``name_total``.

    ``order`` is ascending and must be unique within a group. Null keys form their own group.
    ``rows`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    return _add_running_aggregates(rows, by, order, values, F.sum, operator.add)


def add_running_max(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add a running maximum and a group maximum per keyword. See ``add_running_sums``."""
    return _add_running_aggregates(rows, by, order, values, F.max, greatest)


def add_row_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group."""
    return add_running_sums(rows, by, order, **{output_col: lit(1)}).drop(
        f"{output_col}_total"
    )


def top(rows: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a ``ranking`` column. Each task emits only its local top N."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).withColumn("ranking", row_number)


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a ``ranking`` column.

    Spark also applies the limit before the shuffle, so large groups are pruned on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("ranking", row_number).filter(col("ranking") <= n)


def _add_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    agg_func: Callable[[Column | str], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    total_rows = rows.count()
    slices = Slices.of(rows, [*by, *order], total_rows)
    sliced_df = slices.assign(rows)
    partitioned_df = (
        deal(sliced_df, total_rows, SLICE_COL, *by) if slices.cuts else sliced_df
    )
    slice_window = Window.partitionBy(SLICE_COL, *by).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_df = partitioned_df.withColumns(
        {name: agg_func(value).over(running_window) for name, value in values.items()}
        | {
            f"{name}_total": agg_func(value).over(total_window)
            for name, value in values.items()
        }
    )
    if not slices.cuts:
        return partial_df.drop(SLICE_COL)

    # Only groups that span a slice boundary need offsets: at most two rows per boundary.
    join_key = struct(SLICE_COL, *by)
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(SLICE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy(SLICE_COL, *by)
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .select(
            join_key.alias("_part"),
            F.count("*").over(group_window).alias("_slices"),
            struct(
                *(agg_func(c).over(preceding_window).alias(c) for c in values)
            ).alias("_earlier"),
            struct(*(agg_func(c).over(group_window).alias(c) for c in values)).alias(
                "_group"
            ),
        )
        .filter(col("_slices") > 1)
    )
    output_cols = {}
    for name in values:
        offset = col("_earlier")[name]
        output_cols[name] = coalesce(combine_func(offset, col(name)), col(name), offset)
        output_cols[f"{name}_total"] = coalesce(
            col("_group")[name], col(f"{name}_total")
        )
    joined_df = partial_df.join(broadcast(offsets_df), join_key == col("_part"), "left")
    return joined_df.withColumns(output_cols).drop(SLICE_COL, *offsets_df.columns)
