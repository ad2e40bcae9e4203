"""Add group-level statistics to each row, sharing one shuffle across many groupings.

Groupings with the same leading column use it as their *partition key*. Rows are shuffled once by
that key, and every statistic is computed from window sums within the partition.

A hot key would produce a skewed partition, so its rows are range-partitioned into slices by row
order instead. Each slice receives *partial aggregates*: extra rows that summarise the other
slices. These go through the same shuffle and are summed by the same windows, so a hot key needs
neither a join nor a second shuffle of its rows.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from clickspark.functions.clicks import all_not_null, sum_aggs
from clickspark.operators.joins import null_safe_isin
from clickspark.operators.ordering import (
    SLICE_COL,
    UNSLICED_ID,
    SliceSample,
    deal,
    get_rows_per_slice,
)
from clickspark.workspace import materialize

_PARTIAL_AGG_COL = "_note"
_NULL_PARTIAL_AGG = (
    "CAST(NULL AS STRUCT<stat: INT, n: BIGINT, total: BIGINT, squares: BIGINT>)"
)
_SUM_FIELDS = ("n", "total", "squares")


class Measure(Enum):
    """An aggregation defined by SQL templates: per-row terms to sum and a formula over the sums.

    In a term, ``x`` is the measured column and ``first`` flags the first occurrence of each value.
    Variance uses a single division of exact sums, so equal variances are also equal as doubles.
    """

    ROWS = {"n": "1"}, "{n}"
    OTHER_ROWS = {"n": "1"}, "{n} - 1"
    TOTAL = {"total": "{x}"}, "{total}"
    DISTINCT = {"n": "int({first} AND {x} IS NOT NULL)"}, "coalesce({n}, 0)"
    MEAN = {"n": "int({x} IS NOT NULL)", "total": "{x}"}, "try_divide({total}, {n})"
    VARIANCE = (
        {"n": "int({x} IS NOT NULL)", "total": "{x}", "squares": "bigint({x}) * {x}"},
        "try_divide(double({n}) * {squares} - double({total}) * {total}, double({n}) * ({n} - 1))",
    )

    def __init__(self, amounts: dict[str, str], formula: str) -> None:
        self.amounts = amounts
        self.formula = formula


@dataclass(frozen=True)
class GroupStat:
    """An aggregate of an integer ``column``, grouped by ``keys``.

    The result is null for rows with a null key. A ``running`` statistic is cumulative: it covers
    only the current and preceding rows.
    """

    name: str
    measure: Measure
    keys: tuple[str, ...]
    column: str | None = None
    running: bool = False

    @property
    def is_distinct(self) -> bool:
        """Whether this is a distinct count, which is not additive across slices."""
        return self.measure is Measure.DISTINCT

    @property
    def value_keys(self) -> tuple[str, ...]:
        """The grouping keys followed by the measured column."""
        return (*self.keys, self.column)

    def amounts(self) -> dict[str, str]:
        """Return the SQL expression for a row's contribution to each underlying sum."""
        placeholders = {
            "x": f"`{self.column}`",
            "first": _temp_column_name(self, "first"),
        }
        return {
            name: template.format(**placeholders)
            for name, template in self.measure.amounts.items()
        }


def add_group_stats(
    df: DataFrame,
    stats: Sequence[GroupStat],
    order: str,
    source_df: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add one column per statistic. ``order`` is a unique column that defines the row order.

    A single sample detects hot keys for all partition keys, and one pass per partition key
    pre-aggregates them. Both read ``source_df`` if given: the same rows as ``df``, without
    expensive columns that no statistic needs. Rows are counted first unless ``n_rows`` is given.
    """
    source_df = df if source_df is None else source_df
    n_rows = source_df.count() if n_rows is None else n_rows
    stats_by_partition_key = defaultdict(list)
    for stat in stats:
        stats_by_partition_key[stat.keys[0]].append(stat)
    result, sample = df, None
    if n_rows > get_rows_per_slice(df.sparkSession, n_rows):
        sample = SliceSample.of(
            source_df.select(*stats_by_partition_key, order), n_rows
        )
        sample = replace(sample, rows=materialize(sample.rows))
    for key_stats in sorted(stats_by_partition_key.values(), key=len):
        partitioned_df = _repartition_with_partial_aggs(
            result, source_df, sample, key_stats, order, n_rows
        )
        result = _compute_window_stats(partitioned_df, key_stats, order)
    return result.select(*df.columns, *(stat.name for stat in stats))


def _repartition_with_partial_aggs(
    df: DataFrame,
    source_df: DataFrame,
    sample: SliceSample | None,
    stats: Sequence[GroupStat],
    order: str,
    n_rows: int,
) -> DataFrame:
    """Repartition the rows and the hot keys' partial aggregates by partition key and slice."""
    partition_key = stats[0].keys[0]
    hot_keys = sample.busy_keys(partition_key) if sample else []
    if not hot_keys:
        default_cols = {
            SLICE_COL: lit(UNSLICED_ID),
            _PARTIAL_AGG_COL: expr(_NULL_PARTIAL_AGG),
        }
        return deal(df, n_rows, partition_key).withColumns(default_cols)
    is_hot_key = null_safe_isin(partition_key, hot_keys)
    slices = sample.slices([partition_key, order], only=is_hot_key)
    sliced_df = slices.assign(df, only=is_hot_key)
    hot_df = slices.assign(source_df.filter(is_hot_key & all_not_null([partition_key])))
    n_slices = len(slices.cuts) + 1
    n_hot_rows = n_slices * get_rows_per_slice(df.sparkSession, n_rows)
    partial_aggs = _build_hot_key_partial_aggs(
        hot_df.repartitionById(n_slices, SLICE_COL), n_hot_rows, stats, order
    )
    return slices.deal(
        sliced_df.unionByName(partial_aggs, allowMissingColumns=True),
        n_rows,
        partition_key,
    )


def _build_hot_key_partial_aggs(
    hot_df: DataFrame, n_rows: int, stats: Sequence[GroupStat], order: str
) -> DataFrame:
    """Build the partial aggregate rows for every slice of the hot keys.

    For each statistic and group, a slice gets the sums over the whole group or, for a running
    statistic, over the preceding slices. These rows have a null ``order``, so they sort first. A
    running distinct count also gets a row with ``n = 1`` at the first occurrence of each value.

    A slice can have nearly as many groups as rows, so every shuffle is sized by ``n_rows``, the
    number of hot-key rows.
    """
    keys = list(dict.fromkeys(key for stat in stats for key in stat.keys))
    is_running = col("stat").isin([i for i, stat in enumerate(stats) if stat.running])
    has_running_distinct = any(stat.running and stat.is_distinct for stat in stats)
    slice_aggs = _aggregate_slices(hot_df, n_rows, stats, keys, order)
    slice_aggs = materialize(slice_aggs) if has_running_distinct else slice_aggs

    group_window = Window.partitionBy("stat", *keys).orderBy(SLICE_COL)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_sums = {
        name: when(is_running, F.sum(name).over(preceding_window)).otherwise(
            F.sum(name).over(full_window)
        )
        for name in _SUM_FIELDS
    }
    group_cols = "stat", *keys, SLICE_COL
    slice_sums = (
        deal(slice_aggs, n_rows, *group_cols)
        .groupBy(*group_cols)
        .agg(*sum_aggs(*_SUM_FIELDS))
    )
    partial_aggs = deal(slice_sums, n_rows, "stat", *keys).withColumns(window_sums)
    if has_running_distinct:
        first_occurrences = slice_aggs.filter(
            is_running & col("value").isNotNull() & (col("n") == 1)
        )
        partial_aggs = partial_aggs.unionByName(
            first_occurrences.drop("value"), allowMissingColumns=True
        )
    return partial_aggs.withColumn(_PARTIAL_AGG_COL, struct("stat", *_SUM_FIELDS)).drop(
        "stat", *_SUM_FIELDS
    )


def _aggregate_slices(
    hot_df: DataFrame,
    n_rows: int,
    stats: Sequence[GroupStat],
    keys: Sequence[str],
    order: str,
) -> DataFrame:
    """Compute the sums per statistic, group and slice.

    Distinct counts are also grouped by ``value``, with ``n = 1`` only in its first slice.
    """

    def build_struct_expr(stat_index: int, stat: GroupStat) -> str:
        terms = {"value": f"`{stat.column}`"} if stat.is_distinct else stat.amounts()
        fields = (
            f"{stat_index} AS stat",
            *(f"`{key}`" if key in stat.keys else f"NULL AS `{key}`" for key in keys),
            *(
                f"bigint({terms.get(name, 'NULL')}) AS {name}"
                for name in ("value", *_SUM_FIELDS)
            ),
        )
        return f"struct({', '.join(fields)})"

    stat_structs = array(
        *(
            expr(build_struct_expr(stat_index, stat))
            for stat_index, stat in enumerate(stats)
        )
    )
    slice_aggs = (
        hot_df.select(SLICE_COL, order, inline(stat_structs))
        .groupBy("stat", *keys, "value", SLICE_COL)
        .agg(*sum_aggs(*_SUM_FIELDS), F.min(order).alias(order))
    )
    is_first_slice = col(SLICE_COL) == F.min(SLICE_COL).over(
        Window.partitionBy("stat", *keys, "value")
    )
    count_expr = when(
        col("value").isNotNull(), is_first_slice.cast("bigint")
    ).otherwise(col("n"))
    return deal(slice_aggs, n_rows, "stat", *keys, "value").withColumn("n", count_expr)


def _compute_window_stats(
    df: DataFrame, stats: Sequence[GroupStat], order: str
) -> DataFrame:
    """Run one window per grouping over the partitioned data, then drop partial aggregate rows."""
    passthrough_cols = [
        name for name in df.columns if name not in (SLICE_COL, _PARTIAL_AGG_COL)
    ]
    sort_orders = _plan_shared_sort_orders(stats, order)

    def build_over_clause(keys: tuple[str, ...], running: bool = False) -> str:
        partition_by = ", ".join(f"`{key}`" for key in (keys[0], SLICE_COL, *keys[1:]))
        order_by = ", ".join(f"`{key}`" for key in sort_orders[keys][len(keys) :])
        # A RANGE frame includes partial aggregates with the same order value as the current row.
        frame_type, frame_end = (
            ("RANGE", "CURRENT ROW") if running else ("ROWS", "UNBOUNDED FOLLOWING")
        )
        frame = f"{frame_type} BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"OVER (PARTITION BY {partition_by} {'ORDER BY' if order_by else ''} {order_by} {frame})"

    window_exprs = defaultdict(list)
    for stat_index, stat in enumerate(stats):
        if stat.is_distinct:
            is_first = (
                f"`{order}` = min(`{order}`) {build_over_clause(stat.value_keys)}"
            )
            window_exprs[stat.value_keys].append(
                f"{is_first} AS {_temp_column_name(stat, 'first')}"
            )
        for name, term in _contribution_exprs(stat_index, stat).items():
            sum_expr = f"sum({term}) {build_over_clause(stat.keys, stat.running)}"
            window_exprs[stat.keys].append(
                f"{sum_expr} AS {_temp_column_name(stat, name)}"
            )

    # Reverse key order runs finer groupings first, as coarser ones sum their first-occurrence flags.
    for keys in sorted(window_exprs, reverse=True):
        result_exprs = (_result_expr(stat) for stat in stats if stat.keys == keys)
        df = df.selectExpr("*", *window_exprs[keys]).selectExpr("*", *result_exprs)
    return df.filter(col(_PARTIAL_AGG_COL).isNull()).select(
        *passthrough_cols, *(stat.name for stat in stats)
    )


def _plan_shared_sort_orders(
    stats: Sequence[GroupStat], order: str
) -> dict[tuple, tuple]:
    """Choose each grouping's sort order, reusing a finer grouping's where possible to save a sort."""
    required_sorts = {stat.keys: stat.keys for stat in stats}
    required_sorts |= {
        stat.value_keys: stat.value_keys for stat in stats if stat.is_distinct
    }
    running_sorts = {stat.keys: (*stat.keys, order) for stat in stats if stat.running}
    longest_first = sorted(
        (required_sorts | running_sorts).values(), key=lambda cols: (-len(cols), cols)
    )
    shared_sorts = {
        keys: next(s for s in longest_first if s[: len(keys)] == keys)
        for keys in required_sorts
    }
    return shared_sorts | running_sorts


def _contribution_exprs(stat_index: int, stat: GroupStat) -> dict[str, str]:
    """Build the SQL for what a data row or partial aggregate contributes to each sum.

    Rows already covered by their slice's partial aggregates are skipped to avoid double counting.
    """
    partials_exclude_own_slice = stat.running and not stat.is_distinct
    include_row = (
        f"{_PARTIAL_AGG_COL} IS NULL"
        if partials_exclude_own_slice
        else f"{SLICE_COL} <= {UNSLICED_ID}"
    )
    return {
        name: f"IF({include_row}, {term}, IF({_PARTIAL_AGG_COL}.stat = {stat_index}, {_PARTIAL_AGG_COL}.{name}, NULL))"
        for name, term in stat.amounts().items()
    }


def _result_expr(stat: GroupStat) -> str:
    value_expr = stat.measure.formula.format(
        **{name: _temp_column_name(stat, name) for name in _SUM_FIELDS}
    )
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in stat.keys)
    return f"IF({keys_not_null}, {value_expr}, NULL) AS `{stat.name}`"


def _temp_column_name(stat: GroupStat, prefix: str) -> str:
    return f"`_{prefix}_of_{stat.name}`"
