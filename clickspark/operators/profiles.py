"""Exact column profiles and summary statistics.

Values are counted first, so partial aggregation reduces a frequent value to one row per task
before any shuffle. Quartiles come from cumulative counts, so no task holds an entire column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from clickspark.functions.clicks import all_not_null, is_download
from clickspark.functions.numbers import integer_divide, to_wide_decimal
from clickspark.functions.times import (
    MICROS_PER_SECOND,
    delay_seconds,
    from_seconds,
    to_micros,
)
from clickspark.operators.features import add_time_columns
from clickspark.operators.joins import fill_missing_keys
from clickspark.operators.ordering import add_row_number, add_running_sums
from clickspark.workspace import materialize

_QUARTILES = {"p25": 1, "p50": 2, "p75": 3}


def table_profile(table: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, plus the total row count."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(index + 1).alias("column_no"),
            lit(data_type).alias("data_type"),
            F.count(table[index]).alias("non_null"),
            F.count("*").alias("total_rows"),
        )
        for index, (name, data_type) in enumerate(table.dtypes)
    )
    return table.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def preview(clicks: DataFrame, count: int, order: str = "row_no") -> DataFrame:
    """Return the first ``count`` clicks, in file order by default, with derived time columns."""
    return add_time_columns(clicks.orderBy(order).limit(count))


def value_counts(table: DataFrame, column: str, name: str = "n_clicks") -> DataFrame:
    """Count the rows for each non-null value of a column."""
    return (
        table.filter(all_not_null([column]))
        .groupBy(column)
        .agg(F.count("*").alias(name))
    )


def cardinality(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the distinct values in each column, treating null as a value."""
    distinct_counts = (
        _count_values(table, columns)
        .groupBy("column_name")
        .agg(F.count("*").alias("n_unique"))
    )
    return fill_missing_keys(
        distinct_counts, "column_name", columns, zeros=["n_unique"]
    )


def compute_value_distributions(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full frequency table of each integer column, numbering values in sorted order."""
    counts = materialize(_count_values(table, columns).filter(all_not_null(["value"])))
    return add_row_number(counts, ["column_name"], ["value"], "value_no").select(
        "column_name",
        col("value").cast("bigint").alias("code"),
        "value_no",
        col("rows").alias("n_clicks"),
    )


def describe_categories(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, distinct count, mode and mode frequency, ignoring nulls."""
    counts = _count_values(table, columns).filter(all_not_null(["value"]))
    summary = counts.groupBy("column_name").agg(*_frequency_aggs("top_value"))
    return fill_missing_keys(summary, "column_name", columns, zeros=["n", "n_unique"])


def describe_timestamps(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return frequency statistics, range, mean and quartiles for each timestamp column.

    The mean and quartiles are computed exactly, then rounded down to whole seconds.
    """
    counts = materialize(_count_values(table, columns).filter(all_not_null(["value"])))
    cumulative_counts = add_running_sums(
        counts, ["column_name"], ["value"], seen=col("rows")
    )
    micros = col("micros")

    def divide_to_timestamp(total_micros: Column, divisor: Column | int) -> Column:
        return from_seconds(
            integer_divide(integer_divide(total_micros, divisor), MICROS_PER_SECOND)
        )

    summary = (
        cumulative_counts.withColumn("micros", to_micros(col("value")))
        .groupBy("column_name")
        .agg(
            *_frequency_aggs("top_time"),
            *_time_range_aggs(),
            divide_to_timestamp(
                F.sum(to_wide_decimal(micros) * col("rows")), F.sum("rows")
            ).alias("mean_time"),
            *(
                divide_to_timestamp(_scaled_quartile(micros, quartile), 4).alias(
                    f"{name}_time"
                )
                for name, quartile in _QUARTILES.items()
            ),
        )
    )
    return fill_missing_keys(summary, "column_name", columns, zeros=["n", "n_unique"])


def describe_downloads(clicks: DataFrame) -> DataFrame:
    """Return a single row with the number of converted clicks and download time statistics."""
    counts = _count_values(clicks.filter(is_download()), ["attributed_time"])
    summary = counts.agg(
        F.sum("rows").alias("downloads"),
        *_frequency_aggs("top_time"),
        *_time_range_aggs(),
    )
    return summary.fillna(0, ["downloads", "n"]).withColumnRenamed("n", "n_times")


def describe_delays(clicks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return count, mean, sample stddev, range and quartiles of the download delay in seconds."""
    delays = clicks.select(*by, delay_seconds().alias("value")).filter(
        all_not_null([*by, "value"])
    )
    counts = materialize(delays.groupBy(*by, "value").agg(F.count("*").alias("rows")))
    value, row_count = col("value"), col("rows")
    cumulative_counts = add_running_sums(
        counts,
        by,
        ["value"],
        seen=row_count,
        seconds=to_wide_decimal(value) * row_count,
    )
    mean = col("seconds_total").cast("double") / col("seen_total")
    variance = try_divide(F.sum(row_count * (value - mean) ** 2), F.sum(row_count) - 1)
    return cumulative_counts.groupBy(*by).agg(
        coalesce(F.sum(row_count), lit(0)).alias("n"),
        F.max(mean).alias("mean_seconds"),
        sqrt(variance).alias("std_seconds"),
        F.min(value).alias("min_seconds"),
        *(
            (_scaled_quartile(value, quartile) / 4).alias(f"{name}_seconds")
            for name, quartile in _QUARTILES.items()
        ),
        F.max(value).alias("max_seconds"),
    )


def _count_values(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``column_name`` and ``value`` in a single scan, including nulls."""
    unpivoted_df = table.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def _frequency_aggs(mode_alias: str) -> list[Column]:
    """Build aggregates over value counts, ignoring nulls. Mode ties go to the smallest value."""
    is_not_null = col("value").isNotNull()
    non_null_count = when(is_not_null, col("rows"))
    return [
        F.sum(non_null_count).alias("n"),
        F.count("value").alias("n_unique"),
        min_by("value", when(is_not_null, struct(-col("rows"), "value"))).alias(
            mode_alias
        ),
        F.max(non_null_count).alias("top_count"),
    ]


def _time_range_aggs() -> list[Column]:
    return [F.min("value").alias("first_time"), F.max("value").alias("last_time")]


def _scaled_quartile(value: Column, quartile: int) -> Column:
    """Build an aggregate for a linearly interpolated quartile, scaled by 4 to stay an integer."""
    position = quartile * (col("seen_total") - 1)
    start_position = 4 * (col("seen") - col("rows"))
    lower = F.max(when(start_position <= position, value))
    upper = F.max(when(start_position <= position + 3, value))
    return 4 * lower + F.max(position % 4) * (upper - lower)
