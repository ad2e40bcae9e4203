"""Approximate aggregations using fixed-size sketches, for logs too large to count exactly."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from clickspark.functions.clicks import all_not_null
from clickspark.functions.times import delay_seconds
from clickspark.session import get_shuffle_partitions

# 2 ** 14 entries per sketch give a standard error of about 0.8%.
_SKETCH_LG_K = 14
_PERCENTILE_ACCURACY = 1000
_MAX_SKETCH_PARTITIONS = 1000


def estimate_cardinality(clicks: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Estimate the distinct count of each key in a single scan, treating null as a value.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect the result.
    """

    def build_sketch(key_cols: Sequence[str]) -> Column:
        # xxhash64 skips nulls, so hash a null indicator for each column as well.
        key_hash = xxhash64(*key_cols, *(isnull(column) for column in key_cols))
        return theta_sketch_agg(key_hash, _SKETCH_LG_K).alias(",".join(key_cols))

    def build_estimate(key_cols: Sequence[str]) -> Column:
        merged_sketch = theta_union_agg(",".join(key_cols), _SKETCH_LG_K)
        return struct(
            lit(",".join(key_cols)).alias("key_name"),
            theta_sketch_estimate(merged_sketch).alias("n_unique"),
            coalesce(F.sum("rows"), lit(0)).alias("total_rows"),
        )

    # Merge in two stages so that a single reducer does not receive every scan task's sketches.
    partition_groups = clicks.groupBy(spark_partition_id() % _MAX_SKETCH_PARTITIONS)
    partial_sketches = partition_groups.agg(
        count("*").alias("rows"), *map(build_sketch, keys)
    )
    return partial_sketches.agg(array(*map(build_estimate, keys)).alias("keys")).select(
        inline("keys")
    )


def build_daily_reach_sketches(clicks: DataFrame) -> DataFrame:
    """Return click counts and HyperLogLog sketches of IPs and channels per app and click date."""
    click_date = col("click_time").cast("date").alias("click_date")
    return (
        clicks.filter(all_not_null(["app"]))
        .groupBy("app", click_date)
        .agg(
            count("*").alias("n_clicks"),
            hll_sketch_agg("ip", _SKETCH_LG_K).alias("ips"),
            hll_sketch_agg("channel", _SKETCH_LG_K).alias("channels"),
        )
    )


def merge_reach_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into per-app click counts and estimated distinct IPs and channels."""
    return daily_sketches.groupBy("app").agg(
        F.sum("n_clicks").alias("n_clicks"),
        hll_sketch_estimate(hll_union_agg("ips")).alias("n_ips"),
        hll_sketch_estimate(hll_union_agg("channels")).alias("n_channels"),
    )


def estimate_delay_quartiles(clicks: DataFrame, by: str) -> DataFrame:
    """Estimate delay quartiles per group. Each estimate is an observed value near the true rank."""
    delays = clicks.select(by, delay_seconds().alias("delay")).filter(
        all_not_null([by, "delay"])
    )
    percentiles = (25, 50, 75)
    quartiles = percentile_approx(
        "delay", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        _coalesce_partitions(delays)
        .groupBy(by)
        .agg(
            count("*").alias("n"),
            *(quartiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        )
    )


def find_heavy_hitters(
    clicks: DataFrame, column: str, min_support: Fraction
) -> DataFrame:
    """Return exact counts of the values that make up at least ``min_support`` of non-null rows.

    The first pass finds at most ``2 / min_support`` candidates, with no false negatives. The second
    pass counts each candidate and collapses all other values into a single group.
    """
    values = clicks.filter(all_not_null([column])).select(column)
    candidates = (
        _coalesce_partitions(values)
        .freqItems([column], float(min_support / 2))
        .first()[0]
    )
    candidate_key = when(col(column).isin(candidates), col(column)).alias(column)
    counts = values.groupBy(candidate_key).agg(count("*").alias("n_clicks"))
    counts = counts.withColumn(
        "total_clicks", F.sum("n_clicks").over(Window.partitionBy())
    )
    is_heavy_hitter = (
        col("n_clicks") * min_support.denominator
        >= col("total_clicks") * min_support.numerator
    )
    return counts.filter(all_not_null([column]) & is_heavy_hitter)


def _coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce input splits into fewer tasks to reduce the number of partial sketches to merge."""
    return df.coalesce(get_shuffle_partitions(df.sparkSession))
