"""Join helpers that check table size before broadcasting and avoid shuffling hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from clickspark.functions.clicks import all_not_null
from clickspark.operators.ordering import get_rows_per_slice
from clickspark.session import Limit
from clickspark.workspace import materialize

_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def busy_keys(df: DataFrame, key: str) -> list:
    """Return the hot values of ``key``, including null: those with more rows than fit in a slice.

    There are always fewer hot keys than slices, regardless of table size.
    """
    n_rows = df.count()
    rows_per_slice = get_rows_per_slice(df.sparkSession, n_rows)
    if n_rows <= rows_per_slice:
        return []
    return [
        row[0]
        for row in df.groupBy(key)
        .count()
        .filter(col("count") > rows_per_slice)
        .collect()
    ]


def null_safe_isin(key: str, values: Sequence) -> Column:
    """Check whether a column is in ``values``, with null matching ``None``. Never returns null."""
    is_in_values = col(key).isin([value for value in values if value is not None])
    return when(col(key).isNull(), None in values).otherwise(is_in_values)


def semi_join(
    df: DataFrame, materialized_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose unique ``keys`` occur in ``materialized_df``.

    If that table is small enough to broadcast, ``df`` is scanned without a shuffle. A min/max
    filter on the first key lets the scan skip files outside the table's key range.
    """
    min_key, max_key = materialized_df.agg(F.min(keys[0]), F.max(keys[0])).first()
    in_range_df = df.filter(col(keys[0]).between(min_key, max_key))
    return in_range_df.join(
        _broadcast_if_small(materialized_df.select(*keys)), list(keys), "left_semi"
    )


def anti_join(
    df: DataFrame, materialized_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that ``semi_join`` excludes, shuffling at most the possible matches."""
    excluded_keys = materialized_df.select(*keys)
    if _is_broadcastable(excluded_keys):
        return df.join(broadcast(excluded_keys), list(keys), "left_anti")
    flagged_df = flag_possible_matches(df, excluded_keys, keys, "_possible")
    false_positives_df = flagged_df.filter(col("_possible")).join(
        excluded_keys, list(keys), "left_anti"
    )
    return false_positives_df.unionByName(flagged_df.filter(~col("_possible"))).drop(
        "_possible"
    )


def flag_possible_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag rows whose non-null ``keys`` occur in ``lookup_df``, allowing false positives.

    Uses a single-hash Bloom filter that always fits in a broadcast, so ``df`` is not shuffled.
    """
    n_bits = 64 * max(1, Limit.BROADCAST_ROWS.of(df.sparkSession))
    typed_keys = (col(key).cast(df.schema[key].dataType) for key in keys)
    bit_index = when(all_not_null(keys), pmod(xxhash64(*typed_keys), lit(n_bits)))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitmap_df = materialize(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    joined_df = df.join(broadcast(bitmap_df), word_index == col("_word"), "left")
    is_set = coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
    return joined_df.withColumn(flag_col, is_set).drop(*bitmap_df.columns)


def lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup table that has one row per ``key``, using null-safe equality.

    A small table is broadcast; a large one falls back to ``skew_aware_lookup_join``.
    """
    lookup_df = materialize(lookup_df)
    if _is_broadcastable(lookup_df):
        return _null_safe_left_join(df, broadcast(lookup_df), key)
    return skew_aware_lookup_join(df, lookup_df, key)


def skew_aware_lookup_join(
    df: DataFrame, materialized_df: DataFrame, key: str
) -> DataFrame:
    """Like ``lookup_join``, but for a materialized lookup table that grows with the data.

    Only the lookup rows for hot keys are broadcast. The remaining rows are no longer skewed and
    use a shuffle join.
    """
    hot_keys = busy_keys(df, key)
    if not hot_keys:
        return _null_safe_left_join(df, materialized_df, key)
    is_hot_key = null_safe_isin(key, hot_keys)
    hot_joined_df = _null_safe_left_join(
        df.filter(is_hot_key), broadcast(materialized_df.filter(is_hot_key)), key
    )
    return hot_joined_df.unionByName(
        _null_safe_left_join(df.filter(~is_hot_key), materialized_df, key)
    )


def fill_missing_keys(
    summary: DataFrame, key: str, values: Sequence[str], zeros: Sequence[str]
) -> DataFrame:
    """Add a row for each of ``values`` missing from a summary with at most one row per ``key``.

    Added rows have 0 in the ``zeros`` columns and null in the others.
    """
    expected_keys = summary.sparkSession.range(1, numPartitions=1)
    expected_keys = expected_keys.select(explode(lit(list(values))).alias(key))
    return expected_keys.join(broadcast(summary), key, "left").fillna(0, list(zeros))


def _is_broadcastable(df: DataFrame) -> bool:
    """Check the broadcast row and byte limits in a single pass.

    Only variable-length columns are measured, since the row count bounds fixed-width ones.
    """
    spark = df.sparkSession
    variable_length_cols = [
        f.name for f in df.schema if isinstance(f.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    size_aggs = (
        F.sum(octet_length(df[name].cast("string"))) for name in variable_length_cols
    )
    n_rows, *sizes = df.agg(count("*"), *size_aggs).first()
    n_bytes = sum(size or 0 for size in sizes)
    return n_rows <= Limit.BROADCAST_ROWS.of(
        spark
    ) and n_bytes <= Limit.BROADCAST_BYTES.of(spark)


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if _is_broadcastable(df) else df


def _null_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    right_df = right_df.withColumnRenamed(key, "_match")
    return left_df.join(right_df, col(key).eqNullSafe(col("_match")), "left").drop(
        "_match"
    )
