"""Test that running sums and lookup joins give the same results regardless of partitioning."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from clickspark.operators.joins import busy_keys, lookup_join
from clickspark.operators.ordering import (
    SLICE_COL,
    Slices,
    add_row_number,
    add_running_sums,
)
from clickspark.session import Limit
from clickspark.sources.tables import create_small_df
from tests.support import get_final_plan, settings

_ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([None, "a", "a", "é"]),
        st.integers(-(2**63), 2**63 - 1),
        st.none() | st.integers(-9, 9),
    ),
    min_size=10,
    max_size=60,
    unique_by=lambda row: row[1],
)


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(rows=_ROWS_STRATEGY, slice_rows=st.integers(1, 20))
def test_running_sums_match_python_reference(spark, rows, slice_rows):
    def sum_up_to(group, max_pos):
        amounts = [
            a for g, pos, a in rows if g == group and pos <= max_pos and a is not None
        ]
        return sum(amounts) if amounts else None

    df = create_small_df(spark, rows, "g string, place bigint, amount int").repartition(
        3, "place"
    )
    with settings(spark, {Limit.SLICE_ROWS: slice_rows}):
        actual = add_running_sums(df, ["g"], ["place"], so_far=col("amount")).collect()
    expected = [
        (g, pos, a, sum_up_to(g, pos), sum_up_to(g, 2**63)) for g, pos, a in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_slices_are_balanced_for_skewed_key_distribution(spark, tiny_limits):
    df = spark.range(20_000).select(F.pow("id", 4).alias("key"))
    sliced_df = Slices.of(df, ["key"]).assign(df)
    slice_sizes = [row[1] for row in sliced_df.groupBy(SLICE_COL).count().collect()]
    assert len(slice_sizes) >= 15
    assert max(slice_sizes) < 2 * 20_000 / 16


def test_row_numbers_are_exact_with_thousands_of_slices(spark):
    df = spark.range(10_000).select(
        (col("id") % 2).alias("g"), (-col("id")).alias("key")
    )
    with settings(spark, {Limit.SLICE_ROWS: 1, "spark.sql.shuffle.partitions": 1000}):
        actual = add_row_number(df, ["g"], ["key"], "place").collect()
    assert sorted(actual) == sorted((i % 2, -i, 5000 - i // 2) for i in range(10_000))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose keys are one third 0, one third null and one third unique."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END")
    return spark.range(900).withColumn("key", key)


def test_hot_keys_include_null(skewed, tiny_limits):
    assert set(busy_keys(skewed, "key")) == {0, None}


@pytest.mark.parametrize("limit, shuffled", [(1000, False), (10, True)])
def test_lookup_join_broadcasts_only_within_row_limit(spark, skewed, limit, shuffled):
    limits = {Limit.BROADCAST_ROWS: limit, Limit.SLICE_ROWS: 25}
    with settings(spark, limits | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), "key")
        assert ("SortMergeJoin" in get_final_plan(joined_df)) == shuffled
        actual = {row.id: row["count"] for row in joined_df.collect()}
    assert actual == {i: 1 if i % 3 == 2 else 300 for i in range(900)}


@pytest.mark.parametrize("value", ["repeat('x', {})", "struct(array_repeat(id, {}))"])
@pytest.mark.parametrize("length, shuffled", [(5, False), (500, True)])
def test_lookup_join_broadcasts_only_within_byte_limit(
    spark, skewed, value, length, shuffled
):
    lookup_df = spark.range(3).select(
        col("id").alias("key"), expr(value.format(length)).alias("v")
    )
    with settings(
        spark, {Limit.BROADCAST_BYTES: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = lookup_join(skewed, lookup_df, "key")
        assert ("SortMergeJoin" in get_final_plan(joined_df)) == shuffled
        assert sum(row.v is not None for row in joined_df.collect()) == 301
