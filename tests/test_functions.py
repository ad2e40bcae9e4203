"""Test column expressions on hand-picked values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from clickspark.functions import numbers, times
from clickspark.sources.tables import create_small_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_expression(schema, expression, cases):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = create_small_df(spark, rows, schema).select(expression).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_expression


def test_round_to_hour_rounds_half_to_even(check):
    cases = {
        datetime(2024, 3, 31, 1, 30): datetime(2024, 3, 31, 2),
        datetime(2024, 3, 31, 2, 30): datetime(2024, 3, 31, 2),
        datetime(2024, 3, 31, 2, 30, 0, 1): datetime(2024, 3, 31, 3),
        datetime(2024, 3, 31, 1, 29, 59): datetime(2024, 3, 31, 1),
        datetime(2024, 2, 29, 23, 30): datetime(2024, 3, 1),
        datetime(1969, 12, 31, 22, 30): datetime(1969, 12, 31, 22),
        None: None,
    }
    check("t timestamp_ntz", times.round_to_hour(col("t")), cases)


def test_delay_seconds_truncates_toward_zero_and_ignores_dst(check):
    start = datetime(2024, 3, 31, 1, 0, 2)
    cases = {
        (start, datetime(2024, 3, 31, 4, 0, 2)): 10_800,
        (start, datetime(2024, 3, 31, 1, 0, 3, 999_999)): 1,
        (start, datetime(2024, 3, 31, 1, 0, 0, 1)): -1,
        (start, None): None,
    }
    check("a timestamp_ntz, b timestamp_ntz", times.delay_seconds("a", "b"), cases)


def test_format_percent_rounds_half_to_even(check):
    cases = {
        (12, 1000): "1.2%",
        (79, 80): "98.75%",
        (5, 5): "100.0%",
        (0, 5): "0.0%",
        (1, 800): "0.12%",
        (3, 800): "0.38%",
        (0, 0): None,
    }
    check("a bigint, b bigint", numbers.format_percent(col("a"), col("b")), cases)


def test_floor_power_of_two_rounds_down(check):
    cases = {0: 0, 1: 1, 2: 2, 3: 2, 4: 4, 1023: 512, 2**60 - 1: 2**59, None: None}
    check("n bigint", numbers.floor_power_of_two(col("n")), cases)


def test_unsigned_integers_wrap_on_overflow(check):
    check("n bigint", numbers.wrap_unsigned(col("n"), 8), {255: 255, 256: 0, 300: 44})
    check("n bigint", numbers.wrap_unsigned(col("n"), 16), {70_000: 4_464})
