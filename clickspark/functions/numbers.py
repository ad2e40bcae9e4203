"""Exact arithmetic and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    format_string,
    lit,
    nullif,
    octet_length,
    pmod,
    regexp_replace,
    when,
)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers without converting to floating point. A zero divisor gives null."""
    return call_function("div", dividend, nullif(lit(divisor), lit(0)))


def to_wide_decimal(count: Column) -> Column:
    """Cast a 64-bit count to decimal so that products of counts cannot overflow."""
    return count.cast("decimal(19, 0)")


def wrap_unsigned(value: Column, bits: int) -> Column:
    """Apply unsigned integer wraparound at the given width, e.g. 300 becomes 44 in 8 bits."""
    return pmod(value, lit(2**bits))


def floor_power_of_two(count: Column) -> Column:
    """Round a count down to the nearest power of two. Zero stays zero."""
    power = call_function(
        "shiftleft", lit(1).cast("bigint"), octet_length(F.bin(count)) - 1
    )
    return when(count > 2, power).otherwise(count)


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage with one or two decimals (``1.2%``), rounding half to even."""
    basis_points = integer_divide(numerator * 10_000, denominator)
    twice_remainder = 2 * (numerator * 10_000 - basis_points * denominator)
    round_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (basis_points % 2 == 1)
    )
    percent = ((basis_points + round_up.cast("int")) / 100).cast("decimal(5, 2)")
    return concat(regexp_replace(percent.cast("string"), "0$", ""), lit("%"))


def format_fixed(value: Column, decimals: int) -> Column:
    """Format a number with a fixed number of decimals, preserving nulls."""
    return when(value.isNotNull(), format_string(f"%.{decimals}f", value))
