"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

These helpers use interval arithmetic because ``date_trunc``, ``timestampdiff`` and ``unix_micros``
first convert to the session time zone, which shifts timestamps around DST transitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, expr, hour, minute, when

MICROS_PER_SECOND = 1_000_000


def _epoch_origin() -> Column:
    """Return a midnight before all valid timestamps, so truncating an offset always rounds down."""
    return expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def hour_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return expr(f"INTERVAL {hours} HOURS")


def time_parts(time_col: str = "click_time") -> dict[str, Column]:
    """Extract the hour, day of month and minute as a mapping for ``withColumns``."""
    return {
        "hour": hour(time_col),
        "day": dayofmonth(time_col),
        "minute": minute(time_col),
    }


def hour_index(timestamp: Column) -> Column:
    """Return the whole hours since the epoch origin, which identify both date and hour."""
    return (timestamp - _epoch_origin()).cast("interval hour").cast("bigint")


def round_to_hour(timestamp: Column) -> Column:
    """Round a timestamp to the nearest hour, with ties going to the even hour."""
    offset = timestamp - _epoch_origin()
    half_hour = expr("INTERVAL 1800 SECONDS")
    just_under_half_hour = expr("INTERVAL 1799.999999 SECONDS")
    rounding_bias = when(hour_index(timestamp) % 2 == 1, half_hour).otherwise(
        just_under_half_hour
    )
    return _epoch_origin() + (offset + rounding_bias).cast("interval hour")


def delay_seconds(
    start_col: str = "click_time", end_col: str = "attributed_time"
) -> Column:
    """Return the click-to-download delay in whole seconds, truncated toward zero."""
    return (col(end_col) - col(start_col)).cast("bigint")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to non-negative microseconds since the origin of ``from_seconds``."""
    return (
        (timestamp - _epoch_origin()).cast("decimal(18, 6)") * MICROS_PER_SECOND
    ).cast("bigint")


def from_seconds(seconds: Column) -> Column:
    """Convert whole seconds since the origin of ``to_micros`` to a timestamp."""
    return _epoch_origin() + seconds.cast("interval second")
