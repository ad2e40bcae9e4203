"""Column names and data types of the click log schema."""

from collections.abc import Iterable

ID_COLUMNS = ("ip", "app", "device", "os", "channel")
TIMESTAMP_COLUMNS = ("click_time", "attributed_time")
TIME_PARTS = ("hour", "day", "minute")
LABEL = "is_attributed"

BASE_FEATURE_COLUMNS = (*ID_COLUMNS, *TIME_PARTS)
CATEGORICAL_COLUMNS = ("app", "device", "os", "channel", "hour", "day")

LOG_COLUMNS = ("row_no", *ID_COLUMNS, *TIMESTAMP_COLUMNS, LABEL)
TEST_COLUMNS = ("click_id", *ID_COLUMNS, "click_time")
UPDATE_COLUMNS = ("update_no", *LOG_COLUMNS)
LINE_COLUMNS = ("file_path", "line_no", "line_text")

COLUMN_TYPES = {
    "row_no": "bigint",
    "click_id": "bigint",
    "update_no": "bigint",
    "ip": "bigint",
    "app": "int",
    "device": "int",
    "os": "int",
    "channel": "bigint",
    "click_time": "timestamp_ntz",
    "attributed_time": "timestamp_ntz",
    "is_attributed": "int",
    "dataset": "string",
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
    "reason": "string",
}

# Bit width of each unsigned integer column: valid values are in [0, 2 ** bits).
UNSIGNED_BIT_WIDTHS = {
    "ip": 63,
    "app": 16,
    "device": 16,
    "os": 16,
    "channel": 32,
    "is_attributed": 1,
    "click_id": 32,
}


def build_ddl_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


def get_max_value(column: str) -> int:
    """Return the maximum value allowed by a column's bit width."""
    return 2 ** UNSIGNED_BIT_WIDTHS[column] - 1
