"""Small synthetic click tables covering the edge cases that the jobs must handle."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickspark.schema import ID_COLUMNS, COLUMN_TYPES
from clickspark.sources.tables import TABLE_COLUMNS

HOT_IP = 7

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Covers half-hour rounding boundaries, the European spring DST gap, the same day of the month in
# different months, and timestamps before the Unix epoch.
_EDGE_CASE_TIMESTAMPS = (
    datetime(2024, 3, 31, 1, 30),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 3, 31, 2, 30, 0, 1),
    datetime(2024, 3, 31, 1, 29, 59, 999_999),
    datetime(2024, 3, 31, 23, 30),
    datetime(2024, 1, 31, 2, 15),
    datetime(1969, 12, 31, 22, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
)
_EDGE_CASE_IDS = {
    "ip": 2**62 + 1,
    "app": 70_000,
    "device": -1,
    "os": -3,
    "channel": 2**32,
}

_CSV_HEADER = "ip,app,device,os,channel,click_time,attributed_time,is_attributed"
_SAMPLE_TIMESTAMP = "2024-03-31 02:30:00"

# The malformed lines in these files are synthetic.
_EDGE_CASE_FILES = {
    "train/damaged.csv": [
        _CSV_HEADER,
        f"9223372036854775807,65535,0,007,4294967295,{_SAMPLE_TIMESTAMP},anything,1",
        f"9223372036854775808,1,1,1,1,{_SAMPLE_TIMESTAMP},,0",
        f"1,65536,1,1,1,{_SAMPLE_TIMESTAMP},,0",
        f"1,1,-1,1.5,1,{_SAMPLE_TIMESTAMP},,0",
        f"1,1,1,１９,1,{_SAMPLE_TIMESTAMP},,0",
        f"1,1,1,1,4294967296,{_SAMPLE_TIMESTAMP},,0",
        f" 1,1,1,1,1,{_SAMPLE_TIMESTAMP},,0",
        f"+1,1,1,1,1,{_SAMPLE_TIMESTAMP},,0",
        "1,1,1,1,1,2023-02-29 10:00:00,,0",
        "1,1,1,1,1,2024-02-29 24:00:00,,0",
        "1,1,1,1,1,2024-02-29 23:59:60,,0",
        "1,1,1,1,1,2024-2-9 10:00:00,,0",
        "1,1,1,1,1,1582-10-10 10:00:00,,0",
        f"1,1,1,1,1,{_SAMPLE_TIMESTAMP},,2",
        f"1,1,1,1,1,{_SAMPLE_TIMESTAMP},,0\r",
        f'"1","","1","1","1","{_SAMPLE_TIMESTAMP}","a,""b""","0"',
        f'1,1,1,1,1,{_SAMPLE_TIMESTAMP},"open,0',
        f'1,1,1,1,1,{_SAMPLE_TIMESTAMP},in"side,0',
        f'1,1,1,1,1,{_SAMPLE_TIMESTAMP},"closed"early,0',
        f'1,1,1,1,1,{_SAMPLE_TIMESTAMP},"' + 'long, ""text"" ' * 4000 + '",1',
        f"1,1,1,1,1,{_SAMPLE_TIMESTAMP},,0,",
        "1,1,1",
        ",,,,,,,",
        ",,,,,,,",
        "",
        " ",
        _CSV_HEADER,
    ],
    "train/sub folder/ü*+%41~.csv": [
        'is_attributed,"click_time",channel,os,device,app,ip,ip,"say ""hi""",bid',
        f"1,{_SAMPLE_TIMESTAMP},5,4,3,2,1,second,,-0.5",
        f"0,{_SAMPLE_TIMESTAMP},5,4,3,2,1,,,12",
    ],
    "train/header-only.csv": [_CSV_HEADER],
    "train/_no-channel.csv": [
        "ip,app,device,os,click_time,is_attributed",
        f"1,1,1,1,{_SAMPLE_TIMESTAMP},0",
    ],
    "sample/blank-header.csv": ["", _CSV_HEADER, f"1,1,1,1,1,{_SAMPLE_TIMESTAMP},,0"],
    "sample/broken-header.csv": [
        f'"{_CSV_HEADER}',
        f"1,1,1,1,1,{_SAMPLE_TIMESTAMP},,0",
    ],
    "test/ids.csv": [
        "click_id,ip,app,device,os,channel,click_time,is_attributed",
        f",1,1,1,1,1,{_SAMPLE_TIMESTAMP},1",
        f"5,1,1,1,1,1,{_SAMPLE_TIMESTAMP},maybe",
        f"5,1,1,1,1,1,{_SAMPLE_TIMESTAMP},",
        f"4294967296,1,1,1,1,1,{_SAMPLE_TIMESTAMP},",
    ],
    "Train/other-case.csv": [_CSV_HEADER, f"1,1,1,1,1,{_SAMPLE_TIMESTAMP},,0"],
    "notes.txt": ["note", "-12", "\U0001f600"],
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet, leaving any table that is not provided empty."""
    for name, columns in TABLE_COLUMNS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[COLUMN_TYPES[column]]) for column in columns
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all six tables with nulls, duplicates, invalid values and a skewed IP column.

    ``HOT_IP`` accounts for about a third of the rows.
    """
    rng = random.Random(1)
    # Many of these row numbers would collide if cast to double.
    train = [
        click | {"row_no": 2**60 + 31 * click["row_no"]}
        for click in _make_click_log(rng, 1500)
    ]
    return {
        "train_clicks": train,
        "valid_clicks": _make_click_log(rng, 500),
        "sample_clicks": _make_click_log(rng, 600),
        "test_clicks": _make_click_log(rng, 300, key="click_id"),
        "click_updates": _updates(rng, train),
        "click_csv_lines": _make_csv_lines(rng),
    }


def _make_click(rng: random.Random) -> dict:
    click = {column: int(rng.expovariate(0.5)) for column in ID_COLUMNS}
    click["ip"] = HOT_IP if rng.random() < 0.36 else int(rng.expovariate(0.1))
    timestamp = datetime(2024, 3, 30) + timedelta(seconds=rng.randrange(200_000))
    click["click_time"] = (
        rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.1 else timestamp
    )
    conversion_rate = (
        0.0 if click["ip"] == HOT_IP else 0.6 if click["app"] in (2, 5) else 0.03
    )
    click["is_attributed"] = (
        2 if rng.random() < 0.01 else int(rng.random() < conversion_rate)
    )
    delay = timedelta(milliseconds=500 * rng.randrange(-9, 200))
    has_attributed_time = click["is_attributed"] or rng.random() < 0.02
    click["attributed_time"] = (
        click["click_time"] + delay if has_attributed_time else None
    )
    click |= {
        column: value for column, value in _EDGE_CASE_IDS.items() if rng.random() < 0.01
    }
    return {
        column: None if rng.random() < 0.09 else value
        for column, value in click.items()
    }


def _make_click_log(rng: random.Random, n_rows: int, key: str = "row_no") -> list[dict]:
    clicks = [_make_click(rng) for _ in range(n_rows * 9 // 10)]
    clicks += rng.choices(clicks[:3], k=n_rows - len(clicks))
    row_ids = rng.sample(range(-50, 10 * n_rows), n_rows)
    return [click | {key: row_id} for click, row_id in zip(clicks, row_ids)]


def _updates(rng: random.Random, clicks: list[dict]) -> list[dict]:
    rare_channel_clicks = sorted(clicks, key=lambda click: -(click["channel"] or 0))[
        :30
    ]
    row_ids = [click["row_no"] for click in clicks[:20] + rare_channel_clicks] + list(
        range(90_000, 90_020)
    )
    versions = [_make_click(rng) | {"row_no": rng.choice(row_ids)} for _ in range(200)]
    updates = [
        row | {"update_no": 3 * i} for i, row in enumerate([*versions, clicks[100]])
    ]
    return rng.sample(updates + updates[::10], len(updates) + len(updates[::10]))


def _make_csv_lines(rng: random.Random) -> list[dict]:
    def make_well_formed_csv(header: str, n_rows: int) -> list[str]:
        clicks = (
            _make_click(rng) | {"click_id": click_id} for click_id in range(n_rows)
        )
        rows = ([click[column] for column in header.split(",")] for click in clicks)
        return [
            header,
            *(",".join("" if v is None else str(v) for v in row) for row in rows),
        ]

    files = _EDGE_CASE_FILES | {
        "train/a.csv": make_well_formed_csv(_CSV_HEADER, 500),
        "sample/a.csv": make_well_formed_csv(
            ",".join(reversed(_CSV_HEADER.split(","))), 200
        ),
        "test/a.csv": make_well_formed_csv(
            "click_id,ip,app,device,os,channel,click_time", 60
        ),
    }
    lines = [
        {"file_path": path, "line_no": 2 * i - 3, "line_text": text}
        for path, file_lines in files.items()
        for i, text in enumerate(file_lines)
    ]
    return rng.sample(lines, len(lines))
