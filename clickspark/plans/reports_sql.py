"""DuckDB SQL equivalents of the report jobs."""

from clickspark.schema import (
    ID_COLUMNS,
    COLUMN_TYPES,
    LABEL,
    LOG_COLUMNS,
    TIMESTAMP_COLUMNS,
)

NEAREST_HOUR = """date_trunc('hour', click_time + INTERVAL 30 MINUTES
    - to_microseconds(1 - hour(click_time) % 2))"""
DELAY_SECONDS = "(epoch_us(attributed_time) - epoch_us(click_time)) // 1000000"
TIME_COLUMNS = f"""{NEAREST_HOUR} AS click_rnd, hour(click_time)::INT AS click_hour,
    {DELAY_SECONDS} AS delay_seconds"""
CONVERSION_AGGS = (
    "count(is_attributed) AS click_count, avg(is_attributed) AS prop_downloaded"
)


def _mode_sql(column: str, alias: str, table: str = "train_clicks") -> str:
    mode_clauses = f"""FROM {table} WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"""
    return f"(SELECT {column} {mode_clauses}) AS {alias}, (SELECT count(*) {mode_clauses}) AS top_count"


def _timestamp_summary_sql(column: str) -> str:
    def floor_to_second(seconds: str) -> str:
        return f"make_timestamp(floor({seconds})::BIGINT * 1000000)"

    quartiles = ", ".join(
        floor_to_second(f"quantile_cont(epoch_us({column}), {p / 100}) / 1000000")
        + f" AS p{p}_time"
        for p in (25, 50, 75)
    )
    return f"""
        SELECT '{column}' AS column_name, count({column}) AS n,
            count(DISTINCT {column}) AS n_unique, {_mode_sql(column, "top_time")},
            min({column}) AS first_time, max({column}) AS last_time,
            {floor_to_second(f"avg(epoch_us({column})) / 1000000")} AS mean_time, {quartiles}
        FROM train_clicks"""


def _conversion_by_sql(column: str, limit: int | str) -> str:
    return f"""
        SELECT {column}, {CONVERSION_AGGS},
            (row_number() OVER (ORDER BY click_count DESC, {column}))::INT AS ranking
        FROM train_clicks WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY ranking LIMIT {limit}"""


TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{COLUMN_TYPES[name]}' AS data_type,
        count({name}) AS non_null, count(*) AS total_rows FROM train_clicks"""
    for position, name in enumerate(LOG_COLUMNS, start=1)
)

COLUMN_CARDINALITY = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_unique
        FROM (SELECT DISTINCT {name} FROM train_clicks)""" for name in ID_COLUMNS
)

CATEGORY_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS n, count(DISTINCT {name}) AS n_unique,
        {_mode_sql(name, "top_value")} FROM train_clicks"""
    for name in (*ID_COLUMNS, LABEL)
)

TIMESTAMP_SUMMARY = " UNION ALL ".join(map(_timestamp_summary_sql, TIMESTAMP_COLUMNS))

CLASS_BALANCE = """
    WITH counts AS (
        SELECT 'App Downloaded (1)' AS outcome, count(*) FILTER (is_attributed = 1) AS n_clicks,
            nullif(count(*), 0) AS total FROM train_clicks
        UNION ALL
        SELECT 'Not Downloaded (0)', count(*) FILTER (is_attributed IS DISTINCT FROM 1),
            nullif(count(*), 0) FROM train_clicks
    )
    SELECT outcome, n_clicks, n_clicks / total AS proportion,
        (round_even(n_clicks * 10000 / total, 0) / 100)::VARCHAR || '%' AS percent_text
    FROM counts"""

TOP_IPS = """
    SELECT ip, count(*) AS n_clicks,
        (row_number() OVER (ORDER BY n_clicks DESC, ip))::INT AS ranking
    FROM train_clicks WHERE ip IS NOT NULL GROUP BY ip ORDER BY ranking LIMIT 10"""

VALUE_DISTRIBUTIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name}::BIGINT AS code,
        row_number() OVER (ORDER BY {name}) AS value_no, count(*) AS n_clicks
        FROM train_clicks WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("app", "ip", LABEL)
)

ATTRIBUTION_TIMELINE = """
    SELECT attributed_time, count(*) AS n
    FROM train_clicks WHERE attributed_time IS NOT NULL GROUP BY ALL"""

DOWNLOAD_PROFILE = f"""
    WITH converted AS (FROM train_clicks WHERE is_attributed = 1)
    SELECT count(*) AS downloads, count(attributed_time) AS n_times,
        count(DISTINCT attributed_time) AS n_unique,
        {_mode_sql("attributed_time", "top_time", "converted")},
        min(attributed_time) AS first_time, max(attributed_time) AS last_time
    FROM converted"""

FIRST_CLICKS = f"SELECT *, {TIME_COLUMNS} FROM train_clicks ORDER BY row_no LIMIT 7"

FIRST_DOWNLOADS = f"""
    SELECT *, {TIME_COLUMNS} FROM train_clicks WHERE is_attributed = 1 ORDER BY row_no LIMIT 15"""

CONVERSION_BY_IP = _conversion_by_sql("ip", 300)
CONVERSION_BY_APP = _conversion_by_sql("app", 100)
CONVERSION_BY_OS = _conversion_by_sql("os", 100)
CONVERSION_BY_DEVICE = _conversion_by_sql("device", "ALL")
CONVERSION_BY_CHANNEL = _conversion_by_sql("channel", 100)

TOP_CHANNELS_PER_APP = f"""
    SELECT app, channel, {CONVERSION_AGGS}, any_value(app_rate) AS app_prop_downloaded,
        (row_number() OVER (PARTITION BY app ORDER BY click_count DESC, channel))::INT AS ranking
    FROM (SELECT *, avg(is_attributed) OVER (PARTITION BY app) AS app_rate FROM train_clicks)
    WHERE app IS NOT NULL AND channel IS NOT NULL
    GROUP BY app, channel QUALIFY ranking <= 10"""

HOURLY_CONVERSION = f"""
    SELECT {NEAREST_HOUR} AS click_rnd, {CONVERSION_AGGS}
    FROM train_clicks WHERE click_time IS NOT NULL GROUP BY ALL"""

_DELAYS = (
    f"(SELECT channel, {DELAY_SECONDS} AS d FROM train_clicks WHERE d IS NOT NULL)"
)
_DELAY_AGGS = """count(d) AS n, avg(d) AS mean_seconds, stddev_samp(d) AS std_seconds,
    min(d) AS min_seconds, quantile_cont(d, 0.25) AS p25_seconds,
    quantile_cont(d, 0.5) AS p50_seconds, quantile_cont(d, 0.75) AS p75_seconds,
    max(d) AS max_seconds"""

DELAY_SUMMARY = f"SELECT {_DELAY_AGGS} FROM {_DELAYS}"

DELAY_BY_CHANNEL = f"""
    SELECT channel, {_DELAY_AGGS} FROM {_DELAYS} WHERE channel IS NOT NULL GROUP BY channel"""

IP_PROFILES = """
    SELECT ip, count(*) AS n_clicks, count(*) FILTER (is_attributed = 1) AS downloads,
        count(DISTINCT app) AS x_app, count(DISTINCT channel) AS x_channel,
        count(DISTINCT device) AS x_device, count(DISTINCT clock_hour) AS active_hours,
        max(in_hour) AS peak_hour_clicks,
        min(click_time) AS first_click, max(click_time) AS last_click
    FROM (
        SELECT *, date_trunc('hour', click_time) AS clock_hour,
            count(click_time) OVER (PARTITION BY ip, clock_hour) AS in_hour
        FROM train_clicks WHERE ip IS NOT NULL)
    GROUP BY ip"""

SUSPECT_SHARE_BY_CHANNEL = """
    SELECT channel, count(*) AS n_clicks, count(*) FILTER (suspect) AS suspect_clicks,
        count(DISTINCT ip) FILTER (suspect) AS suspect_ips,
        suspect_clicks / n_clicks AS suspect_share,
        avg(is_attributed) FILTER (NOT suspect) AS other_prop_downloaded
    FROM (
        SELECT *, ip IS NOT NULL AND count(*) OVER w >= 100
            AND sum(1 - is_attributed) OVER w > 354 * sum(is_attributed) OVER w AS suspect
        FROM train_clicks WHERE is_attributed IN (0, 1) WINDOW w AS (PARTITION BY ip))
    WHERE channel IS NOT NULL GROUP BY channel"""
