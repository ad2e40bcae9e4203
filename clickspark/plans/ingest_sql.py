"""DuckDB SQL reference queries for the ingest jobs."""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _fields(line: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1)
        ] END"""


def _parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
        THEN try_cast({expr} AS TIMESTAMP) END"""


def _parse_unsigned_int_sql(expr: str, bits: int, sql_type: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]+')
        AND try_cast({expr} AS HUGEINT) < {2**bits} THEN try_cast({expr} AS {sql_type}) END"""


_RECORDS_CTE = f"""
    headers AS (
        SELECT file_path, line_no AS header_no, {_fields("line_text")} AS names
        FROM click_csv_lines
        QUALIFY line_no = min(line_no) OVER (PARTITION BY file_path)
    ), records AS (
        SELECT *, split_part(file_path, '/', 1) AS dataset, {_fields("line_text")} AS fields
        FROM click_csv_lines JOIN headers USING (file_path)
        WHERE line_no > header_no AND line_text <> ''
    )"""

VALIDATED_RECORDS = f"""
    WITH {_RECORDS_CTE}, needs AS (
        SELECT *, ['ip', 'app', 'device', 'os', 'channel', 'click_time',
                   if(dataset = 'test', 'click_id', 'is_attributed')] AS needed
        FROM records WHERE regexp_matches(file_path, '^(train|sample|test)/')
    ), texts AS (
        SELECT *, [nullif(fields[list_position(names, n)], '') FOR n IN needed] AS t FROM needs
    ), typed AS (
        SELECT *,
            {_parse_unsigned_int_sql("t[1]", 63, "BIGINT")} AS ip,
            {_parse_unsigned_int_sql("t[2]", 16, "INT")} AS app,
            {_parse_unsigned_int_sql("t[3]", 16, "INT")} AS device,
            {_parse_unsigned_int_sql("t[4]", 16, "INT")} AS os,
            {_parse_unsigned_int_sql("t[5]", 32, "BIGINT")} AS channel,
            {_parse_timestamp_sql("t[6]")} AS click_time,
            if(dataset = 'test', {_parse_unsigned_int_sql("t[7]", 32, "BIGINT")}, NULL) AS click_id,
            if(dataset = 'test', NULL, {_parse_unsigned_int_sql("t[7]", 1, "INT")}) AS is_attributed
        FROM texts
    )
    SELECT *, CASE
        WHEN names IS NULL OR NOT list_has_all(names, needed) THEN 'missing_column'
        WHEN fields IS NULL OR len(fields) <> len(names) THEN 'malformed'
        WHEN t[1] IS NOT NULL AND ip IS NULL THEN 'bad_ip'
        WHEN t[2] IS NOT NULL AND app IS NULL THEN 'bad_app'
        WHEN t[3] IS NOT NULL AND device IS NULL THEN 'bad_device'
        WHEN t[4] IS NOT NULL AND os IS NULL THEN 'bad_os'
        WHEN t[5] IS NOT NULL AND channel IS NULL THEN 'bad_channel'
        WHEN t[6] IS NOT NULL AND click_time IS NULL THEN 'bad_click_time'
        WHEN t[7] IS NOT NULL AND coalesce(click_id, is_attributed) IS NULL THEN 'bad_' || needed[7]
    END AS reason
    FROM typed"""

STAGED_RECORDS = f"""
    SELECT dataset, click_id, ip, app, device, os, channel, click_time, is_attributed
    FROM ({VALIDATED_RECORDS}) WHERE reason IS NULL"""

RECORDS_WITH_DOWNLOAD_TIME = f"""
    SELECT *, nullif(fields[list_position(names, 'attributed_time')], '') AS download_text,
        {_parse_timestamp_sql("download_text")} AS attributed_time,
        reason IS NULL AND (download_text IS NULL OR attributed_time IS NOT NULL) AS accepted
    FROM ({VALIDATED_RECORDS})"""

REJECTED_LINES = f"""
    SELECT file_path, line_no, reason, line_text
    FROM ({VALIDATED_RECORDS}) WHERE reason IS NOT NULL"""

INFERRED_TYPES = rf"""
    WITH {_RECORDS_CTE}, header_fields AS (
        SELECT file_path, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
        FROM headers
    ), cells AS (
        SELECT file_path, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS v
        FROM records WHERE len(fields) = len(names)
    )
    SELECT file_path, column_no::INT AS column_no, column_name,
        CASE WHEN count(v) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) THEN 'float'
            WHEN count({_parse_timestamp_sql("v")}) = count(v) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
        count(v) AS filled
    FROM header_fields LEFT JOIN (FROM cells WHERE v <> '') USING (file_path, column_no)
    GROUP BY file_path, column_no, column_name"""

NUMBERED_RECORDS = f"""
    WITH {_RECORDS_CTE}
    SELECT file_path, line_no, dataset,
        row_number() OVER (PARTITION BY dataset ORDER BY file_path, line_no) - 1 AS record_no,
        line_text
    FROM records"""

CLICKS_PER_DELIVERY_AND_DATE = """
    SELECT delivery, click_time::DATE AS click_date, count(*) AS n_clicks,
        count(*) FILTER (is_attributed = 1) AS downloads,
        min(row_no) AS first_row_no, max(row_no) AS last_row_no
    FROM (SELECT 'train' AS delivery, * FROM train_clicks
          UNION ALL SELECT 'valid', * FROM valid_clicks)
    GROUP BY ALL"""

_QUALITY_RULES = {
    "missing_code": "ip IS NULL OR app IS NULL OR device IS NULL OR os IS NULL OR channel IS NULL",
    "code_out_of_range": """least(ip, app, device, os, channel) < 0
        OR greatest(app, device, os) >= 65536 OR channel >= 4294967296""",
    "missing_click_time": "click_time IS NULL",
    "bad_label": "is_attributed IS NULL OR is_attributed NOT IN (0, 1)",
    "download_without_time": "is_attributed = 1 AND attributed_time IS NULL",
    "time_without_download": "is_attributed = 0 AND attributed_time IS NOT NULL",
    "download_before_click": "attributed_time < click_time",
    "repeated_click": "copy_no > 1",
    "late_click": "click_time < latest - INTERVAL 1 HOUR",
}

RULE_VIOLATIONS = """
    WITH clicks AS (
        SELECT *,
            row_number() OVER (
                PARTITION BY ip, app, device, os, channel, click_time, attributed_time,
                    is_attributed
                ORDER BY row_no) AS copy_no,
            max(click_time) OVER (
                ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
        FROM train_clicks
    )""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name, count(*) AS bad_rows, min(row_no) AS first_row_no
        FROM clicks WHERE {violation_condition}"""
    for name, violation_condition in _QUALITY_RULES.items()
)

HOLDOUT_SPLIT = """
    WITH cut AS (
        SELECT click_time FROM train_clicks WHERE click_time IS NOT NULL
        QUALIFY 5 * count(*) OVER (ORDER BY click_time DESC) >= count(*) OVER ()
    )
    SELECT row_no, click_time,
        CASE WHEN click_time IS NULL THEN 'undated'
            WHEN click_time >= (SELECT max(click_time) FROM cut) THEN 'valid'
            ELSE 'train' END AS side
    FROM train_clicks"""
