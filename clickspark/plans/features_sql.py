"""DuckDB SQL reference queries for the feature jobs."""

from clickspark.plans.reports_sql import CONVERSION_AGGS, TIME_COLUMNS
from clickspark.schema import CATEGORICAL_COLUMNS

TIME_PARTS = """hour(click_time)::INT AS hour, day(click_time)::INT AS day,
    minute(click_time)::INT AS minute"""
_ID_COLUMNS_SQL = "ip, app, device, os, channel"

# Feature name -> (aggregate, partition keys), in column order. None means a count of prior rows.
_FEATURE_DEFINITIONS = {
    "ip_totcount": ("count(*)", "ip, day, hour"),
    "ip_totchan_count": ("var_samp(hour)", "ip, day, channel"),
    "ipapp_count": ("count(*)", "ip, app"),
    "ipappos_count": ("count(*)", "ip, app, os"),
    "ipappos_var": ("var_samp(hour)", "ip, app, os"),
    "ipappchannelvar_day": ("var_samp(day)", "ip, app, channel"),
    "ipappchannelmean_hour": ("avg(hour)", "ip, app, channel"),
    "x_channel": ("count(DISTINCT channel)", "ip"),
    "x_appc": (None, "ip, device, os"),
    "x_hour": ("count(DISTINCT hour)", "ip, day"),
    "x_app": ("count(DISTINCT app)", "ip"),
    "x_os": ("count(DISTINCT os)", "ip, app"),
    "x_device": ("count(DISTINCT device)", "ip"),
    "x_channelu": ("count(DISTINCT channel)", "app"),
    "x_osc": (None, "ip"),
    "x_appu": ("count(DISTINCT app)", "ip, device, os"),
}
_DERIVED_COLUMNS_SQL = ", ".join(["hour", "day", "minute", *_FEATURE_DEFINITIONS])


def _keys_not_null_sql(keys: str) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys.split(","))


def _with_features_sql(
    source: str, order_by: str = "row_no", past_only: bool = False
) -> str:
    def feature_sql(aggregate: str | None, keys: str) -> str:
        ordered_window = f"(PARTITION BY {keys} ORDER BY {order_by})"
        window = ordered_window if past_only else f"(PARTITION BY {keys})"
        expr = (
            f"{aggregate} OVER {window}"
            if aggregate
            else f"row_number() OVER {ordered_window} - 1"
        )
        return f"CASE WHEN {_keys_not_null_sql(keys)} THEN {expr} END"

    columns = ", ".join(
        f"{feature_sql(*spec)} AS {name}" for name, spec in _FEATURE_DEFINITIONS.items()
    )
    return f"(SELECT *, {columns} FROM (SELECT *, {TIME_PARTS} FROM {source}))"


def feature_table_sql(source: str) -> str:
    """Return the feature table query for a table or subquery of labelled clicks."""
    return f"SELECT row_no, {_ID_COLUMNS_SQL}, {_DERIVED_COLUMNS_SQL}, is_attributed FROM {_with_features_sql(source)}"


_TRAIN_FEATURES = _with_features_sql("train_clicks")

FEATURE_TABLE = feature_table_sql("train_clicks")

BASE_FEATURES = f"""
    SELECT 'train' AS dataset, row_no AS click_key, {_ID_COLUMNS_SQL}, {TIME_PARTS}, is_attributed
    FROM train_clicks
    UNION ALL SELECT 'test', click_id, {_ID_COLUMNS_SQL}, {TIME_PARTS}, NULL FROM test_clicks"""

CLICK_TIME_COLUMNS = f"SELECT row_no, {TIME_COLUMNS} FROM train_clicks"

_CATEGORY_LEVELS_SQL = ", ".join(
    f"""coalesce((
        SELECT least(place - 1, 249) FROM (
            SELECT {name} AS code, row_number() OVER (ORDER BY count(*) DESC, {name}) AS place
            FROM train WHERE {name} IS NOT NULL GROUP BY {name})
        WHERE code = test.{name}), 249)::INT AS {name}_level"""
    for name in CATEGORICAL_COLUMNS
)

CATEGORY_LEVELS = f"""
    WITH train AS (SELECT *, {TIME_PARTS} FROM train_clicks),
        test AS (SELECT *, {TIME_PARTS} FROM test_clicks)
    SELECT click_id, {_CATEGORY_LEVELS_SQL} FROM test"""

DISTINCT_COUNTS = f"""
    SELECT row_no, x_channel, x_hour, x_app, x_os, x_device, x_channelu, x_appu FROM {_TRAIN_FEATURES}"""

RUNNING_COUNTS = f"SELECT row_no, x_osc, x_appc FROM {_TRAIN_FEATURES}"

GROUP_SIZES = (
    f"SELECT row_no, ip_totcount, ipapp_count, ipappos_count FROM {_TRAIN_FEATURES}"
)

_MOMENT_FEATURES = (
    "ip_totchan_count",
    "ipappos_var",
    "ipappchannelvar_day",
    "ipappchannelmean_hour",
)

TIME_MOMENTS = f"SELECT row_no, {', '.join(_MOMENT_FEATURES)} FROM {_TRAIN_FEATURES}"

_CLICK_HISTORY = f"""(
    SELECT 1 AS log_no, row_no AS click_id, {_ID_COLUMNS_SQL}, click_time FROM train_clicks
    UNION ALL SELECT 2, row_no, {_ID_COLUMNS_SQL}, click_time FROM valid_clicks
    UNION ALL SELECT 3, click_id, {_ID_COLUMNS_SQL}, click_time FROM test_clicks)"""

FEATURES_WITH_HISTORY = f"""
    SELECT click_id, {_DERIVED_COLUMNS_SQL} FROM {_with_features_sql(_CLICK_HISTORY, "log_no, click_id")}
    WHERE log_no = 3"""

POINT_IN_TIME_FEATURES = f"""
    SELECT row_no, {_DERIVED_COLUMNS_SQL} FROM {_with_features_sql("train_clicks", past_only=True)}"""

_DOWNCAST_COLUMNS_BY_BITS = {
    8: ("x_channel", "x_hour", "x_app", "x_os"),
    16: ("x_device", "ip_totcount", "ipapp_count", "ipappos_count"),
}
_DOWNCAST_EXPRS = [
    *(
        f"{name} % {2**bits} AS {name}"
        for bits, names in _DOWNCAST_COLUMNS_BY_BITS.items()
        for name in names
    ),
    *(f"{name}::FLOAT AS {name}" for name in _MOMENT_FEATURES),
]

DOWNCAST_FEATURE_TABLE = (
    f"SELECT * REPLACE ({', '.join(_DOWNCAST_EXPRS)}) FROM ({FEATURE_TABLE})"
)

COUNT_OVERFLOW = f"WITH clicks AS {_TRAIN_FEATURES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {bits} AS bits, max({name}) AS max_value,
        count(*) FILTER ({name} >= {2**bits}) AS overflow_rows,
        avg({name}) AS mean_value, avg({name} % {2**bits}) AS mean_wrapped FROM clicks"""
    for bits, names in _DOWNCAST_COLUMNS_BY_BITS.items()
    for name in names
)

_COUNT_COLUMNS_SQL = ", ".join(
    name for name in _FEATURE_DEFINITIONS if name not in _MOMENT_FEATURES
)

CONVERSION_BY_COUNT_BUCKET = f"""
    SELECT feature, if(v = 0, 0, 2 ** floor(log2(v + 0.5)))::BIGINT AS band_start, {CONVERSION_AGGS}
    FROM {_TRAIN_FEATURES} UNPIVOT (v FOR feature IN ({_COUNT_COLUMNS_SQL})) GROUP BY ALL"""

_FEATURE_COLUMNS = f"{_ID_COLUMNS_SQL}, {_DERIVED_COLUMNS_SQL}".split(", ")
_ROUNDED_FEATURES_SQL = ", ".join(
    f"round({name}::DOUBLE, 10) AS {name}" for name in _FEATURE_COLUMNS
)

FEATURES_BY_AUC = f"""
    WITH ranked AS (
        SELECT feature, v, is_attributed AS y,
            rank() OVER (PARTITION BY feature ORDER BY v)
                + (count(*) OVER (PARTITION BY feature, v) - 1) / 2 AS midrank
        FROM (SELECT is_attributed, {_ROUNDED_FEATURES_SQL} FROM {_TRAIN_FEATURES})
            UNPIVOT (v FOR feature IN ({", ".join(_FEATURE_COLUMNS)}))
        WHERE is_attributed IN (0, 1)
    ), measured AS (
        SELECT feature, count(y) AS n, avg(v) FILTER (y = 1) AS mean_downloaded,
            avg(v) FILTER (y = 0) AS mean_other,
            (sum(midrank * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
        FROM (SELECT unnest({_FEATURE_COLUMNS}) AS feature) LEFT JOIN ranked USING (feature)
        GROUP BY feature
    )
    SELECT *, (row_number() OVER (
        ORDER BY round(abs(auc - 0.5), 13) DESC NULLS LAST, feature))::INT AS ranking
    FROM measured"""

FEATURE_DRIFT = f"""
    WITH counts AS (
        SELECT feature, v, count(*) FILTER (trained) AS a, count(*) FILTER (NOT trained) AS b
        FROM (SELECT true AS trained, {_ROUNDED_FEATURES_SQL} FROM {_TRAIN_FEATURES} UNION ALL
              SELECT false, {_ROUNDED_FEATURES_SQL} FROM {_with_features_sql("test_clicks", "click_id")})
            UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(_FEATURE_COLUMNS)}))
        GROUP BY feature, v
    ), gaps AS (
        SELECT feature, v,
            a / nullif(sum(a) OVER whole, 0) - b / nullif(sum(b) OVER whole, 0) AS gap,
            sum(a) OVER below / nullif(sum(a) OVER whole, 0)
                - sum(b) OVER below / nullif(sum(b) OVER whole, 0) AS gap_below
        FROM counts WHERE v IS NOT NULL
        WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY v)
    )
    SELECT feature,
        coalesce(sum(a) FILTER (v IS NOT NULL), 0)::BIGINT AS train_n,
        coalesce(sum(b) FILTER (v IS NOT NULL), 0)::BIGINT AS test_n,
        coalesce(sum(a) FILTER (v IS NULL), 0)::BIGINT AS train_nulls,
        coalesce(sum(b) FILTER (v IS NULL), 0)::BIGINT AS test_nulls,
        if(feature IN {CATEGORICAL_COLUMNS}, sum(abs(gap)) / 2, max(abs(gap_below))) AS distance
    FROM (SELECT unnest({_FEATURE_COLUMNS}) AS feature)
        LEFT JOIN counts USING (feature) LEFT JOIN gaps USING (feature, v)
    GROUP BY feature"""

KEY_COVERAGE = " UNION ALL ".join(
    f"""SELECT '{key}' AS key_name,
        (SELECT count(DISTINCT ({key})) FROM train_clicks WHERE {_keys_not_null_sql(key)}) AS train_keys,
        (SELECT count(DISTINCT ({key})) FROM test_clicks WHERE {_keys_not_null_sql(key)}) AS test_keys,
        count(DISTINCT ({key})) AS unseen_keys, count(*) AS unseen_clicks
        FROM test_clicks ANTI JOIN train_clicks USING ({key}) WHERE {_keys_not_null_sql(key)}"""
    for key in (
        *_ID_COLUMNS_SQL.split(", "),
        "ip,app",
        "ip,app,os",
        "ip,app,channel",
        "ip,device,os",
    )
)
