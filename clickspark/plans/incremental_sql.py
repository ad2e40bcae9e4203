"""DuckDB SQL reference queries for the final results of the incremental jobs."""

from clickspark.plans.features_sql import feature_table_sql
from clickspark.plans.ingest_sql import VALIDATED_RECORDS
from clickspark.plans.reports_sql import CONVERSION_AGGS
from clickspark.schema import LOG_COLUMNS

IP_HOUR_CLICKS = """
    SELECT ip, day(click_time)::INT AS day, hour(click_time)::INT AS hour,
        count(*) AS ip_totcount, count(*) FILTER (is_attributed = 1) AS downloads
    FROM train_clicks WHERE ip IS NOT NULL AND click_time IS NOT NULL GROUP BY ALL"""

IP_DISTINCT_COUNTS = """
    SELECT ip, count(*) AS n_clicks, count(DISTINCT channel) AS x_channel,
        count(DISTINCT app) AS x_app, count(DISTINCT device) AS x_device
    FROM train_clicks WHERE ip IS NOT NULL GROUP BY ip"""

RECORDS_PER_FILE = f"""
    SELECT file_path, count(*) - count(reason) AS accepted, count(reason) AS rejected,
        count(*) FILTER (reason IS NULL AND is_attributed = 1) AS downloads,
        min(click_time) FILTER (reason IS NULL) AS first_click,
        max(click_time) FILTER (reason IS NULL) AS last_click
    FROM ({VALIDATED_RECORDS}) GROUP BY file_path"""

CORRECTED_LOG = f"""
    SELECT {", ".join(LOG_COLUMNS)}, update_no
    FROM (FROM train_clicks UNION ALL BY NAME FROM click_updates)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY update_no DESC NULLS LAST) = 1"""

CORRECTED_CONVERSION = f"""
    SELECT dimension, code, {CONVERSION_AGGS}
    FROM ({CORRECTED_LOG}) UNPIVOT (code FOR dimension IN (ip, app, device, os, channel))
    GROUP BY ALL"""

CORRECTED_FEATURE_TABLE = feature_table_sql(f"({CORRECTED_LOG})")
