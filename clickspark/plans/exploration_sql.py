"""DuckDB SQL reference queries for the exploration jobs."""

from clickspark.plans.ingest_sql import RECORDS_WITH_DOWNLOAD_TIME
from clickspark.plans.reports_sql import CONVERSION_AGGS, DELAY_SECONDS, NEAREST_HOUR

_TOP_N_LIMITS = {"ip": 300, "app": 100, "device": "ALL", "os": 100, "channel": 100}

COMBINED_REPORTS = " UNION ALL ".join(
    [
        """SELECT 'label' AS report, is_attributed::VARCHAR AS item, count(*) AS n,
            n / (SELECT count(*) FROM sample_clicks) AS measure
            FROM sample_clicks WHERE is_attributed IS NOT NULL GROUP BY is_attributed""",
        *(
            f"""SELECT 'cardinality', '{column}', count(*), NULL
                FROM (SELECT DISTINCT {column} FROM sample_clicks)"""
            for column in _TOP_N_LIMITS
        ),
        *(
            f"""(SELECT '{column}', {column}::VARCHAR, {CONVERSION_AGGS}
                FROM sample_clicks WHERE {column} IS NOT NULL
                GROUP BY {column} ORDER BY click_count DESC, {column} LIMIT {limit})"""
            for column, limit in _TOP_N_LIMITS.items()
        ),
        f"""SELECT 'hour', strftime({NEAREST_HOUR}, '%Y-%m-%d %H:%M:%S'), {CONVERSION_AGGS}
            FROM sample_clicks WHERE click_time IS NOT NULL GROUP BY ALL""",
        f"""SELECT 'delay', 'seconds', count({DELAY_SECONDS}), avg({DELAY_SECONDS})
            FROM sample_clicks""",
    ]
)

REPORTS_BY_DATASET = f"WITH checked AS ({RECORDS_WITH_DOWNLOAD_TIME}) " + " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, * FROM (
        WITH sample_clicks AS (FROM checked WHERE dataset = '{dataset}' AND accepted)
        {COMBINED_REPORTS}
        UNION ALL SELECT 'records', 'accepted', count(*), NULL FROM sample_clicks
        UNION ALL SELECT 'records', 'rejected', count(*), NULL
            FROM checked WHERE dataset = '{dataset}' AND NOT accepted)"""
    for dataset in ("train", "sample")
)
