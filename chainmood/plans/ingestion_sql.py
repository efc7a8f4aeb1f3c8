"""DuckDB reference queries for the ingestion jobs."""

from chainmood.plans.inputs_sql import (
    INDICATOR_AGGREGATES,
    IS_CLEAN,
    PHASE,
    TYPED_LINES,
    LATEST_DELIVERIES,
    WITH_STUDY,
    flag_large_trades_sql,
    sized,
)

INGEST_QUOTE_FILES = f"SELECT * EXCLUDE (file_name, line_no, fields) FROM {TYPED_LINES}"

CLEAN_QUOTES = f"{WITH_STUDY} SELECT * FROM clean"

RESUMABLE_FILE_LOAD = f"""
SELECT file_name, quote_date, count(*) AS quote_count,
    sum(c_volume) AS call_volume, sum(p_volume) AS put_volume
FROM {TYPED_LINES} WHERE {IS_CLEAN} GROUP BY ALL
"""

_WITH_MERGED = f"""{WITH_STUDY},
winners AS {LATEST_DELIVERIES},
merged AS (
    SELECT * EXCLUDE (year, month), NULL::BIGINT AS delivery_id
    FROM clean ANTI JOIN winners USING (quote_date, expire_date, strike)
    UNION ALL BY NAME
    SELECT * EXCLUDE (year, month, sent_at) FROM winners)
"""

QUOTE_UPSERT = f"{_WITH_MERGED} SELECT * FROM merged"

DAILY_SENTIMENT_REFRESH = f"""{_WITH_MERGED}
SELECT quote_date, {INDICATOR_AGGREGATES}, {PHASE} AS market_phase,
    CASE WHEN quote_date NOT IN (SELECT quote_date FROM days) THEN 'added'
         WHEN quote_date IN (SELECT quote_date FROM winners) THEN 'revised'
         ELSE 'untouched' END AS status
FROM {flag_large_trades_sql(sized("merged"))} GROUP BY quote_date
"""
