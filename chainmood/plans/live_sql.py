"""DuckDB reference queries for the streaming jobs' output after processing the entire feed."""

from chainmood.plans.inputs_sql import (
    INDICATOR_AGGREGATES,
    IS_CLEAN,
    PHASE,
    LATEST_DELIVERIES,
    WITH_STUDY,
    clean_quotes_sql,
    nullify_non_finite_sql,
    flag_large_trades_sql,
    sized,
)
from chainmood.plans.regimes_sql import WITH_REGIMES, Z_SCORES, nearest_centroid_sql

_CLEAN_MESSAGES = clean_quotes_sql("(SELECT DISTINCT * FROM quote_deliveries)")

_DELIVERED_DAYS = f"""(
    SELECT quote_date, count(*) AS quote_count, {INDICATOR_AGGREGATES}, {PHASE} AS market_phase
    FROM {flag_large_trades_sql(sized(LATEST_DELIVERIES))} GROUP BY quote_date)"""

STREAM_QUOTE_INGEST = f"SELECT * FROM {_CLEAN_MESSAGES}"

STREAM_LATEST_QUOTES = f"""
SELECT expire_date, strike, quote_date, delivery_id, sent_at, underlying_last,
    c_bid, c_ask, c_volume, p_bid, p_ask, p_volume
FROM {LATEST_DELIVERIES} QUALIFY quote_date = max(quote_date) OVER (PARTITION BY expire_date, strike)
"""

STREAM_FEED_HEALTH = f"""
WITH messages AS (
    SELECT delivery_id, sent_at AT TIME ZONE 'UTC' AS sent, quote_date, {IS_CLEAN} AS passes,
        count(*) AS copies
    FROM {nullify_non_finite_sql("quote_deliveries")} GROUP BY ALL)
SELECT date_trunc('hour', sent) AT TIME ZONE 'UTC' AS hour_start, count(*) AS message_count,
    sum(copies - 1)::BIGINT AS repeat_count, count(*) FILTER (NOT passes) AS rejected_count,
    count(*) FILTER (sent::DATE > quote_date) AS late_count,
    max(sent::DATE - quote_date)::INTEGER AS max_delay_days
FROM messages GROUP BY 1
"""

STREAM_LARGE_TRADE_ALERTS = f"""{WITH_STUDY}
SELECT delivery_id, sent_at, quote_date, expire_date, strike, c_size_num, p_size_num,
    size_threshold,
    CASE WHEN c_size_num > size_threshold AND p_size_num > size_threshold THEN 'both'
         WHEN c_size_num > size_threshold THEN 'call' ELSE 'put' END AS large_side
FROM {sized(_CLEAN_MESSAGES)}, size_limit AS fixed (size_threshold)
WHERE c_size_num > size_threshold OR p_size_num > size_threshold
"""

STREAM_DAILY_SENTIMENT = f"{WITH_STUDY} SELECT * FROM {_DELIVERED_DAYS}"

STREAM_REGIME_TAGGING = f"""{WITH_REGIMES},
delivered AS (SELECT quote_date, quote_count, {Z_SCORES} FROM {_DELIVERED_DAYS}, scaling)
SELECT quote_date, quote_count, CASE WHEN squared_distance IS NOT NULL THEN regime END AS regime,
    squared_distance
FROM {nearest_centroid_sql("delivered", "centres_20")}
"""
