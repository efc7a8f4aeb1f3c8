"""DuckDB reference queries for the indicator jobs."""

from chainmood.plans.inputs_sql import (
    INDICATOR_AGGREGATES,
    PHASE,
    WITH_STUDY,
    flag_large_trades_sql,
    quantile_sql,
)

DAILY_SENTIMENT = f"{WITH_STUDY} SELECT * FROM days"

ENRICHED_QUOTES_EXPORT = f"{WITH_STUDY} SELECT * FROM enriched"

CLOSING_SENTIMENT = f"""{WITH_STUDY},
closing AS (
    FROM flagged WHERE expire_date IS NOT NULL AND strike IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY quote_date, expire_date, strike
        ORDER BY quote_unixtime DESC NULLS LAST, c_bid DESC, c_ask DESC, p_bid DESC, p_ask DESC,
            c_volume DESC, p_volume DESC, c_size DESC NULLS LAST, p_size DESC NULLS LAST) = 1)
SELECT quote_date, count(*) AS contract_count, {INDICATOR_AGGREGATES}, {PHASE} AS market_phase
FROM closing GROUP BY quote_date
"""

PHASE_QUOTES_EXTRACT = f"""{WITH_STUDY}
SELECT quote_date, expire_date, strike, c_volume, p_volume, put_call_ratio, iv_proxy, ltf_ratio
FROM enriched WHERE market_phase = 'Correction'
"""

QUOTE_SPREADS = f"""{WITH_STUDY}
SELECT quote_date, expire_date, strike,
    (c_ask + c_bid) / 2 AS c_mid, c_ask - c_bid AS c_spread,
    c_spread / nullif(c_mid, 0) AS c_relative_spread,
    (p_ask + p_bid) / 2 AS p_mid, p_ask - p_bid AS p_spread,
    p_spread / nullif(p_mid, 0) AS p_relative_spread
FROM clean
"""

QUOTE_SIZES = (
    f"{WITH_STUDY} SELECT quote_date, c_size, p_size, c_size_num, p_size_num FROM sized"
)

MONTHLY_ACTIVITY = f"""{WITH_STUDY},
months AS (
    SELECT year, month, count(DISTINCT quote_date) AS day_count, count(*) AS quote_count,
        sum(c_volume) AS call_volume, sum(p_volume) AS put_volume, {INDICATOR_AGGREGATES}
    FROM flagged GROUP BY year, month)
SELECT this.*, (this.call_volume + this.put_volume)
    / nullif(earlier.call_volume + earlier.put_volume, 0) - 1 AS volume_change
FROM months AS this LEFT JOIN months AS earlier
    ON earlier.year * 12 + earlier.month = this.year * 12 + this.month - 1
"""

SENTIMENT_BY_TENOR_AND_DISTANCE = f"""{WITH_STUDY}
SELECT {PHASE} AS market_phase,
    CASE WHEN dte <= 7 THEN 'short' WHEN dte <= 60 THEN 'medium' WHEN dte > 60 THEN 'long'
         ELSE 'unknown' END AS tenor,
    CASE WHEN strike_distance_pct <= 0.02 THEN 'near' WHEN strike_distance_pct <= 0.1 THEN 'middle'
         WHEN strike_distance_pct > 0.1 THEN 'far' ELSE 'unknown' END AS distance,
    count(*) AS quote_count, {INDICATOR_AGGREGATES}
FROM flagged GROUP BY 1, 2, 3
"""

_THRESHOLDS_BY_LEVEL = " UNION ALL ".join(
    f"SELECT {level} AS level_pct, {quantile_sql('c_size_num', level, 'sized')} AS size_threshold"
    for level in (90, 95, 99)
)

LARGE_TRADE_THRESHOLD_SWEEP = f"""{WITH_STUDY}, levels AS ({_THRESHOLDS_BY_LEVEL})
SELECT level_pct, {PHASE} AS market_phase, size_threshold, count(*) AS quote_count,
    count(*) FILTER (c_size_num > size_threshold) AS call_large,
    count(*) FILTER (p_size_num > size_threshold) AS put_large, avg(is_large_trade) AS ltf_ratio
FROM {flag_large_trades_sql("sized, levels", "size_threshold")} GROUP BY 1, 2, 3
"""

POINT_IN_TIME_LARGE_TRADES = f"""{WITH_STUDY},
limits AS (
    SELECT days.quote_date, count(c_size_num) AS history_count,
        quantile_disc(c_size_num, 0.95) AS size_threshold
    FROM days LEFT JOIN sized ON sized.quote_date < days.quote_date GROUP BY days.quote_date)
SELECT quote_date, history_count, size_threshold, count(*) AS quote_count,
    CASE WHEN history_count > 0 THEN avg(is_large_trade) END AS ltf_ratio
FROM {flag_large_trades_sql("sized JOIN limits USING (quote_date)", "size_threshold")} GROUP BY 1, 2, 3
"""

DAILY_SENTIMENT_FROM_EXPORT = f"""{WITH_STUDY}
SELECT days.*, count(*) AS quote_count FROM days JOIN clean USING (quote_date) GROUP BY ALL
"""

SIZE_THRESHOLDS_APPROX = f"""{WITH_STUDY}
SELECT year, month, side, count(*) AS value_count, max(size) AS max_size,
    list(size ORDER BY size)[(95 * count(*) + 99) // 100] AS size_threshold
FROM (SELECT year, month, unnest(['call', 'put']) AS side, unnest([c_size_num, p_size_num]) AS size
      FROM sized)
WHERE size IS NOT NULL GROUP BY ALL
"""
