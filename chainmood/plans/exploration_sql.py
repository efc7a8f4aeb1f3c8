"""DuckDB reference queries for the exploratory jobs."""

from chainmood.operators.features import DAILY_FEATURES
from chainmood.plans.inputs_sql import INDICATOR_NAMES, PHASE, WITH_STUDY, unpivot_sql
from chainmood.schema import INDICATORS


def _correlation_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


PHASES_PRESENT = f"""{WITH_STUDY}
SELECT {PHASE} AS market_phase, row_number() OVER (ORDER BY min(quote_date))::INTEGER AS phase_no,
    min(quote_date) AS first_date, max(quote_date) AS last_date,
    count(DISTINCT quote_date) AS day_count, count(*) AS quote_count
FROM clean GROUP BY 1
"""

INDICATOR_SUMMARY = WITH_STUDY + " UNION ALL ".join(
    f"""
    SELECT '{weighting}' AS weighting, indicator, count(x) AS value_count, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM {INDICATOR_NAMES} LEFT JOIN {unpivot_sql(source)} USING (indicator) GROUP BY indicator"""
    for weighting, source in (("quote", "enriched"), ("day", "days"))
)

PHASE_SUMMARY = f"""{WITH_STUDY}
SELECT market_phase, indicator, count(x) AS value_count, avg(x) AS mean_value,
    stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM {unpivot_sql("enriched")} GROUP BY ALL
"""

INDICATOR_CORRELATIONS = WITH_STUDY + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS indicator_a, '{b}' AS indicator_b, count(*) AS pair_count,
        {_correlation_sql(a, b)} AS correlation
    FROM enriched WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in INDICATORS
    for b in INDICATORS
)

PHASE_SERIES = f"""{WITH_STUDY}
SELECT quote_date, indicator, market_phase,
    row_number() OVER (PARTITION BY market_phase, indicator ORDER BY quote_date)::INTEGER
        AS point_no,
    x AS indicator_value
FROM {unpivot_sql("days")}
"""

PHASE_BOX_STATS = f"""{WITH_STUDY},
present AS (FROM {unpivot_sql("enriched")} WHERE x IS NOT NULL),
boxes AS (
    SELECT market_phase, indicator, count(*) AS value_count, quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM present GROUP BY ALL),
fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM present JOIN boxes USING (market_phase, indicator))
SELECT market_phase, indicator, value_count, q1, q2, q3,
    least(q1, min(x) FILTER (inside)) AS whisker_low,
    greatest(q3, max(x) FILTER (inside)) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count,
    count(DISTINCT quote_date) FILTER (NOT inside) AS outlier_days
FROM fenced GROUP BY 1, 2, 3, 4, 5, 6
"""

PHASE_DIFFERENCE_TEST = f"""{WITH_STUDY},
gaps AS (
    SELECT indicator, market_phase, x, avg(x) OVER phase AS phase_mean,
        min(x) OVER phase < max(x) OVER phase AS phase_varies,
        avg(x) OVER (PARTITION BY indicator) AS overall_mean
    FROM {unpivot_sql("days")} WHERE market_phase != 'Other' AND x IS NOT NULL
    WINDOW phase AS (PARTITION BY indicator, market_phase)),
sums AS (
    SELECT indicator, count(x) AS n, count(DISTINCT market_phase)::INTEGER AS g,
        sum((phase_mean - overall_mean) ** 2) AS b, sum((x - phase_mean) ** 2) AS w,
        bool_or(phase_varies) AS some_phase_varies, min(x) < max(x) AS varies
    FROM {INDICATOR_NAMES} LEFT JOIN gaps USING (indicator) GROUP BY indicator)
SELECT indicator, n AS day_count, g AS phase_count,
    CASE WHEN g >= 2 AND some_phase_varies THEN (b / (g - 1)) / (w / (n - g)) END AS f_statistic,
    CASE WHEN varies THEN b / (b + w) END AS eta_squared
FROM sums
"""

CUSTOM_PHASE_SUMMARY = f"""{WITH_STUDY},
named AS (
    SELECT quote_date, calendar_name, coalesce((
        SELECT arg_min(phase_name, range_id) FROM phase_ranges AS r
        WHERE r.calendar_name = calendars.calendar_name
            AND (first_date IS NULL OR first_date <= quote_date)
            AND (last_date IS NULL OR quote_date <= last_date)), 'Other') AS phase_name
    FROM days, (SELECT DISTINCT calendar_name FROM phase_ranges) AS calendars)
SELECT calendar_name, phase_name, count(DISTINCT quote_date) AS day_count, count(*) AS quote_count,
    avg(put_call_ratio) AS mean_put_call, avg(iv_proxy) AS mean_iv, avg(ltf_ratio) AS mean_ltf
FROM enriched JOIN named USING (quote_date) GROUP BY ALL
"""

PHASE_FEATURE_MEANS = f"""{WITH_STUDY}
SELECT market_phase, high_vol, feature, count(*) AS row_count, avg(x) AS mean_value,
    stddev_samp(x) AS std_value
FROM {unpivot_sql("features", DAILY_FEATURES, "feature")} GROUP BY ALL
"""

IV_PROXY_VS_QUOTED_IV = f"""{WITH_STUDY},
kept AS (
    SELECT quote_date, {PHASE} AS market_phase, c_iv,
        (c_ask - c_bid) / ((c_ask + c_bid) / 2) AS proxy
    FROM clean WHERE c_iv IS NOT NULL AND (c_ask + c_bid) / 2 > 0),
by_quote AS (
    SELECT market_phase, count(*) AS quote_count, count(DISTINCT quote_date) AS day_count,
        avg(proxy) AS mean_proxy, avg(c_iv) AS mean_quoted_iv,
        {_correlation_sql("proxy", "c_iv")} AS quote_correlation
    FROM kept GROUP BY market_phase),
by_day AS (
    SELECT market_phase, {_correlation_sql("proxy", "c_iv")} AS day_correlation
    FROM (SELECT market_phase, avg(proxy) AS proxy, avg(c_iv) AS c_iv
          FROM kept GROUP BY market_phase, quote_date)
    GROUP BY market_phase)
SELECT * FROM by_quote JOIN by_day USING (market_phase)
"""

SENTIMENT_TRENDS = f"""{WITH_STUDY}
SELECT quote_date, indicator, x AS indicator_value,
    (count(x) OVER baseline)::INTEGER AS baseline_count, avg(x) OVER baseline AS baseline_mean,
    CASE WHEN min(x) OVER baseline < max(x) OVER baseline THEN stddev_samp(x) OVER baseline
         WHEN baseline_count >= 2 THEN 0 END AS baseline_std,
    (x - baseline_mean) / nullif(baseline_std, 0) AS z_score
FROM {unpivot_sql("days")}
WINDOW baseline AS (
    PARTITION BY indicator ORDER BY quote_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
"""

INDICATOR_LEAD_LAG = f"""{WITH_STUDY},
numbered AS (SELECT *, row_number() OVER (ORDER BY quote_date) AS place FROM days),
pairs AS (
    SELECT indicator, lead_days::INTEGER AS lead_days,
        CASE WHEN later.iv_proxy IS NOT NULL THEN x END AS a,
        CASE WHEN x IS NOT NULL THEN later.iv_proxy END AS b
    FROM (SELECT *, unnest(range(6)) AS lead_days FROM {unpivot_sql("numbered")}) AS today
        LEFT JOIN numbered AS later ON later.place = today.place + lead_days)
SELECT indicator, lead_days, count(a) AS pair_count, {_correlation_sql("a", "b")} AS correlation
FROM pairs GROUP BY indicator, lead_days
"""

HIGH_VOL_EPISODES = f"""{WITH_STUDY},
runs AS (
    SELECT *, row_number() OVER (ORDER BY quote_date)
        - row_number() OVER (PARTITION BY high_vol ORDER BY quote_date) AS run
    FROM (SELECT DISTINCT quote_date, market_phase, iv_proxy, high_vol FROM features))
SELECT min(quote_date) AS first_date, max(quote_date) AS last_date, count(*) AS day_count,
    arg_min(market_phase, quote_date) AS market_phase, avg(iv_proxy) AS mean_iv_proxy,
    max(iv_proxy) AS peak_iv_proxy
FROM runs WHERE high_vol = 1 GROUP BY run
"""

HIGH_VOL_DRAWDOWNS = f"""{WITH_STUDY},
peaks AS (
    SELECT quote_date, max(underlying_last) AS price,
        max(max(underlying_last)) OVER (ORDER BY quote_date) AS peak
    FROM clean WHERE underlying_last > 0 GROUP BY quote_date)
SELECT market_phase, high_vol, count(*) AS day_count, avg((peak - price) / peak) AS mean_drawdown,
    max((peak - price) / peak) AS max_drawdown, count(*) FILTER (price = peak) AS peak_days
FROM (SELECT DISTINCT quote_date, market_phase, high_vol FROM features)
    JOIN peaks USING (quote_date)
GROUP BY ALL
"""
