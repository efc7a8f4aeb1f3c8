"""DuckDB reference queries for the feature and label jobs."""

from chainmood.operators.features import DAILY_FEATURES as DAILY_COLUMNS
from chainmood.operators.features import QUOTE_FEATURES
from chainmood.plans.inputs_sql import WITH_STUDY, quantile_sql

_TRAIN_FILTER = "year IN (2020, 2021)"

DAILY_CHAIN_PROFILE = f"{WITH_STUDY} SELECT * FROM chain"

DAILY_RETURNS = f"{WITH_STUDY} SELECT * FROM price_returns"

DAILY_SUMMARY = f"""{WITH_STUDY}
SELECT quote_date, market_phase, count(*) AS quote_count, put_call_ratio, iv_proxy, ltf_ratio,
    chain.* EXCLUDE (quote_date)
FROM enriched JOIN chain USING (quote_date) GROUP BY ALL
"""

DAILY_FEATURES = f"{WITH_STUDY} SELECT * FROM features"

HIGH_STRESS_LABELS = f"""{WITH_STUDY}
SELECT quote_date, count(*) AS quote_count, iv_proxy, stress_threshold, high_stress
FROM labelled GROUP BY ALL
"""

HIGH_STRESS_LABELS_APPROX = HIGH_STRESS_LABELS

TRAIN_ONLY_THRESHOLDS = f"""{WITH_STUDY},
fitted AS (
    SELECT {quantile_sql("c_size_num", 95, f"sized WHERE {_TRAIN_FILTER}")} AS size,
        {quantile_sql("iv_proxy", 75, f"model_quotes WHERE {_TRAIN_FILTER}")} AS stress),
relabelled AS (
    SELECT *, coalesce(iv_proxy >= stress, false)::INTEGER AS new_label FROM labelled, fitted)
SELECT quote_date, size AS size_threshold, stress AS stress_threshold,
    count(*) FILTER (c_size_num > size OR p_size_num > size) / count(*) AS ltf_ratio,
    new_label AS high_stress, bool_or(new_label != high_stress) AS label_changed
FROM relabelled GROUP BY quote_date, size, stress, new_label
"""

_WITH_EXAMPLES = f"""{WITH_STUDY},
examples AS (
    SELECT quote_date, CASE WHEN {_TRAIN_FILTER} THEN 'train' ELSE 'test' END AS split_name,
        high_stress,
        [put_call_ratio, ltf_ratio, dte, strike_distance_pct, c_vega, c_gamma, c_delta,
            underlying_last] AS features
    FROM labelled WHERE year IN (2020, 2021, 2022) AND list_count(features) = 8)
"""

STRESS_MODEL_INPUTS = f"{_WITH_EXAMPLES} SELECT * FROM examples"

# Compute AUC with the rank-sum formula, assigning tied values their average rank.
FEATURE_AUC_RANKING = f"""{_WITH_EXAMPLES},
ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM (SELECT split_name, high_stress, unnest({list(QUOTE_FEATURES)}) AS feature,
              unnest(features) AS x FROM examples)
    WINDOW ascending AS (PARTITION BY split_name, feature ORDER BY x)),
sums AS (
    SELECT split_name, feature, count(*) FILTER (high_stress = 1) AS positives,
        count(*) FILTER (high_stress = 0) AS negatives,
        sum(mean_rank * high_stress) - positives * (positives + 1) / 2 AS wins
    FROM ranked GROUP BY split_name, feature)
SELECT split_name, feature, positives, negatives, wins / nullif(positives * negatives, 0) AS auc,
    row_number() OVER (PARTITION BY split_name
        ORDER BY abs(2 * wins - positives * negatives) DESC, feature)::INTEGER AS strength_rank
FROM sums
"""

_ROUNDED_DAILY_COLUMNS = ", ".join(
    f"round({name}, 9)" if "avg_" in name else name for name in DAILY_COLUMNS
)

FEATURE_DRIFT_REPORT = f"""{_WITH_EXAMPLES},
listed AS (
    SELECT 'stress_forest' AS model_name, unnest({list(QUOTE_FEATURES)}) AS feature
    UNION ALL SELECT 'volatility_forest', unnest({list(DAILY_COLUMNS)})),
observed AS (
    SELECT 'stress_forest' AS model_name, split_name = 'train' AS early,
        unnest({list(QUOTE_FEATURES)}) AS feature, unnest(features) AS x FROM examples
    UNION ALL
    SELECT 'volatility_forest', year(quote_date) < 2022, unnest({list(DAILY_COLUMNS)}),
        unnest([{_ROUNDED_DAILY_COLUMNS}])
    FROM features WHERE year(quote_date) IN (2020, 2021, 2022)),
compared AS (
    SELECT *,
        sum(early::INTEGER) OVER upward / nullif(sum(early::INTEGER) OVER whole, 0)
            - sum(1 - early::INTEGER) OVER upward / nullif(sum(1 - early::INTEGER) OVER whole, 0)
            AS gap,
        x < min(x) FILTER (early) OVER whole OR x > max(x) FILTER (early) OVER whole AS outside
    FROM observed
    WINDOW whole AS (PARTITION BY model_name, feature),
        upward AS (PARTITION BY model_name, feature ORDER BY x))
SELECT model_name, feature, count(*) FILTER (early) AS train_count,
    count(*) FILTER (NOT early) AS test_count, quantile_disc(x, 0.5) FILTER (early) AS train_median,
    quantile_disc(x, 0.5) FILTER (NOT early) AS test_median, max(abs(gap)) AS ks_distance,
    avg(outside::INTEGER) FILTER (NOT early) AS outside_share
FROM listed LEFT JOIN compared USING (model_name, feature) GROUP BY ALL
"""
