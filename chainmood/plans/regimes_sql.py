"""DuckDB reference queries for the deterministic regime jobs."""

from chainmood.plans.inputs_sql import WITH_STUDY
from chainmood.schema import INDICATORS

_Z_SCORE_COLUMNS = dict(zip(INDICATORS, ("z_put_call", "z_iv", "z_ltf")))

_SCALING_AGGREGATES = ", ".join(
    f"avg({name}) AS mean_{z_col}, CASE WHEN min({name}) < max({name}) THEN stddev_samp({name}) END"
    f" AS deviation_{z_col}"
    for name, z_col in _Z_SCORE_COLUMNS.items()
)

Z_SCORES = ", ".join(
    f"coalesce(({name} - mean_{z_col}) / deviation_{z_col}, 0 * ({name} - mean_{z_col})) AS {z_col}"
    for name, z_col in _Z_SCORE_COLUMNS.items()
)


def nearest_centroid_sql(points: str, centroids: str) -> str:
    """Build a subquery that assigns each date's point to its nearest centroid."""
    return f"""(
        SELECT *, (z_put_call - a) ** 2 + (z_iv - b) ** 2 + (z_ltf - c) ** 2 AS squared_distance
        FROM {points}, {centroids}
        QUALIFY row_number() OVER (
            PARTITION BY quote_date ORDER BY squared_distance, regime) = 1)"""


_ITERATIONS = ", ".join(f"""
    centres_{iteration + 1} AS MATERIALIZED (
        SELECT regime, coalesce(moved.a, old.a) AS a, coalesce(moved.b, old.b) AS b,
            coalesce(moved.c, old.c) AS c
        FROM centres_{iteration} AS old LEFT JOIN (
            SELECT regime, weighted_avg(z_put_call, quote_count) AS a,
                weighted_avg(z_iv, quote_count) AS b, weighted_avg(z_ltf, quote_count) AS c
            FROM {nearest_centroid_sql("points", f"centres_{iteration}")} GROUP BY regime) AS moved
        USING (regime))""" for iteration in range(20))

_WITH_POINTS = f"""{WITH_STUDY},
scaling AS (SELECT {_SCALING_AGGREGATES} FROM model_quotes),
points AS MATERIALIZED (
    SELECT quote_date, market_phase, put_call_ratio, iv_proxy, ltf_ratio,
        count(*) AS quote_count, {Z_SCORES}
    FROM model_quotes, scaling GROUP BY ALL)
"""

WITH_REGIMES = f"""{_WITH_POINTS},
centres_0 (regime, a, b, c) AS (
    VALUES (0, -1, -1, -1), (1, 1, -1, -1), (2, -1, -1, 1), (3, 1, 1, 1), (4, 2, 2, 2)),
{_ITERATIONS},
regimes AS {nearest_centroid_sql("points", "centres_20")}
"""

STANDARDIZED_INDICATORS = f"""{_WITH_POINTS}
SELECT quote_date, quote_count, z_put_call, z_iv, z_ltf FROM points
"""

REGIME_REFINEMENT = f"""{WITH_REGIMES}
SELECT quote_date, quote_count, regime, squared_distance FROM regimes
"""

REGIME_PROFILES = f"""{WITH_REGIMES}
SELECT regime, count(*) AS day_count, sum(quote_count)::BIGINT AS quote_count,
    sum(quote_count) / sum(sum(quote_count)) OVER () AS quote_share,
    weighted_avg(put_call_ratio, quote_count) AS mean_put_call,
    weighted_avg(iv_proxy, quote_count) AS mean_iv,
    weighted_avg(ltf_ratio, quote_count) AS mean_ltf, sum(quote_count * squared_distance) AS wcss,
    row_number() OVER (ORDER BY sum(quote_count) DESC, regime) = 1 AS is_baseline
FROM regimes GROUP BY regime
"""

REGIMES_BY_PHASE = f"""{WITH_REGIMES}
SELECT regime, market_phase, count(*) AS day_count, sum(quote_count)::BIGINT AS quote_count,
    sum(quote_count) / sum(sum(quote_count)) OVER (PARTITION BY regime) AS share_of_regime,
    sum(quote_count) / sum(sum(quote_count)) OVER (PARTITION BY market_phase) AS share_of_phase
FROM regimes GROUP BY regime, market_phase
"""

REGIME_TRANSITIONS = f"""{WITH_REGIMES}
SELECT today.regime, later.regime AS next_regime, count(*) AS day_count,
    count(*) / sum(count(*)) OVER (PARTITION BY today.regime) AS probability
FROM regimes AS today ASOF JOIN regimes AS later ON today.quote_date < later.quote_date
GROUP BY 1, 2
"""

PHASE_SILHOUETTE = f"""{_WITH_POINTS},
distances AS (
    SELECT p.quote_date, p.market_phase, p.quote_count, p.market_phase = q.market_phase AS own,
        sum(q.quote_count) AS size,
        sum(q.quote_count * ((p.put_call_ratio - q.put_call_ratio) ** 2
            + (p.iv_proxy - q.iv_proxy) ** 2 + (p.ltf_ratio - q.ltf_ratio) ** 2)) AS total
    FROM points AS p, points AS q
    GROUP BY p.quote_date, p.market_phase, p.quote_count, q.market_phase),
scores AS (
    SELECT market_phase, quote_count, min(total / nullif(size - 1, 0)) FILTER (own) AS a,
        min(total / size) FILTER (NOT own) AS b,
        CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
             ELSE (b - a) / greatest(a, b) END AS score
    FROM distances GROUP BY quote_date, market_phase, quote_count)
SELECT market_phase, sum(quote_count)::BIGINT AS quote_count,
    sum(score * quote_count) / sum(quote_count) AS silhouette,
    (SELECT sum(score * quote_count) / sum(quote_count) FROM scores) AS overall_silhouette
FROM scores GROUP BY market_phase
"""
