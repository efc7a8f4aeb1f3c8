"""DuckDB reference queries for the prediction jobs that have a closed-form solution."""

from chainmood.plans.inputs_sql import WITH_STUDY, quantile_sql

_WITH_TRAIN_TEST = f"""{WITH_STUDY},
train AS (FROM labelled WHERE year IN (2020, 2021)),
test AS (FROM labelled WHERE year = 2022)
"""

IV_REGRESSION_OUT_OF_TIME = f"""{_WITH_TRAIN_TEST},
moments AS (
    SELECT count(*) AS train_count, avg(a) AS mean_a, avg(b) AS mean_b, avg(y) AS mean_y,
        var_pop(a) AS aa, var_pop(b) AS bb, covar_pop(a, b) AS ab,
        covar_pop(a, y) AS a_y, covar_pop(b, y) AS b_y,
        CASE WHEN min(a) < max(a) AND min(b) < max(b) AND abs(corr(a, b)) < 1 - 1e-12
             THEN aa * bb - ab * ab END AS determinant
    FROM (SELECT put_call_ratio AS a, ltf_ratio AS b, iv_proxy AS y FROM train)),
fit AS (
    SELECT train_count, (bb * a_y - ab * b_y) / determinant AS coef_put_call,
        (aa * b_y - ab * a_y) / determinant AS coef_ltf,
        mean_y - coef_put_call * mean_a - coef_ltf * mean_b AS intercept
    FROM moments),
errors AS (
    SELECT count(*) AS test_count,
        CASE WHEN min(iv_proxy) < max(iv_proxy) THEN var_pop(iv_proxy) END AS variance,
        avg((iv_proxy - intercept - coef_put_call * put_call_ratio - coef_ltf * ltf_ratio) ** 2)
            AS mean_squared
    FROM test, fit)
SELECT train_count, test_count, intercept, coef_put_call, coef_ltf,
    1 - mean_squared / variance AS r2, sqrt(mean_squared) AS rmse
FROM fit, errors
"""

SINGLE_INDICATOR_BASELINES = _WITH_TRAIN_TEST + " UNION ALL ".join(f"""
    SELECT '{indicator}' AS indicator, {quantile_sql(indicator, 75, "train")} AS cutoff,
        count(*) FILTER (said AND high_stress = 1) AS true_positives,
        count(*) FILTER (said AND high_stress = 0) AS false_positives,
        count(*) FILTER (NOT said AND high_stress = 0) AS true_negatives,
        count(*) FILTER (NOT said AND high_stress = 1) AS false_negatives,
        true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
        true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
    FROM (SELECT high_stress, coalesce({indicator} >= {quantile_sql(indicator, 75, "train")}, false) AS said
          FROM test)""" for indicator in ("put_call_ratio", "ltf_ratio"))
