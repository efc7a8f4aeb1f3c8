"""DuckDB reference queries for the data-quality jobs."""

from chainmood.plans.inputs_sql import (
    IS_CLEAN,
    QUOTE_TYPES,
    TYPED_LINES,
    WITH_STUDY,
    nullify_non_finite_sql,
)

QUOTES_PREVIEW = f"""{WITH_STUDY}
SELECT row_number() OVER (
        ORDER BY quote_date, expire_date NULLS LAST, strike NULLS LAST, c_bid, c_ask, p_bid, p_ask
    )::INTEGER AS row_no, quote_date, expire_date, strike, c_bid, c_ask, p_bid, p_ask
FROM clean QUALIFY row_no <= 5
"""


def _column_profile_sql(position: int, name: str, data_type: str) -> str:
    numeric_expr = (
        f"{name}::DOUBLE" if data_type in ("bigint", "double") else "NULL::DOUBLE"
    )
    return f"""
        SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
            count(*) AS row_count, count(*) FILTER ({name} IS NULL) AS null_count,
            count(*) FILTER (NOT isfinite({numeric_expr})) AS non_finite_count,
            min({numeric_expr}) FILTER (isfinite({numeric_expr})) AS min_value,
            max({numeric_expr}) FILTER (isfinite({numeric_expr})) AS max_value
        FROM option_quotes"""


QUOTE_TABLE_PROFILE = " UNION ALL ".join(
    _column_profile_sql(position, name, data_type)
    for position, (name, data_type) in enumerate(QUOTE_TYPES.items(), 1)
)

CLEANING_AUDIT = f"""
SELECT coalesce(strftime(quote_date, '%Y-%m'), 'unknown') AS quote_month,
    CASE WHEN quote_date IS NULL THEN 'missing_date'
         WHEN c_bid + c_ask + p_bid + p_ask IS NULL THEN 'missing_price'
         WHEN c_volume + p_volume IS NULL THEN 'missing_volume'
         WHEN least(c_bid, c_ask, p_bid, p_ask) < 0 THEN 'negative_price'
         ELSE 'clean' END AS verdict,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY quote_month) AS month_share
FROM {nullify_non_finite_sql("option_quotes")} GROUP BY quote_month, verdict
"""

_HAS_UNPARSEABLE_FIELD = " OR ".join(
    f"(trim(fields[{position}], ' ') != '' AND {name} IS NULL)"
    for position, name in enumerate(QUOTE_TYPES, 1)
)

QUOTE_FILE_VALIDATION = f"""
SELECT file_name,
    bool_or(line_no = 1 AND strlen(line_text) = length(line_text)
        AND [lower(trim(f, ' ')) FOR f IN string_split(line_text, ',')] = {list(QUOTE_TYPES)}
    ) AS header_ok,
    count(*) FILTER (line_no != 1 AND fields IS NULL) AS blank_lines,
    count(fields) AS data_lines,
    count(*) FILTER (len(fields) < 33) AS short_lines,
    count(*) FILTER (len(fields) > 33) AS long_lines,
    count(*) FILTER ({_HAS_UNPARSEABLE_FIELD}) AS unreadable_lines,
    count(*) FILTER ({IS_CLEAN}) AS clean_lines
FROM quote_lines LEFT JOIN {TYPED_LINES} USING (file_name, line_no) GROUP BY file_name
"""

DAILY_QUOTE_ANOMALIES = f"""{WITH_STUDY}
SELECT quote_date, count(*) AS quote_count,
    count(*) FILTER (c_bid > c_ask OR p_bid > p_ask) AS crossed_count,
    count(*) FILTER (c_volume < 0 OR p_volume < 0) AS negative_volume_count,
    count(*) FILTER (c_bid = 0 AND c_ask = 0) AS zero_mid_count,
    count(*) FILTER (c_size IS NOT NULL AND c_size_num IS NULL
        OR p_size IS NOT NULL AND p_size_num IS NULL) AS bad_size_count,
    count(DISTINCT underlying_last) AS price_count
FROM sized GROUP BY quote_date
"""

REPEATED_QUOTE_KEYS = f"""{WITH_STUDY}
SELECT quote_date, expire_date, strike, count(*) AS row_count,
    count(DISTINCT clean) AS version_count, count(DISTINCT quote_unixtime) AS reading_count
FROM clean WHERE expire_date IS NOT NULL AND strike IS NOT NULL
GROUP BY quote_date, expire_date, strike HAVING count(*) >= 2
"""

LOST_DAYS_REPORT = f"""{WITH_STUDY},
dates AS (
    SELECT quote_date AS day, count(*) AS raw_count FROM option_quotes
    WHERE quote_date IS NOT NULL GROUP BY quote_date),
counted AS (
    SELECT day AS quote_date, raw_count,
        (SELECT count(*) FROM clean WHERE quote_date = day) AS clean_count,
        (SELECT count(*) FROM features WHERE quote_date = day) AS feature_count
    FROM dates)
SELECT *,
    CASE WHEN feature_count > 0 THEN 'kept'
         WHEN clean_count = 0 THEN 'no_clean_quotes'
         WHEN quote_date NOT IN (SELECT quote_date FROM model_quotes) THEN 'missing_indicator'
         WHEN quote_date NOT IN (SELECT quote_date FROM chain WHERE COLUMNS(*) IS NOT NULL)
             THEN 'missing_average'
         ELSE 'missing_return' END AS status
FROM counted
"""
