"""Shared SQL fragments for the DuckDB reference queries.

The queries compute each job's expected output directly from quote-level rows, using full sorts and
joins. They avoid the pre-aggregations that make the jobs scale, so they are an independent check.
"""

from chainmood.schema import INDICATORS, QUOTE_SCHEMA

QUOTE_TYPES = {field.name: field.dataType.simpleString() for field in QUOTE_SCHEMA}

_FINITE_COLUMNS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name, data_type in QUOTE_TYPES.items()
    if data_type == "double"
)

IS_CLEAN = """coalesce(
    quote_date IS NOT NULL AND c_volume IS NOT NULL AND p_volume IS NOT NULL
    AND c_bid >= 0 AND c_ask >= 0 AND p_bid >= 0 AND p_ask >= 0, false)"""

PHASE = """CASE year(quote_date)
    WHEN 2020 THEN 'Pandemic' WHEN 2021 THEN 'Optimism' WHEN 2022 THEN 'Correction'
    ELSE 'Other' END"""

INDICATOR_AGGREGATES = """
    sum(p_volume) / nullif(sum(c_volume), 0) AS put_call_ratio,
    avg((c_ask - c_bid) / nullif((c_ask + c_bid) / 2, 0)) AS iv_proxy,
    avg(is_large_trade) AS ltf_ratio"""

INDICATOR_NAMES = f"(SELECT unnest({list(INDICATORS)}) AS indicator)"


def nullify_non_finite_sql(source: str) -> str:
    """Build a subquery that replaces NaN and infinite values with null."""
    return f"(SELECT * REPLACE ({_FINITE_COLUMNS}) FROM {source})"


def clean_quotes_sql(source: str) -> str:
    """Build a subquery that filters to clean quotes and adds year and month columns."""
    return f"""(
        SELECT *, year(quote_date)::INTEGER AS year, month(quote_date)::INTEGER AS month
        FROM {nullify_non_finite_sql(source)} WHERE {IS_CLEAN})"""


def quantile_sql(column: str, percent: int | str, source: str) -> str:
    """Build a quantile subquery: ascending rank ceil(n * percent / 100) of n non-null values."""
    return f"""(
        SELECT list({column} ORDER BY {column} NULLS LAST)[
            (count({column}) * {percent} + 99) // 100]
        FROM {source})"""


def unpivot_sql(
    source: str, columns: tuple[str, ...] = INDICATORS, name_col: str = "indicator"
) -> str:
    """Build a subquery that unpivots `columns`, with names in `name_col` and values in `x`."""
    return f"""(
        SELECT *, unnest({list(columns)}) AS {name_col}, unnest([{", ".join(columns)}]) AS x
        FROM {source})"""


def _size(column: str) -> str:
    def parse_part(position: int) -> str:
        return rf"""try_cast(regexp_extract(
            string_split({column}, 'x')[{position}], '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT)"""

    return f"""CASE WHEN len(string_split({column}, 'x')) = 2
        THEN try_cast({parse_part(1)}::HUGEINT * {parse_part(2)} AS BIGINT) ELSE {parse_part(1)} END"""


def sized(source: str) -> str:
    """Build a subquery that parses the call and put sizes into numeric columns."""
    return f"""(
        SELECT *, {_size("c_size")} AS c_size_num, {_size("p_size")} AS p_size_num FROM {source})"""


def flag_large_trades_sql(source: str, threshold: str = "(FROM size_limit)") -> str:
    """Build a subquery that adds `is_large_trade` to rows with parsed sizes."""
    return f"""(
        SELECT *, coalesce(c_size_num > {threshold} OR p_size_num > {threshold}, false)::INTEGER
            AS is_large_trade
        FROM {source})"""


def _cast_field_sql(position: int, name: str, data_type: str) -> str:
    trimmed = f"trim(fields[{position}], ' ')"
    patterns = {
        "bigint": "[+-]?[0-9]+",
        "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
        "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    }
    if data_type == "string":
        return f"nullif({trimmed}, '') AS {name}"
    year_check = f"AND {trimmed} >= '0001'" if data_type == "date" else ""
    return f"""CASE WHEN regexp_full_match({trimmed}, '{patterns[data_type]}') {year_check}
        THEN try_cast({trimmed} AS {data_type}) END AS {name}"""


_TYPED_FIELDS = ", ".join(
    _cast_field_sql(position, name, data_type)
    for position, (name, data_type) in enumerate(QUOTE_TYPES.items(), 1)
)

TYPED_LINES = nullify_non_finite_sql(f"""(
    SELECT file_name, line_no, string_split(line_text, ',') AS fields, {_TYPED_FIELDS}
    FROM quote_lines WHERE line_no != 1 AND trim(line_text, ' ') != '')""")

LATEST_DELIVERIES = f"""(
    FROM {clean_quotes_sql("quote_deliveries")} WHERE expire_date IS NOT NULL AND strike IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY quote_date, expire_date, strike
        ORDER BY sent_at DESC, delivery_id DESC) = 1)"""

WITH_STUDY = f"""
WITH clean AS {clean_quotes_sql("option_quotes")},
sized AS {sized("clean")},
size_limit AS {quantile_sql("c_size_num", 95, "sized")},
flagged AS {flag_large_trades_sql("sized")},
days AS MATERIALIZED (
    SELECT quote_date, {INDICATOR_AGGREGATES}, {PHASE} AS market_phase
    FROM flagged GROUP BY quote_date),
enriched AS (FROM flagged JOIN days USING (quote_date)),
model_quotes AS (
    FROM enriched
    WHERE put_call_ratio IS NOT NULL AND iv_proxy IS NOT NULL AND ltf_ratio IS NOT NULL),
labelled AS (
    SELECT *, (iv_proxy >= stress_threshold)::INTEGER AS high_stress
    FROM (SELECT *, {quantile_sql("iv_proxy", 75, "model_quotes")} AS stress_threshold
          FROM model_quotes)),
chain AS (
    SELECT quote_date, avg(c_delta) AS avg_delta, avg(c_gamma) AS avg_gamma,
        avg(c_vega) AS avg_vega, avg(c_theta) AS avg_theta,
        avg(strike_distance_pct) AS avg_strike_pct, avg(dte) AS avg_dte,
        avg(c_ask - c_bid) AS avg_c_bidask, avg(p_ask - p_bid) AS avg_p_bidask,
        avg(c_volume) AS avg_volume
    FROM clean GROUP BY quote_date),
price_returns AS (
    SELECT *, (underlying_last - prev_price) / nullif(prev_price, 0) AS daily_return,
        abs(daily_return) AS abs_return
    FROM (SELECT *, lag(underlying_last) OVER (ORDER BY quote_date, underlying_last) AS prev_price
          FROM (SELECT DISTINCT quote_date, underlying_last FROM clean
                WHERE underlying_last IS NOT NULL))),
complete AS (
    FROM (FROM days JOIN price_returns USING (quote_date) JOIN chain USING (quote_date))
    WHERE COLUMNS(*) IS NOT NULL),
features AS (
    SELECT *, (iv_proxy >= {quantile_sql("iv_proxy", 75, "complete")})::INTEGER AS high_vol
    FROM complete)
"""
