"""Raw quote cleaning and row-level derived columns.

A quote is clean if it has a date, both volumes and four non-negative prices. Nothing else is
validated: duplicates, crossed quotes and negative volumes are retained.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmood.functions.phases import STUDY_PHASES, Phase, is_in_phase
from chainmood.functions.pricing import mid_price, relative_spread, spread
from chainmood.functions.sizes import parse_quote_size
from chainmood.schema import PRICE_COLUMNS, VOLUME_COLUMNS

CLEAN = "clean"


def _all_finite_sql(*columns: str) -> str:
    """Build a SQL predicate that all columns are finite, using range checks for Parquet pushdown.

    Spark orders NaN above infinity, so the upper bound excludes it too.
    """
    return " AND ".join(
        f"`{name}` > double('-inf') AND `{name}` < double('inf')" for name in columns
    )


_NON_NEGATIVE_PRICES_SQL = " AND ".join(f"{name} >= 0" for name in PRICE_COLUMNS)

# Maps each rejection reason to the condition a clean quote must satisfy, in evaluation order.
_VALIDATION_RULES = {
    "missing_date": "quote_date IS NOT NULL",
    "missing_price": _all_finite_sql(*PRICE_COLUMNS),
    "missing_volume": _all_finite_sql(*VOLUME_COLUMNS),
    "negative_price": _NON_NEGATIVE_PRICES_SQL,
}


def cleaning_verdict() -> Column:
    """Return the first rejection reason for a raw quote, or `clean` if it passes every rule."""
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in _VALIDATION_RULES.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE '{CLEAN}' END")


def is_clean() -> Column:
    """Return whether a raw quote passes cleaning. The result is never null."""
    return F.expr(f"({' AND '.join(_VALIDATION_RULES.values())}) IS TRUE")


def normalize_date(df: DataFrame, column: str = "quote_date") -> DataFrame:
    """Cast a string or timestamp column to date; unparseable values become null."""
    if dict(df.dtypes)[column] == "date":
        return df
    return df.withColumn(column, F.col(column).try_cast("date"))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.selectExpr(
        *[
            (
                f"IF({_all_finite_sql(name)}, `{name}`, NULL) AS `{name}`"
                if dtype in ("float", "double")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        ]
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of `columns` (default: all columns)."""
    dtypes = dict(df.dtypes)
    conditions = [
        (
            _all_finite_sql(name)
            if dtypes[name] in ("float", "double")
            else f"`{name}` IS NOT NULL"
        )
        for name in columns or df.columns
    ]
    return df.filter(" AND ".join(conditions))


def filter_non_negative_prices(quotes: DataFrame) -> DataFrame:
    """Keep the quotes whose bids and asks are all non-negative."""
    return quotes.filter(_NON_NEGATIVE_PRICES_SQL)


def with_calendar(quotes: DataFrame) -> DataFrame:
    """Add the `year` and `month` of the quote date."""
    return quotes.withColumns(
        {"year": F.year("quote_date"), "month": F.month("quote_date")}
    )


def clean_quotes(raw: DataFrame) -> DataFrame:
    """Drop invalid quotes, replace non-finite values with null, and add `year` and `month`."""
    complete = drop_incomplete(
        normalize_date(raw), ("quote_date", *PRICE_COLUMNS, *VOLUME_COLUMNS)
    )
    return with_calendar(nullify_non_finite(filter_non_negative_prices(complete)))


def filter_by_phase(
    df: DataFrame, phase_name: str, phases: Sequence[Phase] = STUDY_PHASES
) -> DataFrame:
    """Filter quotes or days to one market phase."""
    return df.filter(is_in_phase(phase_name, phases=phases))


def with_sizes(quotes: DataFrame) -> DataFrame:
    """Parse the size strings into the numeric columns `c_size_num` and `p_size_num`."""
    return quotes.withColumns(
        {
            "c_size_num": parse_quote_size("c_size"),
            "p_size_num": parse_quote_size("p_size"),
        }
    )


def with_spreads(quotes: DataFrame) -> DataFrame:
    """Add the mid price, spread and relative spread of the call (`c_`) and of the put (`p_`)."""
    formulas = {"mid": mid_price, "spread": spread, "relative_spread": relative_spread}
    return quotes.withColumns(
        {
            f"{side}_{name}": formula(f"{side}_bid", f"{side}_ask")
            for side in ("c", "p")
            for name, formula in formulas.items()
        }
    )
