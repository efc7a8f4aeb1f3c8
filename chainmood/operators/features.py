"""Feature engineering for the classifiers: returns, chain averages, and daily and quote examples."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.functions.numeric import safe_ratio
from chainmood.functions.phases import STUDY_PHASES, Phase, market_phase
from chainmood.functions.pricing import spread
from chainmood.operators.cleaning import drop_incomplete
from chainmood.operators.joins import lookup_join
from chainmood.operators.labels import LABEL_QUANTILE, label_high_vol
from chainmood.operators.large_trades import LARGE_TRADE_LEVEL, size_threshold
from chainmood.operators.measures import (
    RatioMetric,
    mean_metric,
    aggregate_ratios,
    ratio_rollup_exprs,
    aggregate_ratio_components,
)
from chainmood.operators.merging import newest
from chainmood.operators.ordering import date_ordered_window, with_previous_value
from chainmood.operators.sentiment import SENTIMENT_INPUTS, indicator_ratios
from chainmood.schema import SENTIMENT_COLUMNS

RETURN_COLUMNS = ("underlying_last", "prev_price", "daily_return", "abs_return")
CHAIN_AVERAGES = (
    "avg_delta",
    "avg_gamma",
    "avg_vega",
    "avg_theta",
    "avg_strike_pct",
    "avg_dte",
    "avg_c_bidask",
    "avg_p_bidask",
    "avg_volume",
)

# Each model's features in vector order. The volatility proxy is excluded as it defines the labels.
SENTIMENT_FEATURES = ("put_call_ratio", "ltf_ratio")
CONTRACT_FEATURES = (
    "dte",
    "strike_distance_pct",
    "c_vega",
    "c_gamma",
    "c_delta",
    "underlying_last",
)
QUOTE_FEATURES = (*SENTIMENT_FEATURES, *CONTRACT_FEATURES)
DAILY_FEATURES = (
    *SENTIMENT_FEATURES,
    "underlying_last",
    "daily_return",
    "abs_return",
    "avg_dte",
    "avg_strike_pct",
    "avg_delta",
    "avg_gamma",
    "avg_theta",
    "avg_vega",
    "avg_c_bidask",
    "avg_p_bidask",
    "avg_volume",
)

# The study uses these 16 of the vendor's 33 columns.
STUDY_INPUTS = (*SENTIMENT_INPUTS, *CONTRACT_FEATURES, "c_theta")


class DailyTables(NamedTuple):
    """Daily indicators and chain averages, and the distinct underlying prices per day."""

    days: DataFrame
    prices: DataFrame


def _chain_ratios() -> dict[str, RatioMetric]:
    return {
        "avg_delta": mean_metric("c_delta"),
        "avg_gamma": mean_metric("c_gamma"),
        "avg_vega": mean_metric("c_vega"),
        "avg_theta": mean_metric("c_theta"),
        "avg_strike_pct": mean_metric("strike_distance_pct"),
        "avg_dte": mean_metric("dte"),
        "avg_c_bidask": mean_metric(spread("c_bid", "c_ask")),
        "avg_p_bidask": mean_metric(spread("p_bid", "p_ask")),
        "avg_volume": mean_metric("c_volume"),
    }


def daily_chain_profile(quotes: DataFrame) -> DataFrame:
    """Average the call Greeks, strike distance, days to expiry, spreads and call volume per day."""
    return aggregate_ratios(quotes, ["quote_date"], _chain_ratios()).drop("quote_count")


def daily_prices(quotes: DataFrame) -> DataFrame:
    """Return the distinct underlying prices per date. Intraday snapshots can produce several."""
    prices = quotes.select("quote_date", "underlying_last")
    return prices.filter("underlying_last IS NOT NULL").distinct()


def with_previous_price(prices: DataFrame) -> DataFrame:
    """Add `prev_price` from the previous row, ordered by date and price, ignoring calendar gaps."""
    return with_previous_value(
        prices, ["quote_date", "underlying_last"], "underlying_last", "prev_price"
    )


def with_daily_returns(prices: DataFrame) -> DataFrame:
    """Add `prev_price`, `daily_return` and `abs_return`. Returns are null if `prev_price` is 0."""
    daily_return = safe_ratio(
        F.col("underlying_last") - F.col("prev_price"), "prev_price"
    )
    return with_previous_price(prices).withColumns(
        {"daily_return": daily_return, "abs_return": F.abs(daily_return)}
    )


def build_daily_tables(
    quotes: DataFrame,
    quantile: float = LARGE_TRADE_LEVEL,
    phases: Sequence[Phase] = STUDY_PHASES,
) -> DailyTables:
    """Compute the size threshold, then build indicators, chain averages and prices in one scan."""
    return build_daily_tables_at_threshold(
        quotes, size_threshold(quotes, quantile), phases
    )


def build_daily_tables_at_threshold(
    quotes: DataFrame, threshold: int | None, phases: Sequence[Phase] = STUDY_PHASES
) -> DailyTables:
    """Build the daily tables using a precomputed size threshold."""
    ratios = indicator_ratios(threshold) | _chain_ratios()
    partial_sums = materialize(
        aggregate_ratio_components(quotes, ["quote_date", "underlying_last"], ratios)
    )
    days = partial_sums.groupBy("quote_date", market_phase(phases=phases)).agg(
        *ratio_rollup_exprs(ratios)
    )
    return DailyTables(materialize(days), daily_prices(partial_sums))


def build_daily_tables_from_enriched(enriched_quotes: DataFrame) -> DailyTables:
    """Build the daily tables in one scan of enriched quotes, reusing their existing indicators."""
    ratios = _chain_ratios()
    partial_sums = materialize(
        aggregate_ratio_components(
            enriched_quotes, [*SENTIMENT_COLUMNS, "underlying_last"], ratios
        )
    )
    days = partial_sums.groupBy(*SENTIMENT_COLUMNS).agg(*ratio_rollup_exprs(ratios))
    return DailyTables(materialize(days), daily_prices(partial_sums))


def build_complete_daily_rows(tables: DailyTables) -> DataFrame:
    """Return one row per date and price, dropping any missing an indicator, return or average."""
    joined = lookup_join(with_daily_returns(tables.prices), tables.days, ["quote_date"])
    return drop_incomplete(
        joined.select(*SENTIMENT_COLUMNS, *RETURN_COLUMNS, *CHAIN_AVERAGES)
    )


def daily_features(tables: DailyTables, quantile: float = LABEL_QUANTILE) -> DataFrame:
    """Build the daily feature table: materialise the complete rows and add the `high_vol` label."""
    return label_high_vol(materialize(build_complete_daily_rows(tables)), quantile)


def build_next_day_examples(features: DataFrame) -> DataFrame:
    """Pair each `target_date`'s label with the features of the preceding `feature_date`.

    Dates with several prices are deduplicated by keeping the row with the highest price.
    """
    deduplicated = newest(features, ["quote_date"], ["underlying_last"])
    return deduplicated.select(
        F.lead("quote_date").over(date_ordered_window()).alias("target_date"),
        F.col("quote_date").alias("feature_date"),
        F.lead("high_vol").over(date_ordered_window()).alias("high_vol"),
        *DAILY_FEATURES,
    ).filter("target_date IS NOT NULL")


def build_stress_examples(quotes: DataFrame, labelled_days: DataFrame) -> DataFrame:
    """Build one example per quote that falls on a labelled day and has all eight features."""
    contract_features = drop_incomplete(quotes.select("quote_date", *CONTRACT_FEATURES))
    daily_lookup = labelled_days.select(
        "quote_date", "high_stress", *SENTIMENT_FEATURES
    )
    return lookup_join(contract_features, daily_lookup, ["quote_date"]).select(
        "quote_date", "high_stress", *QUOTE_FEATURES
    )
