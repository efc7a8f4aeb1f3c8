"""Compute the three sentiment indicators over groups of clean quotes.

* `put_call_ratio`: put volume over call volume. High values show demand for protection.
* `iv_proxy`: the mean relative spread of the calls. Dealers widen spreads under uncertainty,
  so it serves as a proxy for implied volatility.
* `ltf_ratio`: the fraction of quotes with a call or put size above the size threshold.

`daily_sentiment` returns one row per day. Its `quote_count` lets statistics and models weight
each day without rescanning the quotes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.functions.numeric import safe_ratio
from chainmood.functions.phases import STUDY_PHASES, Phase, market_phase
from chainmood.functions.pricing import relative_spread
from chainmood.functions.sizes import is_large_trade, parse_quote_size
from chainmood.functions.weighted import weighted_mean
from chainmood.operators.cleaning import drop_incomplete, with_calendar, with_sizes
from chainmood.operators.joins import lookup_join
from chainmood.operators.large_trades import LARGE_TRADE_LEVEL, size_threshold
from chainmood.operators.measures import (
    RatioMetric,
    mean_metric,
    aggregate_ratios,
    ratio_rollup_exprs,
    aggregate_ratio_components,
)
from chainmood.operators.merging import newest
from chainmood.schema import (
    INDICATORS,
    PRICE_COLUMNS,
    QUOTE_KEY,
    SENTIMENT_COLUMNS,
    SIZE_COLUMNS,
    VOLUME_COLUMNS,
)

# The quote columns required for cleaning and computing the indicators.
SENTIMENT_INPUTS = ("quote_date", *PRICE_COLUMNS, *VOLUME_COLUMNS, *SIZE_COLUMNS)

# Inclusive upper bounds for days to expiry and for strike distance from the underlying price.
TENOR_BANDS = {"short": 7, "medium": 60, "long": float("inf")}
DISTANCE_BANDS = {"near": 0.02, "middle": 0.1, "far": float("inf")}


def indicator_ratios(threshold: int | None) -> dict[str, RatioMetric]:
    """Return the indicator definitions. If `threshold` is None, no quote is a large trade."""
    is_large = is_large_trade(
        parse_quote_size("c_size"), parse_quote_size("p_size"), threshold
    )
    return {
        "put_call_ratio": RatioMetric(F.sum("p_volume"), F.sum("c_volume")),
        "iv_proxy": mean_metric(relative_spread("c_bid", "c_ask")),
        "ltf_ratio": mean_metric(is_large),
    }


def aggregate_sentiment(
    quotes_df: DataFrame, keys: Sequence[Column | str], threshold: int | None
) -> DataFrame:
    """Compute the quote count and indicators per group in a single aggregation."""
    return aggregate_ratios(quotes_df, keys, indicator_ratios(threshold))


def compute_daily_sentiment(
    quotes_df: DataFrame, threshold: int | None, phases: Sequence[Phase] = STUDY_PHASES
) -> DataFrame:
    """Compute each day's quote count, indicators and market phase for a given size threshold."""
    return aggregate_sentiment(quotes_df, ["quote_date"], threshold).select(
        "*", market_phase(phases=phases)
    )


def daily_sentiment(
    quotes_df: DataFrame,
    level: float = LARGE_TRADE_LEVEL,
    phases: Sequence[Phase] = STUDY_PHASES,
) -> DataFrame:
    """Materialise daily sentiment, using one scan to fit the size threshold and one to apply it."""
    threshold = size_threshold(quotes_df, level)
    return materialize(compute_daily_sentiment(quotes_df, threshold, phases))


def put_call_ratio(quotes_df: DataFrame) -> DataFrame:
    """Compute the daily put/call ratio, which is null if total call volume is 0."""
    return compute_daily_sentiment(quotes_df, None).select(
        "quote_date", "put_call_ratio"
    )


def iv_proxy(quotes_df: DataFrame) -> DataFrame:
    """Compute the daily volatility proxy, which is null if every call has a mid price of 0."""
    return compute_daily_sentiment(quotes_df, None).select("quote_date", "iv_proxy")


def large_trade_ratio(quotes_df: DataFrame, threshold: int | None) -> DataFrame:
    """Compute the daily large-trade ratio. Quotes without parseable sizes count as not large."""
    return compute_daily_sentiment(quotes_df, threshold).select(
        "quote_date", "ltf_ratio"
    )


def closing_sentiment(quotes_df: DataFrame, threshold: int | None) -> DataFrame:
    """Compute daily sentiment from each contract's latest snapshot of the day.

    Duplicates and earlier intraday snapshots are dropped, with timestamp ties broken by the
    greatest values. Quotes with an incomplete key are excluded.
    """
    order_cols = ["quote_unixtime", *PRICE_COLUMNS, *VOLUME_COLUMNS, *SIZE_COLUMNS]
    valid_df = drop_incomplete(quotes_df.select(*QUOTE_KEY, *order_cols), QUOTE_KEY)
    daily_df = compute_daily_sentiment(
        newest(valid_df, QUOTE_KEY, order_cols), threshold
    )
    return daily_df.withColumnRenamed("quote_count", "contract_count")


def with_large_trade_flag(quotes_df: DataFrame, threshold: int | None) -> DataFrame:
    """Add numeric call and put sizes and the `is_large_trade` flag."""
    is_large = is_large_trade("c_size_num", "p_size_num", threshold)
    return with_sizes(quotes_df).withColumn("is_large_trade", is_large)


def enrich_quotes(
    quotes_df: DataFrame, daily_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join daily indicators and phase onto quotes. An inner join drops dates not in `daily_df`."""
    joined_df = lookup_join(
        quotes_df, daily_df.select(*SENTIMENT_COLUMNS), ["quote_date"], how
    )
    return joined_df.select(*quotes_df.columns, *INDICATORS, "market_phase")


def build_enriched_quotes(
    quotes_df: DataFrame, level: float = LARGE_TRADE_LEVEL
) -> DataFrame:
    """Enrich quotes with numeric sizes, the large-trade flag and daily sentiment."""
    threshold = size_threshold(quotes_df, level)
    daily_df = materialize(compute_daily_sentiment(quotes_df, threshold))
    return enrich_quotes(with_large_trade_flag(quotes_df, threshold), daily_df)


def extract_daily_sentiment(enriched_df: DataFrame) -> DataFrame:
    """Extract daily sentiment and quote counts from enriched quotes."""
    return enriched_df.groupBy(*SENTIMENT_COLUMNS).agg(
        F.count("*").alias("quote_count")
    )


def indicator_mean_exprs() -> list[Column]:
    """Build expressions for the mean of each daily indicator, weighted by quote count."""
    aliases = ("mean_put_call", "mean_iv", "mean_ltf")
    return [
        weighted_mean(indicator, "quote_count").alias(name)
        for indicator, name in zip(INDICATORS, aliases)
    ]


def monthly_activity(quotes_df: DataFrame, threshold: int | None) -> DataFrame:
    """Compute monthly volumes, indicators and volume change from the previous calendar month."""
    daily_sums_df = aggregate_ratio_components(
        quotes_df, ["quote_date"], indicator_ratios(threshold)
    )
    monthly_df = (
        with_calendar(daily_sums_df)
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("put_call_ratio_denominator").alias("call_volume"),
            F.sum("put_call_ratio_numerator").alias("put_volume"),
            *ratio_rollup_exprs(INDICATORS),
        )
    )
    volume = F.col("call_volume") + F.col("put_volume")
    prev_month_window = Window.orderBy(
        F.col("year") * 12 + F.col("month")
    ).rangeBetween(-1, -1)
    return monthly_df.select(
        "year",
        "month",
        "day_count",
        "quote_count",
        "call_volume",
        "put_volume",
        *INDICATORS,
        (safe_ratio(volume, F.sum(volume).over(prev_month_window)) - 1).alias(
            "volume_change"
        ),
    )


def sentiment_by_tenor_and_distance(
    quotes_df: DataFrame, threshold: int | None, phases: Sequence[Phase] = STUDY_PHASES
) -> DataFrame:
    """Compute the indicators by market phase, tenor band and strike distance band."""
    keys = [
        market_phase(phases=phases),
        _assign_band("dte", TENOR_BANDS).alias("tenor"),
        _assign_band("strike_distance_pct", DISTANCE_BANDS).alias("distance"),
    ]
    return aggregate_sentiment(quotes_df, keys, threshold)


def _assign_band(column: str, upper_bounds: dict[str, float]) -> Column:
    band_exprs = [
        F.when(F.col(column) <= bound, name) for name, bound in upper_bounds.items()
    ]
    return F.coalesce(*band_exprs, F.lit("unknown"))
