"""The size threshold above which a quote counts as a large trade, and its sensitivity checks.

A single threshold, computed from call sizes, applies to both calls and puts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.functions.phases import STUDY_PHASES, Phase, market_phase
from chainmood.functions.sizes import (
    exceeds_threshold,
    is_large_trade,
    parse_quote_size,
)
from chainmood.operators.cleaning import with_sizes
from chainmood.operators.joins import lookup_join
from chainmood.operators.quantiles import (
    exact_quantiles,
    expanding_quantile,
    quantile_threshold,
)

# The quantile of the call sizes that a large trade must exceed.
LARGE_TRADE_LEVEL = 0.95

_SIDES = {"call": "c_size_num", "put": "p_size_num"}


def _call_size_counts(quotes_df: DataFrame) -> DataFrame:
    """Count quotes by raw call size, grouping first so each distinct string is parsed once."""
    return (
        quotes_df.groupBy("c_size")
        .count()
        .select(parse_quote_size("c_size").alias("size"), "count")
    )


def size_threshold(
    quotes_df: DataFrame, level: float = LARGE_TRADE_LEVEL
) -> int | None:
    """Return the exact quantile of the parseable call sizes, or None if there are none."""
    return quantile_threshold(
        _call_size_counts(quotes_df), "size", level, weight="count"
    )


def threshold_sweep(
    quotes_df: DataFrame,
    percentiles: Sequence[int] = (90, 95, 99),
    phases: Sequence[Phase] = STUDY_PHASES,
) -> DataFrame:
    """Compute large call and put counts and the large-trade ratio per phase and percentile.

    Scans the quotes twice, regardless of the number of percentiles.
    """
    levels = [percentile / 100 for percentile in percentiles]
    thresholds = dict(
        exact_quantiles(_call_size_counts(quotes_df), "size", levels, "count").collect()
    )
    metric_structs = []
    for percentile, level in zip(percentiles, levels):
        threshold = F.lit(thresholds.get(level)).cast("bigint")
        metric_structs.append(
            F.struct(
                F.lit(percentile).alias("level_pct"),
                "market_phase",
                threshold.alias("size_threshold"),
                F.count("*").alias("quote_count"),
                F.count_if(exceeds_threshold("c_size_num", threshold)).alias(
                    "call_large"
                ),
                F.count_if(exceeds_threshold("p_size_num", threshold)).alias(
                    "put_large"
                ),
                F.avg(is_large_trade("c_size_num", "p_size_num", threshold)).alias(
                    "ltf_ratio"
                ),
            )
        )
    sizes_df = with_sizes(quotes_df).select(
        market_phase(phases=phases), *_SIDES.values()
    )
    by_phase_df = sizes_df.groupBy("market_phase").agg(
        F.array(*metric_structs).alias("levels")
    )
    return by_phase_df.select(F.inline("levels"))


def point_in_time_large_trades(
    quotes_df: DataFrame, level: float = LARGE_TRADE_LEVEL
) -> DataFrame:
    """Compute each day's large-trade ratio using the exact threshold over all prior days."""
    thresholds_df = materialize(
        expanding_quantile(
            quotes_df, parse_quote_size("c_size"), level
        ).withColumnRenamed("value", "size_threshold")
    )
    is_large = is_large_trade("c_size_num", "p_size_num", F.col("size_threshold"))
    return (
        lookup_join(with_sizes(quotes_df), thresholds_df, ["quote_date"])
        .groupBy("quote_date", "history_count", "size_threshold")
        .agg(
            F.count("*").alias("quote_count"),
            F.when(F.col("history_count") > 0, F.avg(is_large)).alias("ltf_ratio"),
        )
    )


def monthly_size_thresholds(
    quotes_df: DataFrame, level: float = LARGE_TRADE_LEVEL
) -> DataFrame:
    """Compute the size threshold, count and maximum per month and option side in one scan.

    Sizes are pre-aggregated map-side and ranked by cumulative count, independently per month.
    """
    keys = ["year", "month", "side"]
    side_cols = [F.col(column).alias(side) for side, column in _SIDES.items()]
    sizes_df = with_sizes(quotes_df).select("year", "month", *side_cols)
    counts = sizes_df.unpivot(["year", "month"], list(_SIDES), "side", "size").groupBy(
        *keys, "size"
    )
    counts = materialize(counts.count()).filter("size IS NOT NULL")
    totals_df = counts.groupBy(*keys).agg(
        F.sum("count").alias("value_count"), F.max("size").alias("max_size")
    )
    thresholds_df = exact_quantiles(counts, "size", [level], "count", keys)
    return totals_df.join(
        thresholds_df.select(*keys, F.col("value").alias("size_threshold")), keys
    )
