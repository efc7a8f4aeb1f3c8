"""Descriptive statistics for the sentiment indicators, and datasets for the study's charts.

Quote-level statistics are computed from the daily table, using `quote_count` as a frequency
weight. This gives the same means, standard deviations, exact quartiles and correlations as the
enriched quotes. Aggregate enriched quotes with `sentiment.extract_daily_sentiment` first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmood.functions.numeric import safe_ratio
from chainmood.functions.phases import OTHER_PHASE
from chainmood.functions.weighted import (
    differs_beyond_tolerance,
    pearson,
    has_variation,
    weighted_count,
    weighted_mean,
)
from chainmood.operators.ordering import date_ordered_window
from chainmood.schema import INDICATORS

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Values within this tolerance of a box plot fence are not treated as outliers.
FENCE_TOLERANCE = 1e-9


def unpivot_indicators(
    daily_df: DataFrame, columns: Sequence[str] = INDICATORS
) -> DataFrame:
    """Unpivot daily indicators to date, phase, `weight`, `indicator` and `value`, keeping nulls."""
    id_columns = ["quote_date", "market_phase", F.col("quote_count").alias("weight")]
    return daily_df.unpivot(id_columns, list(columns), "indicator", "value")


def _append_null_row(daily_df: DataFrame) -> DataFrame:
    """Append an all-null row so empty input still yields every report row. Aggregates ignore it."""
    null_row_df = daily_df.sparkSession.range(0, 1, numPartitions=1).drop("id")
    return daily_df.unionByName(null_row_df, allowMissingColumns=True)


def _with_mean(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    return values_df.withColumns(
        {
            "value_count": weighted_count(
                F.col("value").isNotNull(), "weight", group_window
            ),
            "mean_value": weighted_mean("value", "weight", group_window),
        }
    )


def _with_quartiles(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's weighted count, mean and linearly interpolated quartiles."""
    group_window = Window.partitionBy(*keys)
    last_rank = weighted_count(
        F.col("value").isNotNull(), "weight", group_window.orderBy("value")
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("last_rank") >= rank, F.col("value"))).over(
            group_window
        )

    def interpolate_quantile(level: float) -> Column:
        position = 1 + level * (F.col("value_count") - 1)
        low = get_value_at_rank(F.floor(position))
        high = get_value_at_rank(F.ceil(position))
        return low + (position - F.floor(position)) * (high - low)

    ranked_df = _with_mean(values_df, keys).withColumn("last_rank", last_rank)
    return ranked_df.withColumns(
        {name: interpolate_quantile(level) for name, level in QUARTILES.items()}
    )


def _sample_stddev() -> Column:
    """Build a weighted sample standard deviation aggregate for the output of `_with_mean`.

    The result is null for fewer than two observations, and 0 if all values are equal.
    """
    sum_of_squares = F.sum(
        F.col("weight") * (F.col("value") - F.col("mean_value")) ** 2
    )
    stddev = F.when(
        has_variation("value"),
        F.sqrt(safe_ratio(sum_of_squares, F.col("value_count") - 1)),
    )
    return F.when(F.col("value_count") >= 2, stddev.otherwise(0.0))


def _describe(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values_df.groupBy(*keys, "value_count", "mean_value").agg(
        _sample_stddev().alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def describe_metrics(
    daily_df: DataFrame, columns: Sequence[str] = INDICATORS
) -> DataFrame:
    """Compute each indicator's count, mean, stddev, range and quartiles at quote and day grain."""
    keys = ["weighting", "indicator"]
    values_df = unpivot_indicators(_append_null_row(daily_df), columns).selectExpr(
        "indicator",
        "value",
        "stack(2, 'quote', weight, 'day', 1L) AS (weighting, weight)",
    )
    return _describe(_with_quartiles(values_df, keys), [*keys, *QUARTILES]).select(
        *keys,
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def phase_summary(
    daily_df: DataFrame, columns: Sequence[str] = INDICATORS
) -> DataFrame:
    """Compute the quote-weighted count, mean, stddev and range per phase and indicator."""
    keys = ["market_phase", "indicator"]
    return _describe(_with_mean(unpivot_indicators(daily_df, columns), keys), keys)


def phase_box_stats(
    daily_df: DataFrame,
    columns: Sequence[str] = INDICATORS,
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Compute box plot statistics per phase and indicator.

    The outlier fences lie `iqr_multiplier` interquartile ranges below Q1 and above Q3.
    """
    keys = ["market_phase", "indicator"]
    values_df = unpivot_indicators(daily_df, columns).filter("value IS NOT NULL")
    fence_offset = iqr_multiplier * (F.col("q3") - F.col("q1")) + FENCE_TOLERANCE
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    inlier_value = F.when(is_inlier, F.col("value"))
    return (
        _with_quartiles(values_df, keys)
        .groupBy(*keys, "value_count", *QUARTILES)
        .agg(
            F.least(F.min(inlier_value), "q1").alias("whisker_low"),
            F.greatest(F.max(inlier_value), "q3").alias("whisker_high"),
            weighted_count(~is_inlier, "weight").alias("outlier_count"),
            F.count_if(~is_inlier).alias("outlier_days"),
        )
    )


def correlation_matrix(
    daily_df: DataFrame, columns: Sequence[str] = INDICATORS
) -> DataFrame:
    """Compute the Pearson correlation matrix in long format, using pairwise-complete quotes."""
    keys = ["indicator_a", "indicator_b"]
    stack_args = ", ".join(f"'{a}', '{b}', {a}, {b}" for a in columns for b in columns)
    pairs_df = _append_null_row(daily_df).selectExpr(
        "quote_count",
        f"stack({len(columns) ** 2}, {stack_args}) AS (indicator_a, indicator_b, a, b)",
    )
    both_not_null = F.col("a").isNotNull() & F.col("b").isNotNull()
    pair_window = Window.partitionBy(*keys)
    centred_df = pairs_df.withColumns(
        {name: F.when(both_not_null, F.col(name)) for name in "ab"}
    ).withColumns(
        {
            f"{name}_gap": F.col(name) - weighted_mean(name, "quote_count", pair_window)
            for name in "ab"
        }
    )
    product_sums = [
        F.expr(f"sum(quote_count * ({x}_gap * {y}_gap))") for x, y in ("ab", "aa", "bb")
    ]
    return centred_df.groupBy(*keys).agg(
        weighted_count(both_not_null, "quote_count").alias("pair_count"),
        F.when(has_variation("a") & has_variation("b"), pearson(*product_sums)).alias(
            "correlation"
        ),
    )


def phase_series(daily_df: DataFrame, columns: Sequence[str] = INDICATORS) -> DataFrame:
    """Return each indicator's time series per phase, numbered by date. Nulls are kept as gaps."""
    return unpivot_indicators(daily_df, columns).select(
        "quote_date",
        "indicator",
        "market_phase",
        F.row_number()
        .over(date_ordered_window("market_phase", "indicator"))
        .alias("point_no"),
        F.col("value").alias("indicator_value"),
    )


def phase_difference_test(
    daily_df: DataFrame, columns: Sequence[str] = INDICATORS
) -> DataFrame:
    """Run a one-way ANOVA on each daily indicator across phases, excluding `OTHER_PHASE`."""
    named_phases_df = _append_null_row(
        daily_df.filter(F.col("market_phase") != OTHER_PHASE)
    )
    phase_stats_df = (
        unpivot_indicators(named_phases_df, columns)
        .groupBy("indicator", "market_phase")
        .agg(
            F.count("value").alias("days"),
            F.avg("value").alias("mean"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.when(has_variation("value"), F.var_pop("value"))
            .otherwise(0.0)
            .alias("variance"),
        )
        .withColumn(
            "overall_mean",
            weighted_mean("mean", "days", Window.partitionBy("indicator")),
        )
    )
    day_count = F.sum("days")
    phase_count = F.count("mean").cast("int")
    ss_between = F.sum(F.col("days") * (F.col("mean") - F.col("overall_mean")) ** 2)
    ss_within = F.sum(F.col("days") * F.col("variance"))
    f_statistic = safe_ratio(
        ss_between * (day_count - phase_count), ss_within * (phase_count - 1)
    )
    eta_squared = F.when(
        differs_beyond_tolerance(F.min("low"), F.max("high")),
        safe_ratio(ss_between, ss_between + ss_within),
    )
    return phase_stats_df.groupBy("indicator").agg(
        day_count.alias("day_count"),
        phase_count.alias("phase_count"),
        f_statistic.alias("f_statistic"),
        eta_squared.alias("eta_squared"),
    )
