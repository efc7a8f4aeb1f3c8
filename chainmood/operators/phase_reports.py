"""Market phase reports for quotes, features and custom phase calendars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmood.functions.phases import OTHER_PHASE, STUDY_PHASES, Phase, market_phase
from chainmood.functions.pricing import relative_spread
from chainmood.functions.weighted import (
    correlation,
    differs_beyond_tolerance,
    pearson,
    weighted_mean,
)
from chainmood.operators.features import DAILY_FEATURES
from chainmood.operators.quantiles import sketch_accuracy
from chainmood.operators.sentiment import indicator_mean_exprs
from chainmood.operators.statistics import QUARTILES

CHAIN_FEATURES = (
    "c_delta",
    "c_gamma",
    "c_vega",
    "c_theta",
    "c_iv",
    "dte",
    "strike_distance_pct",
)


def summarize_phase_coverage(
    quotes_df: DataFrame, phases: Sequence[Phase] = STUDY_PHASES
) -> DataFrame:
    """Return the date range and counts of each phase with quotes, numbered by first date."""
    coverage_df = (
        quotes_df.groupBy("quote_date")
        .count()
        .groupBy(market_phase(phases=phases))
        .agg(
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
            F.count("*").alias("day_count"),
            F.sum("count").alias("quote_count"),
        )
    )
    phase_no = F.row_number().over(Window.orderBy("first_date"))
    return coverage_df.select(
        "market_phase", phase_no.alias("phase_no"), *coverage_df.columns[1:]
    )


def custom_phase_summary(daily_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Compute mean indicators per calendar and phase, using each day's first matching range.

    The range join is binned by year: ranges are exploded into the years they span, so each day
    is compared only with ranges overlapping its year. Every calendar also gets an unbounded,
    lowest-priority fallback range for unmatched days.
    """
    min_date, max_date = daily_df.agg(F.min("quote_date"), F.max("quote_date")).first()
    fallback_df = ranges_df.select(
        "calendar_name", F.lit(OTHER_PHASE).alias("phase_name")
    ).distinct()
    yearly_ranges_df = (
        ranges_df.unionByName(fallback_df, allowMissingColumns=True)
        .withColumn("first_date", F.greatest("first_date", F.lit(min_date)))
        .withColumn("last_date", F.least("last_date", F.lit(max_date)))
        .filter("first_date <= last_date")
        .withColumn(
            "year", F.explode(F.sequence(F.year("first_date"), F.year("last_date")))
        )
    )
    priority = F.struct(F.col("range_id").isNull(), "range_id")
    return (
        daily_df.withColumn("year", F.year("quote_date"))
        .join(yearly_ranges_df, "year")
        .filter("quote_date BETWEEN first_date AND last_date")
        .groupBy("calendar_name", *daily_df.columns)
        .agg(F.min_by("phase_name", priority).alias("phase_name"))
        .groupBy("calendar_name", "phase_name")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("quote_count").alias("quote_count"),
            *indicator_mean_exprs(),
        )
    )


def phase_feature_means(
    features_df: DataFrame, columns: Sequence[str] = DAILY_FEATURES
) -> DataFrame:
    """Compute each daily feature's mean and standard deviation by phase and volatility label."""
    keys = ["market_phase", "high_vol"]
    return (
        features_df.unpivot(keys, list(columns), "feature", "value")
        .groupBy(*keys, "feature")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
        )
    )


def feature_quartiles(
    quotes_df: DataFrame,
    columns: Sequence[str] = CHAIN_FEATURES,
    rank_error: float = 0.01,
    phases: Sequence[Phase] = STUDY_PHASES,
) -> DataFrame:
    """Compute exact count, min and max, and approximate quartiles, of quote columns per phase."""
    levels = list(QUARTILES.values())
    accuracy = sketch_accuracy(rank_error)
    summary_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            F.min(name).alias("min_value"),
            F.percentile_approx(name, levels, accuracy).alias("quartiles"),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        quotes_df.groupBy(market_phase(phases=phases))
        .agg(F.array(*summary_structs).alias("summaries"))
        .select("market_phase", F.inline("summaries"))
        .filter("value_count > 0")
        .select(
            "market_phase",
            "feature",
            "value_count",
            "min_value",
            *quartiles,
            "max_value",
        )
    )


def compare_proxy_to_quoted_iv(
    quotes_df: DataFrame, phases: Sequence[Phase] = STUDY_PHASES
) -> DataFrame:
    """Correlate the relative call spread with the vendor's implied volatility in each phase.

    Daily moments are computed in one scan. The quote-level correlation pools the within-day and
    between-day covariances; the day-level correlation uses only the daily means.
    """
    iv_cols = ("proxy", "quoted")
    covariance_pairs = (("proxy", "quoted"), ("proxy", "proxy"), ("quoted", "quoted"))
    daily_df = (
        quotes_df.withColumns(
            {"proxy": relative_spread("c_bid", "c_ask"), "quoted": F.col("c_iv")}
        )
        .filter("proxy IS NOT NULL AND quoted IS NOT NULL")
        .groupBy("quote_date")
        .agg(
            F.count("*").alias("quotes"),
            *[F.avg(name).alias(name) for name in iv_cols],
            *[F.min(name).alias(f"{name}_low") for name in iv_cols],
            *[F.max(name).alias(f"{name}_high") for name in iv_cols],
            *[F.covar_pop(x, y).alias(f"{x}_{y}") for x, y in covariance_pairs],
        )
        .select("*", market_phase(phases=phases))
    )
    phase_window = Window.partitionBy("market_phase")
    centred_df = daily_df.withColumns(
        {
            f"{name}_gap": F.col(name) - weighted_mean(name, "quotes", phase_window)
            for name in iv_cols
        }
    )
    pooled_moments = [
        F.expr(f"sum(quotes * ({x}_{y} + {x}_gap * {y}_gap))")
        for x, y in covariance_pairs
    ]
    proxy_varies, quoted_varies = (
        differs_beyond_tolerance(F.min(f"{name}_low"), F.max(f"{name}_high"))
        for name in iv_cols
    )
    return centred_df.groupBy("market_phase").agg(
        F.sum("quotes").alias("quote_count"),
        F.count("*").alias("day_count"),
        weighted_mean("proxy", "quotes").alias("mean_proxy"),
        weighted_mean("quoted", "quotes").alias("mean_quoted_iv"),
        F.when(proxy_varies & quoted_varies, pearson(*pooled_moments)).alias(
            "quote_correlation"
        ),
        correlation("proxy", "quoted").alias("day_correlation"),
    )
