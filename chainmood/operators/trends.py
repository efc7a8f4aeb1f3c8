"""Time series analysis of sentiment and volatility. All inputs are daily tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmood.functions.numeric import safe_ratio
from chainmood.functions.weighted import correlation, differs_beyond_tolerance
from chainmood.operators.ordering import date_ordered_window
from chainmood.operators.statistics import unpivot_indicators
from chainmood.schema import INDICATORS


def sentiment_trends(daily_df: DataFrame, baseline_days: int = 20) -> DataFrame:
    """Compute each indicator's rolling baseline over the preceding days, and its daily z-score."""
    baseline_window = date_ordered_window("indicator").rowsBetween(-baseline_days, -1)
    baseline_count = F.count("value").over(baseline_window)
    baseline_varies = differs_beyond_tolerance(
        F.min("value").over(baseline_window), F.max("value").over(baseline_window)
    )
    baseline_std = F.when(
        baseline_varies, F.stddev_samp("value").over(baseline_window)
    ).when(baseline_count >= 2, 0.0)
    diff_from_mean = F.col("indicator_value") - F.col("baseline_mean")
    return (
        unpivot_indicators(daily_df)
        .select(
            "quote_date",
            "indicator",
            F.col("value").alias("indicator_value"),
            baseline_count.cast("int").alias("baseline_count"),
            F.avg("value").over(baseline_window).alias("baseline_mean"),
            baseline_std.alias("baseline_std"),
        )
        .withColumn("z_score", safe_ratio(diff_from_mean, "baseline_std"))
    )


def lead_lag(daily_df: DataFrame, max_lead: int = 5) -> DataFrame:
    """Correlate each indicator with the volatility proxy 0 to `max_lead` trading days later."""
    lead_values = F.array(
        *[
            F.lead("iv_proxy", offset).over(date_ordered_window())
            for offset in range(max_lead + 1)
        ]
    )
    return (
        daily_df.withColumn("later", lead_values)
        .unpivot("later", list(INDICATORS), "indicator", "value")
        .select(
            "indicator",
            "value",
            F.posexplode("later").alias("lead_days", "later_proxy"),
        )
        .groupBy("indicator", "lead_days")
        .agg(
            F.expr("count(value, later_proxy)").alias("pair_count"),
            correlation("value", "later_proxy").alias("correlation"),
        )
    )


def _distinct_labelled_dates(features_df: DataFrame) -> DataFrame:
    return features_df.select(
        "quote_date", "market_phase", "iv_proxy", "high_vol"
    ).distinct()


def high_vol_episodes(features_df: DataFrame) -> DataFrame:
    """Group consecutive high-volatility dates into episodes.

    Only a date with `high_vol = 0` ends an episode; missing dates do not.
    """
    cumulative_low_vol_count = F.count_if(F.col("high_vol") == 0).over(
        date_ordered_window()
    )
    return (
        _distinct_labelled_dates(features_df)
        .withColumn("episode", cumulative_low_vol_count)
        .filter("high_vol = 1")
        .groupBy("episode")
        .agg(
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
            F.count("*").alias("day_count"),
            F.min_by("market_phase", "quote_date").alias("market_phase"),
            F.avg("iv_proxy").alias("mean_iv_proxy"),
            F.max("iv_proxy").alias("peak_iv_proxy"),
        )
        .drop("episode")
    )


def drawdowns(prices_df: DataFrame) -> DataFrame:
    """Compute the drawdown of each date's maximum positive price from the running peak."""
    return (
        prices_df.filter("underlying_last > 0")
        .groupBy("quote_date")
        .agg(F.max("underlying_last").alias("price"))
        .withColumn("peak", F.max("price").over(date_ordered_window()))
        .withColumn("drawdown", (F.col("peak") - F.col("price")) / F.col("peak"))
    )


def high_vol_drawdowns(features_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Aggregate the underlying's drawdowns by market phase and high-volatility label."""
    return (
        _distinct_labelled_dates(features_df)
        .join(drawdowns(prices_df), "quote_date")
        .groupBy("market_phase", "high_vol")
        .agg(
            F.count("*").alias("day_count"),
            F.avg("drawdown").alias("mean_drawdown"),
            F.max("drawdown").alias("max_drawdown"),
            F.count_if(F.col("price") == F.col("peak")).alias("peak_days"),
        )
    )
