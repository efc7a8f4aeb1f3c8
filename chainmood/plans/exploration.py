"""Exploratory jobs that summarize sentiment and compare market phases."""

from pyspark.sql import DataFrame, SparkSession

from chainmood.operators import phase_reports, statistics, trends
from chainmood.operators.features import daily_features
from chainmood.plans.inputs import (
    load_daily_tables,
    load_days,
    load_features,
    load_quotes,
)
from chainmood.sources.tables import read_table


def phases_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the market phases in the quotes chronologically, with date ranges and counts."""
    return phase_reports.summarize_phase_coverage(load_quotes(spark, data_dir))


def indicator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's count, mean, standard deviation, quartiles and range."""
    return statistics.describe_metrics(load_days(spark, data_dir))


def phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's mean, standard deviation and range by market phase."""
    return statistics.phase_summary(load_days(spark, data_dir))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the indicators over all quotes."""
    return statistics.correlation_matrix(load_days(spark, data_dir))


def phase_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's time series by phase, for line charts."""
    return statistics.phase_series(load_days(spark, data_dir))


def phase_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's quartiles, whiskers and outlier counts by phase, for box plots."""
    return statistics.phase_box_stats(load_days(spark, data_dir))


def phase_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA to test whether each indicator differs between the named phases."""
    return statistics.phase_difference_test(load_days(spark, data_dir))


def custom_phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sentiment using the custom phase calendars in `phase_ranges`."""
    phase_ranges_df = read_table(spark, data_dir, "phase_ranges")
    return phase_reports.custom_phase_summary(
        load_days(spark, data_dir), phase_ranges_df
    )


def phase_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily features by market phase and high-volatility label."""
    return phase_reports.phase_feature_means(load_features(spark, data_dir))


def feature_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the quotes' Greeks, volatility and contract terms by phase."""
    return phase_reports.feature_quartiles(load_quotes(spark, data_dir))


def iv_proxy_vs_quoted_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the spread-based volatility proxy with the vendor's quoted implied volatility."""
    return phase_reports.compare_proxy_to_quoted_iv(load_quotes(spark, data_dir))


def sentiment_trends(
    spark: SparkSession, data_dir: str, baseline_days: int = 20
) -> DataFrame:
    """Compute each indicator's rolling baseline and daily z-score."""
    return trends.sentiment_trends(load_days(spark, data_dir), baseline_days)


def indicator_lead_lag(
    spark: SparkSession, data_dir: str, max_lead: int = 5
) -> DataFrame:
    """Compute lead-lag correlations to check whether sentiment leads volatility."""
    return trends.lead_lag(load_days(spark, data_dir), max_lead)


def high_vol_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive high-volatility days into episodes, with duration and peak IV proxy."""
    return trends.high_vol_episodes(load_features(spark, data_dir))


def high_vol_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the underlying's drawdowns by market phase and high-volatility label."""
    daily_tables = load_daily_tables(spark, data_dir)
    return trends.high_vol_drawdowns(daily_features(daily_tables), daily_tables.prices)
