"""Shared input loading and setup helpers for the jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from chainmood.execution import make_scratch_path
from chainmood.operators.cleaning import clean_quotes
from chainmood.operators.features import DailyTables, daily_features, build_daily_tables
from chainmood.operators.labels import filter_model_days
from chainmood.operators.profiling import row_count
from chainmood.operators.sentiment import daily_sentiment
from chainmood.schema import SENTIMENT_COLUMNS
from chainmood.sources.stores import DailySummary
from chainmood.sources.tables import read_table, with_row_id

log = logging.getLogger(__name__)


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return the job's subfolder of `output`, or a new shared scratch path if `output` is unset.

    A rerun overwrites only that subfolder, never `output` itself or its other contents.
    """
    folder = f"{output}/{job_name}" if output else make_scratch_path(spark, job_name)
    log.info("%s writes to %s", job_name, folder)
    return folder


def log_clean_count(quotes: DataFrame) -> None:
    """Log the number of clean quotes. Counting stored quotes does not scan column values."""
    log.info("%d clean quotes", row_count(quotes).first().row_count)


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw option quotes."""
    return read_table(spark, data_dir, "option_quotes")


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the option quotes."""
    return clean_quotes(load_raw(spark, data_dir))


def load_identified_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean quotes with a `row_id` column."""
    return clean_quotes(with_row_id(load_raw(spark, data_dir)))


def load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily quote counts, indicators and phases from a stored summary, or compute them."""
    summary = DailySummary(spark, data_dir)
    if summary.is_stored():
        return summary.read().days.select("quote_count", *SENTIMENT_COLUMNS)
    return daily_sentiment(load_quotes(spark, data_dir))


def load_daily_tables(spark: SparkSession, data_dir: str) -> DailyTables:
    """Load the same data as `load_days`, plus option chain averages and underlying prices."""
    summary = DailySummary(spark, data_dir)
    return (
        summary.read()
        if summary.is_stored()
        else build_daily_tables(load_quotes(spark, data_dir))
    )


def load_model_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the days where all three indicators are non-null."""
    return filter_model_days(load_days(spark, data_dir))


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily feature table."""
    return daily_features(load_daily_tables(spark, data_dir))
