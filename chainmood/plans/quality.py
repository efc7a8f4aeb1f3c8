"""Data profiling and data-quality jobs."""

from pyspark.sql import DataFrame, SparkSession

from chainmood.execution import create_small_df
from chainmood.operators import audits, profiling
from chainmood.operators.features import build_daily_tables
from chainmood.operators.ordering import preview
from chainmood.plans.inputs import load_quotes, load_raw, resolve_output_folder
from chainmood.sources.tables import replace_table
from chainmood.sources.vendor_files import resolve_vendor_files


def quotes_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return a deterministic preview of the first `count` clean quotes in option chain order."""
    return preview(load_quotes(spark, data_dir), count=count)


def quote_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw quotes: row count and each column's type, missing values and range."""
    return profiling.profile_table(load_raw(spark, data_dir))


def cleaning_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count raw quotes by month and validation result, and quarantine rejected rows."""
    raw_quotes = load_raw(spark, data_dir)
    replace_table(
        audits.rejected_quotes(raw_quotes),
        resolve_output_folder(spark, output, "cleaning_audit"),
    )
    return audits.verdicts_by_month(raw_quotes)


def quote_file_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each vendor file's header and fields before loading, and quarantine invalid lines.

    Empty files and files Spark skips because of their names are reported with no header or lines.
    """
    files = resolve_vendor_files(spark, data_dir)
    skipped_files = create_small_df(
        spark, [[name] for name in files.unreadable()], "file_name string"
    )
    validation = audits.validate_files(
        files.lines(), files.names().union(skipped_files)
    )
    replace_table(
        validation.faulty_lines,
        resolve_output_folder(spark, output, "quote_file_validation"),
    )
    return validation.summary


def daily_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily anomalies that remain after cleaning, such as crossed quotes or invalid sizes."""
    return audits.daily_anomalies(load_quotes(spark, data_dir))


def repeated_quote_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate quote keys and count their rows, distinct versions and distinct timestamps."""
    return audits.find_duplicate_keys(load_quotes(spark, data_dir))


def lost_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw quote date reaches the feature table, or which stage drops it."""
    return audits.audit_dropped_days(
        load_raw(spark, data_dir), build_daily_tables(load_quotes(spark, data_dir))
    )
