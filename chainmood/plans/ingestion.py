"""Jobs that ingest and clean quotes, and incrementally update the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmood.operators.sampling import sample_quotes
from chainmood.plans.inputs import (
    load_identified_quotes,
    load_quotes,
    load_raw,
    resolve_output_folder,
    log_clean_count,
)
from chainmood.schema import QUOTE_COLUMNS
from chainmood.sources.exports import write_sample
from chainmood.sources.file_loads import FileLoadStore
from chainmood.sources.files import is_same_path
from chainmood.sources.stores import QuoteHistory, SentimentStore
from chainmood.sources.tables import read_table, replace_table, table_path
from chainmood.sources.vendor_files import read_quotes, resolve_vendor_files


def ingest_quote_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest vendor CSV files into a typed Parquet table, keeping rows with malformed fields.

    Downstream jobs can use the output directory as their `data_dir`.
    """
    output_dir = resolve_output_folder(spark, output, "ingest_quote_files")
    return replace_table(
        read_quotes(spark, data_dir), table_path(output_dir, "option_quotes")
    )


def clean_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write complete, non-negative quotes with year and month columns, partitioned by year.

    Downstream jobs can use the output directory as their `data_dir`.
    """
    output_dir = resolve_output_folder(spark, output, "clean_quotes")
    if is_same_path(spark, output_dir, data_dir):
        raise ValueError(
            f"The clean quotes would replace their own input in {data_dir}"
        )
    path = table_path(output_dir, "option_quotes")
    clean_df = replace_table(load_quotes(spark, data_dir), path, "year")
    log_clean_count(clean_df)
    return clean_df


def quote_sample_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.03,
    seed: int = 42,
) -> DataFrame:
    """Export a reproducible sample of the clean quotes as a single CSV file for trial runs."""
    sample_df = sample_quotes(load_identified_quotes(spark, data_dir), fraction, seed)
    write_sample(sample_df, resolve_output_folder(spark, output, "quote_sample_export"))
    return sample_df


def resumable_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load unprocessed vendor files into the clean table, and return its totals by file and day."""
    store = FileLoadStore(
        spark, resolve_output_folder(spark, output, "resumable_file_load")
    )
    store.load(resolve_vendor_files(spark, data_dir))
    return (
        store.quotes()
        .groupBy("file_name", "quote_date")
        .agg(
            F.count("*").alias("quote_count"),
            F.sum("c_volume").alias("call_volume"),
            F.sum("p_volume").alias("put_volume"),
        )
    )


def quote_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, period: str = "month"
) -> DataFrame:
    """Upsert new and corrected quotes into the history, giving precedence to the latest delivery.

    The first run writes the clean history partitioned by `period`: year, month or day. Each
    merge rewrites only the affected partitions, once each.
    """
    history = QuoteHistory(spark, resolve_output_folder(spark, output, "quote_upsert"))
    history.start_from(load_raw(spark, data_dir), period)
    history.merge(read_table(spark, data_dir, "quote_deliveries"))
    return history.read().select(*QUOTE_COLUMNS, "delivery_id")


def daily_sentiment_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored daily sentiment, updating only the dates affected by deliveries."""
    store = SentimentStore(
        spark, resolve_output_folder(spark, output, "daily_sentiment_refresh")
    )
    store.refresh(
        load_quotes(spark, data_dir), read_table(spark, data_dir, "quote_deliveries")
    )
    return store.read()
