"""Jobs that compute and export the sentiment indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.operators import cleaning, large_trades, sentiment
from chainmood.operators.ordering import sort_by_date
from chainmood.operators.profiling import profile_inferred_table
from chainmood.operators.sampling import sample_quotes, compute_sampling_error
from chainmood.plans.inputs import (
    load_days,
    load_identified_quotes,
    load_quotes,
    resolve_output_folder,
    log_clean_count,
)
from chainmood.schema import (
    INDICATORS,
    QUOTE_KEY,
    SENTIMENT_COLUMNS,
    SIZE_COLUMNS,
    VOLUME_COLUMNS,
)
from chainmood.sources.exports import (
    read_enriched,
    read_export,
    write_csv,
    write_daily_sentiment,
)
from chainmood.sources.tables import working_copy
from chainmood.sources.vendor_files import read_quotes


def daily_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each day's put/call ratio, volatility proxy, large-trade share and market phase."""
    daily_df = load_days(spark, data_dir)
    write_daily_sentiment(
        daily_df, resolve_output_folder(spark, output, "daily_sentiment")
    )
    return sort_by_date(daily_df.select(*SENTIMENT_COLUMNS))


def daily_sentiment_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export daily sentiment computed from vendor files, and return it with the size threshold.

    The files are parsed once, pruned to the nine columns that the indicators need.
    """
    parsed_df = read_quotes(spark, data_dir, sentiment.SENTIMENT_INPUTS)
    with working_copy(cleaning.clean_quotes(parsed_df)) as quotes_df:
        log_clean_count(quotes_df)
        threshold = large_trades.size_threshold(quotes_df)
        daily_df = materialize(sentiment.compute_daily_sentiment(quotes_df, threshold))
    write_daily_sentiment(
        daily_df, resolve_output_folder(spark, output, "daily_sentiment_from_files")
    )
    return daily_df.select(
        *SENTIMENT_COLUMNS, F.lit(threshold).cast("bigint").alias("size_threshold")
    )


def enriched_quotes_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the clean quotes enriched with parsed sizes, large-trade flags and daily sentiment."""
    enriched_df = sentiment.build_enriched_quotes(load_quotes(spark, data_dir))
    write_csv(
        enriched_df, resolve_output_folder(spark, output, "enriched_quotes_export")
    )
    return enriched_df


def enriched_reload_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the enriched quotes, reload them with schema inference, and profile the result."""
    enriched_df = sentiment.build_enriched_quotes(load_quotes(spark, data_dir))
    export_result = write_csv(
        enriched_df, resolve_output_folder(spark, output, "enriched_reload_profile")
    )
    return profile_inferred_table(read_export(spark, export_result.path))


def daily_sentiment_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract daily sentiment and quote counts from a directory of exported enriched quotes."""
    return sentiment.extract_daily_sentiment(
        read_enriched(spark, data_dir, SENTIMENT_COLUMNS)
    )


def closing_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily indicators after deduplicating to the latest quote per contract and day."""
    quotes_df = load_quotes(spark, data_dir)
    return sentiment.closing_sentiment(
        quotes_df, large_trades.size_threshold(quotes_df)
    )


def sample_sentiment_error(
    spark: SparkSession, data_dir: str, fraction: float = 0.03, seed: int = 42
) -> DataFrame:
    """Validate a sample by measuring the error of its daily indicators against the full dataset."""
    quotes_df = load_identified_quotes(spark, data_dir)
    sample_df = sample_quotes(quotes_df, fraction, seed).select(
        *sentiment.SENTIMENT_INPUTS
    )
    with working_copy(sample_df) as staged_sample_df:
        sample_daily_df = sentiment.daily_sentiment(staged_sample_df)
    return compute_sampling_error(sentiment.daily_sentiment(quotes_df), sample_daily_df)


def phase_quotes_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    phase: str = "Correction",
) -> DataFrame:
    """Export one phase's quotes with their indicators, sorted by date across output files."""
    quotes_df = load_identified_quotes(spark, data_dir)
    threshold = large_trades.size_threshold(quotes_df)
    phase_quotes_df = cleaning.filter_by_phase(quotes_df, phase)
    daily_df = materialize(
        sentiment.compute_daily_sentiment(phase_quotes_df, threshold)
    )
    enriched_df = sentiment.enrich_quotes(phase_quotes_df, daily_df)
    columns = [*QUOTE_KEY, *VOLUME_COLUMNS, *INDICATORS]
    sorted_df = sort_by_date(enriched_df, "row_id").select(*columns)
    write_csv(sorted_df, resolve_output_folder(spark, output, "phase_quotes_extract"))
    return enriched_df.select(*columns)


def quote_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's call and put mid prices, and absolute and relative bid-ask spreads."""
    quotes_df = load_quotes(spark, data_dir)
    non_key_columns = [name for name in quotes_df.columns if name not in QUOTE_KEY]
    return cleaning.with_spreads(quotes_df).drop(*non_key_columns)


def quote_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the call and put size strings as numbers, returning null for malformed values."""
    return cleaning.with_sizes(
        load_quotes(spark, data_dir).select("quote_date", *SIZE_COLUMNS)
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volumes and sentiment by month, with the month-over-month volume change."""
    quotes_df = load_quotes(spark, data_dir)
    return sentiment.monthly_activity(quotes_df, large_trades.size_threshold(quotes_df))


def sentiment_by_tenor_and_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by market phase, tenor bucket and strike distance bucket."""
    quotes_df = load_quotes(spark, data_dir)
    return sentiment.sentiment_by_tenor_and_distance(
        quotes_df, large_trades.size_threshold(quotes_df)
    )


def large_trade_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each phase's large-trade share and call/put counts at several size percentiles."""
    return large_trades.threshold_sweep(load_quotes(spark, data_dir))


def point_in_time_large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily large-trade share using thresholds fitted on earlier days only.

    This avoids look-ahead bias in backtests.
    """
    return large_trades.point_in_time_large_trades(load_quotes(spark, data_dir))


def size_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly size thresholds to check whether a single global threshold is adequate."""
    return large_trades.monthly_size_thresholds(load_quotes(spark, data_dir))
