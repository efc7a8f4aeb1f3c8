"""Streaming jobs that process all available feed data and return their output table.

When rerun with the same `output`, a job resumes where it stopped and reuses the threshold and
model from its first run.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from chainmood.execution import materialize
from chainmood.models.regimes import RegimeModel, refine_regimes
from chainmood.models.scaling import Scaling
from chainmood.operators.labels import filter_model_days
from chainmood.operators.large_trades import size_threshold
from chainmood.operators.sentiment import compute_daily_sentiment
from chainmood.plans.inputs import load_quotes, resolve_output_folder
from chainmood.sources.files import load_or_create_settings
from chainmood.sources.tables import table_path
from chainmood.streaming.feed import read_feed
from chainmood.streaming.market import LatestQuotes, LiveRegimes, LiveSentiment
from chainmood.streaming.messages import FeedHealth, LargeTradeAlerts, QuoteIngest


def _read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "quote_deliveries"))


def _load_or_fit_threshold(
    spark: SparkSession, data_dir: str, folder: str
) -> int | None:
    def fit() -> dict:
        return {"size_threshold": size_threshold(load_quotes(spark, data_dir))}

    return load_or_create_settings(spark, f"{folder}/settings.json", fit)[
        "size_threshold"
    ]


def stream_quote_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest deduplicated feed messages into a clean quote table and quarantine invalid ones."""
    folder = resolve_output_folder(spark, output, "stream_quote_ingest")
    return QuoteIngest(spark, folder).catch_up(_read_delivery_stream(spark, data_dir))


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the current option chain: the latest clean quote per expiry and strike."""
    folder = resolve_output_folder(spark, output, "stream_latest_quotes")
    return LatestQuotes(spark, folder).catch_up(_read_delivery_stream(spark, data_dir))


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track hourly counts of duplicate, rejected and late feed messages."""
    folder = resolve_output_folder(spark, output, "stream_feed_health")
    return FeedHealth(spark, folder).catch_up(_read_delivery_stream(spark, data_dir))


def stream_large_trade_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per message whose size exceeds the historical large-trade threshold."""
    folder = resolve_output_folder(spark, output, "stream_large_trade_alerts")
    job = LargeTradeAlerts(
        spark, folder, _load_or_fit_threshold(spark, data_dir, folder)
    )
    return job.catch_up(_read_delivery_stream(spark, data_dir))


def stream_daily_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the feed's daily sentiment indicators, applying late quotes and corrections."""
    folder = resolve_output_folder(spark, output, "stream_daily_sentiment")
    job = LiveSentiment(spark, folder, _load_or_fit_threshold(spark, data_dir, folder))
    return job.catch_up(_read_delivery_stream(spark, data_dir))


def stream_regime_tagging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each day in the feed to the nearest historical regime, updating as data arrives."""

    def fit() -> dict:
        quotes = load_quotes(spark, data_dir)
        threshold = size_threshold(quotes)
        days = filter_model_days(
            materialize(compute_daily_sentiment(quotes, threshold))
        )
        return {"size_threshold": threshold, **asdict(refine_regimes(days))}

    folder = resolve_output_folder(spark, output, "stream_regime_tagging")
    settings = load_or_create_settings(spark, f"{folder}/settings.json", fit)
    model = RegimeModel(Scaling(**settings["scaling"]), settings["centres"])
    job = LiveRegimes(spark, folder, settings["size_threshold"], model)
    return job.catch_up(_read_delivery_stream(spark, data_dir))
