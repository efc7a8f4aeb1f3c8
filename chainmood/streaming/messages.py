"""Message-level feed jobs: ingestion, alerts and health metrics.

Duplicates of a message share its `sent_at`, so deduplication only checks that minute's bucket.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainmood.execution import run_concurrently, materialize
from chainmood.functions.clock import utc_date, utc_hour, utc_minute
from chainmood.functions.sizes import large_side
from chainmood.operators.audits import rejected_quotes
from chainmood.operators.cleaning import clean_quotes, is_clean, with_sizes
from chainmood.schema import DELIVERY_SCHEMA, QUOTE_KEY, select_delivery_schema
from chainmood.sources.dated_table import DatePartitionedTable
from chainmood.streaming.feed import FeedJob

SENT_TIME_COLUMNS = ("sent_date", "sent_minute")
HEALTH_COUNT_COLUMNS = ("message_count", "repeat_count", "rejected_count", "late_count")


def _build_sent_time_table(
    spark: SparkSession, path: str, columns_ddl: str, **options
) -> DatePartitionedTable:
    schema = StructType.fromDDL(f"{columns_ddl}, sent_date date, sent_minute timestamp")
    return DatePartitionedTable(
        spark, path, schema, "sent_date", bucket_column="sent_minute", **options
    )


def _with_sent_time(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict(zip(SENT_TIME_COLUMNS, [utc_date("sent_at"), utc_minute("sent_at")]))
    )


class QuoteIngest(FeedJob):
    """Deduplicates messages, stores the clean ones as quotes and quarantines the rest."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        message_ddl = DELIVERY_SCHEMA.toDDL()
        self._quotes = _build_sent_time_table(
            spark, f"{folder}/quotes", f"{message_ddl}, year int, month int"
        )
        self._rejects = _build_sent_time_table(
            spark, f"{folder}/quarantine", f"{message_ddl}, verdict string"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(_with_sent_time(batch_df.distinct()))
        run_concurrently(
            deduped_df.sparkSession,
            [
                lambda: self._quotes.append_new(
                    clean_quotes(deduped_df), ["delivery_id"]
                ),
                lambda: self._rejects.append_new(
                    rejected_quotes(deduped_df), ["delivery_id"]
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self._quotes.read().drop(*SENT_TIME_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the rejected messages, unchanged, with their `verdict`."""
        return self._rejects.read().drop(*SENT_TIME_COLUMNS)


class LargeTradeAlerts(FeedJob):
    """Stores one alert per clean message with a size above a fixed threshold."""

    def __init__(self, spark: SparkSession, folder: str, size_threshold: int | None):
        super().__init__(folder)
        self._size_threshold = size_threshold
        self._alerts = _build_sent_time_table(
            spark,
            f"{folder}/alerts",
            select_delivery_schema("delivery_id", "sent_at", *QUOTE_KEY).toDDL()
            + ", c_size_num bigint, p_size_num bigint, size_threshold bigint, large_side string",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        threshold = F.lit(self._size_threshold).cast("bigint")
        side = large_side("c_size_num", "p_size_num", threshold)
        alerts_df = (
            with_sizes(clean_quotes(_with_sent_time(batch_df)))
            .withColumns({"size_threshold": threshold, "large_side": side})
            .filter("large_side IS NOT NULL")
            .select(*self._alerts.schema.names)
        )
        self._alerts.append_new(materialize(alerts_df.distinct()), ["delivery_id"])

    def result(self) -> DataFrame:
        return self._alerts.read().drop(*SENT_TIME_COLUMNS)


class FeedHealth(FeedJob):
    """Maintains hourly counts of distinct, duplicate, rejected and late messages."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._receipts = _build_sent_time_table(
            spark,
            f"{folder}/receipts",
            "delivery_id bigint, rejected boolean, delay_days int, batch_id bigint, copies bigint",
            resolve=lambda df: df.distinct(),
        )
        metrics_ddl = ", ".join(
            [*(f"{name} bigint" for name in HEALTH_COUNT_COLUMNS), "max_delay_days int"]
        )
        self._minutes = _build_sent_time_table(spark, f"{folder}/minutes", metrics_ddl)
        hourly_schema = StructType.fromDDL(
            f"hour_start timestamp, {metrics_ddl}, sent_date date"
        )
        self._hours = DatePartitionedTable(
            spark, f"{folder}/hours", hourly_schema, "sent_date"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record delivery counts per message, recompute affected minutes and roll up by hour.

        A replayed batch writes identical receipts, which are deduplicated before counting.
        """
        group_columns = [*SENT_TIME_COLUMNS, "delivery_id", "rejected", "delay_days"]
        health_exprs = {
            "rejected": ~is_clean(),
            "delay_days": F.datediff("sent_date", "quote_date"),
        }
        receipts_df = materialize(
            _with_sent_time(batch_df)
            .withColumns(health_exprs)
            .groupBy(*group_columns)
            .agg(
                F.count("*").alias("copies"),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
        )
        self._receipts.append(receipts_df)
        minute_metrics_df = (
            self._receipts.read_buckets_of(receipts_df)
            .groupBy(*group_columns)
            .agg(F.sum("copies").alias("copies"))
            .groupBy(*SENT_TIME_COLUMNS)
            .agg(
                F.count("*").alias("message_count"),
                F.sum(F.col("copies") - 1).alias("repeat_count"),
                F.count_if("rejected").alias("rejected_count"),
                F.count_if(F.col("delay_days") > 0).alias("late_count"),
                F.max("delay_days").alias("max_delay_days"),
            )
        )
        self._minutes.upsert(minute_metrics_df, ["sent_minute"])
        sum_exprs = [F.sum(name).alias(name) for name in HEALTH_COUNT_COLUMNS]
        hourly_metrics_df = (
            self._minutes.read_dates_of(receipts_df)
            .groupBy("sent_date", utc_hour("sent_minute").alias("hour_start"))
            .agg(*sum_exprs, F.max("max_delay_days").alias("max_delay_days"))
        )
        self._hours.upsert(hourly_metrics_df, ["hour_start"])

    def result(self) -> DataFrame:
        return self._hours.read().drop(*SENT_TIME_COLUMNS)
