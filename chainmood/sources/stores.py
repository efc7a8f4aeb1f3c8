"""Tables persisted across runs: the daily summary and the tables updated from deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainmood.execution import materialize
from chainmood.operators.cleaning import clean_quotes
from chainmood.operators.features import DailyTables
from chainmood.operators.large_trades import size_threshold
from chainmood.operators.merging import (
    apply_deliveries,
    newest,
    upsert_by_key,
    get_latest_deliveries,
)
from chainmood.operators.sentiment import SENTIMENT_INPUTS, compute_daily_sentiment
from chainmood.schema import (
    CONTRACT_KEY,
    DELIVERY_ORDER,
    DELIVERY_SCHEMA,
    QUOTE_KEY,
    SENTIMENT_SCHEMA,
    select_delivery_schema,
)
from chainmood.sources.dated_table import (
    DatePartitionedTable,
    collect_epoch_days,
    build_date_filter,
)
from chainmood.sources.files import read_json, load_or_create_settings, write_json
from chainmood.sources.tables import replace_table, table_path


class DailySummary:
    """Precomputed daily tables, so jobs that only need daily aggregates avoid scanning quotes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._note_path = f"{folder}/daily_summary.json"
        self._paths = [table_path(folder, name) for name in DailyTables._fields]

    def is_stored(self) -> bool:
        return read_json(self._spark, self._note_path) == "complete"

    def replace(self, tables: DailyTables) -> None:
        """Overwrite the summary, marking it incomplete until both tables are written."""
        write_json(self._spark, self._note_path, "incomplete")
        for df, path in zip(tables, self._paths):
            replace_table(df, path)
        write_json(self._spark, self._note_path, "complete")

    def read(self) -> DailyTables:
        return DailyTables(
            *[materialize(self._spark.read.parquet(path)) for path in self._paths]
        )


class QuoteHistory:
    """Cleaned quotes. `delivery_id` and `sent_at` are null unless the row came from a delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._settings_path = f"{folder}/settings.json"
        self._table_path = f"{folder}/quotes"

    def start_from(self, raw_df: DataFrame, period: str = "month") -> None:
        """Clean and store quotes partitioned by `period`, unless already initialized."""
        null_delivery_cols = {
            name: F.lit(None).cast(DELIVERY_SCHEMA[name].dataType)
            for name in DELIVERY_ORDER
        }

        def initialize_table() -> dict:
            self._table(period).replace(
                clean_quotes(raw_df).withColumns(null_delivery_cols)
            )
            return {"period": period}

        load_or_create_settings(self._spark, self._settings_path, initialize_table)

    def read(self) -> DataFrame:
        return self._stored_table().read()

    def merge(self, deliveries_df: DataFrame) -> None:
        """Merge raw deliveries, rewriting only the affected partitions."""
        self._stored_table().merge(
            get_latest_deliveries(deliveries_df), apply_deliveries
        )

    def _table(self, period: str) -> DatePartitionedTable:
        return DatePartitionedTable(
            self._spark, self._table_path, DELIVERY_SCHEMA, "quote_date", period
        )

    def _stored_table(self) -> DatePartitionedTable:
        settings = read_json(self._spark, self._settings_path)
        if settings is None:
            raise FileNotFoundError(f"No quote history is stored in {self._table_path}")
        return self._table(settings["period"])


class DeliveryLog:
    """Indicator inputs from the latest delivery of each quote, sorted by date and expiry.

    The log is append-only. Reads deduplicate to the latest row per quote, so replayed or
    out-of-order batches are safe.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = select_delivery_schema(
            *SENTIMENT_INPUTS, *CONTRACT_KEY, *DELIVERY_ORDER
        )
        deduplicate = partial(newest, keys=QUOTE_KEY, order=DELIVERY_ORDER)
        self.table = DatePartitionedTable(
            spark, path, schema, "quote_date", "month", "expire_date", deduplicate
        )

    def record(self, deliveries_df: DataFrame) -> DataFrame:
        """Append the batch's latest delivery per quote and return those rows, materialized."""
        latest_df = materialize(
            get_latest_deliveries(deliveries_df.select(*self.table.schema.names))
        )
        self.table.append(latest_df)
        return latest_df


class SentimentStore:
    """Daily sentiment computed with a fixed size threshold, plus a `status` for each day.

    A day is `untouched` until a delivery affects it. It then becomes `revised`, or `added` if it
    was not in the history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._settings_path = f"{folder}/settings.json"
        self._log = DeliveryLog(spark, f"{folder}/deliveries")
        schema = StructType(list(SENTIMENT_SCHEMA)).add("status", "string")
        self._days = DatePartitionedTable(
            spark, f"{folder}/days", schema, "quote_date", "year"
        )

    def read(self) -> DataFrame:
        return self._days.read()

    def refresh(self, history_df: DataFrame, deliveries_df: DataFrame) -> None:
        """Recompute days affected by raw deliveries, using the cleaned history and all deliveries.

        The first refresh stores the history's daily sentiment and size threshold. Later refreshes
        read only the affected dates from the history.
        """
        settings = load_or_create_settings(
            self._spark, self._settings_path, lambda: self._start(history_df)
        )
        logged_df = self._log.table.read_dates_of(self._log.record(deliveries_df))
        latest_df = materialize(logged_df.drop(*DELIVERY_ORDER))
        affected_df = history_df.filter(
            build_date_filter("quote_date", collect_epoch_days(latest_df, "quote_date"))
        )
        merged_df = upsert_by_key(
            affected_df.select(*latest_df.columns), latest_df, QUOTE_KEY
        )
        daily_df = compute_daily_sentiment(merged_df, settings["size_threshold"])
        self._days.merge(
            daily_df.withColumn("status", F.lit("added")), _upsert_sentiment_days
        )

    def _start(self, history_df: DataFrame) -> dict:
        threshold = size_threshold(history_df)
        daily_df = materialize(compute_daily_sentiment(history_df, threshold))
        self._days.replace(daily_df.withColumn("status", F.lit("untouched")))
        return {"size_threshold": threshold}


def _upsert_sentiment_days(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert daily sentiment by date, marking changed days `revised` if they were in the history."""
    in_history = F.bool_or(F.col("status") != "added").over(
        Window.partitionBy("quote_date")
    )
    union_df = stored.withColumn("changed", F.lit(False)).unionByName(
        changes.withColumn("changed", F.lit(True))
    )
    status = F.when(F.col("changed") & in_history, "revised").otherwise(F.col("status"))
    return newest(
        union_df.withColumn("status", status), ["quote_date"], ["changed"]
    ).drop("changed")
