"""Feed jobs that incrementally maintain the option chain, market sentiment and market regime."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainmood.execution import materialize, create_small_df
from chainmood.functions.phases import market_phase
from chainmood.models.regimes import RegimeModel
from chainmood.operators.measures import ratio_rollup_exprs, aggregate_ratio_components
from chainmood.operators.merging import newest, filter_valid_deliveries
from chainmood.operators.sentiment import indicator_ratios
from chainmood.schema import CONTRACT_KEY, DELIVERY_ORDER, select_delivery_schema
from chainmood.sources.dated_table import DatePartitionedTable
from chainmood.sources.stores import DeliveryLog
from chainmood.streaming.feed import FeedJob

DATE_EXPIRY_KEY = ("quote_date", "expire_date")
CHAIN_COLUMNS = (
    *CONTRACT_KEY,
    "quote_date",
    "delivery_id",
    "sent_at",
    "underlying_last",
    "c_bid",
    "c_ask",
    "c_volume",
    "p_bid",
    "p_ask",
    "p_volume",
)


class LatestQuotes(FeedJob):
    """Maintains the latest quote per contract. Late corrections never override a later quote date.

    Each batch appends only its own latest quotes. Superseded quotes are filtered out on read and
    dropped during compaction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        schema = select_delivery_schema(*CHAIN_COLUMNS)
        keep_latest = partial(
            newest, keys=CONTRACT_KEY, order=["quote_date", *DELIVERY_ORDER]
        )
        self._chain = DatePartitionedTable(
            spark, f"{folder}/chain", schema, "expire_date", "year", resolve=keep_latest
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_deliveries(batch_df.select(*CHAIN_COLUMNS))
        self._chain.append(materialize(self._chain.resolve(valid_df)))

    def result(self) -> DataFrame:
        return self._chain.read()


class LiveSentiment(FeedJob):
    """Maintains indicators per delivered quote date. Corrections replace the original quotes."""

    COLUMNS = (
        "quote_date date, quote_count bigint, put_call_ratio double, iv_proxy double,"
        " ltf_ratio double, market_phase string"
    )

    def __init__(self, spark: SparkSession, folder: str, size_threshold: int | None):
        super().__init__(folder)
        self._ratios = indicator_ratios(size_threshold)
        self._log = DeliveryLog(spark, f"{folder}/deliveries")
        empty_df = create_small_df(spark, [], self._log.table.schema.toDDL())
        sums_schema = aggregate_ratio_components(
            empty_df, DATE_EXPIRY_KEY, self._ratios
        ).schema
        self._sums = DatePartitionedTable(
            spark, f"{folder}/sums", sums_schema, "quote_date", "year"
        )
        daily_schema = StructType.fromDDL(self.COLUMNS)
        self._days = DatePartitionedTable(
            spark, f"{folder}/days", daily_schema, "quote_date", "year"
        )

    def summarize(self, sums_df: DataFrame) -> DataFrame:
        """Roll up per-expiry sums into daily rows. The input must cover all expiries of each day."""
        return sums_df.groupBy("quote_date", market_phase()).agg(
            *ratio_rollup_exprs(self._ratios)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the sums for each affected date and expiry, then roll them up by day."""
        deliveries_df = self._log.record(batch_df)
        quotes_df = self._log.table.read_buckets_of(deliveries_df)
        self._sums.upsert(
            aggregate_ratio_components(quotes_df, DATE_EXPIRY_KEY, self._ratios),
            DATE_EXPIRY_KEY,
        )
        self._days.upsert(
            self.summarize(self._sums.read_dates_of(deliveries_df)), ["quote_date"]
        )

    def result(self) -> DataFrame:
        return self._days.read()


class LiveRegimes(LiveSentiment):
    """Maintains the nearest regime per delivered quote date. The feed never updates the model."""

    COLUMNS = "quote_date date, quote_count bigint, regime int, squared_distance double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size_threshold: int | None,
        model: RegimeModel,
    ):
        super().__init__(spark, folder, size_threshold)
        self._model = model

    def summarize(self, sums_df: DataFrame) -> DataFrame:
        return self._model.assign(super().summarize(sums_df))
