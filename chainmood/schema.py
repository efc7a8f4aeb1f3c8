"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The vendor's 33 columns in file order. A row holds the call (c_) and the put (p_) of one strike.
QUOTE_SCHEMA = StructType(
    [
        StructField("quote_unixtime", LongType()),
        StructField("quote_readtime", StringType()),
        StructField("quote_date", DateType()),
        StructField("quote_time_hours", DoubleType()),
        StructField("underlying_last", DoubleType()),
        StructField("expire_date", DateType()),
        StructField("expire_unix", StringType()),
        StructField("dte", DoubleType()),
        StructField("c_delta", DoubleType()),
        StructField("c_gamma", DoubleType()),
        StructField("c_vega", DoubleType()),
        StructField("c_theta", DoubleType()),
        StructField("c_rho", DoubleType()),
        StructField("c_iv", DoubleType()),
        StructField("c_volume", DoubleType()),
        StructField("c_last", DoubleType()),
        StructField("c_size", StringType()),
        StructField("c_bid", DoubleType()),
        StructField("c_ask", DoubleType()),
        StructField("strike", DoubleType()),
        StructField("p_bid", DoubleType()),
        StructField("p_ask", DoubleType()),
        StructField("p_size", StringType()),
        StructField("p_last", DoubleType()),
        StructField("p_delta", DoubleType()),
        StructField("p_gamma", DoubleType()),
        StructField("p_vega", DoubleType()),
        StructField("p_theta", DoubleType()),
        StructField("p_rho", DoubleType()),
        StructField("p_iv", DoubleType()),
        StructField("p_volume", DoubleType()),
        StructField("strike_distance", DoubleType()),
        StructField("strike_distance_pct", DoubleType()),
    ]
)

DELIVERY_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("sent_at", TimestampType()),
        *QUOTE_SCHEMA,
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

PHASE_RANGE_SCHEMA = StructType(
    [
        StructField("range_id", LongType()),
        StructField("calendar_name", StringType()),
        StructField("phase_name", StringType()),
        StructField("first_date", DateType()),
        StructField("last_date", DateType()),
    ]
)

SENTIMENT_SCHEMA = StructType(
    [
        StructField("quote_date", DateType()),
        StructField("put_call_ratio", DoubleType()),
        StructField("iv_proxy", DoubleType()),
        StructField("ltf_ratio", DoubleType()),
        StructField("market_phase", StringType()),
    ]
)

QUOTE_COLUMNS = tuple(QUOTE_SCHEMA.names)
PRICE_COLUMNS = ("c_bid", "c_ask", "p_bid", "p_ask")
VOLUME_COLUMNS = ("c_volume", "p_volume")
SIZE_COLUMNS = ("c_size", "p_size")

CONTRACT_KEY = ("expire_date", "strike")
QUOTE_KEY = ("quote_date", *CONTRACT_KEY)

# Sort key for deliveries of the same quote; the highest value is the latest.
DELIVERY_ORDER = ("sent_at", "delivery_id")

INDICATORS = ("put_call_ratio", "iv_proxy", "ltf_ratio")
SENTIMENT_COLUMNS = tuple(SENTIMENT_SCHEMA.names)


def select_delivery_schema(*columns: str) -> StructType:
    """Return the delivery schema restricted to the given columns."""
    return StructType([DELIVERY_SCHEMA[name] for name in columns])
