"""Data quality audits: rejected quotes, anomalies that pass cleaning, and dropped days."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.operators.cleaning import CLEAN, cleaning_verdict, is_clean, with_sizes
from chainmood.operators.features import (
    CHAIN_AVERAGES,
    DailyTables,
    build_complete_daily_rows,
)
from chainmood.operators.parsing import is_data_line, split_fields, cast_fields
from chainmood.schema import INDICATORS, QUOTE_COLUMNS, QUOTE_KEY


class FileCheckResult(NamedTuple):
    """Line counts per vendor file, and the malformed lines with their error flags."""

    summary: DataFrame
    faulty_lines: DataFrame


def rejected_quotes(raw: DataFrame) -> DataFrame:
    """Return the raw quotes that fail cleaning, unchanged, with the reason in `verdict`."""
    return raw.withColumn("verdict", cleaning_verdict()).filter(
        F.col("verdict") != CLEAN
    )


def verdicts_by_month(raw: DataFrame) -> DataFrame:
    """Count raw quotes by month and cleaning verdict."""
    counts = raw.groupBy(
        F.trunc("quote_date", "month").alias("month"),
        cleaning_verdict().alias("verdict"),
    ).count()
    return counts.select(
        F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("unknown")).alias(
            "quote_month"
        ),
        "verdict",
        F.col("count").alias("row_count"),
        (F.col("count") / F.sum("count").over(Window.partitionBy("month"))).alias(
            "month_share"
        ),
    )


def validate_files(lines: DataFrame, file_names: DataFrame) -> FileCheckResult:
    """Validate the header, field counts and field types of numbered lines, parsing each line once.

    Well-formed lines are aggregated into a few counts per file, while malformed lines keep their
    number and text. Both results derive from that one materialised table. Every file in
    `file_names` gets a summary row, even if it is empty.
    """
    passthrough_cols = ["file_name", "line_no", "line_text"]
    expected_field_count = len(QUOTE_COLUMNS)
    non_empty_sql = ", ".join(f"({name} != '') IS TRUE" for name in QUOTE_COLUMNS)
    not_null_sql = ", ".join(f"{name} IS NOT NULL" for name in QUOTE_COLUMNS)
    header_pattern = rf"(?i)^ *{' *, *'.join(QUOTE_COLUMNS)} *\z"
    fields = split_fields(lines, passthrough_cols).withColumn(
        "filled", F.expr(f"array({non_empty_sql})")
    )

    is_header = F.col("line_no") == 1
    is_data = is_data_line()
    line_flags = {
        "blank": ~is_header & ~is_data,
        "data": is_data,
        "short": is_data & (F.col("field_count") < expected_field_count),
        "long": is_data & (F.col("field_count") > expected_field_count),
        "unreadable": is_data & F.expr(f"array({not_null_sql}) != filled"),
        "clean": is_data & is_clean(),
    }
    error_cols = ["short", "long", "unreadable"]
    is_malformed = F.expr(" OR ".join(error_cols))
    line_counts = materialize(
        cast_fields(fields, [*passthrough_cols, "field_count", "filled"])
        .withColumns(
            line_flags
            | {"good_header": is_header & F.col("line_text").rlike(header_pattern)}
        )
        .withColumns(
            {
                name: F.when(is_malformed, F.col(name))
                for name in ("line_no", "line_text")
            }
        )
        .groupBy(*passthrough_cols, "good_header", *line_flags)
        .count()
    )
    summary = line_counts.groupBy("file_name").agg(
        F.bool_or("good_header").alias("header_ok"),
        *[F.expr(f"sum(IF({name}, count, 0)) AS {name}_lines") for name in line_flags],
    )
    summary = file_names.join(summary, "file_name", "left").fillna(0).fillna(False)
    return FileCheckResult(
        summary, line_counts.filter(is_malformed).select(*passthrough_cols, *error_cols)
    )


def daily_anomalies(quotes: DataFrame) -> DataFrame:
    """Count anomalous quotes and distinct underlying prices per day.

    These anomalies pass cleaning but distort the indicators.
    """
    anomaly_rules = {
        "crossed_count": "c_bid > c_ask OR p_bid > p_ask",
        "negative_volume_count": "c_volume < 0 OR p_volume < 0",
        "zero_mid_count": "c_bid = 0 AND c_ask = 0",
        "bad_size_count": "(c_size IS NOT NULL AND c_size_num IS NULL)"
        " OR (p_size IS NOT NULL AND p_size_num IS NULL)",
    }
    return (
        with_sizes(quotes)
        .groupBy("quote_date", "underlying_last")
        .agg(
            F.count("*").alias("quote_count"),
            *[
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in anomaly_rules.items()
            ],
        )
        .groupBy("quote_date")
        .agg(
            *[F.sum(name).alias(name) for name in ("quote_count", *anomaly_rules)],
            F.count("underlying_last").alias("price_count"),
        )
    )


def find_duplicate_keys(quotes: DataFrame) -> DataFrame:
    """Find contracts quoted more than once a day, counting their distinct rows and timestamps.

    Aggregates in three stages: by full row, by key and timestamp, then by key. Exact duplicates are
    combined before the first shuffle, and the distinct rows of a hot key are spread across tasks.
    """
    return (
        quotes.filter("expire_date IS NOT NULL AND strike IS NOT NULL")
        .groupBy(*QUOTE_COLUMNS)
        .agg(F.count("*").alias("row_count"))
        .groupBy(*QUOTE_KEY, "quote_unixtime")
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("version_count"))
        .groupBy(*QUOTE_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("version_count").alias("version_count"),
            F.count("quote_unixtime").alias("reading_count"),
        )
        .filter("row_count >= 2")
    )


def audit_dropped_days(raw: DataFrame, tables: DailyTables) -> DataFrame:
    """Return each date's raw, clean and feature row counts, and the reason if it was dropped."""

    def count_rows_by_date(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("quote_date").agg(F.count("*").alias(output_col))

    def any_null_sql(columns: tuple[str, ...]) -> str:
        return " OR ".join(f"{name} IS NULL" for name in columns)

    status = (
        F.when(F.col("features").isNotNull(), "kept")
        .when(F.col("quote_count").isNull(), "no_clean_quotes")
        .when(F.expr(any_null_sql(INDICATORS)), "missing_indicator")
        .when(F.expr(any_null_sql(CHAIN_AVERAGES)), "missing_average")
        .otherwise("missing_return")
    )
    return (
        count_rows_by_date(raw.filter("quote_date IS NOT NULL"), "raw_count")
        .join(tables.days, "quote_date", "left")
        .join(
            count_rows_by_date(build_complete_daily_rows(tables), "features"),
            "quote_date",
            "left",
        )
        .select(
            "quote_date",
            "raw_count",
            F.coalesce("quote_count", F.lit(0)).alias("clean_count"),
            F.coalesce("features", F.lit(0)).alias("feature_count"),
            status.alias("status"),
        )
    )
