"""Readers and distributed writers for CSV exports with a header row."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainmood.execution import get_checkpoint_dir
from chainmood.operators.ordering import sort_by_date
from chainmood.schema import (
    INDICATORS,
    QUOTE_SCHEMA,
    SENTIMENT_COLUMNS,
    SENTIMENT_SCHEMA,
)
from chainmood.sources.files import (
    append_parts_to_file,
    check_safe_to_overwrite,
    staging_folder,
)

CLUSTER_COLUMNS = ("quote_date", *INDICATORS, "prediction")

# Quoted fields may contain newlines, making files unsplittable, so size each file for one task.
MAX_ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}


class ExportMetadata(NamedTuple):
    """The path and schema of an export, as passed to `read_export`."""

    path: str
    schema: StructType


def write_csv(rows: DataFrame, path: str, header: bool = True) -> ExportMetadata:
    """Overwrite a CSV export, preserving whitespace. Empty strings are quoted; nulls are not."""
    check_safe_to_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    ).csv(path, header=header)
    return ExportMetadata(path, rows.schema)


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_ends: bool = True,
) -> DataFrame:
    """Read a CSV export. If no field contains a newline, `line_ends=False` allows file splitting.

    Without a schema, fields are trimmed and an extra full scan infers numeric and date types.
    """
    infer_schema = schema is None
    reader = spark.read.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=infer_schema,
        ignoreTrailingWhiteSpace=infer_schema,
    )
    return reader.csv(
        path, schema=schema, inferSchema=infer_schema, multiLine=line_ends
    )


def read_enriched(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read and cast `columns` from an enriched quote export, ignoring header case and order.

    All files must have the same header; a mismatch fails the read.
    """
    dtypes = {
        field.name: field.dataType for field in [*QUOTE_SCHEMA, *SENTIMENT_SCHEMA]
    }
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=True, enforceSchema=False
    )
    return raw_df.select(
        [F.col(name).try_cast(dtypes[name]).alias(name) for name in columns]
    )


def write_daily_sentiment(daily_df: DataFrame, path: str) -> ExportMetadata:
    """Export the daily indicators and market phase, sorted by date."""
    return write_csv(sort_by_date(daily_df.select(*SENTIMENT_COLUMNS)), path)


def write_clusters(clustered_df: DataFrame, path: str) -> ExportMetadata:
    """Export each row's date, indicators and cluster."""
    return write_csv(clustered_df.select(*CLUSTER_COLUMNS), path)


def prediction_report(
    scored_df: DataFrame, label: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the date, any extra columns, the label, the prediction and the class 1 probability."""
    return scored_df.select(
        "quote_date", *extra_cols, label, "prediction", "probability"
    )


def write_predictions(scored_df: DataFrame, path: str, label: str) -> ExportMetadata:
    """Export a classifier's `prediction_report`."""
    return write_csv(prediction_report(scored_df, label), path)


def write_sample(sample: DataFrame, path: str) -> ExportMetadata:
    """Export a sample as a single portable CSV file for trial runs.

    The executors write part files in parallel, and their raw bytes are then concatenated after
    the header. If a single file isn't required, use `write_csv` to avoid that copy.
    """
    spark = sample.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    with staging_folder(spark, checkpoint_dir) as staging_name:
        parts = write_csv(
            sample, f"{checkpoint_dir}/{staging_name}/parts", header=False
        )
        metadata = write_csv(sample.limit(0), path)
        append_parts_to_file(spark, f"{path}/*.csv", f"{parts.path}/*.csv")
    return metadata
