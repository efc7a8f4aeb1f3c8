"""Read Parquet input tables with fixed schemas and write job output tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmood.execution import get_checkpoint_dir
from chainmood.schema import (
    DELIVERY_SCHEMA,
    LINE_SCHEMA,
    PHASE_RANGE_SCHEMA,
    QUOTE_SCHEMA,
)
from chainmood.sources.files import check_safe_to_overwrite, staging_folder

TABLE_SCHEMAS = {
    "option_quotes": QUOTE_SCHEMA,
    "quote_lines": LINE_SCHEMA,
    "quote_deliveries": DELIVERY_SCHEMA,
    "phase_ranges": PHASE_RANGE_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from `TABLE_SCHEMAS`."""
    schema = TABLE_SCHEMAS[table_name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, table_name))
    return df.drop(*[column for column in df.columns if column not in schema.names])


def with_row_id(df: DataFrame) -> DataFrame:
    """Add `row_id`, a hash of source file and row index, to a DataFrame read directly from Parquet.

    Files are identified by name and size, so IDs remain stable if the table is moved.
    """
    metadata_cols = [
        "_metadata.file_name",
        "_metadata.file_size",
        "_metadata.row_index",
    ]
    return df.withColumn("row_id", F.xxhash64(*metadata_cols))


def replace_table(rows: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    check_safe_to_overwrite(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partitions) or None)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


@contextmanager
def working_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage an expensive DataFrame in the checkpoint directory for the duration of the block."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    with staging_folder(spark, checkpoint_dir) as staging_name:
        yield replace_table(rows, f"{checkpoint_dir}/{staging_name}/rows")
