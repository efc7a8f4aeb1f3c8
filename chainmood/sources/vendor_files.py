"""Readers for the vendor's CSV files, which include a header row.

Files are read from a folder or from a `quote_lines` table that archives them with one row per
line. Both sources pass numbered lines to the same parser, and neither requires a single task to
read a whole file.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.operators.joins import lookup_join
from chainmood.operators.parsing import is_data_line, split_fields, cast_fields
from chainmood.schema import QUOTE_COLUMNS
from chainmood.sources.files import (
    count_glob_matches,
    exists,
    list_hidden_files,
    list_input_files,
)
from chainmood.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def _decode_file_name(name: Column | str) -> Column:
    """Decode a URI-encoded file name from Spark, treating plus signs as literals."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


class VendorFiles(ABC):
    """A set of vendor files, identified by file name."""

    @abstractmethod
    def names(self) -> DataFrame:
        """Return one row per `file_name`, including files with no data."""

    @abstractmethod
    def only(self, names_df: DataFrame) -> "VendorFiles":
        """Filter to the files in `names_df`, which must be materialised and of bounded size."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return every line as `file_name`, 1-based `line_no` and `line_text`."""

    def unreadable(self) -> list[str]:
        """List files excluded from `names` because Spark skips them unless they are renamed."""
        return []

    def quotes(self, columns: Sequence[str] = QUOTE_COLUMNS) -> DataFrame:
        """Parse data lines into `file_name` and typed quote columns. Only `columns` are parsed."""
        fields_df = split_fields(self.lines().filter(is_data_line()), ["file_name"])
        return cast_fields(fields_df, ["file_name"], columns)


class LineTable(VendorFiles):
    """Files archived in a table with one row per line."""

    def __init__(self, lines_df: DataFrame):
        self._lines = lines_df

    def names(self) -> DataFrame:
        return self._lines.select("file_name").distinct()

    def only(self, names_df: DataFrame) -> "LineTable":
        return LineTable(lookup_join(self._lines, names_df, ["file_name"], "left_semi"))

    def lines(self) -> DataFrame:
        return self._lines


class CsvFiles(VendorFiles):
    """Files matching a file path, folder or glob pattern, listed at construction time."""

    def __init__(self, spark: SparkSession, location: str):
        # Otherwise Spark sizes splits by the available core count, which can change between scans.
        if spark.conf.get(MIN_PARTITIONS_SETTING, None) is None:
            spark.conf.set(
                MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
            )
        self._location = location
        self._text = spark.read.text(location)
        self._chosen: list[str] | None = None

    def _is_chosen(self, file_name: Column) -> Column:
        return F.lit(True) if self._chosen is None else file_name.isin(self._chosen)

    def names(self) -> DataFrame:
        file_name = _decode_file_name(F.substring_index("value", "/", -1))
        files_df = list_input_files(self._text).filter(self._is_chosen(file_name))
        duplicate_error = F.raise_error(
            F.concat(F.lit("Two vendor files share the name "), "file_name")
        )
        unique_name = F.when(F.col("count") > 1, duplicate_error).otherwise(
            F.col("file_name")
        )
        return (
            files_df.groupBy(file_name.alias("file_name"))
            .count()
            .select(unique_name.alias("file_name"))
        )

    def only(self, names_df: DataFrame) -> "CsvFiles":
        """Filter by file name. Spark prunes its listing, so other files are never opened."""
        subset = copy(self)
        matched_df = self.names().join(names_df, "file_name", "left_semi")
        subset._chosen = [row.file_name for row in matched_df.collect()]
        return subset

    def unreadable(self) -> list[str]:
        return list_hidden_files(self._text.sparkSession, self._location)

    def lines(self) -> DataFrame:
        """Count lines per split in one scan so a second can number them without a shuffle."""
        file_name = _decode_file_name("_metadata.file_name")
        split_key = ["file", "split_start", "split_bytes"]
        lines_df = self._text.filter(self._is_chosen(file_name)).select(
            file_name.alias("file_name"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_block_length").alias("split_bytes"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
        running_total = F.sum("length").over(
            Window.partitionBy("file").orderBy("split_start")
        )
        splits_df = materialize(
            lines_df.groupBy(*split_key)
            .agg(F.min("position").alias("first"), F.count("*").alias("length"))
            .withColumn("earlier", running_total - F.col("length"))
        )
        line_in_split = F.col("position") - F.col("first") + 1
        line_no = F.when(
            line_in_split.between(1, F.col("length")), F.col("earlier") + line_in_split
        ).otherwise(
            F.raise_error(
                "The settings that split files were changed between two scans"
            )
        )
        numbered_df = lookup_join(lines_df, splits_df, split_key, "left").withColumn(
            "line_no", line_no
        )
        return numbered_df.select("file_name", "line_no", "line_text")


def resolve_vendor_files(spark: SparkSession, location: str) -> VendorFiles:
    """Return the files in the location's `quote_lines` table, falling back to its CSV files."""
    if exists(spark, table_path(location, "quote_lines")):
        return LineTable(read_table(spark, location, "quote_lines"))
    if count_glob_matches(spark, table_path(location, "*")):
        raise FileNotFoundError(f"{location} holds Parquet tables, but not quote_lines")
    files = CsvFiles(spark, location)
    if skipped := files.unreadable():
        log.warning(
            "Not read, since their names begin with _ or a dot: %s", ", ".join(skipped)
        )
    return files


def read_quotes(
    spark: SparkSession, location: str, columns: Sequence[str] = QUOTE_COLUMNS
) -> DataFrame:
    """Read typed, uncleaned quotes from the vendor files at `location`."""
    return resolve_vendor_files(spark, location).quotes(columns).drop("file_name")
