"""Incremental, exactly-once ingestion of vendor files into a table of cleaned quotes."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.operators.cleaning import clean_quotes
from chainmood.schema import QUOTE_SCHEMA
from chainmood.sources.files import count_glob_matches, write_json
from chainmood.sources.vendor_files import VendorFiles

log = logging.getLogger(__name__)

FILES_PER_LOAD = 5_000


@dataclass(frozen=True)
class FileLoadStore:
    """Cleaned quotes and ingested file names, partitioned by load number.

    A load is committed by writing its receipt file last. An uncommitted load is invisible to
    readers, and the next load reuses its number and overwrites it.
    """

    spark: SparkSession
    folder: str

    def quotes(self) -> DataFrame:
        """Read the cleaned quotes from all committed loads, with `file_name` and `load_no`."""
        schema_ddl = f"file_name string, {QUOTE_SCHEMA.toDDL()}, year int, month int"
        return self._finished("quotes", schema_ddl)

    def loaded_files(self) -> DataFrame:
        """Return `file_name` and `load_no` for every loaded file, even if it had no valid quotes."""
        return self._finished("files", "file_name string")

    def load(self, files: VendorFiles, files_per_load: int = FILES_PER_LOAD) -> int:
        """Ingest all files that have not been loaded yet and return their count.

        A backlog is processed in batches to limit the work lost on failure.
        """
        file_names_df = materialize(files.names())
        total_files = 0
        while True:
            pending_df = file_names_df.join(
                self.loaded_files(), "file_name", "left_anti"
            )
            batch_df = materialize(
                pending_df.orderBy("file_name").limit(files_per_load)
            )
            if file_count := batch_df.count():
                load_no = self._last_load() + 1
                quotes_df = clean_quotes(files.only(batch_df).quotes())
                quotes_df.write.parquet(
                    f"{self.folder}/quotes/load_no={load_no}", mode="overwrite"
                )
                batch_df.write.parquet(
                    f"{self.folder}/files/load_no={load_no}", mode="overwrite"
                )
                commit_path = f"{self.folder}/receipts/{load_no}.json"
                write_json(self.spark, commit_path, {"files": file_count})
            total_files += file_count
            if file_count < files_per_load:
                log.info("Loaded %d new files", total_files)
                return total_files

    def _last_load(self) -> int:
        return count_glob_matches(self.spark, f"{self.folder}/receipts/*.json")

    def _finished(self, table_name: str, schema_ddl: str) -> DataFrame:
        last_load = self._last_load()
        paths = [f"{self.folder}/{table_name}"] if last_load else []
        stored_df = self.spark.read.schema(f"{schema_ddl}, load_no int").parquet(*paths)
        return stored_df.filter(F.col("load_no") <= last_load)
