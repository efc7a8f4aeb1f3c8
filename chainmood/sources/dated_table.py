"""Date-partitioned Parquet tables with atomic appends and upserts.

Each period partition consists of numbered segments (`slot=N` directories). A write puts its rows
in unused slots in a single pass, then commits them to a small manifest. Readers use the manifest,
so they see a consistent snapshot even if the writer fails, and list only the directories they
need. Later writes overwrite unreferenced slots. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainmood.execution import materialize
from chainmood.operators.joins import lookup_join
from chainmood.operators.merging import upsert_by_key
from chainmood.sources.files import read_json, write_json

# Partition key expressions, producing values such as 2021, 202103 or 20210301.
PERIOD_KEY_EXPRS = {
    "year": "bigint(year({0}))",
    "month": "year({0}) * 100L + month({0})",
    "day": "year({0}) * 10000L + month({0}) * 100 + day({0})",
}

# This many segments at one level are compacted into one at the next, so a row is rewritten at most
# MAX_COMPACTION_LEVEL times and a partition grows by one segment per 512 appends.
SEGMENTS_PER_COMPACTION = 8
MAX_COMPACTION_LEVEL = 3

# Parquet page row limit, which sets the granularity of data skipping in lookups.
ROWS_PER_PAGE = 2_000

# To keep the predicate small, lookups push down bucket ranges only for this many latest dates.
MAX_PUSHDOWN_DATES = 64

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class Segment(NamedTuple):
    """A data directory within a partition, with its slot number and compaction level."""

    number: int
    level: int


def collect_epoch_days(df: DataFrame, column: str) -> list[int]:
    """Collect the distinct dates of a materialized DataFrame as sorted epoch days.

    Epoch days are used because Python's `date` cannot represent every Spark date.
    """
    return sorted(day for (day,) in df.select(F.unix_date(column)).distinct().collect())


def build_date_filter(column: str, epoch_days: Sequence[int]) -> Column:
    """Build an IN filter from `collect_epoch_days` output that can be pushed down to Parquet."""
    literals = ", ".join(f"date_from_unix_date({day})" for day in epoch_days)
    return F.expr(f"{column} IN ({literals})") if epoch_days else F.lit(False)


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by the year, month or day of a non-null `date_column`.

    Files are sorted by date and then by `bucket_column`, a date or timestamp that splits each day
    into independently readable buckets. `resolve` deduplicates appended rows, e.g. by keeping the
    latest per key. It must work on each bucket independently and runs on read, merge and compaction.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str
    period: str = "month"
    bucket_column: str | None = None
    resolve: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self) -> DataFrame:
        """Read the full table. The result is empty before the first write."""
        return self.resolve(self._scan(self._slots()))

    def read_dates_of(self, df: DataFrame) -> DataFrame:
        """Read the rows whose date appears in `df`, which must be materialized."""
        stored_df = self._scan(self._slots(self._periods_of(df)))
        epoch_days = collect_epoch_days(df, self.date_column)
        return self.resolve(
            stored_df.filter(build_date_filter(self.date_column, epoch_days))
        )

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Read the rows whose (date, bucket) pair appears in `df`, which must be materialized."""
        date_col, bucket_col = keys = self.date_column, self.bucket_column
        to_epoch, from_epoch = {
            "date": ("unix_date", "date_from_unix_date"),
            "timestamp": ("unix_micros", "timestamp_micros"),
        }[self.schema[bucket_col].dataType.typeName()]
        bounds = [
            F.expr(f"{to_epoch}({agg_fn}({bucket_col}))") for agg_fn in ("min", "max")
        ]
        ranges = sorted(
            df.groupBy(F.unix_date(date_col), self._period).agg(*bounds).collect()
        )
        recent_filters = [
            f"{date_col} = date_from_unix_date({day})"
            f" AND {bucket_col} >= {from_epoch}({low}) AND {bucket_col} <= {from_epoch}({high})"
            for day, _, low, high in ranges[-MAX_PUSHDOWN_DATES:]
        ]
        older_filter = build_date_filter(
            date_col, [day for day, *_ in ranges[:-MAX_PUSHDOWN_DATES]]
        )
        stored_df = self._scan(self._slots(period for _, period, *_ in ranges))
        pruned_df = stored_df.filter(
            F.expr(" OR ".join(recent_filters) or "false") | older_filter
        )
        return self.resolve(
            lookup_join(pruned_df, df.select(*keys).distinct(), keys, "left_semi")
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._write(
            self._gathered(df), dict.fromkeys(self._periods_of(df), []), others={}
        )

    def append(self, df: DataFrame) -> None:
        """Append a materialized DataFrame, compacting accumulated segments in the same write."""
        retained, to_compact, levels = {}, {}, {}
        for period, segments in self._slots(self._periods_of(df)).items():
            existing_levels, level = [segment.level for segment in segments], 0
            while (
                level < MAX_COMPACTION_LEVEL
                and existing_levels.count(level) == SEGMENTS_PER_COMPACTION - 1
            ):
                level += 1
            levels[period] = level
            retained[period] = [
                segment for segment in segments if segment.level >= level
            ]
            to_compact[period] = [
                segment for segment in segments if segment.level < level
            ]
        df = df.select(*self.schema.names)
        if any(to_compact.values()):
            df = self.resolve(df.union(self._scan(to_compact)))
        self._write(self._gathered(df), retained, self._slots(), levels)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows of a materialized DataFrame whose key is not already in the table.

        Rows with the same key must share a date and bucket, as only matching buckets are checked.
        """
        existing_keys_df = self.read_buckets_of(df).select(*keys)
        self.append(materialize(df.join(existing_keys_df, list(keys), "left_anti")))

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Replace stored rows that match an update on `keys` and insert unmatched updates."""
        self.merge(
            updates_df,
            lambda stored, new: self._gathered(upsert_by_key(stored, new, keys)),
        )

    def merge(self, updates_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Overwrite the affected partitions with `merge_fn(stored rows, updates_df)`.

        The result must contain rows for every affected partition. It is written without a shuffle.
        """
        updates_df = materialize(updates_df.select(*self.schema.names))
        affected_segments = self._slots(self._periods_of(updates_df))
        merged_df = merge_fn(self.resolve(self._scan(affected_segments)), updates_df)
        self._write(merged_df, dict.fromkeys(affected_segments, []), self._slots())

    @property
    def _period(self) -> Column:
        return F.expr(PERIOD_KEY_EXPRS[self.period].format(self.date_column)).cast(
            "string"
        )

    def _periods_of(self, df: DataFrame) -> list[str]:
        return [period for (period,) in df.select(self._period).distinct().collect()]

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so small periods get one file each and large ones are split across tasks."""
        return df.withColumn("period", self._period).hint("rebalance", "period")

    def _manifest(self) -> dict:
        """Return the latest complete manifest.

        Versions alternate between two files, so a partial write leaves the previous one intact.
        """
        manifests = filter(
            None, (read_json(self.spark, self._manifest_path(n)) for n in (0, 1))
        )
        return max(
            manifests, key=lambda m: m["version"], default={"version": 0, "slots": {}}
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifest-{version % 2}.json"

    def _slots(self, periods: Iterable[str] | None = None) -> dict[str, list[Segment]]:
        entries = self._manifest()["slots"]
        selected = entries if periods is None else periods
        return {
            period: [Segment(*entry) for entry in entries.get(period, [])]
            for period in selected
        }

    def _scan(self, segments_by_period: dict[str, list[Segment]]) -> DataFrame:
        paths = [
            f"{self.path}/period={period}/slot={segment.number}"
            for period, segments in segments_by_period.items()
            for segment in segments
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(
        self,
        df: DataFrame,
        retained: dict[str, list[Segment]],
        others: dict[str, list[Segment]],
        levels: dict[str, int] | None = None,
    ) -> None:
        """Write a new segment per period in `retained` and commit it with the retained segments."""
        free_slots = {
            period: next(
                n for n in count() if n not in {segment.number for segment in segments}
            )
            for period, segments in self._slots(retained).items()
        }
        if free_slots:
            slot_col = F.from_json(F.lit(json.dumps(free_slots)), "map<string, int>")[
                self._period
            ]
            sort_cols = filter(None, (self.date_column, self.bucket_column))
            (
                df.select(
                    *self.schema.names,
                    self._period.alias("period"),
                    slot_col.alias("slot"),
                )
                .sortWithinPartitions("period", "slot", *sort_cols)
                .write.option("partitionOverwriteMode", "dynamic")
                .option("parquet.page.row.count.limit", ROWS_PER_PAGE)
                .parquet(self.path, mode="overwrite", partitionBy=["period", "slot"])
            )
        updated_segments = {
            period: [
                *retained[period],
                Segment(number, levels[period] if levels else MAX_COMPACTION_LEVEL),
            ]
            for period, number in free_slots.items()
        }
        version = self._manifest()["version"] + 1
        manifest = {"version": version, "slots": others | updated_segments}
        write_json(self.spark, self._manifest_path(version), manifest)
