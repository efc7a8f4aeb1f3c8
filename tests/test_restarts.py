"""Tests that stored tables reach the same state regardless of batching, crashes and restarts."""

import shutil
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainmood.execution import run_concurrently, materialize, create_small_df
from chainmood.plans import ingestion, ingestion_sql, live, live_sql
from chainmood.schema import DELIVERY_SCHEMA
from chainmood.sources.dated_table import SEGMENTS_PER_COMPACTION, DatePartitionedTable
from chainmood.sources.file_loads import FileLoadStore
from chainmood.sources.files import write_json
from chainmood.sources.tables import table_path
from chainmood.sources.vendor_files import CsvFiles
from chainmood.streaming.feed import read_feed
from chainmood.streaming.market import LatestQuotes, LiveRegimes, LiveSentiment
from chainmood.streaming.messages import FeedHealth, LargeTradeAlerts, QuoteIngest
from tests.markets import (
    HEADER,
    as_line,
    make_delivery,
    edge_case_files,
    edge_case_market,
    quote,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    physical_plan,
    write_files,
    write_tables,
)

STREAMING_JOBS = {
    "stream_quote_ingest": QuoteIngest,
    "stream_latest_quotes": LatestQuotes,
    "stream_feed_health": FeedHealth,
    "stream_large_trade_alerts": LargeTradeAlerts,
    "stream_daily_sentiment": LiveSentiment,
    "stream_regime_tagging": LiveRegimes,
}
PRICE_SCHEMA = "day date, price int"
JANUARY, FEBRUARY, MARCH = (date(2021, month, 1) for month in (1, 2, 3))


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


@pytest.fixture
def prices(spark, tmp_path):
    table = DatePartitionedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(PRICE_SCHEMA),
        "day",
        bucket_column="day",
    )
    table.replace(
        create_small_df(
            spark, [(JANUARY, 1), (FEBRUARY, 2), (date(2021, 2, 2), 3)], PRICE_SCHEMA
        )
    )
    return table


def test_upsert_writes_only_affected_partitions_once(spark, prices, tmp_path):
    existing_files = set(tmp_path.rglob("*.parquet"))
    prices.upsert(
        create_small_df(spark, [(FEBRUARY, 20), (MARCH, 4)], PRICE_SCHEMA), ["day"]
    )
    assert_same_rows(prices.read().select("price"), [[1], [20], [3], [4]])
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert sorted(path.parent.parent.name for path in new_files) == [
        "period=202102",
        "period=202103",
    ]


def test_readers_see_previous_snapshot_until_commit(spark, prices):
    def write_partial_manifest(_, path, manifest):
        write_json(spark, path, manifest)
        checksum_path = Path(path).with_name(f".{Path(path).name}.crc")
        checksum_path.unlink()
        Path(path).write_text(Path(path).read_text()[:20])
        raise Stopped

    updates_df = create_small_df(spark, [(FEBRUARY, 20), (MARCH, 4)], PRICE_SCHEMA)
    with mock.patch("chainmood.sources.dated_table.write_json", write_partial_manifest):
        with pytest.raises(Stopped):
            prices.upsert(updates_df, ["day"])
    assert_same_rows(prices.read().select("price"), [[1], [2], [3]])
    prices.upsert(updates_df, ["day"])
    assert_same_rows(prices.read().select("price"), [[1], [20], [3], [4]])


def test_append_new_skips_existing_keys(spark, prices):
    prices.append_new(
        materialize(create_small_df(spark, [(JANUARY, 9), (MARCH, 4)], PRICE_SCHEMA)),
        ["day"],
    )
    assert_same_rows(prices.read().select("price"), [[1], [2], [3], [4]])


def test_orphaned_task_files_from_failed_append_are_not_committed(
    spark, prices, tmp_path
):
    new_df = materialize(create_small_df(spark, [(MARCH, 4)], PRICE_SCHEMA))
    orphan_dir = (
        tmp_path / "_temporary/0/task_202101010000_0001_m_000000/period=202103/slot=0"
    )
    orphan_dir.mkdir(parents=True)
    pq.write_table(new_df.toArrow(), orphan_dir / "part-00000.parquet")
    prices.append_new(new_df, ["day"])
    assert_same_rows(prices.read().select("price"), [[1], [2], [3], [4]])


@pytest.mark.parametrize("job", ["quote_upsert", "daily_sentiment_refresh"])
def test_ingestion_handles_out_of_order_deliveries_and_restart(
    spark, runs, tmp_path, job
):
    market = edge_case_market()
    newest_first = sorted(
        market["quote_deliveries"], key=lambda row: row["sent_at"], reverse=True
    )

    def run_job(name, deliveries):
        data_dir = write_tables(
            tmp_path / name, **{**market, "quote_deliveries": deliveries}
        )
        return getattr(ingestion, job)(spark, data_dir, str(tmp_path / "store"))

    with mock.patch("chainmood.sources.dated_table.write_json", side_effect=Stopped):
        with pytest.raises(Stopped):
            run_job("stopped", newest_first[:150])
    run_job("newer", newest_first[:150])
    actual = run_job("older", newest_first[140:])
    assert_same_rows(actual, runs.sql(getattr(ingestion_sql, job.upper()), "odd"))


def test_files_are_loaded_exactly_once_across_restarts(spark, runs, tmp_path):
    files = {**edge_case_files(), "no_bytes.csv": []}
    input_dir = tmp_path / "inbox"
    store = FileLoadStore(spark, str(tmp_path / "resumable_file_load"))

    def write_and_load(count):
        return store.load(
            CsvFiles(spark, write_files(input_dir, dict(list(files.items())[:count])))
        )

    assert write_and_load(2) == 2
    committed_count = store.quotes().count()
    with mock.patch("chainmood.sources.file_loads.write_json", side_effect=Stopped):
        with pytest.raises(Stopped):
            write_and_load(4)
    assert store.quotes().count() == committed_count
    assert write_and_load(7) == 5
    assert write_and_load(7) == 0
    assert_same_rows(
        store.loaded_files().select("file_name"), [[name] for name in files]
    )
    assert_same_rows(
        ingestion.resumable_file_load(spark, str(input_dir), str(tmp_path)),
        runs.sql(ingestion_sql.RESUMABLE_FILE_LOAD, "odd"),
    )


def test_glob_characters_in_file_names_are_treated_literally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store = FileLoadStore(spark, str(tmp_path / "store"))
    names = ["q1.csv", "q[1].csv", "q*.csv", "it's.csv"]
    files = {
        name: [HEADER, as_line(quote(strike=float(i)))] for i, name in enumerate(names)
    }
    store.load(CsvFiles(spark, write_files(input_dir, {"q1.csv": files["q1.csv"]})))
    assert (
        store.load(CsvFiles(spark, write_files(input_dir, files)), files_per_load=2)
        == 3
    )
    assert_same_rows(store.quotes().select("strike", "file_name"), enumerate(names))


def test_already_loaded_files_are_not_opened(spark, tmp_path):
    files = CsvFiles(
        spark, write_files(tmp_path, dict.fromkeys(["old.csv", "new.csv"], [HEADER]))
    )
    (tmp_path / "old.csv").unlink()
    new_files = files.only(create_small_df(spark, [["new.csv"]], "file_name string"))
    assert_same_rows(new_files.lines(), [("new.csv", 1, HEADER)])


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_recovers_from_crash_between_write_and_checkpoint_commit(
    spark, runs, folders, tmp_path, job
):
    messages = edge_case_market()["quote_deliveries"]
    input_dir = tmp_path / "quote_deliveries.parquet"
    input_dir.mkdir()
    original_process = STREAMING_JOBS[job].process

    def process_then_crash(self, batch_df, batch_id):
        original_process(self, batch_df, batch_id)
        raise Stopped

    def run_job(name, deliveries, history):
        shutil.copy(table_path(folders[history], "option_quotes"), tmp_path)
        pq.write_table(
            make_arrow_table(deliveries, DELIVERY_SCHEMA), input_dir / f"{name}.parquet"
        )
        return getattr(live, job)(spark, str(tmp_path), str(tmp_path / "store"))

    with mock.patch.object(STREAMING_JOBS[job], "process", process_then_crash):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_job("first", messages[:170], history="odd")
    # Swap the historical data to verify that a resumed job reuses its initial fit.
    actual = run_job("second", messages[170:], history="flat")
    assert_same_rows(actual, runs.sql(getattr(live_sql, job.upper()), "odd"))


def test_every_message_is_stored_or_quarantined_exactly_once(spark, runs):
    ingest = QuoteIngest(spark, str(runs("stream_quote_ingest", "odd").output))
    actual = (
        ingest.result()
        .select("delivery_id")
        .union(ingest.quarantine().select("delivery_id"))
    )
    assert_same_rows(
        actual,
        {(row["delivery_id"],) for row in edge_case_market()["quote_deliveries"]},
    )


def make_single_day_quote_batch(batch_id):
    """Build ten new quotes for one expiry and minute, a late correction and a duplicate."""

    def make_message(n, strike, **overrides):
        expiry = date(2024, 1, 1) + timedelta(days=n)
        return {
            **make_delivery(100 * n + strike, n, expire_date=expiry, strike=strike),
            **overrides,
        }

    correction = make_message(
        batch_id, 0, expire_date=date(2024, 1, 1), p_volume=batch_id
    )
    return [
        *(make_message(batch_id, strike) for strike in range(1, 11)),
        correction,
        make_message(0, 1),
    ]


def test_rows_read_and_file_count_stay_bounded_across_batches(spark, tmp_path):
    batches = [make_single_day_quote_batch(batch_id) for batch_id in range(20)]
    job_factories = [
        QuoteIngest,
        LatestQuotes,
        FeedHealth,
        partial(LiveSentiment, size_threshold=40),
    ]
    original_read = DatePartitionedTable.read_buckets_of
    rows_read = []

    def read_and_count(table, lookup_df):
        stored_df = original_read(table, lookup_df)
        if "batched" in table.path:
            rows_read.append(stored_df.count())
        return stored_df

    def check_job(factory, job_dir):
        job = factory(spark, f"{job_dir}/batched")
        single_batch_job = factory(spark, f"{job_dir}/at_once")
        for batch_id, batch in enumerate(batches):
            job.process(
                make_dataframe(spark, batch, DELIVERY_SCHEMA).coalesce(1), batch_id
            )
        single_batch_job.process(
            make_dataframe(spark, sum(batches, []), DELIVERY_SCHEMA), 0
        )
        assert_same_rows(job.result(), single_batch_job.result())
        for table_dir in (job_dir / "batched").iterdir():
            assert (
                len(list(table_dir.rglob("*.parquet"))) <= SEGMENTS_PER_COMPACTION + 1
            )

    with mock.patch.object(DatePartitionedTable, "read_buckets_of", read_and_count):
        run_concurrently(
            spark,
            [
                partial(check_job, f, tmp_path / str(i))
                for i, f in enumerate(job_factories)
            ],
        )
    assert 0 < max(rows_read) <= 4 * len(batches[0])


def test_bucket_lookup_pushes_range_filter_down_to_parquet(spark, configure, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    columns = "id", f"DATE '{MARCH}' AS day", "timestamp(id div 60) AS t"
    df = spark.range(50_000).selectExpr(*columns)
    table = DatePartitionedTable(
        spark, str(tmp_path), df.schema, "day", bucket_column="t"
    )
    table.append(df)
    bucket_df = table.read_buckets_of(df.filter("id = 30000"))
    assert len(bucket_df.collect()) == 60
    assert "GreaterThanOrEqual(t," in physical_plan(bucket_df)


def test_jobs_handle_dates_beyond_year_9999(spark, tmp_path):
    # The mistyped year is synthetic test data.
    far_future_date = F.make_date(F.lit(20230), F.lit(2), F.lit(1))
    message_df = make_dataframe(spark, [make_delivery(1)], DELIVERY_SCHEMA)
    bad_date_df = message_df.withColumns(
        {"quote_date": far_future_date, "expire_date": far_future_date}
    )
    for job in LatestQuotes(spark, f"{tmp_path}/a"), LiveSentiment(
        spark, f"{tmp_path}/b", None
    ):
        job.process(bad_date_df, 0)
        assert_same_rows(job.result().select(F.year("quote_date")), [[20230]])


def test_latest_quotes_stream_ignores_late_correction_for_earlier_date(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = LatestQuotes(spark, str(tmp_path / "store"))
    input_dir.mkdir()
    cases = [
        (make_delivery(1, minute=0, day=date(2023, 2, 2)), 1),
        (make_delivery(2, minute=9, day=date(2023, 2, 1)), 1),
        (make_delivery(3, minute=0, day=date(2023, 2, 2)), 3),
    ]
    query = job.start(
        read_feed(spark, str(input_dir), files_per_batch=1), every="100 milliseconds"
    )
    try:
        for message, expected_id in cases:
            pq.write_table(
                make_arrow_table([message], DELIVERY_SCHEMA), tmp_path / "arriving"
            )
            (tmp_path / "arriving").rename(
                input_dir / f"{message['delivery_id']}.parquet"
            )
            query.processAllAvailable()
            assert_same_rows(job.result().select("delivery_id"), [[expected_id]])
    finally:
        query.stop()
