"""Test vendor CSV ingestion, exports and quarantine output."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from chainmood.cli import discover_jobs
from chainmood.execution import get_checkpoint_dir, create_small_df
from chainmood.plans import (
    indicators_sql,
    ingestion,
    ingestion_sql,
    quality,
    quality_sql,
)
from chainmood.plans.indicators import phase_quotes_extract
from chainmood.schema import LINE_SCHEMA, QUOTE_COLUMNS, SENTIMENT_COLUMNS
from chainmood.sources.exports import read_export, write_csv, write_sample
from chainmood.sources.tables import replace_table
from chainmood.sources.vendor_files import CsvFiles, LineTable
from tests.markets import (
    HEADER,
    SKEWED_DATE,
    as_line,
    numbered,
    edge_case_files,
    edge_case_market,
    quote,
)
from tests.support import assert_same_rows, make_dataframe, read_csv_folder, write_files


@pytest.fixture(scope="module")
def csv_folder(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("vendor"), edge_case_files())


def test_malformed_field_does_not_affect_other_fields(spark):
    # The malformed fields are synthetic.
    cases = [
        ("dte", " +5. ", 5.0),
        ("dte", "-.5e1", -5.0),
        *[
            ("dte", text, None)
            for text in ("", "zz", "NaN", "1e999", "1d", "0x1p3", "\t5", "５")
        ],
        ("quote_unixtime", " -12", -12),
        *[("quote_unixtime", text, None) for text in ("1.0", "9223372036854775808")],
        ("expire_date", "2020-02-29", date(2020, 2, 29)),
        *[
            ("expire_date", text, None)
            for text in ("2021-02-29", "2021-2-3", "2021-02-03 16:00")
        ],
        ("c_size", '  "É x 4 ', '"É x 4'),
        ("c_size", "  ", None),
    ]
    lines = [as_line(quote(**{name: text})) for name, text, _ in cases]
    source = LineTable(
        make_dataframe(spark, numbered({"f": [HEADER, *lines]}), LINE_SCHEMA)
    )
    expected = [quote(**{name: value}) for name, _, value in cases]
    assert_same_rows(
        source.quotes(), [("f", *map(row.get, QUOTE_COLUMNS)) for row in expected]
    )


def test_csv_ingestion_matches_archived_lines(spark, runs, csv_folder, configure):
    configure({"spark.sql.files.maxPartitionBytes": "50k"})
    expected = runs.sql(ingestion_sql.INGEST_QUOTE_FILES, "odd")
    assert_same_rows(ingestion.ingest_quote_files(spark, csv_folder), expected)


def test_csv_validation_matches_archived_lines(spark, runs, csv_folder):
    expected = runs.sql(quality_sql.QUOTE_FILE_VALIDATION, "odd")
    assert_same_rows(quality.quote_file_validation(spark, csv_folder), expected)


def test_line_numbers_continue_across_file_splits(spark, csv_folder, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "30k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    expected = [line.values() for line in numbered(edge_case_files())]
    assert_same_rows(CsvFiles(spark, csv_folder).lines(), expected)


def test_csv_reader_skips_only_first_line_and_blank_lines(spark, tmp_path):
    # The malformed lines are synthetic.
    first = as_line(quote(strike=1.0))
    second = as_line(quote(strike=2.0))
    lines = ["", first, "\t", "  ", second + "," * 1_100_000]
    quotes_df = CsvFiles(spark, write_files(tmp_path, {"q.csv": lines})).quotes()
    assert_same_rows(quotes_df.select("strike"), [[1.0], [None], [2.0]])


def test_validation_reports_empty_and_hidden_files_and_leaves_no_temp_files(
    spark, tmp_path, caplog
):
    valid_lines = [HEADER, as_line(quote())]
    input_dir = write_files(
        tmp_path / "in", {"q.csv": valid_lines, "empty.csv": [], "_q.csv": valid_lines}
    )
    files_before = set(Path(get_checkpoint_dir(spark)).rglob("*.parquet"))
    report_df = quality.quote_file_validation(spark, input_dir, str(tmp_path))
    assert_same_rows(
        report_df.select("file_name", "header_ok", "data_lines"),
        [("q.csv", True, 1), ("empty.csv", False, 0), ("_q.csv", False, 0)],
    )
    assert "_q.csv" in caplog.text
    assert set(Path(get_checkpoint_dir(spark)).rglob("*.parquet")) <= files_before


def test_line_numbering_fails_if_splits_change_between_scans(
    spark, csv_folder, configure
):
    lines_df = CsvFiles(spark, csv_folder).lines()
    configure({"spark.sql.files.maxPartitionBytes": "30k"})
    with pytest.raises(PySparkException, match="between two scans"):
        lines_df.collect()


def test_write_sample_merges_partitions_into_one_file_with_one_header(spark, tmp_path):
    write_sample(spark.range(0, 100, numPartitions=5), str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text().split() == ["id", *map(str, range(100))]


def test_ingestion_rejects_non_vendor_tables(spark, runs):
    with pytest.raises(FileNotFoundError, match="quote_lines"):
        ingestion.ingest_quote_files(spark, str(runs("clean_quotes", "odd").output))


def test_malformed_lines_are_quarantined_with_file_name_and_line_number(runs):
    run = runs("quote_file_validation", "odd")
    quarantine = pq.read_table(run.output).to_pandas()
    files = edge_case_files()
    for line in quarantine.itertuples():
        assert line.line_text == files[line.file_name][line.line_no - 1]
    for error_type in ("short", "long", "unreadable"):
        assert quarantine[error_type].sum() == run.rows[f"{error_type}_lines"].sum() > 0


def test_every_raw_quote_is_clean_or_quarantined(runs):
    quarantine = pq.read_table(runs("cleaning_audit", "odd").output)
    assert quarantine.column_names == [*QUOTE_COLUMNS, "verdict"]
    assert len(quarantine) + len(runs("clean_quotes", "odd").table) == len(
        edge_case_market()["option_quotes"]
    )


def test_downstream_jobs_read_stored_clean_quotes(spark, runs, folders, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's to replace")
    for _ in range(2):
        ingestion.clean_quotes(spark, folders["odd"], str(tmp_path))
    with pytest.raises(ValueError, match="own input"):
        ingestion.clean_quotes(spark, f"file:{tmp_path}/clean_quotes/", str(tmp_path))
    expected = runs.sql(indicators_sql.PHASE_QUOTES_EXTRACT, "odd")
    assert_same_rows(phase_quotes_extract(spark, f"{tmp_path}/clean_quotes"), expected)
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    "job",
    [
        "phase_summary",
        "pca_projection",
        "high_vol_drawdowns",
        "stress_logistic_predictions",
    ],
)
def test_stored_summary_gives_same_results_as_raw_quotes(spark, runs, job):
    summary_dir = str(runs("daily_summary", "odd").output)
    assert_same_rows(discover_jobs()[job](spark, summary_dir), runs(job, "odd").table)


def test_export_overwrites_previous_output(spark, tmp_path):
    write_csv(spark.range(100).repartition(4), str(tmp_path))
    df = create_small_df(
        spark, [(date(2020, 1, 2), 0.1 + 0.2), (None, 1e-300)], "d date, x double"
    )
    export = write_csv(df, str(tmp_path))
    assert_same_rows(read_export(spark, *export), df, tolerance=0)
    assert read_export(spark, export.path).dtypes == df.dtypes


@pytest.mark.parametrize("write", [write_csv, write_sample, replace_table])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, write):
    notes = tmp_path / "notes.txt"
    notes.write_text("mine")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError, match="no job wrote"):
            write(spark.range(3), str(path))
    assert list(tmp_path.iterdir()) == [notes]
    assert notes.read_text() == "mine"


def test_replace_table_overwrites_partial_output(spark, tmp_path):
    write_files(tmp_path / "_temporary" / "0", {"part-00001.parquet": ["cut short"]})
    write_files(tmp_path / "year=2020", {"part-00000.parquet": ["cut short"]})
    assert_same_rows(replace_table(spark.range(2), str(tmp_path)), [[0], [1]])


def test_daily_sentiment_is_exported_in_date_order(runs):
    run = runs("daily_sentiment", "odd")
    exported_rows = read_csv_folder(run.output)
    assert tuple(exported_rows[0]) == SENTIMENT_COLUMNS
    assert [row["quote_date"] for row in exported_rows] == sorted(
        map(str, run.rows.quote_date)
    )


def test_skewed_date_is_split_across_files_in_date_order(
    spark, folders, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    extract_df = phase_quotes_extract(spark, folders["odd"], str(tmp_path), "Pandemic")
    output_dir = tmp_path / "phase_quotes_extract"
    dates = [row["quote_date"] for row in read_csv_folder(output_dir)]
    assert dates == sorted(str(row.quote_date) for row in extract_df.collect())
    assert (
        sum(
            f"\n{SKEWED_DATE}," in path.read_text() for path in output_dir.glob("*.csv")
        )
        > 2
    )


def test_enriched_export_preserves_special_characters(runs):
    run = runs("enriched_quotes_export", "odd")
    exported_rows = read_csv_folder(run.output)
    assert list(exported_rows[0]) == run.table.column_names
    assert sorted(row["c_size"] for row in exported_rows) == sorted(
        run.rows.c_size.fillna("")
    )


@pytest.mark.parametrize("market", ["sample", "odd", "flat", "empty"])
def test_reload_profile_matches_source_columns_and_missing_counts(runs, market):
    enriched = runs.sql(indicators_sql.ENRICHED_QUOTES_EXPORT, market)
    expected = []
    for position, name in enumerate(enriched.column_names, start=1):
        non_blank = [
            value
            for value in enriched[name].drop_null().to_pylist()
            if str(value).strip()
        ]
        inferred_type = "other"
        if non_blank and all(isinstance(value, date) for value in non_blank):
            inferred_type = "date"
        elif non_blank and all(
            not isinstance(value, str) or value.isdigit() for value in non_blank
        ):
            inferred_type = "number"
        expected.append(
            (
                name,
                position,
                inferred_type,
                len(enriched),
                len(enriched) - len(non_blank),
            )
        )
    assert_same_rows(runs("enriched_reload_profile", market).table, expected)
