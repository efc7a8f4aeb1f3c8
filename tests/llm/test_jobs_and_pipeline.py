"""Tests for the corpus jobs on sample tables and for the pipeline on a synthetic dirty corpus."""

import hashlib
import json
import zlib
from functools import partial

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.errors import PySparkException

import corpus_pipeline
from chainmood import cli
from chainmood.execution import run_concurrently, create_small_df
from chainmood.llm import jobs, jobs_sql
from chainmood.sources.tables import table_path
from tests.llm import plain
from tests.llm.corpora import documents, prose, text_of
from tests.support import assert_same_rows

JOBS = [
    *(jobs.quality_verdicts, jobs.repeated_passage_removal, jobs.document_tokens),
    *(jobs.quality_scores, jobs.secret_findings, jobs.near_duplicates),
    *(jobs.toxicity_scores, jobs.benchmark_leaks, jobs.document_languages),
]


@pytest.fixture(scope="module")
def results(spark, folders):
    def run_job(job):
        return job(spark, folders["sample"]).toArrow().sort_by("doc_id")

    return dict(
        zip(JOBS, run_concurrently(spark, [partial(run_job, job) for job in JOBS]))
    )


@pytest.fixture(scope="module")
def beside_input(results, folders):
    """Return a function that joins a job's output to the input documents and labels."""
    docs = pd.read_parquet(table_path(folders["sample"], "documents"))
    labels = pd.read_parquet(table_path(folders["sample"], "labels"))
    assert all(
        table["doc_id"].to_pylist() == sorted(docs.doc_id) for table in results.values()
    )
    return lambda job: results[job].to_pandas().merge(docs).merge(labels, how="left")


@pytest.mark.parametrize(
    ("job", "query"),
    [
        pytest.param(jobs.quality_verdicts, jobs_sql.QUALITY_COUNTS, id="counts"),
        pytest.param(
            jobs.repeated_passage_removal, jobs_sql.REPEATED_PASSAGE_REMOVAL, id="runs"
        ),
    ],
)
def test_job_matches_reference_sql(results, folders, job, query):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(folders["sample"], "documents")).create_view(
            "documents"
        )
        expected = pa.table(conn.sql(query))
    assert_same_rows(results[job].select(expected.column_names), expected)


def test_quality_rules_keep_high_quality_documents(beside_input):
    passed = beside_input(jobs.quality_verdicts).query("not base_failed")
    assert passed.query("quality == 1").kept.mean() >= 0.98
    assert (
        passed.dropna(subset="false_rejection_bound").query("quality == 0").kept.mean()
        <= 0.2
    )


def test_token_ids_match_sentencepiece(beside_input, model_path):
    rows = beside_input(jobs.document_tokens)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    assert list(map(list, rows.token_ids)) == reference_tokenizer.encode(
        list(rows.text)
    )
    assert rows.round_trip.all()


def test_quality_classifier_accuracy_on_held_out_documents(beside_input):
    rows = beside_input(jobs.quality_scores)
    assert list(rows.held_out) == [zlib.crc32(b"%d" % n) % 5 == 0 for n in rows.doc_id]
    assert list(rows.predicted) == list(rows.score >= 0.3)
    holdout_rows = rows[rows.held_out].dropna(subset="quality")
    assert (holdout_rows.predicted == holdout_rows.quality).mean() >= 0.95


def test_language_id_accuracy_on_held_out_documents(beside_input):
    rows = beside_input(jobs.document_languages)
    assert list(rows.held_out) == [zlib.crc32(b"%d" % n) % 4 == 2 for n in rows.doc_id]
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.98


def test_secret_digests_match_reference(beside_input):
    rows = beside_input(jobs.secret_findings)
    for row in rows.itertuples():
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in plain.find_pattern_secrets(row.text)
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert (row.n_assign, row.n_hex) == (
            serialized.count("assign"),
            serialized.count("hex"),
        )
    assert rows.n_assign.sum() > 0


def test_near_duplicates_use_min_doc_id_as_component_id(beside_input):
    rows = beside_input(jobs.near_duplicates)
    assert list(rows.fingerprint[:40]) == [
        f"{plain.simhash(text):016x}" for text in rows.text[:40]
    ]
    fingerprints = [int(hex_digits, 16) for hex_digits in rows.fingerprint]
    group_by_fp = {
        fp: n
        for n, group in enumerate(plain.hamming_components(fingerprints, 4))
        for fp in group
    }
    min_doc_ids = rows.doc_id.groupby(
        [group_by_fp[fp] for fp in fingerprints]
    ).transform("min")
    assert list(rows.component_id) == list(min_doc_ids)


def test_flags_toxic_documents_with_few_false_positives(beside_input):
    flag_rates = beside_input(jobs.toxicity_scores).groupby("toxic").is_toxic.mean()
    assert flag_rates[0] <= 0.01
    assert flag_rates[1] >= 0.5


def test_flags_documents_containing_benchmark_items(beside_input, folders):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = pd.read_parquet(table_path(folders["sample"], "benchmark")).text.map(
        normalize
    )
    rows = beside_input(jobs.benchmark_leaks)
    contains_item = [
        any(item in text for item in items) for text in rows.text.map(normalize)
    ]
    assert any(contains_item)
    assert list(rows.contaminated) == contains_item


def test_cli_classifies_pages_using_labelled_urls(spark, tmp_path):
    urls = [
        f"https://{site}.example/{page}"
        for page in range(20)
        for site in ("news", "casino")
    ]
    pages = pd.DataFrame(
        {"page_id": range(40), "url": urls, "blocked": [False, True] * 20}
    )
    pages[:30].to_parquet(table_path(tmp_path, "url_labels"))
    pages[30:].to_parquet(table_path(tmp_path, "pages"))
    cli.main(
        ["url_verdicts", str(tmp_path), "--save", f"{tmp_path}/out"], modules=[jobs]
    )
    verdicts_df = spark.read.parquet(f"{tmp_path}/out").select("page_id", "verdict")
    assert_same_rows(verdicts_df, zip(range(30, 40), ["allow", "block"] * 5))


def write_corpus(spark, corpus_dir, rows, benchmark_items):
    extra_schema = (
        ", lang string, source string, n_chars long, kept string, secrets string"
    )
    doc_rows = [
        (doc_id, text, None, None, len(text or ""), "mine", "mine")
        for doc_id, text in rows
    ]
    tables = {
        "documents": documents(spark, doc_rows, extra_schema),
        "labels": create_small_df(spark, [], "doc_id long, quality int"),
        "benchmark": create_small_df(
            spark, list(enumerate(benchmark_items)), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(corpus_dir), name))
    return tables["documents"]


def test_each_stage_removes_only_its_targeted_content(spark, tmp_path, model_path):
    clean = text_of(prose(1, 900))
    item = text_of(prose(2, 30))
    prefix = text_of(prose(3, 40))
    rows = [
        (1, clean),
        (1, clean),
        (2, f"{clean} more"),
        (3, None),
        (4, ""),
        (5, "spam " * 90),
    ]
    rows += [
        (6, f"{text_of(prose(4, 99))} {item}"),
        (7, f"{prefix} password: hunter22"),
    ]
    rows += [(None, text_of(prose(5, 50)))]
    docs = write_corpus(spark, tmp_path, rows, [item])
    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    expected_ids_by_stage = [
        [1, 1, 2, 6, 7, None],
        [1, 6, 7, None],
        [1, 7, None],
        [1, 7, None],
    ]
    for (name, _), ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.dtypes == docs.dtypes
        expected = [(doc_id, "mine", "mine") for doc_id in ids]
        assert_same_rows(stage_df.select("doc_id", "kept", "secrets"), expected)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected_docs = [rows[0], (7, f"{prefix} [SECRET]"), rows[-1]]
    assert_same_rows(
        result_df.select("doc_id", "n_chars", "token_ids"),
        [
            (doc_id, len(text), reference_tokenizer.encode(text))
            for doc_id, text in expected_docs
        ],
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "token_ids")
        .collect()
        == []
    )


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    write_corpus(spark, tmp_path, [(n, "text") for n in range(5)], [])
    output_dir, started_stages = tmp_path / "out", []

    def run_pipeline(corpus_dir=tmp_path, **stage_filters):
        def run_stage(name, spark, docs, sf_dir):
            started_stages.append(name)
            return docs.where(stage_filters[name])

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(n, partial(run_stage, n)) for n in stage_filters],
        )
        return corpus_pipeline.run(spark, str(corpus_dir), str(output_dir))

    with pytest.raises(PySparkException, match="stopped"):
        run_pipeline(
            first="doc_id > 0", second="assert_true(doc_id < 4, 'stopped') IS NULL"
        )
    spark.range(9).toDF("doc_id").write.parquet(f"{output_dir}/second", mode="append")
    result_df = run_pipeline(first="doc_id > 0", second="doc_id < 4")

    assert started_stages == ["first", "second", "second"]
    assert_same_rows(result_df.select("doc_id"), [[1], [2], [3]])
    manifest = json.loads((output_dir / "second.json").read_text())
    assert manifest == {"folder": "second-2", "documents": 3}
    write_corpus(spark, tmp_path / "other", [], [])
    with pytest.raises(ValueError, match="another corpus"):
        run_pipeline(tmp_path / "other", first="doc_id > 0")
