"""Tests that every operator handles nulls, duplicates, column name collisions and empty tables."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from chainmood.execution import run_concurrently, create_small_df
from chainmood.llm.decontamination import mark_contaminated
from chainmood.llm.inputs import load_piece_model
from chainmood.llm.language_id import identify_language, train_language_filters
from chainmood.llm.quality_classifier import score_quality, train_quality_model
from chainmood.llm.quality_rules import compute_quality_metrics, quality_rules
from chainmood.llm.secret_scan import scan_secrets
from chainmood.llm.simhash import drop_near_duplicates, fingerprint
from chainmood.llm.substring_dedup import remove_repeated_passages
from chainmood.llm.tokenizing import encode
from chainmood.llm.toxicity import CUE_WORDS, score_toxicity, train_toxicity_chain
from chainmood.llm.url_filter import URL_RULES, filter_urls, train_url_model
from tests.llm.corpora import documents, edge_case_rows
from tests.support import assert_same_rows

OPERATORS = {
    "quality rules": lambda docs: quality_rules(docs, docs),
    "substrings": remove_repeated_passages,
    "tokens": lambda docs: encode(docs, load_piece_model()),
    "quality model": lambda docs: score_quality(docs, train_quality_model(docs, docs)),
    "secrets": scan_secrets,
    "fingerprints": fingerprint,
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_chain(docs, docs, cue_words=CUE_WORDS)
    ),
    "leaks": lambda docs: mark_contaminated(
        docs, docs.filter("length(text) < 500 OR text IS NULL")
    ),
    "urls": lambda docs: filter_urls(docs, URL_RULES, train_url_model(docs)),
    "languages": lambda docs: identify_language(docs, train_language_filters(docs)),
}
INTERNAL_COLUMN_NAMES = [
    "key",
    "spans",
    "stratum",
    "slack",
    "copy",
    "size",
    "_0",
    "a.b`c",
]
OUTPUT_COLUMN_NAMES = [
    "Score",
    "n_words",
    "kept",
    "fingerprint",
    "secrets",
    "rule",
    "text_hash",
]


@pytest.fixture(scope="module")
def odd_table(spark):
    nullable_label = F.expr("IF(doc_id % 5 = 0, NULL, pmod(doc_id, 2))")
    input_cols = dict.fromkeys(
        ["quality", "toxic", "blocked", "item_id"], nullable_label
    )
    input_cols |= {
        "lang": nullable_label.cast("string"),
        "url": F.expr("'x://' || left(text, 99)"),
    }
    colliding_cols = [
        F.lit("mine").alias(name)
        for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    ]
    return (
        documents(spark, edge_case_rows())
        .withColumns(input_cols)
        .select("*", *colliding_cols)
    )


@pytest.fixture(scope="module")
def results(spark, odd_table):
    def run_operator(operator):
        return [
            operator(df).toArrow()
            for df in (odd_table, odd_table.filter("doc_id = 999"))
        ]

    tables = run_concurrently(
        spark, [partial(run_operator, op) for op in OPERATORS.values()]
    )
    return dict(zip(OPERATORS, tables))


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_passthrough_columns(results, odd_table, name):
    result = results[name][0]
    passthrough_cols = ["doc_id", "text", *INTERNAL_COLUMN_NAMES]
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    assert_same_rows(
        result.select(passthrough_cols), odd_table.toArrow().select(passthrough_cols)
    )
    for column in result.column_names:
        if column.endswith("score") and name != "leaks":
            assert all(0 <= score <= 1 for score in result[column].to_pylist())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_produces_same_column_types(results, name):
    edge_case_result, empty_result = results[name]
    assert (len(empty_result), empty_result.schema.types) == (
        0,
        edge_case_result.schema.types,
    )


def test_drop_near_duplicates_handles_empty_input(odd_table):
    assert drop_near_duplicates(odd_table.filter("doc_id = 999")).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_utf8_df = create_small_df(
        spark, [(1, b"a \xff b")], "doc_id long, text binary"
    )
    metrics_df = compute_quality_metrics(
        invalid_utf8_df.withColumn("text", F.col("text").cast("string"))
    )
    assert_same_rows(metrics_df.select("text", "n_words"), [("a \ufffd b", 3)])
