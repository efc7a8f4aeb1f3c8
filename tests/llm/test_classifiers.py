"""Tests for the trained classifiers on held-out rows. All texts, slurs and URLs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chainmood.execution import create_small_df
from chainmood.llm.arrays import HashSet
from chainmood.llm.language_id import identify_language, train_language_filters
from chainmood.llm.quality_classifier import score_quality, train_quality_model
from chainmood.llm.toxicity import (
    WordCounts,
    predict_out_of_fold,
    score_toxicity,
    train_toxicity_chain,
)
from chainmood.llm.training import sample_labelled_texts
from chainmood.llm.url_filter import (
    URL_RULES,
    UrlModel,
    UrlRule,
    filter_urls,
    train_url_model,
)
from chainmood.llm.words import Words
from tests.llm.corpora import documents, prose, text_of
from tests.support import assert_same_rows, physical_plan, find_slow_operators


def test_sample_returns_distinct_untruncated_texts_within_row_and_byte_limits(spark):
    rows = [(n, f"text {n % 40:05}") for n in range(120)] + [
        (200, "x" * 999),
        (201, None),
    ]
    label_rows = (
        [(n, 1) for n in range(300)]
        + [(n, 0) for n in (0, 40, 80)]
        + [(None, 1), (1, None)]
    )
    labels = create_small_df(spark, label_rows, "doc_id long, good int")

    def sample(max_rows, max_bytes, partitions=1):
        docs = documents(spark, rows * 2, partitions=partitions)
        sampled_df = sample_labelled_texts(docs, labels, ["good"], max_rows, max_bytes)
        return sorted(row.text for row in sampled_df.collect())

    assert sample(100, 500) == [f"text {n:05}" for n in range(1, 40)]
    assert sample(7, 500) == sample(100, 79, partitions=3)


def test_subword_embeddings_detect_low_quality_text_with_unseen_words(spark):
    styles = [str, str, str, str.upper, "{}$$$".format, "{0} {0}".format]
    rows = [
        (n, text_of(map(styles[n % 6], prose(n, 60))), int(n % 6 < 3))
        for n in range(900)
    ]
    docs = documents(spark, rows, ", quality int")
    model = train_quality_model(docs.where("doc_id < 700"), docs)
    scored = score_quality(docs.where("doc_id >= 700"), model).toPandas()
    assert (scored.predicted == scored.quality).mean() >= 0.98
    assert model.embeddings.any()


def abusive_corpus(spark):
    rows = []
    for n in range(900):
        rng = random.Random(n)
        is_insult = n % 5 == 0
        is_threat = n % 7 == 0
        words = prose(n, rng.choice([30, 100, 300]))
        words += rng.choices(["Grunk!", "snarg,", "blorf"], k=3 * is_insult)
        words += rng.choices(["smite", "SQUASH"], k=3 * is_threat)
        rows.append(
            (
                n,
                text_of(words),
                int(is_insult),
                int(is_threat),
                int(is_insult or is_threat),
            )
        )
    return documents(spark, rows, ", insult int, threat int, toxic int")


def test_classifier_chain_predicts_each_category_using_earlier_predictions(spark):
    docs = abusive_corpus(spark)
    categories = ["insult", "threat", "toxic"]
    chain = train_toxicity_chain(docs.where("doc_id < 600"), docs, categories)
    scored = score_toxicity(docs.where("doc_id >= 600"), chain).toPandas()
    for category in categories:
        assert ((scored[f"{category}_score"] > 0.5) == scored[category]).mean() >= 0.99
    assert (scored.is_toxic == scored.toxic).mean() >= 0.99
    assert (chain.links["toxic"].weights[-3:-1] > 0.5).all()


def test_cue_words_split_overall_label_into_categories(spark):
    docs = abusive_corpus(spark)
    chain = train_toxicity_chain(
        docs, docs, cue_words={"threat": ["smite", "squash"], "none": []}
    )
    scores = chain.predict(
        pa.array(["smite and squash, smite", "grunk snarg blorf", "ba de fi"])
    )
    assert (scores > 0.5).tolist() == [
        [True, False, True],
        [False, False, True],
        [False] * 3,
    ]


def test_detects_unseen_slur_variant_by_stem(spark):
    rows = [
        (n, text_of(prose(n, 40), [f"snargle{n}"] * (n % 5 == 0)), int(n % 5 == 0))
        for n in range(200)
    ]
    docs = documents(spark, rows, ", toxic int")
    texts = pa.array(["you Snarglewort", None, "a snarling dog", "", "snargle"])
    flagged = train_toxicity_chain(docs, docs).predict(texts)[:, 0] > 0.5
    assert flagged.tolist() == [True, False, False, False, True]


def test_out_of_fold_predictions_have_no_label_leakage():
    hashes = Words(pa.array(["grunk" if n % 3 else "calm" for n in range(90)])).hashes()
    word_counts = WordCounts.of([hashes], HashSet(hashes.values))
    labels = np.arange(90) % 3 > 0
    in_first_fold = np.arange(90) % 4 == 0
    before = predict_out_of_fold(word_counts, np.empty((90, 0)), labels, folds=4)
    after = predict_out_of_fold(
        word_counts, np.empty((90, 0)), labels ^ in_first_fold, folds=4
    )
    assert list(before == after) == list(in_first_fold)


def test_url_rule_matching_and_precedence(spark):
    cases = {
        "HTTP://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", "block"),
        "https://Éx.org?next=/a": ("Éx.org", "", None, "allow"),
        "https://a.org:80/": ("a.org:80", "/", None, "allow"),
        "https://telecom/de/": ("telecom", "/de/", None, "allow"),
        "https://tie.net/": ("tie.net", "/", "tie.net/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES,
        UrlRule("allow", "tie.net", "/"),
        UrlRule("block", "tie.net", "/"),
    ]
    urls_df = create_small_df(
        spark, [(url, 1, 2) for url in cases], "url string, Host int, verdict int"
    )
    verdicts_df = filter_urls(urls_df, rules, UrlModel((0.0,), 0.0))
    assert_same_rows(
        verdicts_df, [(url, *expected, 0.5) for url, expected in cases.items()]
    )


def test_url_model_classifies_unseen_hosts_without_python_udfs_or_shuffle(spark):
    def make_url(n):
        site, page = prose(n, 2)
        return f"https://{site}{['', '', '-casino', 'pills'][n % 4]}.example/{page}/{n}"

    rows = [(make_url(n), n % 4 >= 2) for n in range(500)]
    train_rows = [*rows[:300], (None, True), (make_url(0), None)]
    model = train_url_model(
        create_small_df(spark, train_rows, "url string, blocked boolean")
    )
    holdout_rows = [*rows[300:], (make_url(2) + "".join(prose(0, 30_000)), True)]
    verdicts_df = filter_urls(
        create_small_df(spark, holdout_rows, "url string, blocked boolean"), [], model
    )
    assert all(row.blocked == (row.verdict == "block") for row in verdicts_df.collect())
    assert not find_slow_operators([physical_plan(verdicts_df)])
    assert "Exchange" not in physical_plan(verdicts_df)


def multilingual_corpus(spark):
    """Build a corpus with per-language syllables, some foreign quotes and a few wrong labels."""
    rng = random.Random(4)
    letters = "aeioubdfgklmnprst"
    syllables = [
        ["".join(rng.choices(letters, k=2)) for _ in range(12)] for _ in range(10)
    ]
    rows = []
    for n in range(1200):
        quoted_words = prose(n, 8 * (n % 100 < 10), syllables[(n + 1) % 10])
        label = None if n % 97 == 0 else f"l{(n + (n % 89 == 0)) % 10}"
        rows.append((n, text_of(prose(n, 30, syllables[n % 10]), quoted_words), label))
    return documents(spark, rows, ", lang string")


def test_identifies_more_languages_than_fit_in_one_mask_byte(spark):
    docs = multilingual_corpus(spark)
    filters = train_language_filters(docs.where("doc_id < 900"))
    predictions = identify_language(docs.where("doc_id >= 900"), filters).collect()
    assert [row.lang_pred for row in predictions] == [
        f"l{row.doc_id % 10}" for row in predictions
    ]
    edge_case_df = identify_language(
        documents(spark, enumerate([None, "", "12 ²³ … \u0301", "ж"])), filters
    )
    *non_alphabetic, unseen_script = [row[2:] for row in sorted(edge_case_df.collect())]
    assert non_alphabetic == [("und", 0.0)] * 3
    assert unseen_script[0] in filters.languages


def test_coverage_corrects_for_false_positives_in_saturated_filters(spark):
    filters = train_language_filters(multilingual_corpus(spark), slot_bits=10)
    foreign_text = "".join(
        random.Random(5).choices([" ", *map(chr, range(0x4E00, 0x4F00))], k=30_000)
    )
    assert filters.false_positive_rates.min() > 0.3
    assert np.abs(filters.coverage(pa.array([foreign_text]))).max() < 0.1


def test_language_count_is_limited_only_by_max_filter_bytes(spark):
    rows = [
        (n, "".join(chr(0x4E00 + 9 * n + k) for k in range(9)), f"l{n}")
        for n in range(300)
    ]
    docs = documents(spark, rows, ", lang string")
    predictions = identify_language(
        docs, train_language_filters(docs, slot_bits=12)
    ).collect()
    assert [row.lang_pred for row in sorted(predictions)] == [lang for *_, lang in rows]
    with pytest.raises(ValueError, match="max_filter_bytes"):
        train_language_filters(docs, slot_bits=12, max_filter_bytes=299 * 2**12 // 8)
