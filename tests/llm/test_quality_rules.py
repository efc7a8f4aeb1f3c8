"""The counts behind the quality rules, and the guarantee on their cutoffs."""

import math

import numpy as np
import pytest

from chainmood.execution import materialize, create_small_df
from chainmood.llm.quality_rules import (
    calibrate_cutoffs,
    apply_quality_rules,
    compute_quality_metrics,
)
from chainmood.llm.risk_control import (
    binomial_cdf,
    certify_min_slack,
    clopper_pearson_upper_bound,
)
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows, prose, text_of
from tests.support import assert_same_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_metrics_match_reference_for_edge_cases_and_base_thresholds(spark):
    phrase = prose("run", 9)
    boundary_cases = [
        prose(1, 19),
        prose(1, 20),
        phrase + prose(2, 42) + phrase,
        phrase + prose(2, 41) + phrase,
    ]
    rows = [
        *edge_case_rows(),
        *((200 + n, text_of(words)) for n, words in enumerate(boundary_cases)),
    ]
    expected = [(doc_id, *plain.quality_counts(text)) for doc_id, text in rows]
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    assert_same_rows(
        compute_quality_metrics(documents(spark, rows)).select(
            "doc_id", *COUNT_COLUMNS
        ),
        expected,
    )


def test_binomial_cdf_and_upper_bound_match_exact_values():
    pmf = [math.comb(40, k) * 0.3**k * 0.7 ** (40 - k) for k in range(41)]
    assert binomial_cdf(40, 40, 0.3) == pytest.approx(np.cumsum(pmf))
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert binomial_cdf(50_000, 10**6, 0.05)[-1] == pytest.approx(0.5, abs=0.002)


def test_certifying_five_percent_rate_requires_59_error_free_examples():
    assert certify_min_slack(np.array([58]), max_rate=0.05, risk=0.05) is None
    assert certify_min_slack(np.array([59]), max_rate=0.05, risk=0.05)[:2] == (0, 0)


def test_certified_slack_violation_rate_stays_within_risk():
    probabilities = np.array([0.9, 0.03, 0.019, 0.011, 0.02, 0.02])
    true_rates = 1 - probabilities.cumsum()
    holdouts = np.random.default_rng(0).multinomial(400, probabilities, size=600)
    slacks = np.array(
        [
            certify_min_slack(counts, max_rate=0.05, risk=0.1).slack
            for counts in holdouts
        ]
    )
    assert 0 < np.mean(true_rates[slacks] > 0.05) <= 0.1
    assert np.mean(slacks < 5) > 0.8


@pytest.fixture(scope="module")
def calibrated(spark):
    """Return the per-stratum calibration and the verdicts for a synthetic corpus.

    Low-quality text has a symbol appended to each word, as does some high-quality text in
    the "code" stratum.
    """
    rows = []
    for lang, size in {
        "prose": 900,
        "code": 200,
        None: 200,
        "rare": 40,
        "edge": 110,
    }.items():
        for n in range(size):
            is_low_quality, has_symbols = n % 5 == 0, n % 5 == 0 or (
                lang == "code" and n % 5 == 1
            )
            text = text_of(word + "#" * has_symbols for word in prose(f"{lang}{n}", 40))
            rows.append((len(rows), text, lang, int(not is_low_quality)))
    duplicated_row = next(row for row in rows if row[2] == "rare" and row[3])
    rows += [(len(rows) + n, *duplicated_row[1:]) for n in range(500)]
    metrics_df = materialize(
        compute_quality_metrics(documents(spark, rows, ", lang string, quality int"))
    )
    invalid_labels = [(None, 1), (1, None), (2, 7), (3, 0)]
    invalid_labels_df = create_small_df(
        spark, invalid_labels, "doc_id long, quality int"
    )
    calibration = calibrate_cutoffs(
        metrics_df, metrics_df.select("doc_id", "quality").union(invalid_labels_df)
    )
    strata = {row.stratum: row for row in calibration.strata.collect()}
    return (
        strata,
        apply_quality_rules(metrics_df, calibration).fillna("", ["lang"]).toPandas(),
    )


def test_certified_cutoffs_separate_low_and_high_quality_text(calibrated):
    verdicts = calibrated[1].query("lang in ('prose', '')")
    assert list(verdicts.kept) == list(verdicts.quality == 1)
    assert set(verdicts.failed_rule.dropna()) == {"symbols"}
    assert verdicts.false_rejection_bound.max() <= 0.05


def test_stratum_with_symbol_heavy_high_quality_text_gets_looser_cutoffs(calibrated):
    strata, verdicts = calibrated
    assert strata["code"].slack > strata["prose"].slack == 0
    assert verdicts.query("lang == 'code' and quality == 1").kept.all()


def test_duplicate_examples_do_not_certify_small_stratum(calibrated):
    strata, verdicts = calibrated
    assert strata["rare"].slack is None
    assert verdicts.query("lang == 'rare'").kept.all()


def test_risk_budget_is_split_across_strata(calibrated):
    edge_stratum = calibrated[0]["edge"]
    prose_stratum = calibrated[0]["prose"]
    assert (
        certify_min_slack(np.array([edge_stratum.holdout]), 0.05, 0.05)
        and edge_stratum.slack is None
    )
    assert prose_stratum.bound == pytest.approx(
        1 - (0.05 / 5) ** (1 / prose_stratum.holdout)
    )
