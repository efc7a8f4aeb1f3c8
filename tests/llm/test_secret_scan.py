"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random
import string

import pytest
from pyspark.sql import functions as F

from chainmood.llm.secret_scan import (
    ALLOW_LIST,
    BASE_KINDS,
    BLOCK_CHARACTERS,
    CharacterClass,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows
from tests.support import assert_same_rows, physical_plan, find_slow_operators

RANDOM_TOKEN = "q7Zp+3LxV0aK9mTs/Wd2RbYh5Nc8"
HEX_TOKEN = "9f86d081884c7d659a2feaa0c55ad015"


def collect_secret_spans(spark, texts, **scan_options):
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), **scan_options)
    return [list(map(tuple, row.secrets)) for row in sorted(scanned_df.collect())]


def test_known_patterns_match_reference_regexes(spark):
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "toKen",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "😀",
        "\n",
    ]
    parts += ["AKIA", "AKIA" + "B2" * 8, "0af" * 4, "0af" * 8, "abcde", "abcdef", "é"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    texts += ["token: token: abcdefg", "a" * 23, "a" * 24, f"😀 {HEX_TOKEN} " * 700]
    texts += [text for _, text in edge_case_rows()]
    for text, spans in zip(texts, collect_secret_spans(spark, texts), strict=True):
        assert [
            span for span in spans if span[0] in BASE_KINDS
        ] == plain.find_pattern_secrets(text)
        assert [span[1] for span in spans] == sorted(span[1] for span in spans)


@pytest.mark.parametrize(("alphabet", "window"), [("ab", 4), (string.hexdigits, 20)])
def test_incremental_entropy_matches_brute_force(spark, alphabet, window):
    rng = random.Random(2)
    tokens = ["".join(rng.choices(alphabet, k=rng.randrange(1, 60))) for _ in range(80)]
    entropy = peak_entropy(F.col("text"), alphabet, window)
    result_df = documents(spark, enumerate(tokens)).select("text", entropy)
    assert_same_rows(
        result_df, [(token, plain.peak_entropy(token, window)) for token in tokens]
    )


def test_character_classes_detect_high_entropy_tokens_despite_padding(spark):
    padded = "A" * 200 + RANDOM_TOKEN + "A" * 200
    texts = [f"see {RANDOM_TOKEN}.", padded, "5E1D 7A3F9C05E1D7A3F9C05E1D", "aB3" * 20]
    texts.append("JBSWY3DPEHPK3PXPJBSWY3DP")
    assert collect_secret_spans(spark, texts) == [
        [("entropy_base64", 4, 32)],
        [("entropy_base64", 0, len(padded))],
        [("entropy_hex", 5, 27), ("entropy_upper", 5, 27)],
        [],
        [("entropy_upper", 0, 24)],
    ]


def test_detects_single_high_entropy_window_at_any_offset_in_long_token(spark):
    max_entropy_class = CharacterClass("mixed", "stuvwxyz", window=8, min_bits=2.99)
    padding = 2 * BLOCK_CHARACTERS
    texts = ["s" * n + "stuvwxyz" + "z" * (padding - n) for n in range(padding + 1)]
    near_miss = "stuvwxy" * BLOCK_CHARACTERS
    spans = collect_secret_spans(
        spark, [*texts, near_miss], classes=[max_entropy_class], allow_list=()
    )
    assert spans == [[("mixed", 0, padding + 8)]] * len(texts) + [[]]


def test_allow_list_suppresses_only_entropy_findings(spark):
    benign_texts = [
        "123e4567-e89b-12d3-a456-426614174f0c",
        "pack-my-box/with_5/dozen-liquor-jugs",
    ]
    benign_texts += [
        "quickBrownFoxJumpsOverLazyDog",
        RANDOM_TOKEN + "EXAMPLE",
        "31415926535897932384",
    ]
    assert collect_secret_spans(spark, benign_texts) == [[]] * 5
    assert all(collect_secret_spans(spark, benign_texts[1:], allow_list=()))
    allow_all_spans = collect_secret_spans(
        spark, [RANDOM_TOKEN, HEX_TOKEN], allow_list=[*ALLOW_LIST, ".*"]
    )
    assert allow_all_spans == [[], [("hex", 0, 32)]]


def test_redaction_merges_overlapping_secrets_without_python_udfs_or_shuffle(spark):
    cases = {
        f'😀 token = "{HEX_TOKEN}" and {RANDOM_TOKEN} é': '😀 [SECRET]" and [SECRET] é',
        f"secret={HEX_TOKEN}.{HEX_TOKEN}.tail end": "[SECRET] end",
        HEX_TOKEN: "[SECRET]",
        "a token of thanks": "a token of thanks",
        None: None,
    }
    redacted_df = redact_secrets(documents(spark, enumerate(cases)))
    assert_same_rows(redacted_df.drop("secrets"), enumerate(cases.values()))
    assert not find_slow_operators([physical_plan(redacted_df)])
    assert "Exchange" not in physical_plan(redacted_df)


def test_redaction_preserves_surrounding_text_at_any_offset(spark):
    filler = "é😀\r\n\x00\u2028 " * BLOCK_CHARACTERS
    gaps = [
        (filler[:n], filler[: n + 1], filler[: n % 3 * n])
        for n in range(2 * BLOCK_CHARACTERS)
    ]
    redacted_df = redact_secrets(documents(spark, enumerate(map(HEX_TOKEN.join, gaps))))
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        map("[SECRET]".join, gaps)
    )
