"""Fuzz tests comparing the size and field parsers with pure Python on synthetic strings."""

import math
import random
import re
from datetime import date

from chainmood.execution import create_small_df
from chainmood.functions.sizes import parse_quote_size
from chainmood.operators.parsing import cast_fields
from tests.support import assert_same_rows


def random_texts(tokens, longest, count=4000):
    rng = random.Random(8)
    return {
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)
    }


def int64_or_none(number):
    return number if -(2**63) <= number < 2**63 else None


def parse_int64(text):
    return int64_or_none(int(text)) if re.fullmatch("[+-]?[0-9]+", text) else None


def size(text):
    numbers = [parse_int64(part.strip(" \t\n\v\f\r")) for part in text.split("x")]
    if len(numbers) != 2:
        return numbers[0]
    return None if None in numbers else int64_or_none(math.prod(numbers))


def parse_finite_float(text):
    try:
        number = float(text)
    except ValueError:
        return None
    return (
        number
        if math.isfinite(number) and set(text) <= set("0123456789+-.eE")
        else None
    )


def day(text):
    try:
        parsed = date.fromisoformat(text)
    except ValueError:
        return None
    return parsed if parsed.isoformat() == text else None


def test_parse_quote_size_matches_reference(spark):
    tokens = [
        *"xxx0179 \t\n+-.X\x1f٣\xa0",
        "3037000500",
        "9223372036854775807",
        "0" * 25,
    ]
    texts = random_texts(tokens, longest=6)
    raw_df = create_small_df(spark, [[text] for text in texts], "text string")
    expected = [(text, size(text)) for text in texts]
    assert_same_rows(raw_df.select("text", parse_quote_size("text")), expected)


def test_cast_fields_matches_reference_for_numbers_and_dates(spark):
    numbers = random_texts(
        [*"0179+-..eEdfxp_\t٣", "NaN", "inf", "400", "922337203685477580"], 5
    )
    dates = random_texts(
        ["2020-", "2021-", "0000-", "02-", "13-", "2-", "28", "29", "00", "T"], 4
    )
    texts = numbers | dates
    columns = ["quote_unixtime", "dte", "quote_date"]
    schema = ", ".join(f"{name} string" for name in ["text", *columns])
    raw_df = create_small_df(spark, [[text] * 4 for text in texts], schema)
    expected = [
        (text, parse_int64(text), parse_finite_float(text), day(text)) for text in texts
    ]
    assert_same_rows(cast_fields(raw_df, ["text"], columns), expected, tolerance=0)
