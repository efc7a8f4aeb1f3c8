"""Test column expressions against hand-calculated values, with ANSI mode on and off."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from chainmood.execution import create_small_df
from chainmood.functions.clock import utc_date, utc_hour
from chainmood.functions.geometry import nearest_centre
from chainmood.functions.numeric import (
    truncate_to_leading_bits,
    quantile_level_to_steps,
    quantile_rank,
    safe_ratio,
)
from chainmood.functions.phases import Phase, is_in_phase, market_phase
from chainmood.functions.pricing import mid_price, relative_spread, spread
from chainmood.functions.sizes import is_large_trade, large_side, parse_quote_size
from chainmood.functions.weighted import has_variation, weighted_mean


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, configure, request):
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(expression, schema, rows):
        return [
            row[0]
            for row in create_small_df(spark, rows, schema).select(expression).collect()
        ]

    return evaluate_expression


def test_mid_price_and_spreads(evaluate):
    prices = ("bid double, ask double", [(1, 3), (0, 2), (0, 0), (3, 1)])
    assert evaluate(mid_price("bid", "ask"), *prices) == [2, 1, 0, 2]
    assert evaluate(spread("bid", "ask"), *prices) == [2, 2, 0, -2]
    assert evaluate(relative_spread("bid", "ask"), *prices) == [1, 2, None, -1]


def test_safe_ratio(evaluate):
    rows = [(1, 4), (1, 0), (1, None), (0, 0)]
    assert evaluate(safe_ratio("a", "b"), "a double, b double", rows) == [
        0.25,
        None,
        None,
        None,
    ]


def test_parses_valid_sizes(evaluate):
    sizes = {
        "10x5": 50,
        " 10 x 5 ": 50,
        "\t2\nx\v3\r": 6,
        "7": 7,
        "2x3x4": 2,
        "2xjunkx": 2,
        "-3x08": -24,
        "50000x50000": 2_500_000_000,
        "-9223372036854775808": -(2**63),
    }
    assert evaluate(
        parse_quote_size("t"), "t string", [[text] for text in sizes]
    ) == list(sizes.values())


def test_invalid_sizes_parse_to_null(evaluate):
    # The malformed values are synthetic.
    malformed = [
        None,
        "",
        "10x",
        "x5",
        "10X5",
        "10×5",
        "1.5x2",
        "1.5",
        "n/a",
        "１２x4",
        "1 2",
        "\x017",
    ]
    overflowing = [
        "9223372036854775808",
        "4294967296x4294967296",
        "99999999999999999999x0",
    ]
    sizes = evaluate(
        parse_quote_size("t"), "t string", [[text] for text in malformed + overflowing]
    )
    assert set(sizes) == {None}


def test_large_trade_threshold_is_exclusive(evaluate):
    sizes = (
        "c long, p long",
        [(100, 100), (1, 101), (None, 101), (None, 1), (101, 1), (200, 200)],
    )
    assert evaluate(is_large_trade("c", "p", 100), *sizes) == [0, 1, 1, 0, 1, 1]
    assert evaluate(is_large_trade("c", "p", None), *sizes) == [0] * 6
    assert evaluate(large_side("c", "p", 100), *sizes) == [
        None,
        "put",
        "put",
        None,
        "call",
        "both",
    ]


def test_phase_boundaries_are_inclusive(evaluate):
    phases = {
        date(2019, 12, 31): "Other",
        date(2020, 1, 1): "Pandemic",
        date(2021, 12, 31): "Optimism",
        date(2022, 12, 31): "Correction",
        date(2023, 1, 1): "Other",
        None: "Other",
    }
    assert evaluate(market_phase("d"), "d date", [[day] for day in phases]) == list(
        phases.values()
    )


def test_overlapping_phases_use_first_match(evaluate):
    phases = [
        Phase("spring", date(2020, 3, 1), date(2020, 5, 31)),
        Phase("year", date(2020, 1, 1), date(2020, 12, 31)),
    ]
    days = ("d date", [[date(2020, 4, 1)], [date(2020, 7, 1)], [date(2021, 1, 1)]])
    assert evaluate(market_phase("d", phases, "rest"), *days) == [
        "spring",
        "year",
        "rest",
    ]
    assert evaluate(is_in_phase("year", "d", phases), *days) == [False, True, False]
    assert evaluate(is_in_phase("Other", "d", phases), *days) == [False, False, True]
    assert evaluate(is_in_phase("Year", "d", phases), *days) == [False] * 3


def test_quantile_ranks_are_exact(evaluate):
    counts = ("n long", [[1], [100], [101], [10**13]])
    assert evaluate(quantile_rank("n", quantile_level_to_steps(0.07)), *counts) == [
        1,
        7,
        8,
        7 * 10**11,
    ]
    assert evaluate(quantile_rank("n", quantile_level_to_steps(0)), *counts) == [1] * 4


@pytest.mark.parametrize("level", [-0.1, 95, 1 / 3])
def test_rejects_quantile_levels_without_exact_rank(level):
    with pytest.raises(ValueError):
        quantile_level_to_steps(level)


def test_truncate_to_leading_bits_floors_positive_and_negative_values(evaluate):
    expected = {
        0: 0,
        3: 3,
        7: 6,
        100: 96,
        -1: -1,
        -5: -6,
        2**63 - 1: 3 * 2**61,
        -(2**63): -(2**63),
    }
    actual = evaluate(
        truncate_to_leading_bits(F.col("v"), 2),
        "v long",
        [[value] for value in expected],
    )
    assert actual == list(expected.values())


def test_utc_date_and_hour_ignore_session_time_zone(evaluate, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    timestamp = datetime(2023, 2, 1, 23, 59, 59, 999999, tzinfo=timezone.utc)
    hour = timestamp.replace(minute=0, second=0, microsecond=0)
    assert evaluate(utc_date("t"), "t timestamp", [[timestamp]]) == [date(2023, 2, 1)]
    assert evaluate(F.unix_seconds(utc_hour("t")), "t timestamp", [[timestamp]]) == [
        hour.timestamp()
    ]


def test_weighted_mean_and_has_variation_are_robust_to_rounding_error(evaluate):
    assert evaluate(
        weighted_mean("x", "w"), "x double, w long", [(0.1, 3), (None, 9)]
    ) == [0.1]
    assert evaluate(weighted_mean("x", "w"), "x double, w long", [(1, 3), (5, 1)]) == [
        2
    ]
    assert evaluate(has_variation("x"), "x double", [[0.1 + 0.2], [0.3]]) == [False]
    assert evaluate(has_variation("x"), "x double", [[0.3], [0.3000001]]) == [True]


def test_nearest_centre_breaks_ties_by_lowest_index(evaluate):
    centres = [[2.0, 0.0], [0.0, 0.0]]
    rows = [
        ([1.0, 0.0], centres),
        ([0.0, 2.0], centres),
        ([None, 0.0], centres),
        ([1.0, 0.0], []),
    ]
    actual = evaluate(
        nearest_centre("p", "c"), "p array<double>, c array<array<double>>", rows
    )
    assert actual == [(1.0, 0), (4.0, 1), None, None]
