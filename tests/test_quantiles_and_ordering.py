"""Tests comparing distributed quantiles, running totals and lags with pure Python results."""

import math
import random
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from chainmood.execution import create_small_df
from chainmood.operators.ordering import with_running_totals, with_previous_value
from chainmood.operators.quantiles import (
    exact_quantiles,
    expanding_quantile,
    quantile_threshold,
)
from tests.support import assert_same_rows

INT64_EDGE_CASES = [0, 1, -1, 2**63 - 1, -(2**63), 2**53 + 1, -(2**40) - 1]


def reference_quantile(values, level):
    values = sorted(value for value in values if value is not None)
    return (
        values[max(1, math.ceil(Fraction(str(level)) * len(values))) - 1]
        if values
        else None
    )


def random_int64(rng):
    return rng.choice([1, 1, -1]) * rng.getrandbits(rng.randrange(1, 64))


def test_quantile_threshold_matches_expected_values(spark):
    df = spark.range(1, 21)
    assert quantile_threshold(df, "id", 0.75) == 15
    assert quantile_threshold(df, "id", 0.95) == 19


@pytest.mark.parametrize("weight", [None, "w"])
def test_quantile_threshold_is_none_for_all_null_input(spark, weight):
    nulls_df = create_small_df(spark, [(None, 1)], "v long, w long")
    assert quantile_threshold(nulls_df, "v", 0.5, weight) is None


@pytest.mark.usefixtures("any_partitioning")
def test_weighted_quantiles_by_key_with_skewed_data(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("ab"), random_int64(rng), rng.randrange(1, 4)) for _ in range(600)
    ]
    rows += [
        ("a", 77, 600),
        ("b", None, 50),
        ("nulls", None, 1),
        *[("c", v, 1) for v in INT64_EDGE_CASES],
    ]
    levels = [0, 0.07, 0.5, 0.95, 1]
    df = create_small_df(spark, rows, "key string, v long, w long").repartition(3)
    values = {
        key: [v for k, v, w in rows if k == key for _ in range(w)] for key in "abc"
    }
    assert_same_rows(
        exact_quantiles(df, "v", levels, "w", ["key"]),
        [
            (key, level, reference_quantile(values[key], level))
            for key in values
            for level in levels
        ],
    )


@pytest.mark.parametrize("level", [0.05, 0.75])
def test_quantile_threshold_is_exact_with_skewed_weights(spark, level):
    rng = random.Random(4)
    rows = [(rng.random(), rng.choice([1, 7, 20_000])) for _ in range(300)]
    df = create_small_df(spark, rows, "v double, w long").repartition(4)
    values = [value for value, weight in rows for _ in range(weight)]
    assert quantile_threshold(df, "v", level, "w") == reference_quantile(values, level)


def test_weighted_median_selects_unit_weight_row_between_large_weights(spark):
    df = create_small_df(spark, [(1, 10**12), (2, 1), (3, 10**12)], "v double, w long")
    assert quantile_threshold(df, "v", 0.5, "w") == 2


def test_quantile_threshold_preserves_int64_precision(spark):
    df = create_small_df(
        spark, [[2**60 + offset] for offset in range(1, 101)], "v long"
    )
    assert quantile_threshold(df, "v", 0.95) == 2**60 + 95


@pytest.mark.parametrize("level", [0.1, 0.95])
def test_expanding_quantile_over_full_int64_range(spark, level):
    rng = random.Random(5)
    days = [date(2020, 1, 1) + timedelta(days=3 * i) for i in range(30)]
    rows = [(days[0], None), *zip(days[1:], INT64_EDGE_CASES), (days[-1], None)]
    rows += [(rng.choice(days[8:-1]), random_int64(rng)) for _ in range(400)]
    rows += [(days[15], 2**33 + rng.randrange(40)) for _ in range(200)]
    expected = []
    for day in {day for day, _ in rows}:
        prior_values = [
            value for row_date, value in rows if row_date < day and value is not None
        ]
        expected.append(
            (day, len(prior_values), reference_quantile(prior_values, level))
        )
    df = create_small_df(spark, rows, "quote_date date, v long")
    assert_same_rows(expanding_quantile(df, "v", level), expected)


@pytest.mark.usefixtures("any_partitioning")
def test_running_totals_reset_for_each_key(spark):
    values_by_key = {"a": list(range(1, 200)), "b": [5], "c": [3, 0, 9]}
    rows, expected = [], []
    for key, values in values_by_key.items():
        for i, (value, running_total) in enumerate(zip(values, accumulate(values))):
            rows.append((key, -i, value))
            expected.append((key, -i, running_total, sum(values)))
    df = create_small_df(spark, rows, "key string, place int, n long").distinct()
    totals_df = with_running_totals(df, F.desc("place"), ["n"], ["key"])
    assert_same_rows(totals_df.select("key", "place", "n_so_far", "n_total"), expected)


@pytest.mark.usefixtures("any_partitioning")
def test_previous_value_crosses_partition_and_date_boundaries(spark):
    rows = [(1, 9.0), *[(2, price / 8) for price in range(-5, 300)], (5, 1.0), (9, 2.0)]
    prev_prices = [None, *[price for _, price in rows]]
    df = create_small_df(spark, rows[::-1], "day int, price double").distinct()
    assert_same_rows(
        with_previous_value(df, ["day", "price"], "price", "before"),
        [(*row, prev_price) for row, prev_price in zip(rows, prev_prices)],
    )
