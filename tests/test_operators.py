"""Tests for cleaning, indicators, features and labels against hand-computed results."""

from datetime import date
from math import inf, nan

import pytest

from chainmood.execution import create_small_df
from chainmood.operators import cleaning, features, labels, sentiment, statistics
from chainmood.operators.audits import rejected_quotes
from chainmood.operators.large_trades import monthly_size_thresholds
from chainmood.operators.profiling import row_count
from tests.markets import edge_case_market, quote
from tests.support import assert_same_rows, make_dataframe

DAYS = [date(2021, 3, day) for day in range(1, 6)]


def make_daily_df(spark, proxies, counts):
    rows = [
        (d, n, 1.0, float(x), 0.5, "Optimism") for d, n, x in zip(DAYS, counts, proxies)
    ]
    return create_small_df(
        spark,
        rows,
        "quote_date date, quote_count long, put_call_ratio double, iv_proxy double,"
        " ltf_ratio double, market_phase string",
    )


@pytest.fixture(scope="module")
def odd_quotes(spark):
    return cleaning.clean_quotes(
        make_dataframe(spark, edge_case_market()["option_quotes"])
    )


def test_quotes_are_kept_or_rejected_by_first_failed_rule(spark):
    cases = [
        ({"c_bid": 0.0, "p_bid": -0.0}, None),
        ({"c_bid": 2.0, "c_ask": 1.0}, None),
        ({"c_volume": -5.0, "c_delta": None, "strike": nan}, None),
        ({"quote_date": None, "c_bid": None}, "missing_date"),
        ({"p_ask": inf, "c_volume": None}, "missing_price"),
        ({"c_bid": -inf}, "missing_price"),
        ({"p_volume": nan, "c_bid": -1.0}, "missing_volume"),
        ({"p_bid": -0.01}, "negative_price"),
    ]
    raw_df = make_dataframe(
        spark, [quote(quote_unixtime=i, **case) for i, (case, _) in enumerate(cases)]
    )
    assert_same_rows(
        cleaning.clean_quotes(raw_df).select("quote_unixtime"), [[0], [1], [2]]
    )
    assert_same_rows(
        rejected_quotes(raw_df).select("quote_unixtime", "verdict"),
        [(i, reason) for i, (_, reason) in enumerate(cases) if reason],
    )


def test_clean_quotes_is_idempotent(odd_quotes):
    assert_same_rows(cleaning.clean_quotes(odd_quotes), odd_quotes)


def test_normalize_date_parses_strings_and_nulls_invalid_values(spark):
    raw_df = create_small_df(spark, [["2021-03-01"], ["soon"]], "quote_date string")
    assert_same_rows(cleaning.normalize_date(raw_df), [[DAYS[0]], [None]])


def test_individual_indicators_match_expected_values(spark):
    quotes_df = make_dataframe(
        spark,
        [
            quote(DAYS[0], c_volume=10.0, p_volume=5.0, c_size="101"),
            quote(
                DAYS[0], c_volume=30.0, p_volume=55.0, c_bid=0.0, c_ask=0.0, c_size=None
            ),
            quote(DAYS[1], c_volume=0.0, c_bid=0.0, c_ask=0.0),
        ],
    )
    assert_same_rows(
        sentiment.put_call_ratio(quotes_df), [(DAYS[0], 1.5), (DAYS[1], None)]
    )
    assert_same_rows(sentiment.iv_proxy(quotes_df), [(DAYS[0], 1.0), (DAYS[1], None)])
    assert_same_rows(
        sentiment.large_trade_ratio(quotes_df, 100), [(DAYS[0], 0.5), (DAYS[1], 0.0)]
    )


def test_enrichment_preserves_row_count_and_round_trips(odd_quotes):
    daily_df = sentiment.daily_sentiment(odd_quotes)
    enriched_df = sentiment.enrich_quotes(odd_quotes, daily_df)
    assert_same_rows(row_count(enriched_df), [[len(odd_quotes.collect())]])
    assert_same_rows(
        sentiment.extract_daily_sentiment(enriched_df).select(*daily_df.columns),
        daily_df,
    )


def test_market_phases_cover_all_quotes(odd_quotes):
    phases = ["Pandemic", "Optimism", "Correction", "Other"]
    counts = [cleaning.filter_by_phase(odd_quotes, phase).count() for phase in phases]
    assert min(counts) > 0
    assert sum(counts) == odd_quotes.count()


def test_daily_return_is_null_when_previous_price_is_zero(spark):
    prices = zip(DAYS, [100.0, 110.0, 99.0, 0.0, 5.0])
    quotes_df = make_dataframe(
        spark, [quote(day, underlying_last=price) for day, price in prices] * 2
    )
    returns_df = features.with_daily_returns(features.daily_prices(quotes_df))
    assert_same_rows(
        returns_df.select("quote_date", "daily_return", "abs_return"),
        zip(DAYS, [None, 0.1, -0.1, -1.0, None], [None, 0.1, 0.1, 1.0, None]),
    )


def test_stress_threshold_is_quote_weighted_and_volatility_is_unweighted(spark):
    daily_df = make_daily_df(spark, proxies=[1, 2, 3, 4], counts=[97, 1, 1, 1])
    stress_df = labels.label_high_stress(daily_df).select("quote_date", "high_stress")
    volatility_df = labels.label_high_vol(daily_df).select("quote_date", "high_vol")
    assert_same_rows(stress_df, zip(DAYS, [1, 1, 1, 1]))
    assert_same_rows(volatility_df, zip(DAYS, [0, 0, 1, 1]))


def test_year_split_excludes_unlisted_years(spark):
    days = [date(2019, 12, 31), date(2020, 1, 1), date(2021, 12, 31), date(2022, 1, 1)]
    df = create_small_df(spark, [[day] for day in days], "quote_date date")
    train_df, test_df = labels.split_by_year(df)
    assert_same_rows(train_df, [[days[1]], [days[2]]])
    assert_same_rows(test_df, [[days[3]]])
    custom_split = labels.YearSplit(train=[2019], test=[2021])
    split_df = labels.with_split_name(df, custom_split)
    assert_same_rows(split_df, [(days[0], "train"), (days[2], "test")])


def test_box_stats_with_outlier(spark):
    daily_df = make_daily_df(spark, proxies=[1, 2, 3, 4, 100], counts=[1] * 5)
    stats_df = statistics.phase_box_stats(daily_df, ["iv_proxy"])
    assert_same_rows(
        stats_df, [("Optimism", "iv_proxy", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1, 1)]
    )


def test_monthly_thresholds_preserve_int64_precision(spark):
    quotes = [
        quote(c_size=str(2**60 + offset), p_size=str(offset))
        for offset in range(1, 101)
    ]
    actual = monthly_size_thresholds(
        cleaning.clean_quotes(make_dataframe(spark, quotes))
    )
    assert_same_rows(
        actual,
        [
            (2021, 3, "call", 100, 2**60 + 100, 2**60 + 95),
            (2021, 3, "put", 100, 100, 95),
        ],
    )
