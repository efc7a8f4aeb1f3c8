"""Test reports on small inputs against hand-calculated results."""

from datetime import date

from chainmood.execution import create_small_df
from chainmood.models.evaluation import rank_features
from chainmood.models.regimes import regime_transitions
from chainmood.operators import audits, phase_reports, sentiment, statistics, trends
from chainmood.operators.cleaning import clean_quotes
from chainmood.operators.drift import feature_drift
from chainmood.operators.features import build_daily_tables
from chainmood.operators.large_trades import monthly_size_thresholds
from chainmood.schema import PHASE_RANGE_SCHEMA
from tests.markets import quote
from tests.support import assert_same_rows, make_dataframe

DAYS = [date(2021, 3, day) for day in range(1, 7)]


def make_daily_df(spark, proxies, ratios=None, phases=None):
    """Build a daily sentiment DataFrame in which day n has a quote count of n."""
    rows = zip(
        DAYS,
        range(1, 7),
        ratios or [1] * 6,
        proxies,
        [0.5] * 6,
        phases or ["Optimism"] * 6,
    )
    return create_small_df(
        spark,
        list(rows),
        "quote_date date, quote_count long, put_call_ratio double, iv_proxy double,"
        " ltf_ratio double, market_phase string",
    )


def make_labelled_daily_df(spark, proxies):
    return make_daily_df(spark, proxies).selectExpr(
        "*", "int(iv_proxy >= 5) AS high_vol"
    )


def test_phase_difference_anova(spark):
    # With means 2 and 6, the sum of squares is 16 between phases and 4 within phases.
    phases = ["Pandemic", "Pandemic", "Optimism", "Optimism", "Other"]
    report_df = statistics.phase_difference_test(
        make_daily_df(spark, [1, 3, 5, 7, 99], phases=phases)
    )
    constant_rows = [
        (name, 4, 2, None, None) for name in ("put_call_ratio", "ltf_ratio")
    ]
    assert_same_rows(report_df, [("iv_proxy", 4, 2, 8.0, 0.8), *constant_rows])


def test_overlapping_phase_ranges_use_lowest_range_id(spark):
    rows = [(2, "desk", "Wide", DAYS[1], None), (1, "desk", "Narrow", DAYS[2], DAYS[2])]
    ranges_df = create_small_df(spark, rows, PHASE_RANGE_SCHEMA.toDDL())
    report_df = phase_reports.custom_phase_summary(
        make_daily_df(spark, [1, 2, 3, 5]), ranges_df
    )
    assert_same_rows(
        report_df.select("phase_name", "day_count", "quote_count", "mean_iv"),
        [
            ("Other", 1, 1, 1.0),
            ("Narrow", 1, 3, 3.0),
            ("Wide", 2, 6, (2 * 2 + 4 * 5) / 6),
        ],
    )


def test_compare_proxy_to_quoted_iv(spark):
    # Relative spreads 0, 1 and 2 correspond to quoted IVs 1, 3 and 2. Mean IV is 2 on both days.
    cases = [
        (0, 1.0, 1.0, 1.0),
        (0, 1.0, 3.0, 3.0),
        (1, 0.0, 1.0, 2.0),
        (1, 0.0, 0.0, 9.0),
    ]
    quotes_df = make_dataframe(
        spark, [quote(DAYS[n], c_bid=b, c_ask=a, c_iv=iv) for n, b, a, iv in cases]
    )
    report_df = phase_reports.compare_proxy_to_quoted_iv(quotes_df)
    assert_same_rows(report_df, [("Optimism", 3, 2, 1.0, 2.0, 0.5, None)])


def test_trend_baseline_uses_only_preceding_days(spark):
    report_df = trends.sentiment_trends(
        make_daily_df(spark, [1, 3, 5, 9]), baseline_days=3
    )
    assert_same_rows(
        report_df.filter("indicator = 'iv_proxy'").drop("quote_date", "indicator"),
        [
            (1.0, 0, None, None, None),
            (3.0, 1, 1.0, None, None),
            (5.0, 2, 2.0, 2**0.5, 3 / 2**0.5),
            (9.0, 3, 3.0, 2.0, 3.0),
        ],
    )


def test_lead_lag_detects_ratio_leading_proxy_by_one_day(spark):
    report_df = trends.lead_lag(
        make_daily_df(spark, [2, 1, 3], ratios=[1, 3, 2]), max_lead=1
    )
    assert_same_rows(
        report_df.filter("indicator = 'put_call_ratio'").drop("indicator"),
        [(0, 3, -0.5), (1, 2, 1.0)],
    )


def test_high_vol_episode_spans_date_gaps_until_low_vol_day(spark):
    daily_with_gap_df = make_labelled_daily_df(spark, [6, 0, 8, 1, 5]).filter(
        "quote_count != 2"
    )
    assert_same_rows(
        trends.high_vol_episodes(daily_with_gap_df),
        [
            (DAYS[0], DAYS[2], 2, "Optimism", 7.0, 8.0),
            (DAYS[4], DAYS[4], 1, "Optimism", 5.0, 5.0),
        ],
    )


def test_drawdowns_use_daily_max_price(spark):
    rows = [
        (DAYS[n], price) for n, price in [(0, 100), (1, 80), (1, 70), (2, 50), (3, 120)]
    ]
    prices_df = create_small_df(spark, rows, "quote_date date, underlying_last double")
    assert_same_rows(
        trends.high_vol_drawdowns(
            make_labelled_daily_df(spark, [1, 6, 7, 2]), prices_df
        ),
        [("Optimism", 0, 2, 0.0, 0.0, 2), ("Optimism", 1, 2, 0.35, 0.5, 0)],
    )


def test_volume_change_requires_previous_calendar_month(spark):
    volumes = {(2020, 12, 1): (1, 3), (2021, 1, 4): (2, 1), (2021, 1, 5): (2, 1)}
    volumes[2021, 3, 1] = (1, 1)
    rows = [
        quote(date(*day), c_volume=c, p_volume=p) for day, (c, p) in volumes.items()
    ]
    assert_same_rows(
        sentiment.monthly_activity(make_dataframe(spark, rows), threshold=49),
        [
            (2020, 12, 1, 1, 1.0, 3.0, 3.0, 1.0, 1.0, None),
            (2021, 1, 2, 2, 4.0, 2.0, 0.5, 1.0, 1.0, 0.5),
            (2021, 3, 1, 1, 1.0, 1.0, 1.0, 1.0, 1.0, None),
        ],
    )


def test_duplicate_key_audit_counts_rows_versions_and_timestamps(spark):
    rows = [
        quote(),
        quote(),
        quote(c_bid=2.0),
        quote(quote_unixtime=5),
        quote(strike=2.0),
    ]
    report_df = audits.find_duplicate_keys(
        make_dataframe(spark, [*rows, quote(strike=None), quote(strike=None)])
    )
    assert_same_rows(report_df.drop("quote_date", "expire_date"), [(1.0, 4, 3, 2)])


def test_dropped_day_audit_reports_first_failed_check(spark):
    daily_overrides = [
        {},
        {},
        {"c_bid": -1.0},
        {"c_volume": 0.0, "c_vega": None},
        {"c_vega": None},
    ]
    raw_df = make_dataframe(
        spark,
        [quote(day, **overrides) for day, overrides in zip(DAYS, daily_overrides)],
    )
    assert_same_rows(
        audits.audit_dropped_days(raw_df, build_daily_tables(clean_quotes(raw_df))),
        [
            (DAYS[0], 1, 1, 0, "missing_return"),
            (DAYS[1], 1, 1, 1, "kept"),
            (DAYS[2], 1, 0, 0, "no_clean_quotes"),
            (DAYS[3], 1, 1, 0, "missing_indicator"),
            (DAYS[4], 1, 1, 0, "missing_average"),
        ],
    )


def test_closing_sentiment_uses_latest_quote_per_contract(spark):
    latest_quote = quote(quote_unixtime=2, p_volume=5.0, c_size="99")
    rows = [quote(quote_unixtime=1, p_volume=70.0), latest_quote, latest_quote]
    rows += [quote(strike=2.0), quote(strike=None)]
    report_df = sentiment.closing_sentiment(make_dataframe(spark, rows), threshold=50)
    assert_same_rows(report_df, [(DAYS[0], 2, 3.0, 1.0, 0.5, "Optimism")])


def test_features_are_ranked_by_auc_distance_from_random_baseline(spark):
    rows = [
        ("train", 0, 1, 9),
        ("train", 0, 2, 8),
        ("train", 1, 2, 1),
        ("train", 1, 3, 2),
    ]
    examples_df = create_small_df(
        spark, rows, "split_name string, y int, rising double, falling double"
    )
    assert_same_rows(
        rank_features(examples_df, ["rising", "falling"], "y"),
        [("train", "falling", 2, 2, 0.0, 1), ("train", "rising", 2, 2, 3.5 / 4, 2)],
    )


def test_regime_transitions(spark):
    regimes_df = create_small_df(
        spark, list(zip(DAYS, [0, 0, 0, 1, 0])), "quote_date date, regime int"
    )
    assert_same_rows(
        regime_transitions(regimes_df),
        [(0, 0, 2, 2 / 3), (0, 1, 1, 1 / 3), (1, 0, 1, 1.0)],
    )


def test_feature_drift_between_train_and_test_years(spark):
    values_by_year = {2020: [1, 2], 2021: [2, 4], 2022: [0, 3, 4, 5, 6], 2023: [99]}
    rows = [
        (date(year, 6, 1), x) for year in values_by_year for x in values_by_year[year]
    ]
    examples_df = create_small_df(spark, rows, "quote_date date, x double")
    assert_same_rows(
        feature_drift(examples_df, ["x"]), [("x", 4, 5, 2.0, 4.0, 3 / 4 - 1 / 5, 3 / 5)]
    )
    drift_without_train_df = feature_drift(
        examples_df.filter("year(quote_date) > 2021"), ["x"]
    )
    assert_same_rows(drift_without_train_df, [("x", 0, 5, None, 4.0, None, None)])


def test_outlier_size_does_not_affect_other_monthly_thresholds(spark):
    march_quotes = [quote(c_size=str(size), p_size=None) for size in range(1, 101)]
    outlier = quote(date(2022, 5, 2), c_size=str(2**62 + 1), p_size=None)
    assert_same_rows(
        monthly_size_thresholds(
            clean_quotes(make_dataframe(spark, [*march_quotes, outlier]))
        ),
        [(2021, 3, "call", 100, 100, 95), (2022, 5, "call", 1, 2**62 + 1, 2**62 + 1)],
    )
