"""Regression and classifier tests: check unique fits against NumPy, others on holdout data."""

import math
from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest

from chainmood.execution import create_small_df
from chainmood.models.evaluation import auc, confusion_counts, roc_curve
from chainmood.models.regression import fit_iv_regression, regression_metrics
from chainmood.models.stress_model import StressModel
from chainmood.models.volatility_model import VolatilityModel
from chainmood.operators.features import DAILY_FEATURES
from chainmood.operators.sampling import bounded_sample
from chainmood.plans import features_sql, indicators_sql, live_sql
from chainmood.plans.prediction import (
    saved_forest_scoring,
    saved_model_scoring,
    stress_forest_predictions,
    volatility_forest_tuning,
)
from tests import brute_force
from tests.markets import edge_case_market
from tests.support import assert_same_rows, pairwise_auc, read_csv_folder, write_tables

MARKETS = ["sample", "odd"]
CLASSIFIERS = {
    "stress_logistic": "high_stress",
    "stress_forest": "high_stress",
    "volatility_forest": "high_vol",
}


def filter_to_2022(pdf, date_col="quote_date"):
    return pdf[[value.year == 2022 for value in pdf[date_col]]]


def area_under_roc(curve):
    curve = curve.sort_values("cutoff", ascending=False)
    return np.trapezoid([0, *curve.tpr], [0, *curve.fpr])


@pytest.mark.usefixtures("any_partitioning")
def test_auc_and_roc_curve_match_expected_values(spark):
    rows = [(0.9, 1), (0.7, 1), (0.7, 0), (0.4, 1), (0.2, 0), (0.1, 0), (None, 1)]
    scored_df = create_small_df(spark, rows, "probability double, y int")
    assert auc(scored_df, "y") == pytest.approx(7.5 / 9)
    assert auc(scored_df.where("y = 1"), "y") is None
    assert_same_rows(
        roc_curve(scored_df, "y").drop("tpr", "fpr"),
        [(0.9, 1, 0), (0.7, 2, 1), (0.4, 3, 1), (0.2, 3, 2), (0.1, 3, 3)],
    )
    assert_same_rows(
        roc_curve(scored_df.where("y = 0"), "y", max_points=1), [(0.1, 0, 3, None, 1.0)]
    )


def test_metrics_do_not_overflow_with_large_weights(spark):
    rows = [(0.9, 1, 1, 3 * 10**12), (0.5, 0, 0, 2 * 10**12), (0.1, 0, 1, 10**12)]
    scored_df = create_small_df(
        spark, rows, "probability double, prediction int, y int, n long"
    )
    assert auc(scored_df, "y", weight="n") == pytest.approx(0.75)
    assert confusion_counts(scored_df, "y", "n").first() == (
        3 * 10**12,
        0,
        2 * 10**12,
        10**12,
    )


def test_regression_recovers_exact_coefficients(spark):
    rows = [
        (a, b, 2.0 * a, 1.0, 1.0 + 2 * a - 3 * b) for a in range(4) for b in range(3)
    ]
    df = create_small_df(
        spark, rows, "a double, b double, twice_a double, flat double, y double"
    )
    model = fit_iv_regression(df, ["a", "b"], "y", weight=None)
    assert [model.intercept, *model.coefficients.values()] == pytest.approx([1, 2, -3])
    assert regression_metrics(model, df, weight=None) == pytest.approx((1, 0))
    assert fit_iv_regression(df, ["a", "twice_a"], "y", weight=None) is None
    assert fit_iv_regression(df, ["a", "flat"], "y", weight=None) is None


@pytest.mark.parametrize("market", MARKETS)
def test_holdout_regression_matches_least_squares_on_same_split(runs, market):
    split = runs("random_holdout_split", market).rows
    train = split[split.split_name == "train"]
    test = split[split.split_name == "test"]
    coefficients = np.linalg.lstsq(brute_force.design(train), train.iv_proxy)[0]
    mse = ((test.iv_proxy - brute_force.design(test) @ coefficients) ** 2).mean()
    expected = (*coefficients, 1 - mse / test.iv_proxy.var(ddof=0), math.sqrt(mse))
    actual = runs("iv_regression_holdout", market).table
    assert_same_rows(actual, [(len(train), len(test), *expected)])


@pytest.mark.parametrize("market", MARKETS)
def test_weighted_daily_logistic_fit_matches_quote_level_fit(runs, market):
    quotes = brute_force.labelled_quotes(runs, market)
    train = quotes[quotes.year.isin([2020, 2021])]
    test = filter_to_2022(quotes).sort_values("quote_date")
    actual = runs("stress_logistic_predictions", market).rows.sort_values("quote_date")
    expected = brute_force.logistic_probabilities(train, train.high_stress, test)
    assert list(actual.high_stress) == list(test.high_stress)
    assert np.abs(actual.probability - expected).max() < 1e-7


@pytest.mark.parametrize("market", MARKETS)
def test_saved_model_matches_reference_fit_on_new_dates(runs, market):
    quotes = brute_force.labelled_quotes(runs, market)
    train = quotes[quotes.year.isin([2020, 2021])]
    known_dates = (
        runs.sql(indicators_sql.DAILY_SENTIMENT, market).to_pandas().quote_date
    )
    daily_pdf = runs.sql(live_sql.STREAM_DAILY_SENTIMENT, market).to_pandas()
    new_pdf = daily_pdf[~daily_pdf.quote_date.isin(known_dates)].sort_values(
        "quote_date"
    )
    actual = runs("saved_model_scoring", market).rows.sort_values("quote_date")
    expected = brute_force.logistic_probabilities(train, train.high_stress, new_pdf)
    assert list(actual.quote_count) == list(new_pdf.quote_count)
    assert np.allclose(actual.probability, expected, rtol=0, atol=1e-7, equal_nan=True)
    assert list(actual.prediction.isna()) == list(actual.put_call_ratio.isna())


@pytest.mark.parametrize("job", [saved_model_scoring, saved_forest_scoring])
def test_scoring_rerun_does_not_require_historical_data(spark, runs, tmp_path, job):
    first_run = runs(job.__name__, "odd")
    data_dir = write_tables(
        tmp_path, quote_deliveries=edge_case_market()["quote_deliveries"]
    )
    assert_same_rows(
        job(spark, data_dir, str(first_run.output.parent)), first_run.table
    )


@pytest.mark.parametrize("model", [StressModel, VolatilityModel])
def test_load_raises_when_model_is_missing(spark, tmp_path, model):
    with pytest.raises(FileNotFoundError):
        model.load(spark, str(tmp_path))


def test_saved_forest_matches_fitted_forest(spark, runs):
    loaded_model = VolatilityModel.load(spark, str(runs("saved_forest_scoring").output))
    daily_df = spark.createDataFrame(runs("daily_features").table).where(
        "year(quote_date) = 2022"
    )
    columns = ["quote_date", "underlying_last", "probability"]
    expected = runs("volatility_forest_predictions").table.select(columns)
    assert_same_rows(loaded_model.classifier.score(daily_df).select(columns), expected)


def test_forest_scoring_uses_historical_last_price_and_threshold(runs):
    history = runs.sql(features_sql.DAILY_FEATURES).to_pandas()
    prices = runs.sql(features_sql.DAILY_RETURNS).to_pandas()
    live_pdf = (
        runs.sql(live_sql.STREAM_DAILY_SENTIMENT).to_pandas().set_index("quote_date")
    )
    sort_cols = ["quote_date", "underlying_last"]
    actual = runs("saved_forest_scoring").rows.sort_values(sort_cols)
    after_history = actual[actual.quote_date > prices.quote_date.max()]
    assert not actual.quote_date.isin(prices.quote_date).any()
    assert (
        after_history.prev_price.iloc[0]
        == prices.sort_values(sort_cols).underlying_last.iloc[-1]
    )
    assert list(actual.ltf_ratio) == pytest.approx(
        list(live_pdf.ltf_ratio[actual.quote_date])
    )
    threshold = history.query("high_vol == 1").iv_proxy.min()
    assert list(actual.high_vol) == list(actual.iv_proxy >= threshold)
    assert pairwise_auc(actual.probability, actual.high_vol) >= 0.7


def test_tuning_selects_on_validation_year_and_tests_only_best_model(runs):
    fits = dict(list(runs("volatility_forest_tuning").rows.groupby("fit_no")))
    params = {
        n: (fit.tree_count.iloc[0], fit.max_depth.iloc[0]) for n, fit in fits.items()
    }
    aucs = {
        fit_no: pairwise_auc(fit.probability, fit.high_vol)
        for fit_no, fit in fits.items()
    }
    assert list(params.values())[:6] == list(product((100, 200, 300), (5, 10)))
    assert (
        params[7]
        == params[max(range(1, 7), key=lambda fit_no: fits[fit_no].auc.iloc[0])]
    )
    for fit_no, fit in fits.items():
        assert {day.year for day in fit.quote_date} == {2022 if fit_no == 7 else 2021}
        assert fit.auc.unique() == pytest.approx([aucs[fit_no]])
        assert aucs[fit_no] >= (0.75 if fit_no == 7 else 0.55)


def test_tuning_rejects_overlapping_validation_and_test_years(spark, folders):
    with pytest.raises(ValueError, match="overlap"):
        volatility_forest_tuning(spark, folders["flat"], validation_years=[2021, 2022])


@pytest.mark.parametrize("market", MARKETS)
def test_walk_forward_has_no_lookahead_bias(runs, market):
    quotes = brute_force.labelled_quotes(runs, market)
    expected = []
    fold_starts = [
        date(year, month, 1) for year in (2021, 2022, 2023) for month in (1, 4, 7, 10)
    ]
    for start, end in zip(fold_starts[:8], fold_starts[1:]):
        train = quotes[quotes.quote_date < start]
        test = quotes[(quotes.quote_date >= start) & (quotes.quote_date < end)]
        threshold = np.sort(train.iv_proxy)[math.ceil(0.75 * len(train)) - 1]
        y_true = test.iv_proxy >= threshold
        y_prob = brute_force.logistic_probabilities(
            train, train.iv_proxy >= threshold, test
        )
        metrics = (
            threshold,
            int(y_true.sum()),
            y_prob.mean(),
            ((y_prob - y_true) ** 2).mean(),
        )
        expected.append((start, len(train), len(test), *metrics))
    assert_same_rows(
        runs("stress_logistic_walk_forward", market).table, expected, tolerance=1e-7
    )


def test_sample_is_bounded_unbiased_and_independent_of_partitioning(spark):
    def collect_sample(num_partitions, max_rows):
        df = spark.range(0, 9000, numPartitions=num_partitions).selectExpr(
            "id div 3 AS x"
        )
        return sorted(bounded_sample(df, max_rows, seed=1).collect())

    assert collect_sample(1, 9000) == [(x, 3) for x in range(3000)]
    assert collect_sample(1, 600) == collect_sample(5, 600)
    assert len(collect_sample(1, 600)) == 600
    assert np.mean([row.x for row in collect_sample(1, 600)]) == pytest.approx(
        1500, abs=200
    )


def test_duplicates_do_not_reduce_sample_size(spark):
    unique_sample = bounded_sample(spark.range(100).toDF("x"), 50, seed=1)
    duplicated_sample = bounded_sample(
        spark.range(100_000).selectExpr("id % 100 AS x"), 50, seed=1
    )
    assert unique_sample.count() == 50
    assert_same_rows(duplicated_sample, unique_sample.selectExpr("x", "1000"))


@pytest.mark.parametrize("market", MARKETS)
def test_forests_score_exactly_the_test_set(runs, market):
    stress_pdf = filter_to_2022(
        runs.sql(features_sql.STRESS_MODEL_INPUTS, market).to_pandas()
    )
    daily_pdf = filter_to_2022(
        runs.sql(features_sql.DAILY_FEATURES, market).to_pandas()
    )
    for job, expected in {
        "stress_forest_predictions": stress_pdf[["quote_date", "high_stress"]],
        "volatility_forest_predictions": daily_pdf[
            ["quote_date", "underlying_last", "high_vol"]
        ],
    }.items():
        actual = runs(job, market).table.select(list(expected.columns))
        assert_same_rows(actual, expected.itertuples(index=False))


@pytest.mark.parametrize(
    ("model", "floor"), [("stress_forest", 0.65), ("volatility_forest", 0.75)]
)
def test_forests_generalise_to_the_test_year(runs, model, floor):
    predictions = runs(f"{model}_predictions").rows
    expected_auc = pairwise_auc(
        predictions.probability, predictions[CLASSIFIERS[model]]
    )
    assert predictions.test_auc.unique() == pytest.approx([expected_auc])
    assert expected_auc >= floor


@pytest.mark.parametrize(("model", "label"), CLASSIFIERS.items())
def test_exported_predictions_match_returned_predictions(runs, model, label):
    run = runs(f"{model}_predictions")
    exported = [
        (date.fromisoformat(row.pop("quote_date")), *map(float, row.values()))
        for row in read_csv_folder(run.output)
    ]
    assert (run.rows.prediction == (run.rows.probability > 0.5)).all()
    assert_same_rows(
        run.table.select(["quote_date", label, "prediction", "probability"]), exported
    )


@pytest.mark.parametrize("market", MARKETS)
@pytest.mark.parametrize(("model", "label"), CLASSIFIERS.items())
def test_classifier_comparison_matches_individual_runs(runs, model, label, market):
    predictions = runs(f"{model}_predictions", market).rows
    actual = (
        runs("classifier_comparison", market).rows.set_index("model_name").loc[model]
    )
    confusion = Counter(zip(predictions[label], predictions.prediction))
    assert (actual.test_count, actual.test_positives) == (
        len(predictions),
        predictions[label].sum(),
    )
    assert (actual.true_positives, actual.false_negatives) == (
        confusion[1, 1],
        confusion[1, 0],
    )
    assert (actual.true_negatives, actual.false_positives) == (
        confusion[0, 0],
        confusion[0, 1],
    )
    assert actual.auc == pytest.approx(
        pairwise_auc(predictions.probability, predictions[label])
    )


@pytest.mark.parametrize("model", CLASSIFIERS)
def test_single_class_training_data_yields_null_predictions(runs, model):
    predictions = runs(f"{model}_predictions", "flat").rows
    metrics = (
        runs("classifier_comparison", "flat").rows.set_index("model_name").loc[model]
    )
    assert len(predictions) == metrics.test_count > 0
    assert predictions[["prediction", "probability"]].isna().all(axis=None)
    assert metrics["true_positives":].isna().all()


@pytest.mark.parametrize("market", MARKETS)
def test_forest_roc_curve_matches_predictions(runs, market):
    predictions = runs("volatility_forest_predictions", market).rows
    curve = runs("volatility_forest_roc", market).rows
    assert sorted(curve.cutoff) == sorted(set(predictions.probability))
    for point in curve.itertuples():
        flagged = predictions.high_vol[predictions.probability >= point.cutoff]
        assert (point.true_positives, point.false_positives) == (
            sum(flagged),
            sum(1 - flagged),
        )
    assert area_under_roc(curve) == pytest.approx(predictions.test_auc[0])
    assert runs("volatility_forest_roc", "flat").rows.empty


@pytest.mark.parametrize("market", MARKETS)
def test_binned_roc_curve_is_exact_at_each_cutoff(runs, market):
    quotes = brute_force.labelled_quotes(runs, market).dropna(subset="c_iv")
    curve = runs("roc_curve_binned", market).rows
    assert len(curve) <= 1000
    assert curve.cutoff.min() == quotes.c_iv.min()
    assert set(curve.cutoff) <= set(quotes.c_iv)
    for point in curve.itertuples():
        flagged = quotes.high_stress[quotes.c_iv >= point.cutoff]
        assert (point.true_positives, point.false_positives) == (
            flagged.sum(),
            (1 - flagged).sum(),
        )
    expected_auc = pairwise_auc(quotes.c_iv, quotes.high_stress)
    assert area_under_roc(curve) == pytest.approx(expected_auc, abs=0.002)


def test_larger_feature_sets_meet_higher_auc_thresholds(runs):
    comparison = runs("feature_set_comparison").rows.set_index("feature_set")
    assert dict(comparison.feature_count) == {
        "sentiment": 2,
        "no_spreads": 12,
        "all": 14,
    }
    assert comparison.auc["sentiment"] >= 0.6
    assert comparison.auc["no_spreads"] >= 0.7
    assert comparison.auc["all"] >= 0.75


@pytest.mark.parametrize("market", MARKETS)
def test_feature_sets_use_same_split_and_model_settings(runs, market):
    comparison = runs("feature_set_comparison", market).rows.set_index("feature_set")
    daily_pdf = runs.sql(features_sql.DAILY_FEATURES, market).to_pandas()
    train_count = sum(day.year in (2020, 2021) for day in daily_pdf.quote_date)
    counts = [
        train_count,
        len(filter_to_2022(daily_pdf)),
        filter_to_2022(daily_pdf).high_vol.sum(),
    ]
    predictions = runs("volatility_forest_predictions", market).rows
    assert (comparison[["train_count", "test_count", "test_positives"]] == counts).all(
        axis=None
    )
    assert comparison.auc["all"] == pytest.approx(predictions.test_auc[0])


@pytest.mark.parametrize("market", MARKETS)
def test_importances_rank_all_features_with_call_spread_in_top_three(runs, market):
    ranking = runs("forest_feature_importance", market).rows.sort_values(
        "importance_rank"
    )
    assert sorted(ranking.feature) == sorted(DAILY_FEATURES)
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert "avg_c_bidask" in list(ranking.feature[:3])


@pytest.mark.parametrize("market", MARKETS)
def test_forecast_pairs_labels_with_previous_trading_day(runs, market):
    daily_pdf = runs.sql(features_sql.DAILY_FEATURES, market).to_pandas()
    labels = daily_pdf.groupby("quote_date").high_vol.first()
    pairs = zip(labels.index[1:], labels.index, labels[1:])
    actual = runs("next_day_volatility_forecast", market).table.select([0, 1, 2])
    assert_same_rows(actual, [pair for pair in pairs if pair[0].year == 2022])


def test_forecast_beats_random_baseline(runs):
    predictions = runs("next_day_volatility_forecast").rows
    assert pairwise_auc(predictions.probability, predictions.high_vol) >= 0.6
