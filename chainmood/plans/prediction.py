"""Jobs that train stress and volatility models and evaluate them on held-out data."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.models import backtests, experiments, regression
from chainmood.models.classifiers import ForestSettings, feature_importance
from chainmood.models.evaluation import roc_curve
from chainmood.models.experiments import STRESS_FOREST, VOLATILITY_FOREST
from chainmood.models.stress_model import StressModel
from chainmood.models.tuning import tune_volatility_forest
from chainmood.models.volatility_model import VolatilityModel
from chainmood.operators.features import (
    DAILY_FEATURES,
    SENTIMENT_FEATURES,
    STUDY_INPUTS,
    daily_features,
    build_daily_tables,
    build_next_day_examples,
)
from chainmood.operators.joins import lookup_join
from chainmood.operators.labels import (
    STUDY_YEARS,
    YearSplit,
    label_high_stress,
    split_by_year,
    stress_labels,
)
from chainmood.operators.large_trades import size_threshold
from chainmood.operators.merging import get_latest_deliveries, exclude_changed_keys
from chainmood.operators.sampling import split_random
from chainmood.operators.sentiment import (
    SENTIMENT_INPUTS,
    daily_sentiment,
    compute_daily_sentiment,
)
from chainmood.plans.inputs import (
    load_days,
    load_features,
    load_identified_quotes,
    load_model_days,
    load_quotes,
    resolve_output_folder,
)
from chainmood.schema import CONTRACT_KEY, DELIVERY_ORDER
from chainmood.sources.exports import prediction_report, write_predictions
from chainmood.sources.tables import read_table, replace_table


def iv_regression_holdout(
    spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 42
) -> DataFrame:
    """Regress the volatility proxy on the other indicators, testing on randomly held-out quotes."""
    quotes = load_identified_quotes(spark, data_dir)
    splits = regression.split_days(
        split_random(quotes, test, seed), size_threshold(quotes)
    )
    return regression.iv_regression_report(*splits)


def iv_regression_out_of_time(
    spark: SparkSession, data_dir: str, years: YearSplit = STUDY_YEARS
) -> DataFrame:
    """Regress the volatility proxy on the other indicators, testing on a later year."""
    return regression.iv_regression_report(
        *split_by_year(load_model_days(spark, data_dir), years)
    )


def _export_predictions(
    experiment: experiments.Experiment, folder: str, *extra_cols: str
) -> DataFrame:
    report = prediction_report(experiment.predictions(), experiment.label, extra_cols)
    write_predictions(report, folder, experiment.label)
    return report


def _with_test_auc(report: DataFrame, experiment: experiments.Experiment) -> DataFrame:
    return report.withColumn("test_auc", F.lit(experiment.test_auc()).cast("double"))


def stress_logistic_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearSplit = STUDY_YEARS,
) -> DataFrame:
    """Predict high stress per test quote from sentiment features only, and export the results."""
    experiment = experiments.stress_logistic(
        label_high_stress(load_days(spark, data_dir)), years
    )
    folder = resolve_output_folder(spark, output, "stress_logistic_predictions")
    return _export_predictions(experiment, folder, *SENTIMENT_FEATURES)


def stress_forest_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearSplit = STUDY_YEARS,
    forest: ForestSettings = STRESS_FOREST,
) -> DataFrame:
    """Predict high stress per test quote with a random forest; export and evaluate the results."""
    quotes = load_quotes(spark, data_dir)
    labelled_days = label_high_stress(daily_sentiment(quotes))
    experiment = experiments.stress_forest(quotes, labelled_days, years, forest)
    folder = resolve_output_folder(spark, output, "stress_forest_predictions")
    return _with_test_auc(_export_predictions(experiment, folder), experiment)


def volatility_forest_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearSplit = STUDY_YEARS,
    forest: ForestSettings = VOLATILITY_FOREST,
) -> DataFrame:
    """Predict high volatility per test day from 14 features; export and evaluate the results."""
    features = load_features(spark, data_dir)
    experiment = experiments.volatility_forest(features, years=years, settings=forest)
    folder = resolve_output_folder(spark, output, "volatility_forest_predictions")
    return _with_test_auc(
        _export_predictions(experiment, folder, "underlying_last"), experiment
    )


def volatility_forest_roc(
    spark: SparkSession,
    data_dir: str,
    years: YearSplit = STUDY_YEARS,
    forest: ForestSettings = VOLATILITY_FOREST,
) -> DataFrame:
    """Compute the volatility forest's test-set ROC curve, for choosing an alert threshold."""
    features = load_features(spark, data_dir)
    experiment = experiments.volatility_forest(features, years=years, settings=forest)
    return roc_curve(experiment.scored, experiment.label)


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    years: YearSplit = STUDY_YEARS,
    forest: ForestSettings = VOLATILITY_FOREST,
) -> DataFrame:
    """Rank the daily features by their importance in the volatility forest."""
    train, _ = split_by_year(load_features(spark, data_dir), years)
    return feature_importance(
        spark, experiments.fit_volatility_forest(train, settings=forest)
    )


def next_day_volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    years: YearSplit = STUDY_YEARS,
    forest: ForestSettings = VOLATILITY_FOREST,
) -> DataFrame:
    """Forecast each day's high-volatility label from the previous day's features."""
    examples = materialize(build_next_day_examples(load_features(spark, data_dir)))
    experiment = experiments.volatility_forest(
        examples, DAILY_FEATURES, years, forest, "target_date"
    )
    return experiment.predictions().select(
        "target_date", "feature_date", "high_vol", "prediction", "probability"
    )


def classifier_comparison(
    spark: SparkSession,
    data_dir: str,
    years: YearSplit = STUDY_YEARS,
    quote_forest: ForestSettings = STRESS_FOREST,
    daily_forest: ForestSettings = VOLATILITY_FOREST,
) -> DataFrame:
    """Compare the three classifiers on the test year by AUC and confusion matrix counts."""
    quotes = load_quotes(spark, data_dir)
    tables = build_daily_tables(quotes)
    inputs = quotes, label_high_stress(tables.days), daily_features(tables)
    candidates = experiments.study_experiments(
        *inputs, years, quote_forest, daily_forest
    )
    return experiments.compare_experiments(spark, candidates)


def feature_set_comparison(
    spark: SparkSession,
    data_dir: str,
    years: YearSplit = STUDY_YEARS,
    forest: ForestSettings = VOLATILITY_FOREST,
) -> DataFrame:
    """Compare volatility forests trained on sentiment-only, no-spread and full feature sets."""
    features = load_features(spark, data_dir)
    return experiments.compare_feature_sets(features, years=years, settings=forest)


def volatility_forest_tuning(
    spark: SparkSession,
    data_dir: str,
    tree_counts: Sequence[int] = (100, 200, 300),
    depths: Sequence[int] = (5, 10),
    train_years: Sequence[int] = (2020,),
    validation_years: Sequence[int] = (2021,),
    test_years: Sequence[int] = (2022,),
) -> DataFrame:
    """Grid-search tree count and depth on the validation years, then test the best model once."""
    param_grid = [
        ForestSettings(*params) for params in sorted(product(tree_counts, depths))
    ]
    features = load_features(spark, data_dir)
    return tune_volatility_forest(
        features, param_grid, train_years, validation_years, test_years
    )


def single_indicator_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate single-indicator thresholds as baselines for the high-stress classifiers."""
    return backtests.evaluate_indicator_baselines(
        label_high_stress(load_days(spark, data_dir))
    )


def stress_logistic_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, refitting the stress threshold and model before each quarter."""
    return backtests.run_walk_forward(load_days(spark, data_dir))


def roc_curve_binned(
    spark: SparkSession, data_dir: str, max_points: int = 1000
) -> DataFrame:
    """Compute a binned ROC curve for high stress, using the vendor's call IV as the score."""
    quotes = load_quotes(spark, data_dir)
    day_labels = stress_labels(quotes).select("quote_date", "high_stress")
    labelled_quotes = lookup_join(quotes, day_labels, ["quote_date"])
    return roc_curve(labelled_quotes, "high_stress", "c_iv", max_points=max_points)


def _save_stress_model(quotes: DataFrame, folder: str) -> None:
    threshold = size_threshold(quotes)
    days = materialize(compute_daily_sentiment(quotes, threshold))
    train, _ = split_by_year(label_high_stress(days))
    replace_table(days.select("quote_date"), f"{folder}/history_days")
    StressModel(experiments.fit_stress_logistic(train), threshold).save(
        quotes.sparkSession, folder
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score feed dates absent from the historical data with the stress model saved in `output`.

    The first run fits and saves the model. Later runs load it without reading historical quotes.
    """
    folder = resolve_output_folder(spark, output, "saved_model_scoring")
    if not StressModel.is_saved(spark, folder):
        _save_stress_model(load_quotes(spark, data_dir), folder)
    history_days = spark.read.schema("quote_date date").parquet(
        f"{folder}/history_days"
    )
    deliveries = read_table(spark, data_dir, "quote_deliveries")
    scoring_inputs = deliveries.select(
        *SENTIMENT_INPUTS, *CONTRACT_KEY, *DELIVERY_ORDER
    )
    new_quotes = get_latest_deliveries(
        exclude_changed_keys(scoring_inputs, history_days, ["quote_date"])
    )
    return StressModel.load(spark, folder).score_days(new_quotes)


def saved_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearSplit = STUDY_YEARS,
    forest: ForestSettings = VOLATILITY_FOREST,
) -> DataFrame:
    """Score feed dates absent from the historical data with the saved volatility forest.

    The first run fits the model and saves it in `output`. Later runs load only the model and feed.
    """
    folder = resolve_output_folder(spark, output, "saved_forest_scoring")
    if not VolatilityModel.is_saved(spark, folder):
        VolatilityModel.fit(load_quotes(spark, data_dir), years, forest).save(
            spark, folder
        )
    deliveries = read_table(spark, data_dir, "quote_deliveries")
    scoring_inputs = deliveries.select(*STUDY_INPUTS, *CONTRACT_KEY, *DELIVERY_ORDER)
    return VolatilityModel.load(spark, folder).score_new_days(
        get_latest_deliveries(scoring_inputs)
    )
