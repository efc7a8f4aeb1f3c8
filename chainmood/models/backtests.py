"""Stress model backtests: single-indicator baselines and quarterly walk-forward validation."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmood.execution import run_concurrently, create_small_df
from chainmood.functions.numeric import flag, safe_ratio
from chainmood.functions.weighted import weighted_count, weighted_mean
from chainmood.models.evaluation import confusion_columns
from chainmood.models.experiments import fit_stress_logistic
from chainmood.operators.features import SENTIMENT_FEATURES
from chainmood.operators.labels import (
    LABEL_QUANTILE,
    STUDY_YEARS,
    YearSplit,
    filter_model_days,
    split_by_year,
    with_stress_label,
)
from chainmood.operators.quantiles import exact_quantiles


def evaluate_indicator_baselines(
    labelled_days: DataFrame,
    indicators: Sequence[str] = SENTIMENT_FEATURES,
    years: YearSplit = STUDY_YEARS,
    quantile: float = LABEL_QUANTILE,
) -> DataFrame:
    """Evaluate baselines that predict stress when one indicator reaches its training quantile."""
    id_cols = ["quote_date", "quote_count", "high_stress"]
    train, test = split_by_year(
        labelled_days.unpivot(id_cols, list(indicators), "indicator", "value"), years
    )
    cutoffs = exact_quantiles(train, "value", [quantile], "quote_count", ["indicator"])
    names = create_small_df(
        train.sparkSession, [[name] for name in indicators], "indicator string"
    )
    tp = F.col("true_positives")
    return (
        names.join(
            cutoffs.select("indicator", F.col("value").alias("cutoff")),
            "indicator",
            "left",
        )
        .join(test, "indicator", "left")
        .withColumn("prediction", flag(F.col("value") >= F.col("cutoff")))
        .groupBy("indicator", "cutoff")
        .agg(*confusion_columns("high_stress", "quote_count"))
        .withColumn("precision_rate", safe_ratio(tp, tp + F.col("false_positives")))
        .withColumn("recall_rate", safe_ratio(tp, tp + F.col("false_negatives")))
    )


def run_walk_forward(
    days: DataFrame,
    years: Sequence[int] = (2021, 2022),
    quantile: float = LABEL_QUANTILE,
) -> DataFrame:
    """Evaluate each quarter with a threshold and a logistic model fitted on all preceding days.

    Quarters with no test data or no earlier training data are omitted.
    """
    days = filter_model_days(days)
    starts = [date(year, month, 1) for year in years for month in (1, 4, 7, 10)]
    history = days.withColumn("start", F.explode(F.lit(starts))).filter(
        "quote_date < start"
    )
    thresholds = exact_quantiles(
        history, "iv_proxy", [quantile], "quote_count", ["start"]
    )
    tasks = [
        partial(_evaluate_quarter, days, row.start, row.value)
        for row in thresholds.collect()
    ]
    return create_small_df(
        days.sparkSession,
        sorted(run_concurrently(days.sparkSession, tasks)),
        "quarter_start date, train_count bigint, test_count bigint, stress_threshold double,"
        " test_positives bigint, mean_probability double, brier_score double",
    ).filter("test_count > 0")


def _evaluate_quarter(days: DataFrame, start: date, threshold: float) -> tuple:
    labelled = with_stress_label(days, threshold)
    is_train = F.col("quote_date") < start
    is_test = F.trunc("quote_date", "quarter") == start
    probability = F.when(is_test, F.col("probability"))
    metrics = (
        fit_stress_logistic(labelled.filter(is_train))
        .score(labelled)
        .agg(
            weighted_count(is_train, "quote_count"),
            weighted_count(is_test, "quote_count"),
            F.first("stress_threshold"),
            weighted_count(is_test & (F.col("high_stress") == 1), "quote_count"),
            weighted_mean(probability, "quote_count"),
            weighted_mean((probability - F.col("high_stress")) ** 2, "quote_count"),
        )
    )
    return start, *metrics.first()
