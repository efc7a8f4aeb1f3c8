"""Least-squares regression of the volatility proxy on the other two indicators."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmood.execution import materialize, create_small_df
from chainmood.functions.weighted import weighted_count
from chainmood.models.scaling import fit_moments
from chainmood.operators.features import SENTIMENT_FEATURES
from chainmood.operators.labels import filter_model_days
from chainmood.operators.measures import ratio_rollup_exprs, aggregate_ratio_components
from chainmood.operators.sentiment import indicator_ratios
from chainmood.schema import INDICATORS

# Predictors whose correlation matrix has an eigenvalue this small are constant or collinear.
SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model, with one coefficient per predictor."""

    target: str
    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        terms = (F.col(name) * value for name, value in self.coefficients.items())
        return sum(terms, F.lit(self.intercept))


class RegressionMetrics(NamedTuple):
    """Test metrics. Both are None for an empty test set; `r2` is also None for a constant target."""

    r2: float | None
    rmse: float | None


def fit_iv_regression(
    train: DataFrame,
    predictors: Sequence[str] = SENTIMENT_FEATURES,
    target: str = "iv_proxy",
    weight: str | None = "quote_count",
) -> LinearFit | None:
    """Solve the normal equations from aggregated moments. Return None if the fit isn't unique."""
    moments = fit_moments(train, [*predictors, target], weight)
    if (
        np.linalg.eigvalsh(moments.correlation()[:-1, :-1]).min()
        <= SINGULARITY_TOLERANCE
    ):
        return None
    slopes = np.linalg.solve(moments.covariance[:-1, :-1], moments.covariance[:-1, -1])
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    return LinearFit(target, float(intercept), dict(zip(predictors, slopes.tolist())))


def regression_metrics(
    fit: LinearFit, test: DataFrame, weight: str | None = "quote_count"
) -> RegressionMetrics:
    """Compute R-squared and root mean squared error on the test set."""
    residuals = test.withColumn("error", F.col(fit.target) - fit.prediction())
    moments = fit_moments(residuals, [fit.target, "error"], weight)
    if not moments.count:
        return RegressionMetrics(None, None)
    variances = np.diag(moments.covariance) * (moments.count - 1) / moments.count
    target_variance, error_variance = variances.tolist()
    mean_squared_error = error_variance + float(moments.means[1]) ** 2
    r2 = 1 - mean_squared_error / target_variance if target_variance else None
    return RegressionMetrics(r2, math.sqrt(mean_squared_error))


def split_days(
    split_quotes: DataFrame, threshold: int | None
) -> tuple[DataFrame, DataFrame]:
    """Aggregate quotes with a `split_name` into train and test model days.

    Each day is weighted by its quote count in that split. Both splits use the whole day's
    indicators, computed in the same scan as the counts.
    """
    partial_sums = aggregate_ratio_components(
        split_quotes, ["quote_date", "split_name"], indicator_ratios(threshold)
    )
    splits = ("train", "test")
    counts = [
        weighted_count(F.col("split_name") == s, "quote_count").alias(s) for s in splits
    ]
    days = filter_model_days(
        materialize(
            partial_sums.groupBy("quote_date").agg(
                *counts, *ratio_rollup_exprs(INDICATORS)
            )
        )
    )
    train, test = (
        days.withColumn("quote_count", F.col(s)).filter(F.col(s) > 0) for s in splits
    )
    return train, test


def iv_regression_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit and evaluate the regression, returning one row of counts, coefficients and metrics."""
    counts = [days.agg(F.sum("quote_count")).first()[0] or 0 for days in (train, test)]
    fit = fit_iv_regression(train)
    results = [None] * 5
    if fit is not None:
        results = [
            fit.intercept,
            *fit.coefficients.values(),
            *regression_metrics(fit, test),
        ]
    return create_small_df(
        train.sparkSession,
        [(*counts, *results)],
        "train_count bigint, test_count bigint, intercept double, coef_put_call double,"
        " coef_ltf double, r2 double, rmse double",
    )
