"""Hyperparameter tuning of the daily random forest on validation years, with test years held out."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmood.execution import run_concurrently
from chainmood.models.classifiers import ForestSettings
from chainmood.models.experiments import volatility_forest
from chainmood.operators.labels import YearSplit

log = logging.getLogger(__name__)


def tune_volatility_forest(
    features: DataFrame,
    candidates: Sequence[ForestSettings],
    train_years: Sequence[int],
    validation_years: Sequence[int],
    test_years: Sequence[int],
) -> DataFrame:
    """Return the scored rows and `auc` by `fit_no` for each candidate, then for the final refit.

    The candidate with the highest validation AUC is selected, with ties going to the earlier one.
    It is refitted on the combined training and validation years and evaluated once on the test set.
    """
    periods = [set(train_years), set(validation_years), set(test_years)]
    if len(set.union(*periods)) < sum(map(len, periods)):
        raise ValueError("Training, validation and test years must not overlap")

    def run_trial(
        fit_no: int, settings: ForestSettings, years: YearSplit
    ) -> tuple[float, DataFrame]:
        experiment = volatility_forest(features, years=years, settings=settings)
        auc = experiment.test_auc()
        log.info(
            "Fit %d, %d trees of depth %d: AUC %s on %s",
            fit_no,
            *settings[:2],
            auc,
            years.test,
        )
        return -1 if auc is None else auc, experiment.scored.select(
            F.lit(fit_no).alias("fit_no"),
            F.lit(settings.trees).alias("tree_count"),
            F.lit(settings.depth).alias("max_depth"),
            *("quote_date", "underlying_last", "high_vol", "probability"),
            F.lit(auc).cast("double").alias("auc"),
        )

    validation_split = YearSplit(train_years, validation_years)
    trials = [
        partial(run_trial, *trial_args, validation_split)
        for trial_args in enumerate(candidates, start=1)
    ]
    aucs, reports = zip(*run_concurrently(features.sparkSession, trials))
    best_settings = candidates[aucs.index(max(aucs))]
    log.info("Chose %d trees of depth %d", best_settings.trees, best_settings.depth)
    final_split = YearSplit([*train_years, *validation_years], test_years)
    return reduce(
        DataFrame.union,
        [*reports, run_trial(len(candidates) + 1, best_settings, final_split)[1]],
    )
