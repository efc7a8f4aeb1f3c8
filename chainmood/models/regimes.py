"""Market regimes: k-means clusters of the standardised daily indicators, weighted by quote count."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmood.execution import run_concurrently, materialize
from chainmood.functions.geometry import nearest_centre
from chainmood.functions.weighted import weighted_mean
from chainmood.models.components import fit_pca
from chainmood.models.evaluation import with_silhouette
from chainmood.models.scaling import Scaling, fit_scaling
from chainmood.operators.joins import repeat_rows
from chainmood.operators.ordering import date_ordered_window
from chainmood.operators.sentiment import indicator_mean_exprs
from chainmood.schema import INDICATORS

log = logging.getLogger(__name__)

Centres = Sequence[Sequence[float]]

REGIME_COUNT = 5
SWEEP_K_VALUES = tuple(range(2, 11))
SEED = 1
MAX_ITERATIONS = 20

# Z-scores of put/call ratio, volatility proxy and large-trade share, from calm to stressed.
INITIAL_CENTRES = ((-1, -1, -1), (1, -1, -1), (-1, -1, 1), (1, 1, 1), (2, 2, 2))

# Squared distances up to this value are treated as zero.
ZERO_DISTANCE_TOLERANCE = 1e-20


@dataclass(frozen=True)
class RegimeModel:
    """Scaling parameters and cluster centres as z-scores. A regime's ID is its centre's index."""

    scaling: Scaling
    centres: Centres

    def assign(self, days: DataFrame) -> DataFrame:
        """Add the nearest `regime` and its `squared_distance`; null if an indicator is missing."""
        return _assign_regimes(days, self.scaling, _centres_literal(self.centres))


def _centres_literal(centres: Centres) -> Column:
    """Encode the centres as a single literal, so new values don't change Spark's generated code."""
    return F.from_json(F.lit(json.dumps(centres)), "array<array<double>>")


def _assign_regimes(days: DataFrame, scaling: Scaling, centres: Column) -> DataFrame:
    nearest = nearest_centre(F.array(*scaling.z_scores()), centres)
    return days.withColumns(
        {"regime": nearest["number"], "squared_distance": nearest["distance"]}
    )


def run_lloyd_iterations(
    days: DataFrame, model: RegimeModel, iterations: int = MAX_ITERATIONS
) -> RegimeModel:
    """Run Lloyd's algorithm, weighted by quote count, until convergence or the iteration limit.

    Empty clusters keep their centres. MLlib doesn't accept initial centres, so each iteration runs
    as a separate aggregation.
    """
    z_scores = model.scaling.z_scores()
    regime = nearest_centre(F.array(*z_scores), "centres")["number"].alias("regime")
    mean = F.array(*[weighted_mean(z, "quote_count") for z in z_scores])
    centres = [[float(value) for value in centre] for centre in model.centres]
    for _ in range(iterations):
        assigned_days = days.withColumn("centres", _centres_literal(centres)).select(
            "*", regime
        )
        means = dict(assigned_days.groupBy("regime").agg(mean).collect())
        new_centres = [
            means.get(regime_id, centre) for regime_id, centre in enumerate(centres)
        ]
        if new_centres == centres:
            break
        centres = new_centres
    return replace(model, centres=centres)


def refine_regimes(
    days: DataFrame, initial_centres: Centres = INITIAL_CENTRES
) -> RegimeModel:
    """Fit regimes to the model days from given initial centres, so regime IDs keep their meaning."""
    return run_lloyd_iterations(
        days, RegimeModel(fit_scaling(days), [] if days.isEmpty() else initial_centres)
    )


def fit_regimes(
    days: DataFrame, k: int = REGIME_COUNT, seed: int = SEED
) -> RegimeModel:
    """Cluster the principal components of the model days, using seeded random initialisation.

    There are fewer than `k` regimes only if there are fewer than `k` distinct points.
    """
    return fit_regime_range(days, [k], seed)[k]


def fit_regime_range(
    days: DataFrame, k_values: Sequence[int] = SWEEP_K_VALUES, seed: int = SEED
) -> dict[int, RegimeModel]:
    """Fit a regime model for each `k` concurrently, on the same principal components.

    Random initialisation can converge to a poor local optimum. If adding a centre to the next
    smaller model already gives a lower cost, that model is refined and used instead, so the cost
    never increases with `k`.
    """
    components = fit_pca(days)
    scaling = components.scaling
    log.info(
        "The components explain %.6f of the variance",
        sum(components.explained_shares()),
    )
    if not components.total_variance:
        return dict.fromkeys(
            k_values, RegimeModel(scaling, [[0.0] * len(scaling.columns)])
        )
    vector = array_to_vector(F.array(*components.coordinates())).alias("features")
    points = materialize(days.orderBy("quote_date").select(vector, "quote_count"))

    def fit(k: int) -> _ModelEvaluation:
        kmeans = KMeans(
            k=k, seed=seed, maxIter=MAX_ITERATIONS, weightCol="quote_count"
        ).fit(points)
        non_empty_centres = np.array(kmeans.clusterCenters())[
            np.flatnonzero(kmeans.summary.clusterSizes)
        ]
        model = RegimeModel(scaling, (non_empty_centres @ components.loadings).tolist())
        return _evaluate_model(days, reseed_missing_regimes(days, model, k))

    k_values = sorted(k_values)
    evaluations = dict(
        zip(
            k_values,
            run_concurrently(days.sparkSession, [partial(fit, k) for k in k_values]),
        )
    )
    for prev_k, k in pairwise(k_values):
        if (
            evaluations[prev_k].grown_cost
            < evaluations[k].cost - ZERO_DISTANCE_TOLERANCE
        ):
            expanded_model = _drop_empty_regimes(
                days, run_lloyd_iterations(days, evaluations[prev_k].grown)
            )
            evaluations[k] = _evaluate_model(
                days, reseed_missing_regimes(days, expanded_model, k)
            )
    return {k: evaluation.model for k, evaluation in evaluations.items()}


class _ModelEvaluation(NamedTuple):
    """A model and its cost, before and after adding a centre at the highest-cost day."""

    model: RegimeModel
    cost: float
    grown: RegimeModel
    grown_cost: float


def _evaluate_model(days: DataFrame, model: RegimeModel) -> _ModelEvaluation:
    cost_sort_key = F.struct(
        F.col("quote_count") * F.col("squared_distance"), "quote_date"
    )
    max_cost_point = F.max_by(F.array(*model.scaling.z_scores()), cost_sort_key)
    cost, new_centre = (
        model.assign(days).agg(within_cluster_cost(), max_cost_point).first()
    )
    expanded_model = replace(model, centres=[*model.centres, new_centre])
    return _ModelEvaluation(
        model,
        cost,
        expanded_model,
        expanded_model.assign(days).agg(within_cluster_cost()).first()[0],
    )


def _drop_empty_regimes(days: DataFrame, model: RegimeModel) -> RegimeModel:
    non_empty_regimes = model.assign(days).select("regime").distinct().collect()
    return replace(
        model, centres=[model.centres[row.regime] for row in sorted(non_empty_regimes)]
    )


def reseed_missing_regimes(days: DataFrame, model: RegimeModel, k: int) -> RegimeModel:
    """Add a centre at the farthest point until there are `k`, as k-means can return fewer."""
    point = F.array(*model.scaling.z_scores())
    while len(model.centres) < k:
        candidate_days = model.assign(days).filter(
            F.col("squared_distance") > ZERO_DISTANCE_TOLERANCE
        )
        farthest_point = candidate_days.agg(
            F.max_by(point, "squared_distance")
        ).first()[0]
        if farthest_point is None:
            break
        expanded_model = replace(model, centres=[*model.centres, farthest_point])
        model = _drop_empty_regimes(days, run_lloyd_iterations(days, expanded_model))
    return model


def compare_regime_models(
    days: DataFrame, models: dict[int, RegimeModel], scaled: bool = False
) -> DataFrame:
    """Return the centres, within-cluster cost `wcss`, `silhouette` and `is_best` for each `k`.

    The models share one scaling and are scored together. The silhouette is computed on the
    unscaled indicators or, with `scaled`, in the z-score space where the clusters were fitted.
    """
    scaling = next(iter(models.values())).scaling
    candidates = [
        F.struct(F.lit(k).alias("k"), _centres_literal(model.centres).alias("centers"))
        for k, model in models.items()
    ]
    assigned_days = _assign_regimes(
        days.select("*", F.inline(F.array(*candidates))), scaling, F.col("centers")
    )
    coordinates = scaling.z_scores() if scaled else scaling.columns
    metrics = (
        with_silhouette(assigned_days, coordinates, "regime", clustering="k")
        .groupBy("k")
        .agg(
            F.first("centers").alias("centers"),
            within_cluster_cost(),
            weighted_mean("silhouette", "quote_count").alias("silhouette"),
        )
    )
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("silhouette"), "k"))
    return metrics.withColumn("is_best", (rank == 1) & F.col("silhouette").isNotNull())


def sweep_regimes(
    days: DataFrame,
    k_values: Sequence[int] = SWEEP_K_VALUES,
    seed: int = SEED,
    scaled: bool = False,
) -> DataFrame:
    """Fit and score a model for each `k`, returning the data for the elbow and silhouette charts."""
    return compare_regime_models(days, fit_regime_range(days, k_values, seed), scaled)


def select_best_k(sweep: DataFrame) -> int | None:
    """Return the smallest `k` with the highest silhouette, or None if no model has two clusters."""
    return sweep.filter("is_best").agg(F.min("k")).first()[0]


def clustered_quotes(days: DataFrame, model: RegimeModel) -> DataFrame:
    """Expand model days to one row per quote, with date, indicators and regime as `prediction`."""
    assigned_days = model.assign(days).withColumnRenamed("regime", "prediction")
    return repeat_rows(
        assigned_days.select("quote_date", *INDICATORS, "prediction", "quote_count")
    )


def within_cluster_cost() -> Column:
    """Aggregate assigned days into `wcss`, the quote-weighted within-cluster sum of squares."""
    return F.sum(F.col("quote_count") * F.col("squared_distance")).alias("wcss")


def _count_aggregates() -> list[Column]:
    return [F.count("*").alias("day_count"), F.sum("quote_count").alias("quote_count")]


def _quote_share_within(*keys: str) -> Column:
    return F.col("quote_count") / F.sum("quote_count").over(Window.partitionBy(*keys))


def regime_profiles(assigned_days: DataFrame) -> DataFrame:
    """Return each regime's size, mean indicators and cost, flagging the largest as the baseline."""
    profiles = assigned_days.groupBy("regime").agg(
        *_count_aggregates(), *indicator_mean_exprs(), within_cluster_cost()
    )
    rank = F.row_number().over(Window.orderBy(F.desc("quote_count"), "regime"))
    key_and_count_cols = profiles.columns[:3]
    metric_cols = profiles.columns[3:]
    return profiles.select(
        *key_and_count_cols,
        _quote_share_within().alias("quote_share"),
        *metric_cols,
        (rank == 1).alias("is_baseline")
    )


def regimes_by_phase(assigned_days: DataFrame) -> DataFrame:
    """Count days and quotes by regime and market phase, with the quote share within each."""
    return (
        assigned_days.groupBy("regime", "market_phase")
        .agg(*_count_aggregates())
        .withColumn("share_of_regime", _quote_share_within("regime"))
        .withColumn("share_of_phase", _quote_share_within("market_phase"))
    )


def regime_transitions(assigned_days: DataFrame) -> DataFrame:
    """Return regime transition counts and probabilities between consecutive model days.

    Self-transitions are included.
    """
    outgoing_total = F.sum("day_count").over(Window.partitionBy("regime"))
    return (
        assigned_days.withColumn(
            "next_regime", F.lead("regime").over(date_ordered_window())
        )
        .filter("next_regime IS NOT NULL")
        .groupBy("regime", "next_regime")
        .agg(F.count("*").alias("day_count"))
        .withColumn("probability", F.col("day_count") / outgoing_total)
    )
