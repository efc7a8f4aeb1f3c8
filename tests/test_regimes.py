"""Tests comparing PCA and clustering on weighted daily rows with quote-level NumPy results."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainmood.execution import materialize, create_small_df
from chainmood.models import regimes
from chainmood.models.components import fit_pca
from chainmood.models.evaluation import silhouette
from chainmood.models.scaling import fit_scaling, standardize
from chainmood.schema import INDICATORS
from tests import brute_force
from tests.support import assert_same_rows, read_csv_folder

MARKETS = ["sample", "odd"]
BLOBS = [(0, 0, 0), (9, 0, 0), (0, 9, 0), (0, 0, 9), (9, 9, 9)]


def create_daily_features_df(spark, points):
    rows = [
        (date(2020, 1, 1) + timedelta(days=i), 1 + i % 3, *map(float, point))
        for i, point in enumerate(points)
    ]
    indicator_ddl = ", ".join(f"{name} double" for name in INDICATORS)
    df = create_small_df(
        spark, rows, f"quote_date date, quote_count long, {indicator_ddl}"
    )
    return materialize(df.distinct())


def test_standardize_returns_z_scores_and_zeros_constant_column(spark):
    df = create_small_df(spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "x double, flat double")
    scaled_df = standardize(
        df, fit_scaling(df, ["x", "flat"], weight=None), ["x", "flat"]
    )
    assert_same_rows(scaled_df, [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)])


def test_collinear_column_yields_zero_eigenvalue(spark):
    rng = random.Random(6)
    pairs = [(rng.random(), rng.random()) for _ in range(40)]
    daily_df = create_daily_features_df(spark, [(a, b, 2 * a - b) for a, b in pairs])
    assert fit_pca(daily_df).eigenvalues[-1] == pytest.approx(0, abs=1e-12)
    assert sum(fit_pca(daily_df, k=2).explained_shares()) == pytest.approx(1)


@pytest.mark.parametrize("market", MARKETS)
def test_pca_diagonalises_quote_level_covariance(runs, market):
    quotes = brute_force.labelled_quotes(runs, market)
    z = brute_force.z_scores(quotes)
    actual = runs("pca_components", market).rows.sort_values("component")
    loadings = actual.filter(like="loading").to_numpy()
    assert loadings @ loadings.T == pytest.approx(np.eye(3))
    assert loadings @ np.cov(z.T) @ loadings.T == pytest.approx(
        np.diag(actual.eigenvalue), abs=1e-9
    )
    assert actual.eigenvalue.is_monotonic_decreasing
    assert (loadings.max(axis=1) == np.abs(loadings).max(axis=1)).all()
    assert actual.cumulative_share.to_numpy() == pytest.approx(
        actual.eigenvalue.cumsum() / 3
    )

    projected = quotes.merge(
        runs("pca_projection", market).rows, on="quote_date", how="left"
    )
    assert np.allclose(projected[["pc1", "pc2", "pc3"]], z @ loadings.T, atol=1e-9)


@pytest.mark.parametrize("market", ["flat", "empty"])
@pytest.mark.parametrize("job", ["pca_components", "pca_projection"])
def test_pca_output_is_empty_without_variance(runs, job, market):
    assert runs(job, market).rows.empty


@pytest.mark.parametrize("market", MARKETS)
def test_k_sweep_metrics_are_consistent_with_centroids(runs, market):
    quotes = brute_force.labelled_quotes(runs, market)
    z = brute_force.z_scores(quotes)
    unscaled = quotes[list(INDICATORS)].to_numpy()
    sweep = runs("regime_k_sweep", market).rows.sort_values("k")
    assert list(sweep.k) == list(range(2, 11))
    assert sweep.wcss.is_monotonic_decreasing
    for row in sweep.itertuples():
        distances = brute_force.squared_distances(z, np.stack(row.centers))
        labels = distances.argmin(axis=1)
        assert len(set(labels)) == len(row.centers) == row.k
        assert row.wcss == pytest.approx(distances.min(axis=1).sum())
        assert row.silhouette == pytest.approx(brute_force.silhouette(unscaled, labels))
        assert brute_force.within_cluster_sum_of_squares(z, labels) >= 0.9 * row.wcss
    assert list(sweep.k[sweep.is_best]) == [sweep.k[sweep.silhouette.idxmax()]]


def test_wcss_decreases_with_k_under_skewed_weights(spark):
    rng = random.Random(8)
    base_df = create_daily_features_df(
        spark, [[rng.expovariate(1) ** 2 for _ in range(3)] for _ in range(120)]
    )
    skewed_count = F.expr("IF(quote_date = DATE '2020-01-09', 5000, quote_count)")
    daily_df = materialize(base_df.withColumn("quote_count", skewed_count))
    costs = [row.wcss for row in regimes.sweep_regimes(daily_df).orderBy("k").collect()]
    assert costs == sorted(set(costs), reverse=True)


def test_k_sweep_handles_empty_and_constant_input(runs):
    assert runs("regime_k_sweep", "empty").rows.empty
    expected = [(k, [[0.0] * 3], 0.0, None, False) for k in range(2, 11)]
    assert_same_rows(runs("regime_k_sweep", "flat").table, expected)


@pytest.mark.parametrize("market", MARKETS)
def test_export_assigns_every_quote_to_a_converged_cluster(runs, market):
    run = runs("regime_clusters_export", market)
    quotes = brute_force.labelled_quotes(runs, market)[["quote_date", *INDICATORS]]
    assert_same_rows(
        run.table.drop_columns("prediction"), quotes.itertuples(index=False)
    )
    assert len(read_csv_folder(run.output)) == len(quotes)

    z = brute_force.z_scores(run.rows)
    labels = run.rows.prediction.to_numpy()
    wcss = brute_force.within_cluster_sum_of_squares(z, labels)
    centroids = [z[labels == label].mean(axis=0) for label in range(5)]
    assert set(labels) == set(range(5))
    assert (run.rows.groupby("quote_date").prediction.nunique() == 1).all()
    assert brute_force.squared_distances(z, centroids).min(axis=1).sum() >= 0.9 * wcss
    assert wcss <= 0.55 * (z**2).sum()


def test_recovers_synthetic_clusters_and_selects_true_k(spark):
    rng = random.Random(7)
    daily_df = create_daily_features_df(
        spark, [[x + rng.gauss(0, 0.2) for x in blob] for blob in BLOBS * 12]
    )
    models = regimes.fit_regime_range(daily_df, [4, 5, 6])
    labels = [
        row.regime for row in models[5].assign(daily_df).orderBy("quote_date").collect()
    ]
    assert sorted(labels[:5]) == list(range(5))
    assert labels == labels[:5] * 12
    assert (
        regimes.select_best_k(
            regimes.compare_regime_models(daily_df, models, scaled=True)
        )
        == 5
    )


def test_cluster_count_equals_distinct_points_when_k_is_larger(spark):
    daily_df = create_daily_features_df(spark, BLOBS[:3] * 4)
    assert len(regimes.fit_regimes(daily_df, k=5).centres) == 3
    single_centroid_model = regimes.RegimeModel(
        fit_scaling(daily_df), [[0.0, 0.0, 0.0]]
    )
    assert (
        len(regimes.reseed_missing_regimes(daily_df, single_centroid_model, 5).centres)
        == 3
    )


def test_empty_cluster_keeps_its_centroid(spark):
    model = regimes.refine_regimes(
        create_daily_features_df(spark, BLOBS), [(1, 1, 1), (50, 50, 50)]
    )
    assert np.array(model.centres) == pytest.approx(np.array([[0, 0, 0], [50, 50, 50]]))


def test_weighted_silhouette_matches_repeated_rows(spark):
    def compute_silhouette(weight):
        rows = [
            (0, "a", weight),
            (2, "a", weight),
            (10, "b", weight),
            (12, "b", weight),
        ]
        points_df = create_small_df(
            spark, rows, "x double, cluster string, quote_count long"
        )
        return silhouette(points_df, ["x"], "cluster").first().overall_silhouette

    tripled = np.repeat([[0.0], [2.0], [10.0], [12.0]], 3, axis=0)
    assert compute_silhouette(1) == pytest.approx(0.959216, abs=1e-6)
    assert compute_silhouette(3) == pytest.approx(
        brute_force.silhouette(tripled, np.repeat([0, 1], 6))
    )
