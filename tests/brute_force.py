"""Brute-force NumPy reference implementations of the models, with one row per observation."""

import numpy as np

from chainmood.plans.inputs_sql import WITH_STUDY
from chainmood.schema import INDICATORS


def labelled_quotes(runs, market):
    """Return one row per model quote with its daily indicators and stress label."""
    columns = f"quote_date, year, {', '.join(INDICATORS)}, high_stress, c_iv"
    return runs.sql(f"{WITH_STUDY} SELECT {columns} FROM labelled", market).to_pandas()


def z_scores(quotes):
    values = quotes[list(INDICATORS)].to_numpy()
    return (values - values.mean(axis=0)) / values.std(axis=0, ddof=1)


def squared_distances(points, centroids):
    return ((points[:, None, :] - np.asarray(centroids)[None, :, :]) ** 2).sum(axis=2)


def within_cluster_sum_of_squares(points, labels):
    clusters = [points[labels == label] for label in np.unique(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def silhouette(points, labels):
    """Return the mean silhouette score from pairwise squared distances.

    Duplicate rows are scored once and weighted by their count.
    """
    _, first_indices, counts = np.unique(
        np.column_stack([points, labels]), axis=0, return_index=True, return_counts=True
    )
    sizes, scores = np.bincount(labels), []
    for i in first_indices:
        dist_sums = np.bincount(labels, ((points - points[i]) ** 2).sum(axis=1))
        label = labels[i]
        inter_dist = min(
            dist_sums[k] / sizes[k] for k in np.flatnonzero(sizes) if k != label
        )
        intra_dist = (
            dist_sums[label] / (sizes[label] - 1) if sizes[label] > 1 else inter_dist
        )
        scores.append((inter_dist - intra_dist) / max(intra_dist, inter_dist))
    return np.average(scores, weights=counts)


def design(df):
    return np.column_stack([np.ones(len(df)), df.put_call_ratio, df.ltf_ratio])


def logistic_probabilities(train_df, labels, test_df):
    """Fit a maximum-likelihood logistic model by Newton's method and score the test rows."""
    features, weights = design(train_df), np.zeros(3)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * (probs * (1 - probs))) @ features
        weights += np.linalg.solve(hessian, features.T @ (np.asarray(labels) - probs))
    return 1 / (1 + np.exp(-design(test_df) @ weights))
