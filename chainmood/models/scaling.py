"""Weighted moments and z-scores, used because MLlib's scaler and PCA don't support weights."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmood.functions.weighted import has_variation, weight_or_default, weighted_mean
from chainmood.schema import INDICATORS

Z_COLUMNS = ("z_put_call", "z_iv", "z_ltf")


@dataclass(frozen=True)
class Scaling:
    """Means and sample standard deviations. A constant column has deviation 0 and scales to 0."""

    columns: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    def z_scores(self) -> list[Column]:
        """Return a z-score expression for each column, preserving nulls."""
        return [
            (F.col(name) - mean) / stddev if stddev else F.when(F.isnotnull(name), 0.0)
            for name, mean, stddev in zip(self.columns, self.means, self.deviations)
        ]


@dataclass(frozen=True)
class Moments:
    """Observation count, column means and sample covariance matrix."""

    columns: Sequence[str]
    count: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    def scaling(self) -> Scaling:
        return Scaling(
            list(self.columns), self.means.tolist(), self.deviations.tolist()
        )

    def correlation(self) -> np.ndarray:
        """Return the correlation matrix, with all zeros for constant columns."""
        scale = np.where(self.deviations > 0, self.deviations, 1.0)
        return self.covariance / np.outer(scale, scale)


def fit_moments(
    df: DataFrame, columns: Sequence[str], weight: str | None = "quote_count"
) -> Moments:
    """Compute the moments of non-null columns, in two passes to avoid catastrophic cancellation."""
    count, means, variation_flags = df.agg(
        F.sum(weight_or_default(weight)),
        F.array(
            *[F.coalesce(weighted_mean(name, weight), F.lit(0.0)) for name in columns]
        ),
        F.array(*[has_variation(name) for name in columns]),
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    varying_indices = [
        index for index, is_varying in enumerate(variation_flags) if is_varying
    ]
    if varying_indices:
        centred = [F.col(name) - mean for name, mean in zip(columns, means)]
        pairs = [(i, j) for i in varying_indices for j in varying_indices if i <= j]
        sums = df.agg(
            *[
                F.sum(weight_or_default(weight) * centred[i] * centred[j])
                for i, j in pairs
            ]
        ).first()
        for (i, j), total in zip(pairs, sums):
            covariance[i, j] = covariance[j, i] = total / (count - 1)
    return Moments(tuple(columns), count or 0, np.array(means), covariance)


def fit_scaling(
    df: DataFrame,
    columns: Sequence[str] = INDICATORS,
    weight: str | None = "quote_count",
) -> Scaling:
    """Fit a scaling that standardises the columns to mean 0 and sample standard deviation 1."""
    return fit_moments(df, columns, weight).scaling()


def standardize(
    df: DataFrame, scaling: Scaling, output_cols: Sequence[str] = Z_COLUMNS
) -> DataFrame:
    """Add the z-scores as `output_cols`."""
    return df.withColumns(dict(zip(output_cols, scaling.z_scores(), strict=True)))
