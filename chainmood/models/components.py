"""Principal component analysis (PCA) of the standardised indicators."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmood.execution import create_small_df
from chainmood.models.scaling import Scaling, fit_moments
from chainmood.schema import INDICATORS

LOADING_COLUMNS = ("loading_put_call", "loading_iv", "loading_ltf")

# Loadings this close in magnitude are treated as tied when choosing a component's sign.
SIGN_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model: scaling, eigenvalues and rows of loadings, by descending eigenvalue."""

    scaling: Scaling
    eigenvalues: np.ndarray
    loadings: np.ndarray
    total_variance: float

    def explained_shares(self) -> list[float]:
        """Return the explained variance ratios, or an empty list if the total variance is zero."""
        return (
            (self.eigenvalues / self.total_variance).tolist()
            if self.total_variance
            else []
        )

    def coordinates(self) -> list[Column]:
        """Return expressions that project a row onto each component."""
        z_scores = self.scaling.z_scores()
        return [
            sum(z * loading for z, loading in zip(z_scores, component))
            for component in self.loadings.tolist()
        ]


def fit_pca(
    df: DataFrame,
    columns: Sequence[str] = INDICATORS,
    k: int | None = None,
    weight: str | None = "quote_count",
) -> PrincipalComponents:
    """Fit the top `k` components (default: all), each signed so its largest loading is positive.

    Spark aggregates the covariance; only that small matrix is decomposed on the driver.
    """
    moments = fit_moments(df, columns, weight)
    eigvals, eigvecs = np.linalg.eigh(moments.correlation())
    eigvals = np.maximum(eigvals[::-1], 0.0)
    loadings = eigvecs.T[::-1].copy()
    for component in loadings:
        is_largest = np.abs(component) >= np.abs(component).max() - SIGN_TOLERANCE
        component *= np.sign(component[is_largest][0])
    return PrincipalComponents(
        moments.scaling(), eigvals[:k], loadings[:k], float(eigvals.sum())
    )


def explained_variance(
    spark: SparkSession,
    components: PrincipalComponents,
    loading_cols: Sequence[str] = LOADING_COLUMNS,
) -> DataFrame:
    """Return each component's eigenvalue, explained and cumulative variance ratio, and loadings."""
    ratios = components.explained_shares()
    stats = zip(
        components.eigenvalues.tolist(),
        ratios,
        accumulate(ratios),
        components.loadings.tolist(),
    )
    rows = [
        (number, eigenvalue, ratio, cumulative_ratio, *loadings)
        for number, (eigenvalue, ratio, cumulative_ratio, loadings) in enumerate(
            stats, start=1
        )
    ]
    double_cols = ["eigenvalue", "explained_share", "cumulative_share", *loading_cols]
    return create_small_df(
        spark, rows, ", ".join(["component int", *[f"{n} double" for n in double_cols]])
    )


def pca_projection(df: DataFrame, components: PrincipalComponents) -> DataFrame:
    """Add `pc1`, `pc2` and so on. Return no rows if the total variance is zero."""
    coordinates = enumerate(components.coordinates(), start=1)
    projected = df.withColumns({f"pc{number}": value for number, value in coordinates})
    return projected.filter(F.lit(components.total_variance > 0))
