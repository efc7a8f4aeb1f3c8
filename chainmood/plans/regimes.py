"""Jobs that detect market regimes from the indicators, independently of calendar phases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chainmood.models import components, regimes
from chainmood.models.evaluation import silhouette
from chainmood.models.scaling import Z_COLUMNS, fit_scaling, standardize
from chainmood.plans.inputs import load_model_days, resolve_output_folder
from chainmood.schema import INDICATORS
from chainmood.sources.exports import write_clusters


def standardized_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the daily indicators to z-scores, weighting each day by its quote count."""
    days = load_model_days(spark, data_dir)
    return standardize(days, fit_scaling(days)).select(
        "quote_date", "quote_count", *Z_COLUMNS
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA on the indicators and return each component's loadings and explained variance."""
    pca_model = components.fit_pca(load_model_days(spark, data_dir))
    return components.explained_variance(spark, pca_model)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each day onto the principal components, for a scatter plot by market phase."""
    days = load_model_days(spark, data_dir)
    projected = components.pca_projection(days, components.fit_pca(days))
    return projected.select(
        "quote_date", "market_phase", "quote_count", "pc1", "pc2", "pc3"
    )


def regime_k_sweep(
    spark: SparkSession,
    data_dir: str,
    regime_counts: Sequence[int] = regimes.SWEEP_K_VALUES,
) -> DataFrame:
    """Run k-means for each candidate k and report elbow and silhouette metrics and the best k."""
    return regimes.sweep_regimes(load_model_days(spark, data_dir), regime_counts)


def regime_clusters_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = regimes.REGIME_COUNT,
) -> DataFrame:
    """Fit market regimes with k-means and export each quote's cluster assignment."""
    days = load_model_days(spark, data_dir)
    clustered = regimes.clustered_quotes(days, regimes.fit_regimes(days, k))
    write_clusters(
        clustered, resolve_output_folder(spark, output, "regime_clusters_export")
    )
    return clustered


def _assign_refined_regimes(
    spark: SparkSession, data_dir: str, start: regimes.Centres
) -> DataFrame:
    days = load_model_days(spark, data_dir)
    return regimes.refine_regimes(days, start).assign(days)


def regime_refinement(
    spark: SparkSession, data_dir: str, start: regimes.Centres = regimes.INITIAL_CENTRES
) -> DataFrame:
    """Fit regimes from the given initial centroids, so regime IDs are stable across runs."""
    assignments = _assign_refined_regimes(spark, data_dir, start)
    return assignments.select("quote_date", "quote_count", "regime", "squared_distance")


def regime_profiles(
    spark: SparkSession, data_dir: str, start: regimes.Centres = regimes.INITIAL_CENTRES
) -> DataFrame:
    """Summarize each regime's size, mean indicators and within-cluster sum of squares."""
    return regimes.regime_profiles(_assign_refined_regimes(spark, data_dir, start))


def regimes_by_phase(
    spark: SparkSession, data_dir: str, start: regimes.Centres = regimes.INITIAL_CENTRES
) -> DataFrame:
    """Cross-tabulate regimes and calendar phases to show how closely they align."""
    return regimes.regimes_by_phase(_assign_refined_regimes(spark, data_dir, start))


def regime_transitions(
    spark: SparkSession, data_dir: str, start: regimes.Centres = regimes.INITIAL_CENTRES
) -> DataFrame:
    """Compute day-to-day transition counts and probabilities to measure regime persistence."""
    return regimes.regime_transitions(_assign_refined_regimes(spark, data_dir, start))


def phase_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the calendar phases, as a baseline for regime clustering."""
    return silhouette(load_model_days(spark, data_dir), INDICATORS, "market_phase")
