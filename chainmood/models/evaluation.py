"""Evaluation metrics for classification and clustering.

All metrics are exact and avoid pairwise row comparisons. `weight` names a frequency weight
column: the number of observations each row represents. Undefined metrics are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmood.functions.geometry import squared_distance
from chainmood.functions.numeric import as_column, safe_ratio
from chainmood.functions.weighted import (
    has_variation,
    weight_or_default,
    weighted_count,
    weighted_mean,
)
from chainmood.operators.ordering import with_running_totals

# The (label, prediction) pair for each cell of the confusion matrix.
CONFUSION_OUTCOMES = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "true_negatives": (0, 0),
    "false_negatives": (1, 0),
}


def confusion_columns(label: str, weight: str | None = None) -> list[Column]:
    """Return aggregates for the four confusion matrix counts. Requires a `prediction` column."""
    return [
        weighted_count(
            F.expr(f"{label} = {actual} AND prediction = {pred}"), weight
        ).alias(name)
        for name, (actual, pred) in CONFUSION_OUTCOMES.items()
    ]


def confusion_counts(
    scored: DataFrame, label: str, weight: str | None = None
) -> DataFrame:
    """Return the confusion matrix counts as a single row."""
    return scored.agg(*confusion_columns(label, weight))


def _class_counts(
    scored: DataFrame,
    score: str,
    label: str,
    weight: str | None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals by descending score."""
    counts = (
        scored.filter(F.col(score).isNotNull())
        .groupBy(*keys, F.col(score).alias("score"))
        .agg(
            weighted_count(F.col(label) == 1, weight).alias("positives"),
            weighted_count(F.col(label) == 0, weight).alias("negatives"),
        )
    )
    return with_running_totals(
        counts, F.desc("score"), ["positives", "negatives"], keys
    )


def auc_by_group(
    scored: DataFrame,
    keys: Sequence[str],
    label: str,
    score: str = "probability",
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's `positives`, `negatives` and area under the ROC curve, `auc`.

    `lead` is the number of concordant positive-negative pairs minus the number of discordant ones.
    It is a decimal because pair counts overflow 64 bits at a few billion rows.
    """
    lower_minus_higher = F.expr("negatives_total - 2 * negatives_so_far + negatives")
    net_concordant = F.col("positives").cast("decimal(18,0)") * lower_minus_higher.cast(
        "decimal(18,0)"
    )
    num_pairs = F.col("positives").cast("double") * F.col("negatives")
    return (
        _class_counts(scored, score, label, weight, keys)
        .groupBy(*keys)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.sum(net_concordant).alias("lead"),
        )
        .withColumn(
            "auc", safe_ratio(num_pairs + F.col("lead").cast("double"), 2 * num_pairs)
        )
    )


def auc(
    scored: DataFrame, label: str, score: str = "probability", weight: str | None = None
) -> float | None:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    return auc_by_group(scored, [], label, score, weight).first()["auc"]


def rank_features(
    examples: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Rank features within each `split_name` by how far their univariate AUC is from 0.5."""
    values = examples.unpivot(["split_name", label], list(features), "feature", "value")
    rank_window = Window.partitionBy("split_name").orderBy(
        F.abs("lead").desc(), "feature"
    )
    return (
        auc_by_group(values, ["split_name", "feature"], label, "value")
        .withColumn("strength_rank", F.row_number().over(rank_window))
        .drop("lead")
    )


def roc_curve(
    scored: DataFrame,
    label: str,
    score: str = "probability",
    weight: str | None = None,
    max_points: int | None = None,
) -> DataFrame:
    """Compute true and false positive counts and rates at or above each distinct score (`cutoff`).

    `max_points` downsamples the curve to the points where TPR + FPR crosses one of that many evenly
    spaced steps. Retained points are exact, and the area changes by at most 2 / `max_points`.
    """
    counts = _class_counts(scored, score, label, weight)

    def rate(count_col: str, excluded: Column | int = 0) -> Column:
        return safe_ratio(F.col(f"{count_col}_so_far") - excluded, f"{count_col}_total")

    def bucketize(tpr: Column, fpr: Column) -> Column:
        rate_sum = F.coalesce(tpr, fpr) + F.coalesce(fpr, tpr)
        return F.floor(rate_sum / 2 * max_points)

    tpr, fpr = rate("positives"), rate("negatives")
    if max_points is not None:
        previous_bucket = bucketize(
            rate("positives", F.col("positives")), rate("negatives", F.col("negatives"))
        )
        counts = counts.filter(bucketize(tpr, fpr) > previous_bucket)
    return counts.select(
        F.col("score").alias("cutoff"),
        F.col("positives_so_far").alias("true_positives"),
        F.col("negatives_so_far").alias("false_positives"),
        tpr.alias("tpr"),
        fpr.alias("fpr"),
    )


def with_silhouette(
    points: DataFrame,
    coordinates: Sequence[Column | str],
    cluster_col: str,
    weight: str | None = "quote_count",
    clustering: str | None = None,
) -> DataFrame:
    """Add each point's `silhouette` using squared Euclidean distance; null with only one cluster.

    The mean squared distance to a cluster is the squared distance to its centroid plus its
    variance, so each point needs only one summary per cluster. An optional `clustering` column
    distinguishes multiple clusterings of the same points.
    """
    axes = [as_column(axis) for axis in coordinates]
    clustering_id = F.lit(True) if clustering is None else F.col(clustering)
    centroid = [weighted_mean(axis, weight) for axis in axes]
    variance = sum(
        F.when(
            has_variation(axis), weighted_mean(axis * axis, weight) - mean * mean
        ).otherwise(0.0)
        for axis, mean in zip(axes, centroid)
    )
    summaries = points.groupBy(
        clustering_id.alias("clustering"), F.col(cluster_col).alias("name")
    ).agg(
        F.sum(weight_or_default(weight)).alias("size"),
        F.array(*centroid).alias("centre"),
        F.greatest(variance, F.lit(0.0)).alias("scatter"),
    )

    def mean_distance(summary: Column) -> Column:
        return squared_distance(F.array(*axes), summary["centre"]) + summary["scatter"]

    clusters = F.filter(
        "_groups", lambda summary: summary["clustering"] == clustering_id
    )
    own_cluster = F.get(
        F.filter(clusters, lambda summary: summary["name"] == F.col(cluster_col)), 0
    )
    other_clusters = F.filter(
        clusters, lambda summary: summary["name"] != F.col(cluster_col)
    )
    size = F.col("_own.size")
    intra_dist = F.col("_inside")
    inter_dist = F.col("_outside")
    score = F.coalesce(
        safe_ratio(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)),
        F.lit(0.0),
    )
    return (
        points.withColumn(
            "_groups", summaries.agg(F.collect_list(F.struct("*"))).scalar()
        )
        .withColumns(
            {
                "_own": own_cluster,
                "_outside": F.array_min(F.transform(other_clusters, mean_distance)),
            }
        )
        .withColumn(
            "_inside", safe_ratio(mean_distance(F.col("_own")) * size, size - 1)
        )
        .withColumn("silhouette", F.when(inter_dist.isNotNull(), score))
        .drop("_groups", "_own", "_inside", "_outside")
    )


def silhouette(
    points: DataFrame,
    coordinates: Sequence[Column | str],
    cluster_col: str,
    weight: str | None = "quote_count",
) -> DataFrame:
    """Return each cluster's `quote_count` and mean `silhouette`, plus the `overall_silhouette`."""
    cluster_scores = (
        with_silhouette(points, coordinates, cluster_col, weight)
        .groupBy(cluster_col)
        .agg(
            F.sum(weight_or_default(weight)).alias("quote_count"),
            weighted_mean("silhouette", weight).alias("silhouette"),
        )
    )
    overall_score = weighted_mean("silhouette", "quote_count", Window.partitionBy())
    return cluster_scores.withColumn("overall_silhouette", overall_score)
