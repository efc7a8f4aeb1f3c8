"""Feature distribution drift between the training and test years."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmood.execution import create_small_df
from chainmood.functions.numeric import safe_ratio
from chainmood.operators.labels import STUDY_YEARS, YearSplit, with_split_name
from chainmood.operators.ordering import with_running_totals

SPLIT_NAMES = ("train", "test")


def feature_drift(
    examples: DataFrame, features: Sequence[str], years: YearSplit = STUDY_YEARS
) -> DataFrame:
    """Return the train and test counts and medians, and two exact drift metrics, per `feature`.

    `ks_distance` is the Kolmogorov-Smirnov statistic, and `outside_share` the share of test values
    outside the training range. Both are null if either split is empty. All metrics come from one
    set of distributed running totals over the counts of each distinct value.
    """
    value_counts = (
        with_split_name(examples, years)
        .unpivot("split_name", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            *[
                F.count_if(F.col("split_name") == split).alias(split)
                for split in SPLIT_NAMES
            ]
        )
    )

    def empirical_cdf(split: str) -> Column:
        return safe_ratio(f"{split}_so_far", f"{split}_total")

    def median(split: str) -> Column:
        return F.min(
            F.expr(
                f"IF({split} > 0 AND 2 * {split}_so_far >= {split}_total, value, NULL)"
            )
        )

    out_of_range_count = F.expr(
        "IF(train = 0 AND train_so_far IN (0, train_total), test, 0)"
    )
    metrics = (
        with_running_totals(value_counts, "value", SPLIT_NAMES, ["feature"])
        .groupBy("feature")
        .agg(
            *[F.sum(split).alias(f"{split}_count") for split in SPLIT_NAMES],
            *[median(split).alias(f"{split}_median") for split in SPLIT_NAMES],
            F.max(F.abs(empirical_cdf("train") - empirical_cdf("test"))).alias(
                "ks_distance"
            ),
            F.when(
                F.sum("train") > 0, safe_ratio(F.sum(out_of_range_count), F.sum("test"))
            ).alias("outside_share"),
        )
    )
    feature_names = create_small_df(
        examples.sparkSession, [[name] for name in features], "feature string"
    )
    return feature_names.join(metrics, "feature", "left").fillna(
        0, [f"{split}_count" for split in SPLIT_NAMES]
    )
