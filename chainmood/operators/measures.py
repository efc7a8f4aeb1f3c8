"""Metrics defined as ratios of sums.

Every indicator and chain average has this form. Aggregating numerators and denominators
separately lets one scan of the quotes serve several metrics and grains: sums by day and price
roll up to daily sums, which roll up to monthly sums.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmood.functions.numeric import safe_ratio


class RatioMetric(NamedTuple):
    """A metric defined as the ratio of two additive aggregates."""

    numerator: Column
    denominator: Column


def mean_metric(column: Column | str) -> RatioMetric:
    """Express the unweighted mean of a column as a ratio metric, ignoring nulls."""
    return RatioMetric(F.sum(column), F.count(column))


def aggregate_ratios(
    quotes_df: DataFrame,
    keys: Sequence[Column | str],
    ratios: Mapping[str, RatioMetric],
) -> DataFrame:
    """Compute `quote_count` and each ratio per group. A zero denominator yields null."""
    return quotes_df.groupBy(*keys).agg(
        F.count("*").alias("quote_count"),
        *[safe_ratio(*ratio).alias(name) for name, ratio in ratios.items()],
    )


def aggregate_ratio_components(
    quotes_df: DataFrame,
    keys: Sequence[Column | str],
    ratios: Mapping[str, RatioMetric],
) -> DataFrame:
    """Compute `quote_count` and each `<name>_numerator` and `<name>_denominator` per group."""
    component_exprs = [
        agg_expr.alias(f"{name}_{component}")
        for name, ratio in ratios.items()
        for component, agg_expr in ratio._asdict().items()
    ]
    return quotes_df.groupBy(*keys).agg(
        F.count("*").alias("quote_count"), *component_exprs
    )


def ratio_rollup_exprs(names: Iterable[str]) -> list[Column]:
    """Build expressions that roll up `aggregate_ratio_components` output to a coarser grain.

    The results match those of `aggregate_ratios` at that grain.
    """
    return [
        F.sum("quote_count").alias("quote_count"),
        *[
            F.expr(
                f"try_divide(sum({name}_numerator), sum({name}_denominator)) AS {name}"
            )
            for name in names
        ],
    ]
