"""Frequency-weighted aggregates, where each row represents several identical observations.

Functions that accept `window` can also be used as window aggregates. Null values are ignored.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from chainmood.functions.numeric import as_column, safe_ratio

# Relative tolerance for equality, since means of identical values can differ by rounding error.
SUMMATION_TOLERANCE = 1e-12


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def weight_or_default(weight: Column | str | None) -> Column:
    """Return the weight column, defaulting to a weight of 1 per row."""
    return F.lit(1).cast("bigint") if weight is None else as_column(weight)


def weighted_count(
    condition: Column, weight: Column | str | None, window: WindowSpec | None = None
) -> Column:
    """Count the observations that match the condition, returning 0 if there are none."""
    return F.coalesce(
        _apply_window(F.sum(F.when(condition, weight_or_default(weight))), window),
        F.lit(0),
    )


def weighted_mean(
    value: Column | str, weight: Column | str | None, window: WindowSpec | None = None
) -> Column:
    """Return the weighted mean, clamped to [min, max] so that it is exact for constant input."""
    value = as_column(value)
    total = _apply_window(F.sum(value * weight_or_default(weight)), window)
    mean = safe_ratio(total, weighted_count(value.isNotNull(), weight, window))
    return F.least(
        F.greatest(mean, _apply_window(F.min(value), window)),
        _apply_window(F.max(value), window),
    )


def differs_beyond_tolerance(low: Column, high: Column) -> Column:
    """Check whether `high` exceeds `low` by more than the floating-point tolerance."""
    return high - low > SUMMATION_TOLERANCE * F.greatest(F.abs(low), F.abs(high))


def has_variation(value: Column | str) -> Column:
    """Check whether a group's values vary beyond the tolerance. Returns null if it has none."""
    return differs_beyond_tolerance(F.min(value), F.max(value))


def pearson(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Compute the Pearson correlation from centered sums of squares and cross products."""
    ratio = safe_ratio(sum_xy, F.sqrt(sum_xx * sum_yy))
    return F.when(ratio > 1, 1.0).when(ratio < -1, -1.0).otherwise(ratio)


def correlation(x_col: str, y_col: str) -> Column:
    """Compute the unweighted Pearson correlation over rows where both values are non-null.

    Returns null if either column is constant, a case where Spark's `corr` fails in ANSI mode.
    """
    both_not_null = F.isnotnull(x_col) & F.isnotnull(y_col)
    x = F.when(both_not_null, F.col(x_col))
    y = F.when(both_not_null, F.col(y_col))
    return F.when(
        has_variation(x) & has_variation(y),
        pearson(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y)),
    )
