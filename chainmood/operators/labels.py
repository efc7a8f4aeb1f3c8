"""Classification labels and the out-of-time train/test split.

Both labels flag the top quartile of the volatility proxy. `high_stress` takes the quartile over
quotes, so each day is weighted by its quote count. `high_vol` takes it over the rows of the
daily modelling table.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.functions.numeric import flag
from chainmood.operators.cleaning import drop_incomplete
from chainmood.operators.large_trades import size_threshold
from chainmood.operators.quantiles import quantile_threshold
from chainmood.operators.sentiment import compute_daily_sentiment
from chainmood.schema import INDICATORS

# The quantile of the volatility proxy at which a label becomes 1.
LABEL_QUANTILE = 0.75


class YearSplit(NamedTuple):
    """Training and test years. Other years are excluded from both splits."""

    train: Sequence[int]
    test: Sequence[int]


STUDY_YEARS = YearSplit(train=(2020, 2021), test=(2022,))


def in_years(years: Sequence[int], date_col: str = "quote_date") -> Column:
    """Build a predicate matching the given years, using date ranges to allow file skipping."""
    ranges = [
        F.col(date_col).between(date(year, 1, 1), date(year, 12, 31)) for year in years
    ]
    return reduce(or_, ranges, F.lit(False))


def split_by_year(
    df: DataFrame, years: YearSplit = STUDY_YEARS, date_col: str = "quote_date"
) -> tuple[DataFrame, DataFrame]:
    """Split rows by year into training and test DataFrames."""
    return df.filter(in_years(years.train, date_col)), df.filter(
        in_years(years.test, date_col)
    )


def with_split_name(df: DataFrame, years: YearSplit = STUDY_YEARS) -> DataFrame:
    """Filter to the training and test years and add `split_name` (train or test)."""
    return df.filter(in_years([*years.train, *years.test])).withColumn(
        "split_name", F.when(in_years(years.train), "train").otherwise("test")
    )


def filter_model_days(daily_df: DataFrame) -> DataFrame:
    """Keep the days that have all three indicators, as required for modelling."""
    return drop_incomplete(daily_df, INDICATORS)


def threshold_flag(column: str, threshold: float | None) -> Column:
    """Return 1 where `column` >= `threshold`, else 0. Always 0 if the threshold is None."""
    return flag(F.col(column) >= F.lit(threshold).cast("double"))


def stress_threshold(
    daily_df: DataFrame, level: float = LABEL_QUANTILE
) -> float | None:
    """Compute a quote-weighted quantile of the volatility proxy over days with all indicators."""
    return quantile_threshold(
        filter_model_days(daily_df), "iv_proxy", level, "quote_count"
    )


def with_stress_label(daily_df: DataFrame, threshold: float | None) -> DataFrame:
    """Keep days with all indicators and add `stress_threshold` and the `high_stress` label."""
    return filter_model_days(daily_df).withColumns(
        {
            "stress_threshold": F.lit(threshold).cast("double"),
            "high_stress": threshold_flag("iv_proxy", threshold),
        }
    )


def label_high_stress(daily_df: DataFrame, level: float = LABEL_QUANTILE) -> DataFrame:
    """Label materialised daily sentiment using a threshold fitted on all of its years."""
    return with_stress_label(daily_df, stress_threshold(daily_df, level))


def stress_labels(quotes_df: DataFrame, level: float = LABEL_QUANTILE) -> DataFrame:
    """Compute daily stress labels directly from clean quotes.

    The labels don't depend on sizes, so this needs no size threshold and scans the quotes once.
    """
    daily_df = materialize(compute_daily_sentiment(quotes_df, None))
    return label_high_stress(daily_df, level).select(
        "quote_date", "quote_count", "iv_proxy", "stress_threshold", "high_stress"
    )


def high_vol_threshold(
    features_df: DataFrame, level: float = LABEL_QUANTILE
) -> float | None:
    """Compute an unweighted quantile of the volatility proxy over the daily modelling table."""
    return quantile_threshold(features_df, "iv_proxy", level)


def with_high_vol_label(features_df: DataFrame, threshold: float | None) -> DataFrame:
    """Add the `high_vol` label using the given threshold."""
    return features_df.withColumn("high_vol", threshold_flag("iv_proxy", threshold))


def label_high_vol(features_df: DataFrame, level: float = LABEL_QUANTILE) -> DataFrame:
    """Add `high_vol` to a materialised daily table, weighting all rows equally."""
    return with_high_vol_label(features_df, high_vol_threshold(features_df, level))


def fit_train_only_thresholds(
    quotes_df: DataFrame, years: YearSplit = STUDY_YEARS
) -> DataFrame:
    """Fit both thresholds on the training years, apply them to all days, and flag changed labels.

    Fitting on all years leaks test data into the training labels. This measures that leakage.
    """
    is_train = in_years(years.train)
    train_size_threshold = size_threshold(quotes_df.filter(is_train))
    daily_df = materialize(compute_daily_sentiment(quotes_df, train_size_threshold))
    baseline_label = threshold_flag("iv_proxy", stress_threshold(daily_df))
    return with_stress_label(
        daily_df, stress_threshold(daily_df.filter(is_train))
    ).select(
        "quote_date",
        F.lit(train_size_threshold).cast("bigint").alias("size_threshold"),
        "stress_threshold",
        "ltf_ratio",
        "high_stress",
        (F.col("high_stress") != baseline_label).alias("label_changed"),
    )
