"""Reproducible random sampling of quotes.

Sampling hashes the seed and each row's `row_id` (see `sources.tables.with_row_id`). Unlike
`DataFrame.sample` and `randomSplit`, it is unaffected by core count, input split size or task
retries, and duplicate rows are still sampled independently. Quotes without a `row_id` are sampled
by position within their partition, which is reproducible only if the partitions are unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmood.functions.numeric import uniform_draw
from chainmood.functions.weighted import correlation
from chainmood.operators.statistics import unpivot_indicators


def _uniform_random_column(quotes_df: DataFrame, seed: int) -> Column:
    return (
        uniform_draw("row_id", seed) if "row_id" in quotes_df.columns else F.rand(seed)
    )


def sample_quotes(
    quotes_df: DataFrame, fraction: float = 0.03, seed: int = 42
) -> DataFrame:
    """Sample each quote independently with probability `fraction`."""
    return quotes_df.filter(_uniform_random_column(quotes_df, seed) < fraction).drop(
        "row_id"
    )


def split_random(
    quotes_df: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add `split_name`: test with probability `test_fraction`, else train."""
    split_name = F.when(
        _uniform_random_column(quotes_df, seed) >= 1 - test_fraction, "test"
    ).otherwise("train")
    return quotes_df.withColumn("split_name", split_name).drop("row_id")


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows, each with its occurrence `count`.

    Selects the rows with the smallest seeded hash of their values. A pre-filter with a safety
    margin drops nearly all other rows during the scan, so only candidates are shuffled. Its
    cutoff is based on the distinct row count, so duplicates don't shrink the sample.
    """
    distinct_count = df.agg(F.approx_count_distinct(F.xxhash64(*df.columns))).first()[0]
    random_value = uniform_draw(F.struct(*df.columns), seed)
    candidates_df = df.filter(random_value < 2 * max_rows / max(distinct_count, 1))
    return (
        candidates_df.groupBy(*df.columns).count().orderBy(random_value).limit(max_rows)
    )


def compute_sampling_error(
    daily_df: DataFrame, sampled_daily_df: DataFrame
) -> DataFrame:
    """For each indicator, count the days missing from a sample and measure the error on the rest."""
    estimates_df = unpivot_indicators(sampled_daily_df).select(
        "quote_date", "indicator", F.col("value").alias("estimate")
    )
    error = F.col("estimate") - F.col("value")
    return (
        unpivot_indicators(daily_df)
        .join(estimates_df, ["quote_date", "indicator"], "left")
        .groupBy("indicator")
        .agg(
            F.count("value").alias("day_count"),
            (F.count("value") - F.count(error)).alias("missed_days"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_absolute_error"),
            correlation("value", "estimate").alias("correlation"),
        )
    )
