"""Nearest-rank quantiles: the observed value at ascending rank ceil(level * n).

Spark's exact `percentile` holds a group's values in a single task's memory. This module instead
pre-aggregates value counts map-side and locates the rank with distributed running totals.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.functions.numeric import (
    LEVEL_STEPS,
    as_column,
    truncate_to_leading_bits,
    quantile_level_to_steps,
    quantile_rank,
    shift_left,
    trailing_bit_count,
)
from chainmood.functions.weighted import weight_or_default
from chainmood.operators.ordering import date_ordered_window, with_running_totals

# Fraction of the allowed rank error allocated to a sketch, leaving headroom for merge error.
SKETCH_ERROR_FACTOR = 0.1

BITS_PER_STEP = 8
_POWERS_OF_TWO = (
    "concat(array(0L), transform(sequence(0, 62), i -> shiftleft(1L, i)),"
    " transform(sequence(0, 63), i -> shiftleft(-1L, i)))"
)


def value_counts(
    df: DataFrame,
    value_col: Column | str,
    weight: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the total `weight` for each key and non-null `value`."""
    counts_df = df.groupBy(*keys, as_column(value_col).alias("value")).agg(
        F.sum(weight_or_default(weight)).alias("weight")
    )
    return counts_df.filter(F.col("value").isNotNull())


def exact_quantiles(
    df: DataFrame,
    value_col: Column | str,
    levels: Sequence[float],
    weight: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the exact quantile as `value` per key and `level`, omitting keys with only nulls."""
    ranked_df = with_running_totals(
        value_counts(df, value_col, weight, keys), "value", ["weight"], keys
    )
    last_rank = F.col("weight_so_far")
    first_rank = last_rank - F.col("weight") + 1
    return (
        ranked_df.withColumn(
            "steps",
            F.explode(F.lit([quantile_level_to_steps(level) for level in levels])),
        )
        .filter(quantile_rank("weight_total", "steps").between(first_rank, last_rank))
        .select(*keys, (F.col("steps") / LEVEL_STEPS).alias("level"), "value")
    )


def sketch_accuracy(rank_error: float) -> int:
    """Return a `percentile_approx` accuracy that stays safely within the relative rank error."""
    return math.ceil(1 / (rank_error * SKETCH_ERROR_FACTOR))


def quantile_threshold(
    df: DataFrame, value_col: str, level: float, weight: str | None = None
) -> float | int | None:
    """Return a single exact quantile of a column, or None if it has no non-null values."""
    return (
        exact_quantiles(df, value_col, [level], weight).agg(F.min("value")).first()[0]
    )


def expanding_quantile(
    df: DataFrame, value_col: Column | str, level: float
) -> DataFrame:
    """For each `quote_date`, compute the exact quantile of an integer column over all prior dates.

    Returns the date, `history_count` and `value`, which is null if there are no prior values.

    To avoid a self-join, radix selection runs for all dates at once, a few bits at a time. Each
    iteration counts the prior values in each candidate bucket with a running total over dates,
    then keeps the bucket containing the date's target rank. Values below 131,072 take three
    iterations, and any 64-bit value at most nine. Window partitions have at most two rows per
    date or one per bucket.
    """
    counts_df = materialize(
        df.groupBy(
            "quote_date", as_column(value_col).cast("bigint").alias("value")
        ).agg(F.count("*").alias("weight"))
    )
    has_value = F.col("value").isNotNull()
    history_df = (
        counts_df.groupBy("quote_date")
        .agg(F.sum(F.when(has_value, F.col("weight")).otherwise(0)).alias("weight"))
        .select(
            "quote_date",
            (F.sum("weight").over(date_ordered_window()) - F.col("weight")).alias(
                "history_count"
            ),
        )
    )
    candidates_df = history_df.filter("history_count > 0").select(
        "quote_date",
        quantile_rank("history_count", quantile_level_to_steps(level)).alias("rank"),
        F.explode(F.expr(_POWERS_OF_TWO)).alias("cell"),
    )
    active_counts_df = counts_df.filter(has_value)
    bits = 1
    while True:
        buckets_df = materialize(
            _find_rank_buckets(candidates_df, active_counts_df, bits)
        )
        min_bucket, max_bucket, remaining_bits = buckets_df.agg(
            F.min("cell"), F.max("cell"), F.max(trailing_bit_count(F.col("cell"), bits))
        ).first()
        if not remaining_bits:
            quantiles_df = buckets_df.select("quote_date", F.col("cell").alias("value"))
            return history_df.join(quantiles_df, "quote_date", "left")
        active_counts_df = counts_df.filter(
            truncate_to_leading_bits(F.col("value"), bits).between(
                min_bucket, max_bucket
            )
        )
        candidates_df = _split_buckets(buckets_df, bits)
        bits += BITS_PER_STEP


def _find_rank_buckets(
    candidates_df: DataFrame, counts_df: DataFrame, bits: int
) -> DataFrame:
    """Find the bucket containing each date's target rank, and the rank within that bucket."""
    bucket_counts_df = counts_df.groupBy(
        "quote_date", truncate_to_leading_bits(F.col("value"), bits).alias("cell")
    ).agg(F.sum("weight").alias("weight"))
    # Candidates have weight 0 and sort first, so their running totals exclude same-date counts.
    bucket_window = Window.partitionBy("cell").orderBy("quote_date", "weight")
    date_window = Window.partitionBy("quote_date").orderBy("cell")
    rank_offset = F.sum("held").over(date_window) - F.col("held")
    return (
        candidates_df.withColumn("weight", F.lit(0))
        .unionByName(bucket_counts_df, allowMissingColumns=True)
        .withColumn("held", F.sum("weight").over(bucket_window))
        .filter("rank IS NOT NULL AND held > 0")
        .withColumn("rank", F.col("rank") - rank_offset)
        .filter("rank BETWEEN 1 AND held")
        .select("quote_date", "rank", "cell")
    )


def _split_buckets(buckets_df: DataFrame, bits: int) -> DataFrame:
    """Split each date's bucket into sub-buckets for the next iteration."""
    bucket = F.col("cell")
    coarse_bits = trailing_bit_count(bucket, bits)
    fine_bits = trailing_bit_count(bucket, bits + BITS_PER_STEP)
    sub_bucket_indices = F.sequence(
        F.lit(0).cast("bigint"), shift_left(F.lit(1), coarse_bits - fine_bits) - 1
    )
    return buckets_df.select(
        "*", fine_bits.alias("fine"), F.explode(sub_bucket_indices).alias("place")
    ).select(
        "quote_date",
        "rank",
        (bucket + shift_left(F.col("place"), F.col("fine"))).alias("cell"),
    )
