"""Sorting, running totals and lags.

Spark processes each window partition in a single task. That is safe for daily tables, whose size
is bounded by the number of dates: see `date_ordered_window`. Tables that grow with the quotes are
range-partitioned instead. Each range is processed independently, and only one summary row per
range is shared across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chainmood.execution import materialize, get_partition_count
from chainmood.schema import PRICE_COLUMNS, QUOTE_KEY

CHAIN_ORDER = (*QUOTE_KEY, *PRICE_COLUMNS)


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a window ordered by date. Use only on tables with at most one row per key and day."""
    return Window.partitionBy(*keys).orderBy("quote_date")


def sort_by_date(df: DataFrame, *tie_breakers: Column | str) -> DataFrame:
    """Sort by date. For quotes, pass a tie-breaker so a skewed date can span several partitions."""
    return df.orderBy("quote_date", *tie_breakers)


def preview(
    df: DataFrame, order: Sequence[str] = CHAIN_ORDER, count: int = 5
) -> DataFrame:
    """Return the first `count` rows in ascending order with nulls last, numbered by `row_no`."""
    sort_exprs = [F.asc_nulls_last(name) for name in order]
    head_df = df.select(*order).orderBy(*sort_exprs).limit(count)
    return head_df.select(
        F.row_number().over(Window.orderBy(*sort_exprs)).alias("row_no"), "*"
    )


def _assign_range_partitions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order` and add the partition ID as `_range`.

    The result is materialised so that all consumers see the same partition boundaries.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    order: Column | str,
    sum_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total `<name>_so_far` and a group total `<name>_total` per key.

    `df` must be aggregated to one row per key and value of `order`, with no nulls.
    """
    df = materialize(df)
    key_window = Window.partitionBy(*keys)
    totals = {f"{name}_total": F.sum(name).over(key_window) for name in sum_cols}
    if get_partition_count(df) == 1:
        running_totals = {
            f"{name}_so_far": F.sum(name).over(key_window.orderBy(order))
            for name in sum_cols
        }
        return df.withColumns(totals | running_totals)

    partitioned_df = _assign_range_partitions(df, [*keys, order])
    offsets = {
        f"_{name}_before": F.sum(name).over(key_window.orderBy("_range")) - F.col(name)
        for name in sum_cols
    }
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .withColumns(totals | offsets)
        .drop(*sum_cols)
    )
    partition_window = Window.partitionBy(*keys, "_range").orderBy(order)
    running_totals = {
        f"{name}_so_far": F.col(f"_{name}_before") + F.sum(name).over(partition_window)
        for name in sum_cols
    }
    return (
        partitioned_df.join(offsets_df, [*keys, "_range"])
        .withColumns(running_totals)
        .drop("_range", *offsets)
    )


def with_previous_value(
    df: DataFrame, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` as `value_col` lagged by one row, with null for the first row.

    `df` must be aggregated to one row per value of `order`, with no nulls.
    """
    df = materialize(df)
    if get_partition_count(df) == 1:
        return df.withColumn(output_col, F.lag(value_col).over(Window.orderBy(*order)))

    partitioned_df = _assign_range_partitions(df, order)
    boundaries_df = (
        partitioned_df.groupBy("_range")
        .agg(F.max_by(value_col, F.struct(*order)).alias("_last"))
        .select(
            "_range", F.lag("_last").over(Window.orderBy("_range")).alias("_carried")
        )
    )
    partition_window = Window.partitionBy("_range").orderBy(*order)
    return (
        partitioned_df.join(boundaries_df, "_range")
        .withColumn(
            output_col, F.coalesce(F.lag(value_col).over(partition_window), "_carried")
        )
        .drop("_range", "_carried")
    )
