"""Skew-resistant joins and row expansion between quotes and their aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from chainmood.execution import choose_task_count

MAX_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_FIELD = 8
COPIES_PER_CHUNK = 20_000
MAX_COPIES_PER_TASK = 5_000_000


def _width(schema: StructType, prefix: str = "") -> str:
    terms = [f"{BYTES_PER_FIELD * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType):
            terms.append(f"coalesce(octet_length({prefix}`{field.name}`), 0)")
        elif isinstance(field.dataType, StructType):
            terms.append(_width(field.dataType, f"{prefix}`{field.name}`."))
    return " + ".join(terms)


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame with primitive and struct columns."""
    return df.agg(F.expr(f"sum({_width(df.schema)})")).first()[0] or 0


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a large fact table to a materialised lookup table with one row per join key.

    Broadcast the lookup if it fits in `max_broadcast_bytes`, to avoid shuffling the fact table.
    Otherwise use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    if size_in_bytes(lookup_df) <= max_broadcast_bytes:
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    return fact_df.join(lookup_df.hint("merge"), list(keys), how)


def repeat_rows(df: DataFrame, count_col: str = "quote_count") -> DataFrame:
    """Repeat each row of a materialised aggregate `count_col` times and drop that column.

    This yields one row per quote without rescanning the quotes. Counts are split into chunks
    and repartitioned before being exploded, so high-volume days don't cause skew.
    """
    total_rows = df.agg(F.sum(count_col)).first()[0] or 0
    num_tasks = choose_task_count(
        df.sparkSession, total_rows, COPIES_PER_CHUNK, MAX_COPIES_PER_TASK
    )
    chunk_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_CHUNK))
    chunk_size = F.least(
        F.col(count_col) - F.col("_start"), F.lit(COPIES_PER_CHUNK)
    ).cast("int")
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn("_start", F.explode(chunk_starts))
        .repartition(num_tasks)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), chunk_size)))
        .drop(count_col, "_start", "_copy")
    )
