"""Column helpers that let operators handle DataFrames with arbitrary extra columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names not in `names`, compared case-insensitively as in Spark."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once however often they are referenced."""
    fields = F.inline(F.array(struct))
    retained_cols = columns_except(df, df.select(fields).columns)
    return df.select(*map(named, retained_cols), fields)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def text_hash() -> Column:
    """Hash the text to distinguish rows with the same `doc_id` but different content."""
    return F.xxhash64("text").alias("text_hash")


def document_join_key(hash_col: Column | str | None = None) -> Column:
    """Build a join key from `doc_id` and the text hash that handles null and duplicate IDs.

    Pass `hash_col` if the DataFrame no longer has the text column. The key is cast to a fixed type
    so that two joins on the same DataFrame can reuse a shuffle.
    """
    key = F.struct("doc_id", text_hash() if hash_col is None else hash_col)
    return key.cast("struct<doc_id: bigint, text_hash: bigint>")
