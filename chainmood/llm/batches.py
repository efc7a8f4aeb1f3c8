"""Helpers for running vectorized code on executors over size-limited chunks of whole documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from chainmood.llm.arrays import chunk_slices
from chainmood.llm.columns import named, columns_except

CHUNK_BYTES = 2**19
ROW_OVERHEAD_BYTES = 128

Columns = Sequence


def split_batch(
    batch: pa.RecordBatch, column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks of about `limit` bytes or elements of `column`."""
    values = batch[column]
    size_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    for chunk in chunk_slices(
        size_fn(values).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES, limit
    ):
        yield batch[chunk]


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow arrays, NumPy arrays or lists to a record batch with the given schema."""
    arrays = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
    column: str = "text",
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of rows and return the batches it yields, without a shuffle.

    Task memory scales with `limit` or the longest text rather than the partition size. Invalid
    UTF-8 bytes in `column` are replaced with U+FFFD.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=large_types)
    if isinstance(df.schema[column].dataType, StringType):
        df = df.withColumn(column, F.make_valid_utf8(column))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, column, limit):
                for columns in func(chunk):
                    yield to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    input_cols: Sequence[str] = ("text",),
    limit: int = CHUNK_BYTES,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to the Arrow arrays of `input_cols`.

    Existing columns of the same name are replaced. Workers don't return the columns in `drop`.
    """
    added_schema = StructType.fromDDL(schema)
    retained_cols = columns_except(df, [*added_schema.names, *drop])
    aliases = {
        name: f"_{i}"
        for i, name in enumerate(dict.fromkeys([*input_cols, *retained_cols]))
    }
    input_df = df.select([named(name).alias(alias) for name, alias in aliases.items()])
    output_schema = StructType(
        [input_df.schema[aliases[name]] for name in retained_cols] + added_schema.fields
    )

    def append_columns(batch: pa.RecordBatch) -> Iterator[Columns]:
        results = func(*(batch[aliases[name]] for name in input_cols))
        yield [*(batch[aliases[name]] for name in retained_cols), *results]

    output_df = map_chunks(
        input_df, append_columns, output_schema, aliases[input_cols[0]], limit
    )
    return output_df.toDF(*retained_cols, *added_schema.names)
