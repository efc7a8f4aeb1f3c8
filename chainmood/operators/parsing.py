"""Parse raw vendor lines into typed quotes.

Each line has 33 unquoted, comma-separated fields, mapped to columns by position. A missing,
empty or malformed field becomes null without affecting the rest of the line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmood.operators.cleaning import nullify_non_finite
from chainmood.schema import QUOTE_COLUMNS, QUOTE_SCHEMA

# Valid formats by data type. Spark's casts alone would also accept `1d`, `0x1p3` or `2020-1`.
FIELD_PATTERNS = {
    "bigint": r"^[+-]?[0-9]++\z",
    "double": r"^[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    "date": r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}
FIELD_TYPES = {field.name: field.dataType.simpleString() for field in QUOTE_SCHEMA}


def is_data_line() -> Column:
    """Build a predicate that excludes the header (line 1) and blank lines."""
    return F.expr("line_no != 1 AND trim(line_text) != ''")


def split_fields(lines_df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Split `line_text` into 33 trimmed fields.

    The result also includes the passthrough columns and `field_count`, capped at 34.
    """
    split_df = lines_df.select(
        *passthrough_cols,
        F.split("line_text", ",", len(QUOTE_COLUMNS) + 1).alias("_all"),
    )
    field_exprs = [
        f"trim(get(_all, {index})) AS {name}"
        for index, name in enumerate(QUOTE_COLUMNS)
    ]
    return split_df.selectExpr(
        *passthrough_cols, "size(_all) AS field_count", *field_exprs
    )


def _cast_field_sql(name: str) -> str:
    dtype = FIELD_TYPES[name]
    if dtype == "string":
        return f"nullif({name}, '') AS {name}"
    return f"IF({name} RLIKE r'{FIELD_PATTERNS[dtype]}', try_cast({name} AS {dtype}), NULL) AS {name}"


def cast_fields(
    fields_df: DataFrame,
    passthrough_cols: Sequence[str],
    columns: Sequence[str] = QUOTE_COLUMNS,
) -> DataFrame:
    """Cast trimmed fields to their schema types. Empty, malformed and non-finite values become null.

    `inline` acts as a barrier to predicate pushdown. Without it, the optimiser would duplicate
    the parsing expressions in every downstream filter condition, at three times the cost.
    """
    cast_sql = ", ".join(_cast_field_sql(name) for name in columns)
    return nullify_non_finite(
        fields_df.selectExpr(*passthrough_cols, f"inline(array(struct({cast_sql})))")
    )
