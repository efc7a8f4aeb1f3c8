"""Data profiling: row counts, column types, missing values and value ranges."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    NumericType,
    StringType,
)

# Spark's whole-stage codegen supports at most 100 fields per aggregation. Columnar tables are
# therefore profiled in batches of columns, which still reads each column only once.
COLUMNS_PER_PASS = 11


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias("row_count"))


def profile_table(df: DataFrame) -> DataFrame:
    """Profile each column's position, type, null and non-finite counts, and finite min and max."""

    def build_stat_exprs(column: str, dtype: DataType) -> dict[str, str]:
        is_finite = f"abs(double({column})) < double('inf')"
        finite_value = f"IF({is_finite}, double({column}), NULL)"
        is_numeric = isinstance(dtype, NumericType)
        is_fractional = isinstance(dtype, FractionalType)
        return {
            "data_type": f"'{dtype.simpleString()}'",
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "non_finite_count": f"count_if(NOT {is_finite})" if is_fractional else "0L",
            "min_value": f"min({finite_value})" if is_numeric else "double(NULL)",
            "max_value": f"max({finite_value})" if is_numeric else "double(NULL)",
        }

    return _compute_column_stats(df, build_stat_exprs, COLUMNS_PER_PASS)


def profile_inferred_table(df: DataFrame) -> DataFrame:
    """Profile each column's inferred type category (number, date or other) and missing count."""

    def build_stat_exprs(column: str, dtype: DataType) -> dict[str, str]:
        type_category = "date" if isinstance(dtype, DateType) else "other"
        is_present = r"RLIKE r'\S'" if isinstance(dtype, StringType) else "IS NOT NULL"
        return {
            "kind": (
                "'number'" if isinstance(dtype, NumericType) else f"'{type_category}'"
            ),
            "row_count": "count(*)",
            "missing_count": f"count(*) - count_if({column} {is_present})",
        }

    return _compute_column_stats(df, build_stat_exprs, len(df.columns))


def _compute_column_stats(
    df: DataFrame, build_stat_exprs: Callable[[str, DataType], dict], batch_size: int
) -> DataFrame:
    """Compute SQL aggregates for `batch_size` columns at a time and return one row per column."""
    summary_structs = []
    for position, field in enumerate(df.schema, start=1):
        stat_exprs = build_stat_exprs(f"`{field.name}`", field.dataType)
        stats_sql = ", ".join(f"{sql} AS {name}" for name, sql in stat_exprs.items())
        summary_structs.append(
            f"struct('{field.name}' AS column_name, {position} AS column_no, {stats_sql})"
        )
    batch_dfs = [
        df.selectExpr(
            f"array({', '.join(summary_structs[start : start + batch_size])}) AS found"
        )
        for start in range(0, len(summary_structs), batch_size)
    ]
    return reduce(DataFrame.union, batch_dfs).select(F.inline("found"))
