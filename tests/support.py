"""Helpers to build tables, cache job runs, and compare rows."""

import csv
import inspect
import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from chainmood.cli import discover_jobs
from chainmood.schema import QUOTE_SCHEMA
from chainmood.sources.tables import TABLE_SCHEMAS, table_path

RUN_SETTING = "chainmood.tests.run"


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(spark, rows, schema=QUOTE_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder, **tables):
    """Write the input tables to a data directory as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), table_path(folder, name)
        )
    return str(folder)


def write_files(folder, files):
    """Write text files from a mapping of file name to lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def run_sql(data_dir, query):
    """Run a DuckDB query over a data directory and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return pa.table(conn.sql(query))


def read_csv_folder(folder):
    """Read a directory's CSV files in name order and return the rows as dicts of strings."""
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def read_csv_numbers(folder, columns):
    return np.array(
        [[float(row[name]) for name in columns] for row in read_csv_folder(folder)]
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _as_tuples(rows):
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*[column.to_pylist() for column in rows.columns]))
    return [tuple(row) for row in rows]


def _sort_key(value):
    """Return a string sort key, rounding numbers to six decimals.

    A small offset makes floating-point noise unlikely to cross a rounding boundary.
    """
    if isinstance(value, (list, tuple)):
        return "|".join(_sort_key(item) for item in value)
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    if isinstance(value, (int, float)):
        return f"{value + math.pi * 1e-7:.6f}"
    return repr(value)


def _values_match(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that DataFrames, Arrow tables or tuples match as multisets, ignoring row order."""
    actual, expected = (
        sorted(_as_tuples(rows), key=lambda row: (_sort_key(row), repr(row)))
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def is_within_rank_error(values, estimate, level, rank_error=0.01):
    """Return whether the estimate occurs in `values` within `rank_error` of the quantile level."""
    values = np.asarray(values)
    first_rank = (values < estimate).sum() + 1
    last_rank = (values <= estimate).sum()
    min_rank = math.floor((level - rank_error) * len(values))
    max_rank = math.ceil((level + rank_error) * len(values))
    return first_rank <= last_rank and first_rank <= max_rank and last_rank >= min_rank


def pairwise_auc(scores, labels):
    """Compute the exact AUC by comparing every positive score with every negative score."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    win_rates = [
        np.mean((score > negatives) + (score == negatives) / 2) for score in positives
    ]
    return float(np.mean(win_rates))


@contextmanager
def recorded_plans():
    """Record the physical plans of DataFrame actions and writes, keyed by the session's run name."""
    plans = defaultdict(list)

    def wrap_action(action):
        def wrapper(df, *args, **kwargs):
            if run_name := df.sparkSession.conf.get(RUN_SETTING, None):
                plans[run_name].append(physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    action_names = ("checkpoint", "collect", "count", "isEmpty", "toArrow")
    actions = {name: wrap_action(getattr(DataFrame, name)) for name in action_names}
    with mock.patch.multiple(
        DataFrame, write=property(wrap_action(DataFrame.write.fget)), **actions
    ):
        yield plans


def find_slow_operators(plans):
    """Return the Cartesian product, nested loop join and Python operators found in the plans."""
    slow_operators = (
        "CartesianProduct",
        "NestedLoopJoin",
        "Python",
        "InPandas",
        "InArrow",
    )
    return {name for name in slow_operators if any(name in plan for plan in plans)}


class Run(NamedTuple):
    table: pa.Table
    plan: str
    all_plans: list[str]
    output: Path

    @property
    def rows(self):
        return self.table.to_pandas()


class JobRunCache:
    """Runs each job once per data directory and shares the result across tests."""

    def __init__(self, spark, data_dirs, output_root, pool, plans):
        self._spark = spark
        self._folders = data_dirs
        self._outputs = output_root
        self._pool = pool
        self._plans, self._started = plans, {}

    def start(self, job, market):
        """Submit a background run. Small jobs leave most cores idle, so several run concurrently."""
        if (job, market) not in self._started:
            self._started[job, market] = self._pool.submit(
                self.run, discover_jobs()[job], market
            )
        return self._started[job, market]

    def __call__(self, job, market="sample"):
        return self.start(job, market).result()

    def sql(self, query, market="sample"):
        return run_sql(self._folders[market], query)

    def run(self, job, market):
        """Run any function that takes a session and a data directory in an isolated session."""
        name = job.__name__
        session = self._spark.newSession()
        data_dir = self._folders[market]
        output = self._outputs / market
        if name.endswith("_from_export"):
            discover_jobs()["enriched_quotes_export"](
                session, data_dir, f"{output}/for_{name}"
            )
            data_dir = f"{output}/for_{name}/enriched_quotes_export"
        session.conf.set(RUN_SETTING, f"{name} on {market}")
        options = (
            {"output": str(output)}
            if "output" in inspect.signature(job).parameters
            else {}
        )
        result_df = job(session, data_dir, **options)
        table = result_df.toArrow()
        plans = self._plans[f"{name} on {market}"]
        return Run(table, physical_plan(result_df), plans, output / name)
