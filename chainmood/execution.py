"""Spark execution helpers: scratch paths, checkpointing, task sizing and concurrent actions."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 10

Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which every executor must be able to access.

    If none is configured, a local session falls back to a temporary directory. On a cluster this
    raises instead, because a temporary directory would live on one node and be lost with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chainmood-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/chainmood/{name}-{uuid.uuid4().hex}"


def get_partition_count(df: DataFrame) -> int:
    """Return the number of partitions of a materialized DataFrame, at least 1."""
    return max(df.rdd.getNumPartitions(), 1)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and checkpoint it to shared storage.

    Downstream steps avoid rescanning the source, survive executor loss, and all see the same
    floating-point sums. If adaptive query execution coalesced the result into a single partition,
    `coalesce(1)` exposes that to the planner so it can skip later shuffles.
    """
    get_checkpoint_dir(df.sparkSession)
    saved_df = df.checkpoint()
    return saved_df.coalesce(1) if get_partition_count(saved_df) == 1 else saved_df


def choose_task_count(
    spark: SparkSession, num_rows: int, min_rows: int, max_rows: int
) -> int:
    """Choose a task count that uses the available cores, with `min_rows` to `max_rows` per task."""
    parallelism = min(spark.sparkContext.defaultParallelism, num_rows // min_rows)
    return max(1, parallelism, math.ceil(num_rows / max_rows))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model metrics, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct)
