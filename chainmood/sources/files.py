"""Small-file I/O and listing helpers for any file system in the cluster's Hadoop configuration."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

COPY_BUFFER_BYTES = 2**20

# Matches Spark output: part files, partition directories, markers, checksums and staging paths.
SPARK_OUTPUT_GLOB = (
    "{part-*,*=*,_SUCCESS,_temporary,_*metadata,__magic*,.*.crc,.spark-staging-*}"
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    other_fs, other_hadoop_path = _get_fs_and_path(spark, other_path)
    return fs.makeQualified(hadoop_path).equals(
        other_fs.makeQualified(other_hadoop_path)
    )


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything but Spark output, so a wrong path can't cause data loss."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(SPARK_OUTPUT_GLOB)
        if len(fs.listStatus(hadoop_path, output_filter)) < len(
            fs.listStatus(hadoop_path)
        ):
            raise FileExistsError(
                f"{path} holds files that no job wrote, so it isn't replaced"
            )


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(glob_path) or ())


def list_hidden_files(spark: SparkSession, directory: str) -> list[str]:
    """List the hidden files that Spark readers skip, excluding `_SUCCESS` and checksum files."""
    fs, glob_path = _get_fs_and_path(spark, f"{directory}/[_.]*")
    statuses = fs.globStatus(glob_path) or ()
    names = [status.getPath().getName() for status in statuses if status.isFile()]
    return sorted(
        name for name in names if name != "_SUCCESS" and not name.endswith(".crc")
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the input file URIs of `df` in a `value` column. The listing stays in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )


def append_parts_to_file(
    spark: SparkSession, target_pattern: str, parts_pattern: str
) -> None:
    """Append part files, in name order, to the single small file matching `target_pattern`."""
    fs, target_glob = _get_fs_and_path(spark, target_pattern)
    parts_fs, parts_glob = _get_fs_and_path(spark, parts_pattern)
    (target_path,) = (status.getPath() for status in fs.globStatus(target_glob))
    with closing(fs.open(target_path)) as src:
        existing_bytes = src.readAllBytes()
    with closing(fs.create(target_path, True)) as dst:
        dst.write(existing_bytes)
        for part in parts_fs.globStatus(parts_glob):
            with closing(parts_fs.open(part.getPath())) as src:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    src, dst, COPY_BUFFER_BYTES
                )


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write or overwrite a small JSON file. A trailing newline marks the write as complete."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(f"{json.dumps(value)}\n".encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by `write_json`, or return None if it is missing or incomplete."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        text = bytes(stream.readAllBytes()).decode()
    return json.loads(text) if text.endswith("\n") else None


def load_or_create_settings(
    spark: SparkSession, path: str, initialize: Callable[[], dict]
) -> dict:
    """Load the settings at `path`, creating and saving them with `initialize` on the first run."""
    if read_json(spark, path) is None:
        write_json(spark, path, initialize())
    return read_json(spark, path)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory under `parent`, yield its name and delete it on success.

    The directory is kept on failure because the next run may need its contents.
    """
    staging_name = uuid.uuid4().hex
    fs, staging_path = _get_fs_and_path(spark, f"{parent}/{staging_name}")
    fs.mkdirs(staging_path)
    yield staging_name
    fs.delete(staging_path, True)
