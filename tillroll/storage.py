"""Utilities for shared storage paths and scratch tables that survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[^:]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_LOCAL_MASTER_PATTERN = re.compile(r"local(-cluster)?(\[.*\])?")


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for `path`, so it resolves identically on every node."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def arrow_location(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified URI to a PyArrow file system and path, since Python workers have no Hadoop client."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not _LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Makes a new folder under `spark.checkpoint.dir`, which is removed when the application ends."""
    fs, hadoop_path = _get_hadoop_fs_and_path(
        spark, f"{_get_checkpoint_dir(spark)}/tillroll-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder and delete it when the block exits, so long-running streams do not accumulate files."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialized(df: DataFrame) -> DataFrame:
    """Materialize `df` to a scratch table so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    return write_and_read_back(df, f"{create_scratch_folder(df.sparkSession)}/rows")
