"""Helpers for the shared directory, reliable checkpoints, and direct file system access."""

from __future__ import annotations

import re
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="rollbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/rollbook-{uuid.uuid4().hex}"


class TemporaryFolder:
    """Context manager that creates a subdirectory of the shared directory and deletes it recursively on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.location = new_scratch_path(spark)

    def __enter__(self) -> Self:
        create_folder(self.spark, self.location)
        return self

    def __exit__(self, *_: object) -> None:
        file_system, path = _resolve_hadoop_path(self.spark, self.location)
        file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_step(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of :func:`materialize` in iterative algorithms.

    A checkpoint inherits its plan's size estimate, and every self-join squares that estimate. After
    twenty iterations the planner spends minutes computing it. A Parquet table reports its actual size.
    """
    scratch_path = new_scratch_path(df.sparkSession)
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, which is atomic even on object stores. Fails if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def create_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def arrow_uri(spark: SparkSession, location: str) -> str:
    """Return the PyArrow URI of an existing directory, resolving any Hadoop mount points."""
    file_system, path = _resolve_hadoop_path(spark, location)
    # Hadoop uses connector-specific schemes (s3a, s3n), while Arrow expects s3.
    return re.sub(
        r"\As3[an]:", "s3:", file_system.resolvePath(path).toUri().toASCIIString()
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
