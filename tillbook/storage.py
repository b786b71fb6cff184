"""Shared scratch space and file operations that Spark's readers and writers do not provide.

All operations use the Hadoop FileSystem API, so paths may be local, HDFS or object
storage.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import defaulting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def get_java_class(spark: SparkSession, name: str):
    """Look up a class by name in the session's JVM."""
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map each path matching a Hadoop glob pattern to its size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(hadoop_path) or ()
    }


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that goes when the application ends."""
    path = f"{_get_checkpoint_root(spark)}/tillbook-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_scratch_folders.get([]).append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Intended for jobs and micro-batches that have written all their output by then.
    """
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path in created_folders:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def write_and_reread(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a new Parquet table and read it back.

    The write's shuffle files are not needed afterwards, so immediate shuffle cleanup is enabled
    unless the session already sets that option.
    """
    spark = df.sparkSession
    with defaulting(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and lets each downstream reader prune
    columns.
    """
    return write_and_reread(df, f"{create_scratch_folder(df.sparkSession, label)}/rows")


def materialize_steps(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete its intermediate scratch tables."""
    path = f"{create_scratch_folder(spark, label)}/rows"
    with temporary_scratch(spark):
        return write_and_reread(build_df(), path)
