"""Folders on the file system that the driver and all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``, else the SQL warehouse folder."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (d or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def folder_names(spark: SparkSession, path: str) -> list[str] | None:
    """Names of the files and folders directly under ``path`` on its Hadoop file system; None if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system."""
    return folder_names(spark, path) is not None


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Let Spark look up files in a few tasks, and let streams archive them with several threads.

    By default it starts a task for every file that it looks up, which takes longer than reading a small one.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4 * spark.sparkContext.defaultParallelism,
        "spark.sql.streaming.fileSource.cleaner.numThreads": 8,
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
