"""Paths and folders on the cluster's file system.

Listing and existence checks go through Hadoop's ``FileSystem`` for the
path, so they work the same on a local disk, HDFS or an object store.  Only
metadata passes through the driver here, never table rows.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    """Make a folder, so that a stream can wait for its first file."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears under its name only when complete."""
    fs, p = _fs(spark, path)
    part = p.suffix(".part")
    stream = fs.create(part, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(part, p):
        raise OSError(f"could not write {path}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made in this run; a missing one is no error."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 100):
    """Partitioned writes started inside keep a file open for each folder of a task.

    Otherwise every task first sorts its rows by folder, which spills large
    ones to disk.  Tasks with rows for more than ``open_files`` folders sort the rest.
    """
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(open_files))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def materialize(df, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Store a batch result at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stored tables.

    Taken from ``spark.checkpoint.dir``, else from the SparkContext's
    checkpoint folder (``SparkContext.setCheckpointDir``); jobs that keep
    state refuse to run without one rather than fall back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir must name a shared folder for checkpoints and stored tables")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a stateful job."""
    return f"{work_root(spark)}/feederline/{name}-{uuid.uuid4().hex[:12]}"
