"""Writes partitioned by column values whose tasks do not hold their rows in memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_partition_files(spark: SparkSession, files: int = 64) -> Iterator[None]:
    """Let each task of a ``partitionBy`` write started here keep one file open per partition.

    By default a task sorts all its rows by partition first, in memory, and so needs
    more of it the more rows it reads. A task that meets more than ``files``
    partitions sorts only the rest. A limit that the session sets itself stays.
    """
    before = spark.conf.get(_OPEN_FILES, None)
    if before not in (None, "0"):
        yield
        return
    spark.conf.set(_OPEN_FILES, str(files))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_FILES)
        else:
            spark.conf.set(_OPEN_FILES, before)


def session_with_open_files(spark: SparkSession, files: int = 64) -> SparkSession:
    """A session with the settings of ``spark`` whose partitioned writes all keep files open.

    For streams, which read the setting again with every batch, long after they are started.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    if own.conf.get(_OPEN_FILES, "0") == "0":
        own.conf.set(_OPEN_FILES, str(files))
    return own
