"""Saved result tables: one small CSV file per result, read back with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from velotab.schema import RESULT_SCHEMAS


def write_result_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with one CSV file (with a header) holding ``df``.

    Only for small results: everything goes through one writer task.
    """
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)


def read_result_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | str) -> DataFrame:
    """Read a saved result with a declared schema (or the name of a known result)."""
    if isinstance(schema, str):
        schema = RESULT_SCHEMAS[schema]
    return spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST").csv(path)


def result_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output: its ``_SUCCESS`` marker and a part file."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
        return False
    return any("part-" in str(entry.getPath()) for entry in fs.listStatus(folder))
