"""Continuous ingest of delivered record files into the landed table.

New files in a source folder are read once each (the checkpoint records which
files were taken), accepted files' records get their file year and month, and
the file sink appends them to a table partitioned by both. The sink's commit
log makes every micro-batch visible exactly once, across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velotab.functions.paths import file_name_of, is_accepted_path, path_year, suffix_month
from velotab.schema import RAW_COLUMNS, RAW_SCHEMA
from velotab.sources.partitioned import session_with_open_files


def record_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """Raw records (17 strings plus ``source_file``) from files landing in ``source_dir``."""
    reader = spark.readStream.schema(RAW_SCHEMA).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.load(source_dir)


def landed_rows(records: DataFrame) -> DataFrame:
    """Records of accepted files with their file year and month."""
    return records.filter(is_accepted_path("source_file")).select(
        *RAW_COLUMNS,
        path_year("source_file").alias("file_year"),
        suffix_month(file_name_of("source_file")).alias("file_month"),
    )


def start_file_ingest(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it stops after the files present now.

    It runs in a session of its own, so ``spark.streams`` does not list the returned query.
    """
    stream = landed_rows(record_stream(session_with_open_files(spark), source_dir, fmt, max_files))
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("file_year", "file_month")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(landing_dir)


def read_ingested(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ingested table; only committed micro-batches are visible."""
    df = spark.read.parquet(landing_dir)
    return df.select(*RAW_COLUMNS, F.col("file_year").cast("int"), F.col("file_month").cast("int"))
