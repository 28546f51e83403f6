"""Running trip counts over a stream of records.

Monthly counts keep their state (one row per month) in the checkpoint and
rewrite the small result table after each micro-batch, so no row is ever
dropped as late and a restart resumes from the checkpoint without counting a
row twice.

Station-hour counts have state that grows with stations times hours, so they
are kept without streaming state: each micro-batch's partial counts are written
under its batch id (a replayed batch overwrites its own partials) and readers
add the partials up. Late rows simply add to their window's partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velotab.functions.labels import label_of_month_key, month_key
from velotab.operators.cleaning import clean_trips, parse_trips
from velotab.streaming.ingest import record_stream
from velotab.functions.paths import is_accepted_path


def _clean_stream(records: DataFrame) -> DataFrame:
    return clean_trips(parse_trips(records.filter(is_accepted_path("source_file"))))


def start_monthly_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep (month, rental_count) over clean rows of accepted files, all years."""
    counts = (
        _clean_stream(record_stream(spark, source_dir, fmt, max_files))
        .groupBy(month_key("rent_ts").alias("month_key"))
        .agg(F.count(F.lit(1)).alias("rental_count"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(label_of_month_key("month_key").alias("month"), "rental_count").repartition(1).write.mode(
            "overwrite"
        ).parquet(output_dir)

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def read_monthly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).orderBy("month")


def start_station_hour_counts(
    spark: SparkSession,
    source_dir: str,
    partials_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    max_files: int | None = None,
) -> StreamingQuery:
    """Write per-batch trip counts per (origin number, one-hour window of start time)."""
    trips = _clean_stream(record_stream(spark, source_dir, fmt, max_files))

    def publish(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(
            "rent_station_no", F.window("rent_ts", "1 hour").start.alias("window_start")
        ).agg(F.count(F.lit(1)).alias("rental_count"))
        partial.write.mode("overwrite").parquet(f"{partials_dir.rstrip('/')}/batch_id={int(batch_id)}")

    return (
        trips.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def read_station_hour_counts(spark: SparkSession, partials_dir: str) -> DataFrame:
    """Trips per (origin number, window start), adding up every batch's partials."""
    partials = spark.read.parquet(partials_dir)
    return partials.groupBy("rent_station_no", "window_start").agg(
        F.sum("rental_count").cast("long").alias("rental_count")
    )
