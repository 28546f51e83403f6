"""The trip history: every delivered year, legacy and current, in one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotab.functions.parsing import parse_wall_clock
from velotab.operators.cleaning import accepted_clean_trips
from velotab.operators.joins import join_lookup
from velotab.operators.stations import numbered_stations
from velotab.sources.legacy import legacy_clean_trips

HISTORY_SCHEMA = (
    "trip_year int, trip_month int, bike_no string, rent_ts timestamp_ntz, rent_station_no string, "
    "rent_station_name string, rent_district string, return_ts timestamp_ntz, return_station_no string, "
    "return_station_name string, return_district string, use_min double, use_distance_m double, "
    "birth_year string, gender string, user_type string, bike_type string, source_file string"
)


def all_clean_trips(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Clean trips of all accepted files, legacy and current, with the columns of both."""
    trips = accepted_clean_trips(records)
    return trips.unionByName(legacy_clean_trips(lines).select(trips.columns))


def trip_history(records: DataFrame, lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean trips of all accepted files with today's station names and districts.

    Names come from the station master by exact number, so a renamed station has
    one name over all years; unknown numbers get null. Every trip stays once.
    """
    trips = all_clean_trips(records, lines).select(
        F.year("rent_ts").alias("trip_year"),
        F.month("rent_ts").alias("trip_month"),
        "bike_no",
        "rent_ts",
        "rent_station_no",
        parse_wall_clock("return_datetime").alias("return_ts"),
        "return_station_no",
        F.col("use_min_num").alias("use_min"),
        F.col("use_distance_m_num").alias("use_distance_m"),
        "birth_year",
        "gender",
        "user_type",
        "bike_type",
        "source_file",
    )
    master = numbered_stations(stations)
    for end in ("rent", "return"):
        names = master.select(
            F.col("station_no").alias(f"{end}_station_no"),
            F.col("station_name").alias(f"{end}_station_name"),
            F.col("district").alias(f"{end}_district"),
        )
        trips = join_lookup(trips, names, f"{end}_station_no", "left")
    return trips


def write_trip_history(spark: SparkSession, records: DataFrame, lines: DataFrame, stations: DataFrame, path: str) -> DataFrame:
    """Replace the history table at ``path``, partitioned by trip year and month, and read it back.

    Trips are gathered by month before they are written, a large month over several
    tasks and small ones together, so that the files have an even size. Repeating a run
    gives the same rows.
    """
    gathered = trip_history(records, lines, stations).hint("rebalance", F.col("trip_year"), F.col("trip_month"))
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "trip_year", "trip_month"
    ).parquet(path)
    table = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    return table.select([part.split(" ")[0] for part in HISTORY_SCHEMA.split(", ")])
