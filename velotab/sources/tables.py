"""The stored tables the jobs read.

``rental_records`` holds one row per CSV record of the UTF-8 deliveries with
the file it came from, ``legacy_lines`` the raw CP949 lines of the legacy
deliveries, ``rental_files`` the listing of delivered files, ``stations`` the
station master, ``station_list`` the list as last published, with gaps, ``day_calendar`` holidays and weather by date and
``scooter_rides`` shared-scooter rides. Each is one Parquet dataset under a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RENTAL_RECORDS = "rental_records"
LEGACY_LINES = "legacy_lines"
RENTAL_FILES = "rental_files"
STATIONS = "stations"
DAY_CALENDAR = "day_calendar"
SCOOTER_RIDES = "scooter_rides"
STATION_LIST = "station_list"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table; Parquet prunes columns and pushes filters for the callers."""
    return spark.read.parquet(table_path(data_dir, name))


def rental_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RENTAL_RECORDS)


def legacy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEGACY_LINES)


def rental_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RENTAL_FILES)


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATIONS)
