"""An external SQL table over one year's delivered CSV files.

Dropping the table removes only the catalog entry; the files stay where they
are. The table reads the 17 columns as strings and skips each file's header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotab.schema import TRIP_COLUMNS


def register_trip_table(spark: SparkSession, name: str, location: str) -> None:
    """Drop and recreate ``name`` as an external CSV table at ``location``."""
    columns = ", ".join(f"`{c}` STRING" for c in TRIP_COLUMNS)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING csv "
        "OPTIONS (header 'true', quote '\"', escape '\"', multiLine 'false') "
        f"LOCATION '{location}'"
    )


def raw_row_count(spark: SparkSession, name: str) -> DataFrame:
    """Rows of a registered trip table, before any cleaning."""
    return spark.sql(f"SELECT count(*) AS row_count FROM {name}")
