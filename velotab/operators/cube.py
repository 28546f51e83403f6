"""A fine-grained usage aggregate that every yearly table can be derived from.

Grouping trips once by (month, hour, duration bucket, distance bucket) gives at
most 12 * 24 * 6 * 5 cells per year, with counts, sums, minima and maxima of
both measures. Monthly, hourly, summary and histogram tables are small
re-aggregations of it, so a report over several tables scans and parses the
records once and shuffles only the cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotab.functions.labels import distance_group, duration_group, label_of_month_key, month_key, wall_clock_hour
from velotab.operators.usage import SUMMARY_COLUMNS

CELL_KEYS = ("month_key", "hour", "duration_group", "distance_group")


def _keys(by: Sequence[str] | str | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def usage_cube(trips: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    """Trips aggregated to (by..., month_key, hour, duration_group, distance_group) cells;
    ``month_key`` is ``year * 100 + month`` of the start time."""
    keys = _keys(by)
    return trips.groupBy(
        *keys,
        month_key("rent_ts").alias("month_key"),
        wall_clock_hour("rent_ts").alias("hour"),
        duration_group("use_min_num").alias("duration_group"),
        distance_group("use_distance_m_num").alias("distance_group"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("use_min_num").alias("sum_use_min"),
        F.min("use_min_num").alias("min_use_min"),
        F.max("use_min_num").alias("max_use_min"),
        F.sum("use_distance_m_num").alias("sum_distance_m"),
        F.min("use_distance_m_num").alias("min_distance_m"),
        F.max("use_distance_m_num").alias("max_distance_m"),
    )


def _count_by(cube: DataFrame, keys: list[str], key: str) -> DataFrame:
    return (
        cube.groupBy(*keys, key)
        .agg(F.sum("n").cast("long").alias("rental_count"))
        .orderBy(*keys, key)
    )


def monthly_from_cube(cube: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    keys = _keys(by)
    return (
        cube.groupBy(*keys, "month_key")
        .agg(F.sum("n").cast("long").alias("rental_count"))
        .select(*keys, label_of_month_key("month_key").alias("month"), "rental_count")
        .orderBy(*keys, "month")
    )


def hourly_from_cube(cube: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    return _count_by(cube, _keys(by), "hour")


def duration_from_cube(cube: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    return _count_by(cube, _keys(by), "duration_group")


def distance_from_cube(cube: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    return _count_by(cube, _keys(by), "distance_group")


def summary_from_cube(cube: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    """Count and mean, minimum and maximum of both measures; means are sum / count."""
    keys = _keys(by)
    total = F.sum("n")
    aggs = [
        F.coalesce(total, F.lit(0)).cast("long").alias("row_count"),
        F.try_divide(F.sum("sum_use_min"), total.cast("double")).alias("avg_use_min"),
        F.min("min_use_min").alias("min_use_min"),
        F.max("max_use_min").alias("max_use_min"),
        F.try_divide(F.sum("sum_distance_m"), total.cast("double")).alias("avg_distance_m"),
        F.min("min_distance_m").alias("min_distance_m"),
        F.max("max_distance_m").alias("max_distance_m"),
    ]
    if not keys:
        return cube.agg(*aggs)
    return cube.groupBy(*keys).agg(*aggs).select(*keys, *SUMMARY_COLUMNS).orderBy(*keys)
