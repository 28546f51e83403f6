"""Usage aggregates over clean trips.

Every aggregate groups on few keys (month, hour, bucket, station), so Spark
combines partial counts before the shuffle and only small tables move. The
optional ``by`` keys add grouping columns, giving per-year or per-file-month
variants of the same table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotab.functions.labels import (
    SEASON_ORDER,
    category_rank,
    distance_group,
    duration_group,
    label_of_month_key,
    month_key,
    month_no_of_label,
    season_of_month,
    wall_clock_hour,
)
from velotab.functions.ratios import share_pct

# Hour bands of the commute metrics; they overlap on purpose.
HOUR_BANDS = {
    "morning_8": (8,),
    "evening_17_19": (17, 18, 19),
    "commute_8_17_19": (8, 17, 18, 19),
    "hour_18": (18,),
}

SUMMARY_COLUMNS = (
    "row_count",
    "avg_use_min",
    "min_use_min",
    "max_use_min",
    "avg_distance_m",
    "min_distance_m",
    "max_distance_m",
)


def _keys(by: Sequence[str] | str | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def clean_row_count(trips: DataFrame) -> DataFrame:
    """One row: the number of trips."""
    return trips.agg(F.count(F.lit(1)).alias("row_count"))


def monthly_usage(trips: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    """Trips per ``yyyy-MM`` of the start time; months without trips are absent."""
    keys = _keys(by)
    return (
        trips.groupBy(*keys, month_key("rent_ts").alias("_month"))
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .select(*keys, label_of_month_key("_month").alias("month"), "rental_count")
        .orderBy(*keys, "month")
    )


def hourly_usage(trips: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    """Trips per wall-clock start hour 0-23; hours without trips are absent."""
    keys = _keys(by)
    return (
        trips.groupBy(*keys, wall_clock_hour("rent_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .orderBy(*keys, "hour")
    )


def summary_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.avg("use_min_num").alias("avg_use_min"),
        F.min("use_min_num").alias("min_use_min"),
        F.max("use_min_num").alias("max_use_min"),
        F.avg("use_distance_m_num").alias("avg_distance_m"),
        F.min("use_distance_m_num").alias("min_distance_m"),
        F.max("use_distance_m_num").alias("max_distance_m"),
    ]


def usage_summary(trips: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    """Count and mean, minimum and maximum of minutes and metres.

    Without ``by`` this is always one row; with no trips the count is 0 and
    the other columns are null.
    """
    keys = _keys(by)
    if not keys:
        return trips.agg(*summary_aggregates())
    return trips.groupBy(*keys).agg(*summary_aggregates()).orderBy(*keys)


def duration_distribution(trips: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    """Trips per duration bucket (``00_0_5min`` ... ``05_60min_over``), non-empty buckets only."""
    keys = _keys(by)
    return (
        trips.groupBy(*keys, duration_group("use_min_num").alias("duration_group"))
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .orderBy(*keys, "duration_group")
    )


def distance_distribution(trips: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    """Trips per distance bucket (``00_0_500m`` ... ``04_5000m_over``), non-empty buckets only."""
    keys = _keys(by)
    return (
        trips.groupBy(*keys, distance_group("use_distance_m_num").alias("distance_group"))
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .orderBy(*keys, "distance_group")
    )


def station_name_counts(trips: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    """Trips per exact (origin number, origin name) text; null is a value of its own."""
    keys = _keys(by)
    return trips.groupBy(*keys, "rent_station_no", "rent_station_name").agg(
        F.count(F.lit(1)).alias("rental_count")
    )


def rank_station_names(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest (number, name) groups; ties go to the smaller number, then name."""
    return counts.orderBy(
        F.desc("rental_count"),
        F.asc_nulls_last("rent_station_no"),
        F.asc_nulls_last("rent_station_name"),
    ).limit(int(k))


def top_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """Busiest origins by exact number and name: a renamed station is two groups.

    The full counts are aggregated first (bounded by the station master), then
    a top-k sort keeps only ``k`` rows per task before the final merge.
    """
    return rank_station_names(station_name_counts(trips), k)


def _first_by(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    if not keys:
        return df.orderBy(*order).limit(1)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def peak_month(monthly: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    """The month with the most trips; the earliest month wins a tie."""
    keys = _keys(by)
    picked = _first_by(monthly, keys, [F.desc("rental_count"), F.asc("month")])
    return picked.select(
        *keys,
        month_no_of_label("month").alias("month_no"),
        "month",
        "rental_count",
    )


def peak_hour(hourly: DataFrame, by: Sequence[str] | str | None = None) -> DataFrame:
    """The hour with the most trips; the earliest hour wins a tie."""
    keys = _keys(by)
    picked = _first_by(hourly, keys, [F.desc("rental_count"), F.asc("hour")])
    return picked.select(*keys, "hour", "rental_count")


def share_of_total(
    counts: DataFrame,
    count_col: str = "rental_count",
    out_col: str = "share_pct",
    by: Sequence[str] | str | None = None,
) -> DataFrame:
    """Each row's count as a percentage of its group's total.

    Meant for aggregated input: the total is a window over the (small) table.
    """
    keys = _keys(by)
    total = F.sum(count_col).over(Window.partitionBy(*keys))
    return counts.withColumn(out_col, share_pct(F.col(count_col), total))


def hourly_share(hourly: DataFrame) -> DataFrame:
    """Hourly counts with each hour's share of the year in percent."""
    return share_of_total(hourly).orderBy("hour")


def season_usage(monthly: DataFrame) -> DataFrame:
    """Monthly counts rolled up to seasons, with each season's share of the total.

    Months 1, 2 and 12 of the same calendar year are winter. Seasons sort
    spring, summer, fall, winter.
    """
    seasons = monthly.groupBy(season_of_month(month_no_of_label("month")).alias("season")).agg(
        F.sum("rental_count").cast("long").alias("rental_count")
    )
    return share_of_total(seasons).orderBy(category_rank("season", SEASON_ORDER))


def hour_band_metrics(hourly: DataFrame, bands: Mapping[str, Sequence[int]] = HOUR_BANDS) -> DataFrame:
    """One row: total trips, trips in each hour band and each band's share in percent."""
    n = F.col("rental_count")
    sums = [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total_rentals")]
    for name, hours in bands.items():
        sums.append(
            F.coalesce(F.sum(F.when(F.col("hour").isin(list(hours)), n).otherwise(0)), F.lit(0))
            .cast("long")
            .alias(name)
        )
    row = hourly.agg(*sums)
    return row.select(
        "*",
        *[share_pct(F.col(name), F.col("total_rentals")).alias(f"{name}_share_pct") for name in bands],
    )
