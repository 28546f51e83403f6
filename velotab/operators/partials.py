"""Per-month-file partial results of one year and their merges.

A year's deliveries are processed per monthly file set: all feeds' files whose
``_YYMM.csv`` period names the same month. Partials carry the file's month, so
a late row stays with the file that holds it. The merges combine partials the
way saved per-month results are combined: counts add, extremes take the least
or greatest, and means are weighted by row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotab.functions.labels import label_of_month_key, month_key, month_label_of, wall_clock_hour
from velotab.functions.paths import file_name_of, in_year_folder, is_accepted_path, suffix_month
from velotab.operators.cleaning import clean_trips, parse_trips
from velotab.operators.usage import SUMMARY_COLUMNS, summary_aggregates


def folder_year_trips(raw: DataFrame, year: int) -> DataFrame:
    """Clean rows of accepted files in folders ending with ``/<year>``, with the
    file's month as ``month_no``. Rows of every start year are kept."""
    year = int(year)
    rows = raw.filter(F.col("source_file").contains(f"/{year}/"))
    rows = rows.filter(in_year_folder("source_file", year) & is_accepted_path("source_file"))
    return clean_trips(parse_trips(rows)).withColumn(
        "month_no", suffix_month(file_name_of("source_file"))
    )


def _file_month_label(year: int) -> Column:
    return month_label_of(F.lit(int(year)), F.col("month_no"))


def union_monthly(file_month_trips: DataFrame) -> DataFrame:
    """Trips per (file month, start month label): a file month repeats when its
    files hold late rows of another month."""
    return (
        file_month_trips.groupBy("month_no", month_key("rent_ts").alias("_month"))
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .select("month_no", label_of_month_key("_month").alias("month"), "rental_count")
        .orderBy("month_no", "month")
    )


def hourly_usage_by_month(file_month_trips: DataFrame, year: int) -> DataFrame:
    """Trips per (file month, start hour), labelled with the files' period."""
    return (
        file_month_trips.groupBy("month_no", wall_clock_hour("rent_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .select("month_no", _file_month_label(year).alias("month"), "hour", "rental_count")
        .orderBy("month_no", "hour")
    )


def usage_summary_by_month(file_month_trips: DataFrame, year: int) -> DataFrame:
    """Count and mean, minimum and maximum of both measures per file month."""
    return (
        file_month_trips.groupBy("month_no")
        .agg(*summary_aggregates())
        .select("month_no", _file_month_label(year).alias("month"), *SUMMARY_COLUMNS)
        .orderBy("month_no")
    )


def merge_hourly(hourly_by_month: DataFrame) -> DataFrame:
    """Per-month hourly partial counts added up per hour."""
    return (
        hourly_by_month.groupBy("hour")
        .agg(F.sum("rental_count").cast("long").alias("rental_count"))
        .orderBy("hour")
    )


def merge_summaries(summary_by_month: DataFrame) -> DataFrame:
    """One summary from per-month summaries; means are weighted by row counts.

    Always one row: with no months the count is 0 and the rest null.
    """
    n = F.col("row_count")
    total = F.sum(n)

    def weighted(avg_col: str) -> Column:
        return F.try_divide(F.sum(F.col(avg_col) * n), total.cast("double")).alias(avg_col)

    return summary_by_month.agg(
        F.coalesce(total, F.lit(0)).cast("long").alias("row_count"),
        weighted("avg_use_min"),
        F.min("min_use_min").alias("min_use_min"),
        F.max("max_use_min").alias("max_use_min"),
        weighted("avg_distance_m"),
        F.min("min_distance_m").alias("min_distance_m"),
        F.max("max_distance_m").alias("max_distance_m"),
    )


def peak_hour_by_month(hourly_by_month: DataFrame) -> DataFrame:
    """The busiest hour of each file month; the earliest hour wins a tie."""
    w = Window.partitionBy("month_no").orderBy(F.desc("rental_count"), F.asc("hour"))
    return (
        hourly_by_month.withColumn("_rank", F.row_number().over(w))
        .filter("_rank = 1")
        .select(
            "month_no",
            "month",
            F.col("hour").alias("peak_hour"),
            F.col("rental_count").alias("peak_rental_count"),
        )
        .orderBy("month_no")
    )


def reconcile_total(union_monthly_counts: DataFrame, expected: DataFrame | int) -> DataFrame:
    """One row: the expected total, the merged monthly total and whether they agree.

    ``expected`` is a number or a one-row DataFrame whose first column is the total.
    """
    actual = union_monthly_counts.agg(
        F.coalesce(F.sum("rental_count"), F.lit(0)).cast("long").alias("actual")
    )
    if isinstance(expected, DataFrame):
        exp_col = expected.columns[0]
        pair = expected.select(F.col(exp_col).cast("long").alias("v"), F.lit("expected").alias("k"))
        pair = pair.unionByName(actual.select(F.col("actual").alias("v"), F.lit("actual").alias("k")))
        row = pair.agg(
            F.max(F.when(F.col("k") == "expected", F.col("v"))).alias("expected"),
            F.max(F.when(F.col("k") == "actual", F.col("v"))).alias("actual"),
        )
    else:
        row = actual.select(F.lit(int(expected)).cast("long").alias("expected"), "actual")
    return row.select("expected", "actual", F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)).alias("ok"))


class TotalMismatchError(RuntimeError):
    """Merged monthly counts do not add up to the expected total."""
