"""From raw text records to typed, clean trips.

``parse_trips`` adds the typed start time and measures; ``clean_trips`` keeps
rows whose three typed values exist and whose measures are not negative;
``year_trips`` selects one calendar year's clean trips from accepted files.
Nothing else is filtered: zero measures, outliers and repeated records stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotab.functions.parsing import parse_measure, parse_wall_clock
from velotab.functions.paths import is_accepted_path

# Reasons a raw record is rejected, in the order they are tested.
REJECT_REASONS = (
    "bad_rent_datetime",
    "bad_use_min",
    "bad_use_distance",
    "negative_use_min",
    "negative_use_distance",
)


def parse_trips(raw: DataFrame) -> DataFrame:
    """Raw records plus ``rent_ts`` (timestamp_ntz), ``use_min_num`` and
    ``use_distance_m_num`` (double); unparseable text becomes null.

    The three values come out of a one-row generator, so each is computed once
    per record: filters on them (cleaning, years) stay above it instead of
    being pushed down and re-parsing the text, while filters on the raw
    columns still reach the scan.
    """
    parsed = F.struct(
        parse_wall_clock("rent_datetime").alias("rent_ts"),
        parse_measure("use_min").alias("use_min_num"),
        parse_measure("use_distance_m").alias("use_distance_m_num"),
    )
    return raw.select("*", F.inline(F.array(parsed)))


def is_clean() -> Column:
    """Predicate of a clean parsed row (never null)."""
    return F.coalesce(
        F.col("rent_ts").isNotNull()
        & (F.col("use_min_num") >= 0)
        & (F.col("use_distance_m_num") >= 0),
        F.lit(False),
    )


def clean_trips(parsed: DataFrame) -> DataFrame:
    """Parsed rows whose time and both measures exist and are not negative."""
    return parsed.filter(is_clean())


def reject_reason() -> Column:
    """The first reason a parsed row fails cleaning, null for clean rows."""
    rent_ts, minutes, metres = F.col("rent_ts"), F.col("use_min_num"), F.col("use_distance_m_num")
    return (
        F.when(rent_ts.isNull(), F.lit(REJECT_REASONS[0]))
        .when(minutes.isNull(), F.lit(REJECT_REASONS[1]))
        .when(metres.isNull(), F.lit(REJECT_REASONS[2]))
        .when(minutes < 0, F.lit(REJECT_REASONS[3]))
        .when(metres < 0, F.lit(REJECT_REASONS[4]))
    )


def accepted_records(raw: DataFrame) -> DataFrame:
    """Records from files whose ``_YYMM.csv`` period matches their folder's year."""
    return raw.filter(is_accepted_path("source_file"))


def year_trips(raw: DataFrame, year: int) -> DataFrame:
    """Clean trips from accepted files whose rental started in calendar year ``year``.

    A late row counts in the year of its own start time wherever it was filed.
    The start-text prefix test is implied by the parsed year and lets Parquet
    skip row groups before any parsing happens.
    """
    prefix = f"{int(year):04d}-"
    candidates = accepted_records(raw.filter(F.col("rent_datetime").startswith(prefix)))
    return clean_trips(parse_trips(candidates)).filter(F.year("rent_ts") == F.lit(int(year)))


def years_trips(raw: DataFrame, years: list[int] | tuple[int, ...]) -> DataFrame:
    """Clean trips of several calendar years in one scan, with a ``year`` column."""
    years = sorted({int(y) for y in years})
    prefix_test = None
    for y in years:
        cond = F.col("rent_datetime").startswith(f"{y:04d}-")
        prefix_test = cond if prefix_test is None else prefix_test | cond
    trips = clean_trips(parse_trips(accepted_records(raw.filter(prefix_test))))
    return trips.withColumn("year", F.year("rent_ts")).filter(F.col("year").isin(years))


def accepted_clean_trips(raw: DataFrame) -> DataFrame:
    """Clean trips of every accepted file, all years."""
    return clean_trips(parse_trips(accepted_records(raw)))
