"""Parsing, cleaning, bucket edges and the file acceptance rule."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from velotab.functions.labels import distance_group, duration_group
from velotab.functions.parsing import parse_measure, parse_wall_clock
from velotab.functions.paths import is_accepted_path, status_accepts
from velotab.operators.cleaning import clean_trips, parse_trips


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_start_time_shape_and_calendar(spark):
    values = [
        "2025-03-01 08:15:00",
        "2025-01-32 10:00:00",
        "2025-02-30 10:00:00",
        "2025-01-01 24:00:00",
        " 2025-01-01 10:00:00",
        "2025/01/01 10:00:00",
        "2025-01-01 10:00",
        "\\N",
        "",
        None,
    ]
    got = _one_col(spark, values, parse_wall_clock)
    assert got[0] == dt.datetime(2025, 3, 1, 8, 15)
    assert got[1:] == [None] * 9


def test_wall_clock_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09 02:30:00",)], "v string")
        row = df.select(F.hour(parse_wall_clock("v")).alias("h")).collect()[0]
        assert row.h == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_measures(spark):
    values = ["1e3", " 5 ", "8.0", "-1", "0", "1,000", "NaN", "Infinity", "n/a", "\\N", "", None, "1e400", "5d"]
    got = _one_col(spark, values, parse_measure)
    assert got == [1000.0, 5.0, 8.0, -1.0, 0.0, None, None, None, None, None, None, None, None, None]


def test_cleaning_keeps_zero_and_drops_negative(spark):
    # Made-up records for the test: only the parsed columns matter.
    rows = [
        ("2025-01-01 00:00:00", "0", "0"),
        ("2025-01-01 00:00:00", "-1", "5"),
        ("2025-01-01 00:00:00", "3", "-5"),
        ("bad", "3", "5"),
        ("2025-01-01 00:00:00", "3", "5"),
        ("2025-01-01 00:00:00", "3", "5"),
    ]
    df = spark.createDataFrame(rows, "rent_datetime string, use_min string, use_distance_m string")
    assert clean_trips(parse_trips(df)).count() == 3


def test_bucket_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 4.99, 5.0, 59.9, 60.0, 500.0, 4999.0, 5000.0]], "v double")
    rows = df.select(duration_group("v").alias("d"), distance_group("v").alias("m")).collect()
    assert [r.d for r in rows][:5] == ["00_0_5min", "00_0_5min", "01_5_10min", "04_30_60min", "05_60min_over"]
    assert [r.m for r in rows][5:] == ["01_500_1000m", "03_2000_5000m", "04_5000m_over"]


_segment = st.text(alphabet="ab 자_0123456789.", min_size=0, max_size=8)
_year = st.one_of(st.integers(0, 2100).map(str), _segment)
_name = st.one_of(
    st.builds(lambda p, yy, mm: f"{p}_{yy:02d}{mm:02d}.csv", _segment, st.integers(0, 99), st.integers(0, 99)),
    _segment,
    st.builds(lambda p: f"{p}.csv", _segment),
)
_path = st.builds(lambda feed, year, name: f"landing/{feed}/{year}/{name}", _segment, _year, _name)


@settings(max_examples=60, deadline=None)
@given(st.lists(_path, min_size=1, max_size=30))
def test_acceptance_regex_matches_status_rule(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    rows = df.select(is_accepted_path("p").alias("a"), status_accepts("p").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_acceptance_examples(spark):
    paths = [
        "landing/z/2025/x_2503.csv",
        "landing/z/2025/x_2403.csv",
        "landing/z/2025/x_2513.csv",
        "landing/z/2025/x_sample.csv",
        "landing/z/2025/readme.txt",
        "landing/z/2017/자전거 대여기록 z_1705.csv",
        "landing/z/2005/x_0512.csv",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    assert [r.a for r in df.select(is_accepted_path("p").alias("a")).collect()] == [
        True, False, False, False, False, True, True,
    ]
