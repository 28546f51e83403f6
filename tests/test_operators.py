"""Operators without SQL, checked against brute force on small tables the tests
build, and approximate operators against their stated error bounds."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from velotab.functions.formatting import fixed, grouped_count, signed
from velotab.operators import profiles
from velotab.plans import stored_queries as sq
from velotab.schema import TRIP_COLUMNS


def _brute_cut(values, fraction):
    vals = sorted(v for v in values if v is not None)
    n = len(vals)
    for v in vals:
        if sum(1 for x in vals if x <= v) * 100 >= fraction * 100 * n:
            return v
    return None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_nearest_rank_cut_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([None, 0.0, -3.5, 1e9]) if rng.random() < 0.1 else float(rng.randint(0, 400)) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for q in (0.5, 0.9, 0.99):
        got = profiles.nearest_rank_cut(df, "x", q).collect()[0].cut
        assert got == _brute_cut(values, q)


def test_nearest_rank_cut_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert profiles.nearest_rank_cut(df, "x", 0.99).collect()[0].cut is None


def _trip(bike, start, ret, frm, to, extra=""):
    values = dict.fromkeys(TRIP_COLUMNS)
    values.update(
        bike_no=bike, rent_datetime=start, return_datetime=ret, rent_station_no=frm,
        return_station_no=to, use_min="1", use_distance_m="1", bike_type=extra,
    )
    return tuple(values[c] for c in TRIP_COLUMNS) + ("landing/z/2025/x_2501.csv",)


def _brute_relocations(rows):
    pdf = pd.DataFrame(rows, columns=list(TRIP_COLUMNS) + ["source_file"]).drop_duplicates(list(TRIP_COLUMNS))
    pdf = pdf[pdf.bike_no.notna()]
    out = {}
    for _, g in pdf.groupby("bike_no"):
        g = g.sort_values(["rent_datetime", "return_datetime", "rent_station_no", "return_station_no"], na_position="first")
        prev = None
        for _, r in g.iterrows():
            if prev is not None and prev is not None and r.rent_station_no is not None:
                if prev != r.rent_station_no:
                    out[(prev, r.rent_station_no)] = out.get((prev, r.rent_station_no), 0) + 1
            prev = r.return_station_no
    return {k: v for k, v in out.items() if k[0] is not None}


def test_approx_distinct_bikes_within_five_percent(spark):
    d = f"{data_root()}/sf0.01"
    exact = {r.month: r.bikes for r in sq.distinct_bikes_per_month(spark, d).collect()}
    approx = {r.month: r.bikes_estimate for r in sq.approx_distinct_bikes(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_duration_quantiles_within_rank_error(spark):
    d = f"{data_root()}/sf0.01"
    trips = sq.year_trips(spark, d).select(
        F.format_string("%04d-%02d", F.year("rent_ts"), F.month("rent_ts")).alias("month"), "use_min_num"
    ).toPandas()
    for r in sq.duration_quantiles_approx(spark, d).collect():
        vals = sorted(trips[trips.month == r.month].use_min_num)
        n = len(vals)
        assert n == r.rental_count
        for q, v in ((0.5, r.p50_use_min), (0.9, r.p90_use_min), (0.99, r.p99_use_min)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_scorecard_number_formats(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (-0.04,), (1234567.0,), (0.0,)], "x double")
    rows = df.select(fixed("x", 2).alias("f"), signed("x", 1).alias("s"), grouped_count("x").alias("c")).collect()
    assert [r.f for r in rows] == ["0.12", "2.67", "-0.04", "1234567.00", "0.00"]
    assert [r.s for r in rows] == ["+0.1", "+2.7", "-0.0", "+1234567.0", "0.0"]
    assert rows[3].c == "1,234,567"


def test_scorecard_formats_the_metrics(spark):
    d = f"{data_root()}/sf0.01"
    rows = sq.comparison_scorecard(spark, d).collect()
    assert [r.metric for r in rows] == [
        "total_rentals", "peak_hour", "morning_8_share", "commute_share", "avg_use_min", "avg_distance_km",
    ]
    m = {r.metric: r.value for r in sq.comparison_metrics(spark, d).collect()}
    growth = m["total_cur_rentals"] / m["total_base_rentals"]
    assert rows[0][1:4] == (f"{m['total_base_rentals']:,.0f}", f"{m['total_cur_rentals']:,.0f}", f"{growth:.2f}x")
    peaks = {year: sq.peak_hour(spark, d, year).collect()[0] for year in (2021, 2025)}
    at_peak = {r.hour: r.rental_count for r in sq.hourly_usage(spark, d, 2021).collect()}[peaks[2025].hour]
    assert rows[1][1:4] == (str(peaks[2021].hour), str(peaks[2025].hour), f"{peaks[2025].rental_count / at_peak:.2f}x")
    for row, share in ((rows[2], "morning_8_share"), (rows[3], "commute_8_17_18_19_share")):
        base, cur = m[f"{share}_pct_base"], m[f"{share}_pct"]
        assert row[1:4] == (f"{base:.1f}%", f"{cur:.1f}%", f"{cur - base:+.1f}pp")
    for row, mean, unit, change in ((rows[4], "avg_use_min", "min", "avg_use_min"), (rows[5], "avg_distance_km", "km", "avg_distance")):
        assert row[1:4] == (f"{m[f'{mean}_base']:.2f} {unit}", f"{m[f'{mean}_cur']:.2f} {unit}", f"{m[f'{change}_change_pct_base_to_cur']:+.1f}%")


def test_merged_partials_equal_direct_aggregates(spark):
    d = f"{data_root()}/sf0.01"
    merged = sq.merge_summaries(spark, d).collect()[0]
    from velotab.operators import partials, usage
    from velotab.sources import tables

    direct = usage.usage_summary(partials.folder_year_trips(tables.rental_records(spark, d), 2025)).collect()[0]
    assert merged.row_count == direct.row_count
    assert merged.avg_use_min == pytest.approx(direct.avg_use_min, rel=1e-12)
    assert merged.max_distance_m == direct.max_distance_m


def test_return_check_ignores_daylight_saving(spark):
    from velotab.operators import quality

    # Made-up trips across a daylight-saving gap in the session zone: 80 wall-clock minutes.
    rows = [("2025-03-09 01:50:00", "2025-03-09 03:10:00", 80.0), ("2025-03-09 05:00:00", "2025-03-09 04:00:00", 5.0)]
    df = spark.createDataFrame(rows, "rent_datetime string, return_datetime string, use_min_num double").withColumn(
        "rent_ts", F.col("rent_datetime").cast("timestamp_ntz")
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = quality.return_time_check(df).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.rental_count, r.no_return, r.return_before_start, r.minutes_mismatch) == (2, 0, 1, 1)
