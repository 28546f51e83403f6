"""Streaming jobs on small made-up deliveries that arrive in two waves, with a
stop and restart from the checkpoint between them: the final results equal the
batch computation over everything that arrived."""

import datetime as dt

from velotab.operators import cleaning, usage
from velotab.schema import RAW_SCHEMA, TRIP_COLUMNS
from velotab.streaming import counts, ingest


def _record(source, start, station, minutes="5", metres="100"):
    values = dict.fromkeys(TRIP_COLUMNS)
    values.update(rent_datetime=start, rent_station_no=station, use_min=minutes, use_distance_m=metres, bike_no="B1")
    return tuple(values[c] for c in TRIP_COLUMNS) + (source,)


# Made-up records: late rows, a rejected row, a stray file and a null station.
WAVE_1 = [
    _record("landing/z/2025/t_2501.csv", "2024-12-31 23:50:00", "00001"),
    _record("landing/z/2025/t_2501.csv", "2025-01-05 08:10:00", "00001"),
    _record("landing/z/2025/t_2501.csv", "2025-01-05 08:10:00", "00001"),
    _record("landing/z/2025/t_2501.csv", "2025-01-05 08:59:59", None),
    _record("landing/z/2025/t_sample.csv", "2025-01-05 08:10:00", "00001"),
]
WAVE_2 = [
    _record("landing/z/2025/t_2502.csv", "2025-02-01 00:00:00", "00002"),
    _record("landing/z/2025/t_2502.csv", "2025-01-31 23:59:00", "00002"),
    _record("landing/z/2025/t_2502.csv", "bad", "00002"),
    _record("landing/z/2021/t_2107.csv", "2021-07-01 09:00:00", "00003", minutes="-1"),
]


def _waves(spark, source, start):
    for rows in (WAVE_1, WAVE_2):
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start().awaitTermination()


def test_file_ingest_lands_accepted_files_once(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/landed", f"{scratch}/ck"
    _waves(spark, src, lambda: ingest.start_file_ingest(spark, src, out, ck, max_files=1))
    got = sorted((r.source_file, r.rent_datetime, r.file_year, r.file_month) for r in ingest.read_ingested(spark, out).collect())
    want = sorted((r[-1], r[1], int(r[-1].split("/")[2]), int(r[-1][-6:-4])) for r in WAVE_1 + WAVE_2 if "sample" not in r[-1])
    assert got == want


def test_monthly_counts_keep_late_rows(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/counts", f"{scratch}/ck"
    _waves(spark, src, lambda: counts.start_monthly_counts(spark, src, out, ck, max_files=1))
    got = {(r.month, r.rental_count) for r in counts.read_monthly_counts(spark, out).collect()}
    batch = usage.monthly_usage(cleaning.accepted_clean_trips(spark.createDataFrame(WAVE_1 + WAVE_2, RAW_SCHEMA)))
    assert got == {(r.month, r.rental_count) for r in batch.collect()}
    assert got == {("2024-12", 1), ("2025-01", 4), ("2025-02", 1)}


def test_station_hour_windows(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/partials", f"{scratch}/ck"
    _waves(spark, src, lambda: counts.start_station_hour_counts(spark, src, out, ck, max_files=1))
    got = {(r.rent_station_no, r.window_start, r.rental_count) for r in counts.read_station_hour_counts(spark, out).collect()}
    assert got == {
        ("00001", dt.datetime(2024, 12, 31, 23), 1),
        ("00001", dt.datetime(2025, 1, 5, 8), 2),
        (None, dt.datetime(2025, 1, 5, 8), 1),
        ("00002", dt.datetime(2025, 2, 1, 0), 1),
        ("00002", dt.datetime(2025, 1, 31, 23), 1),
    }
