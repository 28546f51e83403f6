"""Deliveries that must not lose data: odd widths, late files, absent years, awkward names."""

import os

import pytest
from pyspark.sql import functions as F

from velotab.functions.parsing import parse_wall_clock
from velotab.plans import ingest_jobs
from velotab.schema import RAW_COLUMNS
from velotab.sources import landing
from velotab.sources.deliveries import scan_trip_csv


def _deliver(folder, name, width, header="h"):
    """A made-up delivery file of one record with the given number of columns."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write(",".join(f"{header}{i}" for i in range(width)) + "\n" + ",".join(f"v{i}" for i in range(width)) + "\n")


def test_columns_count_by_position_and_names_keep_their_plus_sign(spark, scratch):
    _deliver(f"{scratch}/landing/z/2025", "a+b_2501.csv", 17)
    row = scan_trip_csv(spark, f"{scratch}/landing/*/*/*.csv", scratch).collect()[0]
    assert (row[0], row[16], row.source_file) == ("v0", "v16", "landing/z/2025/a+b_2501.csv")


@pytest.mark.parametrize("width", [16, 18])
def test_file_of_another_width_is_refused_by_name(spark, scratch, width):
    _deliver(f"{scratch}/in", "good_2501.csv", 17)
    _deliver(f"{scratch}/in", "odd_2502.csv", width)
    with pytest.raises(Exception, match="odd_2502.csv"):
        scan_trip_csv(spark, f"{scratch}/in/*.csv").select("source_file").collect()


def _rows(spark, files):
    data = spark.createDataFrame([(f, m) for f, m in files], "source_file string, file_month int")
    blank = [F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS if c != "source_file"]
    return data.select(*blank, "source_file", F.lit(2025).alias("file_year"), "file_month").select(*RAW_COLUMNS, "file_year", "file_month")


def test_late_file_of_a_finished_month_lands_once(spark, scratch):
    root, ledger = f"{scratch}/landed", f"{scratch}/ledger"
    early = [("landing/a/2025/x_2501.csv", 1), ("landing/a/2025/x_2502.csv", 2)]
    assert landing.load_year_resumably(spark, _rows(spark, early), root, ledger, 2025) == [1, 2]
    late = _rows(spark, [*early, ("landing/b/2025/x_2501.csv", 1)])
    assert landing.load_year_resumably(spark, late, root, ledger, 2025) == [1]
    assert landing.load_year_resumably(spark, late, root, ledger, 2025) == []
    assert landing.read_landed(spark, root).count() == 3


def test_absent_deliveries_are_errors(spark):
    files = spark.createDataFrame([], "file_path string, folder string, file_name string, size_bytes bigint, head binary")
    with pytest.raises(ingest_jobs.YearRejectedError):
        ingest_jobs.prepare_year_files(files, 2030)
    lines = spark.createDataFrame([], "file_path string, line_no bigint, line binary")
    with pytest.raises(ingest_jobs.DeliveryValidationError):
        ingest_jobs.run_year_delivery_validation(lines, 2030)


def test_time_with_a_line_break_is_no_time(spark):
    times = spark.createDataFrame([("2025-01-01 00:00:00\n",), ("2025-01-01 00:00:00",)], "t string")
    assert times.select(parse_wall_clock("t").isNotNull()).collect() == [(False,), (True,)]


def test_quarantine_of_clean_records_is_empty(spark, scratch):
    clean = {"rent_datetime": "2025-01-01 08:00:00", "use_min": "5", "use_distance_m": "900", "source_file": "landing/a/2025/x_2501.csv"}
    records = spark.range(1).select(*(F.lit(clean.get(c)).cast("string").alias(c) for c in RAW_COLUMNS))
    assert ingest_jobs.quarantine_rejected_rows(records, f"{scratch}/rejected").count() == 0
