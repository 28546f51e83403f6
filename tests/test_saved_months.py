"""Saved monthly results merge into the yearly tables, or the job stops."""

import glob

import pytest

from tests.conftest import data_root
from tests.test_reports import _close, _from_report, _long
from velotab.operators.partials import TotalMismatchError
from velotab.plans import reports
from velotab.plans import stored_queries as sq
from velotab.sources import tables


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("saved"))
    reports.save_monthly_results(spark, tables.rental_records(spark, f"{data_root()}/sf0.01"), 2025, folder)
    return folder


def test_merged_months_equal_the_queries(spark, saved, scratch):
    d = f"{data_root()}/sf0.01"
    rows = reports.merge_saved_months(spark, saved, 2025, scratch).collect()
    expected = {
        "union_monthly": (sq.union_monthly(spark, d), ["month_no", "month"]),
        "hourly_usage_by_month": (sq.hourly_usage_by_month(spark, d), ["month_no", "hour"]),
        "merge_hourly": (sq.merge_hourly(spark, d), ["hour"]),
        "peak_hour_by_month": (sq.peak_hour_by_month(spark, d), ["month_no"]),
        "usage_summary_by_month": (sq.usage_summary_by_month(spark, d), ["month_no"]),
        "merge_summaries": (sq.merge_summaries(spark, d), []),
    }
    for table, (df, keys) in expected.items():
        _close(_from_report(rows, table, text=True), _long(df, keys, text=True))


def test_a_year_without_trips_has_all_its_files(spark, scratch):
    reports.save_monthly_results(spark, tables.rental_records(spark, f"{data_root()}/sf0.001"), 2030, f"{scratch}/s")
    rows = reports.merge_saved_months(spark, f"{scratch}/s", 2030, f"{scratch}/out").collect()
    assert {r.table for r in rows} == {"merge_summaries"} and len(glob.glob(f"{scratch}/s/2030-*/*/part-*.csv")) == 36


def test_a_missing_or_short_month_stops_the_merge(spark, scratch):
    records = tables.rental_records(spark, f"{data_root()}/sf0.001")
    with pytest.raises(reports.MissingResultError, match="2025-01/monthly_usage"):
        reports.merge_saved_months(spark, f"{scratch}/nothing", 2025, f"{scratch}/out")
    reports.save_monthly_results(spark, records, 2025, f"{scratch}/s")
    lost = spark.createDataFrame([], "month string, rental_count bigint")
    reports.write_result_csv(lost, f"{scratch}/s/2025-05/monthly_usage")
    with pytest.raises(TotalMismatchError):
        reports.merge_saved_months(spark, f"{scratch}/s", 2025, f"{scratch}/out")
    assert not glob.glob(f"{scratch}/out/*")
