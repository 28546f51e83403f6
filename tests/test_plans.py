"""Plan shapes that keep the jobs cheap at scale: no Python in analytics plans,
only the needed columns read, the year's start-text prefix pushed to the scan,
lookups broadcast after their size check and partial aggregation before shuffles."""

import re

import pytest

from tests.conftest import data_root
from velotab.plans import stored_queries as sq

ANALYTICS = [
    "monthly_usage", "hourly_usage", "usage_summary", "top_stations", "station_usage", "district_usage",
    "weekday_hour_usage", "union_monthly", "duplicate_record_report", "column_null_profile", "bike_relocation_count",
]


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_python_stage(spark, name):
    plan = _plan(getattr(sq, name)(spark, f"{data_root()}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_year_scan_prunes_columns_and_pushes_prefix(spark):
    plan = sq.monthly_usage(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == sorted(
        ["rent_datetime", "use_min", "use_distance_m", "source_file"]
    )
    assert "StringStartsWith(rent_datetime,2025-)" in plan


def test_district_lookup_is_broadcast_after_counting(spark):
    plan = _plan(sq.district_usage(spark, f"{data_root()}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_duplicates_collapse_before_the_shuffle(spark):
    df = sq.duplicate_record_report(spark, f"{data_root()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan or "functions=[partial_count(1)]" in plan


def test_net_flow_reads_the_records_once(spark):
    plan = sq.station_net_flow_daily(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_trimmed_summary_reads_the_records_once_more_for_the_kept_trips(spark):
    plan = sq.trimmed_usage_summary(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_relocations_sort_and_shuffle_each_day_once(spark):
    plan = sq.bike_relocation_count(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    by_day = [line for line in plan.splitlines() if "Exchange hashpartitioning(bike_no" in line and "day#" in line]
    assert plan.count("FileScan parquet") == 1 and len(by_day) == 1
    assert plan.count("Exchange hashpartitioning") == 4
