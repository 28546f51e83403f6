"""Whole report jobs: every stacked table equals the query of the same name,
the total check stops a run before it writes, and a saved baseline is reused."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from velotab.operators import partials
from velotab.operators.cleaning import year_trips
from velotab.operators.partials import TotalMismatchError
from velotab.plans import reports
from velotab.plans import stored_queries as sq
from velotab.sources import tables
from velotab.sources.deliveries import select_delivered


def _long(df, keys, text=False):
    """A query's rows as {(item, metric): value} like the report's long form."""
    out = {}
    for r in df.collect():
        d = r.asDict()
        item = "|".join("" if d[k] is None else str(d[k]) for k in keys)
        for k, v in d.items():
            if k in keys:
                continue
            if isinstance(v, str):
                if text:
                    out[(item, k)] = v
            else:
                out[(item, k)] = None if v is None else float(v)
    return out


def _from_report(rows, table, text=False):
    out = {}
    for r in rows:
        if r.table == table:
            out[(r.item, r.metric)] = (r.text if r.value is None and text else r.value)
    return out


def _close(a, b):
    assert a.keys() == b.keys()
    for k in a:
        if isinstance(a[k], float) and b[k] is not None:
            assert a[k] == pytest.approx(b[k], rel=1e-9), k
        else:
            assert a[k] == b[k], k


def test_yearly_report_equals_queries(spark, scratch):
    d = f"{data_root()}/sf0.01"
    records = select_delivered(tables.rental_records(spark, d), "landing/*/*/*.csv")
    rows = reports.yearly_usage_report(spark, records, 2025, scratch).collect()
    expected = {
        "monthly_usage": (sq.monthly_usage(spark, d), ["month"]),
        "hourly_usage": (sq.hourly_usage(spark, d), ["hour"]),
        "station_top10": (sq.top_stations(spark, d), ["rent_station_no", "rent_station_name"]),
        "usage_summary": (sq.usage_summary(spark, d), []),
        "duration_distribution": (sq.duration_distribution(spark, d), ["duration_group"]),
        "distance_distribution": (sq.distance_distribution(spark, d), ["distance_group"]),
    }
    for table, (df, keys) in expected.items():
        _close(_from_report(rows, table), _long(df, keys))
        assert os.path.isdir(f"{scratch}/{table}")
    back = spark.read.option("header", "true").csv(f"{scratch}/monthly_usage")
    assert back.count() == expected["monthly_usage"][0].count()


def test_comparison_report_equals_queries_and_reuses_baseline(spark, scratch):
    d = f"{data_root()}/sf0.01"
    records = tables.rental_records(spark, d)
    first = reports.two_year_comparison_report(spark, records, 2021, 2025, f"{scratch}/a", saved_dir=f"{scratch}/saved").collect()
    assert os.path.isdir(f"{scratch}/saved/2021/usage_summary")
    expected = {
        "union_monthly": (sq.union_monthly(spark, d), ["month_no", "month"]),
        "merge_summaries": (sq.merge_summaries(spark, d), []),
        "peak_hour_by_month": (sq.peak_hour_by_month(spark, d), ["month_no"]),
        "hourly_usage_by_month": (sq.hourly_usage_by_month(spark, d), ["month_no", "hour"]),
        "merge_hourly": (sq.merge_hourly(spark, d), ["hour"]),
        "usage_summary_by_month": (sq.usage_summary_by_month(spark, d), ["month_no"]),
        "season_growth": (sq.season_growth(spark, d), ["season"]),
        "season_usage": (sq.season_usage(spark, d), ["season"]),
        "monthly_comparison": (sq.monthly_comparison(spark, d), ["month_no"]),
        "comparison_metrics": (sq.comparison_metrics(spark, d), ["metric"]),
        "comparison_scorecard": (sq.comparison_scorecard(spark, d), ["metric"]),
        "hourly_share_comparison": (sq.hourly_share_comparison(spark, d), ["hour"]),
    }
    for table, (df, keys) in expected.items():
        _close(_from_report(first, table, text=True), _long(df, keys, text=True))
    second = reports.two_year_comparison_report(spark, records, 2021, 2025, f"{scratch}/b", saved_dir=f"{scratch}/saved").collect()
    for table in expected:
        _close(_from_report(second, table, text=True), _from_report(first, table, text=True))


def test_comparison_aggregate_reads_once_and_counts_filed_trips_apart(spark):
    records = tables.rental_records(spark, f"{data_root()}/sf0.01")
    aggregate = reports.comparison_aggregate(records, 2025, [2021, 2025])
    assert aggregate._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    rows = aggregate.collect()
    cells = [r for r in rows if r["_cells"] == 1]
    (total,) = [r for r in rows if r["_cells"] == 0]
    filed = partials.folder_year_trips(records, 2025)
    assert total.n_filed == sum(r.n for r in cells if r.month_no is not None) == filed.count()
    assert sum(r.n for r in cells if r.year == 2021) == year_trips(records, 2021).count()


def test_comparison_report_stops_on_a_wrong_total(spark, scratch):
    d = f"{data_root()}/sf0.01"
    with pytest.raises(TotalMismatchError):
        reports.two_year_comparison_report(spark, tables.rental_records(spark, d), 2021, 2025, f"{scratch}/out", expected_total=1)
    assert not os.path.exists(f"{scratch}/out")
