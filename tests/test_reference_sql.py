"""Every query with reference SQL returns the same rows as DuckDB running it,
on the regular tables and on the small copy with nulls and repeated rows."""

import pytest

from tests.compare import duckdb_rows, same_rows
from tests.conftest import data_root
from velotab.operators import quality_sql, trip_sql
from velotab.plans import stored_queries as sq
from velotab.sources import landing_sql

CASES = {
    "station_capacity_alerts": (sq.station_capacity_alerts, trip_sql.STATION_CAPACITY_ALERTS_SQL),
    "station_rebalancing_need": (sq.station_rebalancing_need, trip_sql.STATION_REBALANCING_NEED_SQL),
    "district_scooter_comparison": (sq.district_scooter_comparison, trip_sql.DISTRICT_SCOOTER_COMPARISON_SQL),
    "weather_holiday_usage": (sq.weather_holiday_usage, trip_sql.WEATHER_HOLIDAY_USAGE_SQL),
    "land_year_trips": (sq.land_year_trips, landing_sql.LANDED_YEAR_SQL),
    "monthly_partition_upsert": (sq.monthly_partition_upsert, landing_sql.LANDED_YEAR_SQL),
    "dock_turnover": (sq.dock_turnover, trip_sql.DOCK_TURNOVER_SQL),
    "return_time_check": (sq.return_time_check, trip_sql.RETURN_TIME_CHECK_SQL),
    "bike_service_list": (sq.bike_service_list, trip_sql.BIKE_SERVICE_LIST_SQL),
    "peak_bikes_in_use": (sq.peak_bikes_in_use, trip_sql.PEAK_BIKES_IN_USE_SQL),
    "comparison_metrics": (sq.comparison_metrics, trip_sql.COMPARISON_METRICS_SQL),
    "user_type_monthly_usage": (sq.user_type_monthly_usage, trip_sql.USER_TYPE_MONTHLY_USAGE_SQL),
    "bike_type_usage": (sq.bike_type_usage, trip_sql.BIKE_TYPE_USAGE_SQL),
    "round_trip_share": (sq.round_trip_share, trip_sql.ROUND_TRIP_SHARE_SQL),
    "scan_year_records": (sq.scan_year_records, trip_sql.SCAN_YEAR_RECORDS_SQL),
    "parse_trips": (sq.parse_trips, trip_sql.PARSE_TRIPS_SQL),
    "clean_trips": (sq.clean_trips, trip_sql.CLEAN_TRIPS_SQL),
    "year_trips": (sq.year_trips, trip_sql.YEAR_TRIPS_SQL),
    "clean_row_count": (sq.clean_row_count, trip_sql.CLEAN_ROW_COUNT_SQL),
    "monthly_usage": (sq.monthly_usage, trip_sql.MONTHLY_USAGE_SQL),
    "hourly_usage": (sq.hourly_usage, trip_sql.HOURLY_USAGE_SQL),
    "usage_summary": (sq.usage_summary, trip_sql.USAGE_SUMMARY_SQL),
    "duration_distribution": (sq.duration_distribution, trip_sql.DURATION_DISTRIBUTION_SQL),
    "distance_distribution": (sq.distance_distribution, trip_sql.DISTANCE_DISTRIBUTION_SQL),
    "top_stations": (sq.top_stations, trip_sql.TOP_STATIONS_SQL),
    "peak_month": (sq.peak_month, trip_sql.PEAK_MONTH_SQL),
    "peak_hour": (sq.peak_hour, trip_sql.PEAK_HOUR_SQL),
    "hourly_share": (sq.hourly_share, trip_sql.HOURLY_SHARE_SQL),
    "season_usage": (sq.season_usage, trip_sql.SEASON_USAGE_SQL),
    "hour_band_metrics": (sq.hour_band_metrics, trip_sql.HOUR_BAND_METRICS_SQL),
    "union_monthly": (sq.union_monthly, trip_sql.UNION_MONTHLY_SQL),
    "hourly_usage_by_month": (sq.hourly_usage_by_month, trip_sql.HOURLY_USAGE_BY_MONTH_SQL),
    "usage_summary_by_month": (sq.usage_summary_by_month, trip_sql.USAGE_SUMMARY_BY_MONTH_SQL),
    "merge_hourly": (sq.merge_hourly, trip_sql.MERGE_HOURLY_SQL),
    "merge_summaries": (sq.merge_summaries, trip_sql.MERGE_SUMMARIES_SQL),
    "peak_hour_by_month": (sq.peak_hour_by_month, trip_sql.PEAK_HOUR_BY_MONTH_SQL),
    "reconcile_total": (sq.reconcile_total, trip_sql.RECONCILE_TOTAL_SQL),
    "monthly_comparison": (sq.monthly_comparison, trip_sql.MONTHLY_COMPARISON_SQL),
    "season_growth": (sq.season_growth, trip_sql.SEASON_GROWTH_SQL),
    "hourly_share_comparison": (sq.hourly_share_comparison, trip_sql.HOURLY_SHARE_COMPARISON_SQL),
    "summary_change": (sq.summary_change, trip_sql.SUMMARY_CHANGE_SQL),
    "station_usage": (sq.station_usage, trip_sql.STATION_USAGE_SQL),
    "station_growth": (sq.station_growth, trip_sql.STATION_GROWTH_SQL),
    "station_flow_matrix": (sq.station_flow_matrix, trip_sql.STATION_FLOW_MATRIX_SQL),
    "station_net_flow_daily": (sq.station_net_flow_daily, trip_sql.STATION_NET_FLOW_DAILY_SQL),
    "station_rename_report": (sq.station_rename_report, trip_sql.STATION_RENAME_REPORT_SQL),
    "district_usage": (sq.district_usage, trip_sql.DISTRICT_USAGE_SQL),
    "weekday_hour_usage": (sq.weekday_hour_usage, trip_sql.WEEKDAY_HOUR_USAGE_SQL),
    "age_gender_usage": (sq.age_gender_usage, trip_sql.AGE_GENDER_USAGE_SQL),
    "distinct_bikes_per_month": (sq.distinct_bikes_per_month, trip_sql.DISTINCT_BIKES_PER_MONTH_SQL),
    "feed_monthly_usage": (sq.feed_monthly_usage, trip_sql.FEED_MONTHLY_USAGE_SQL),
    "late_row_report": (sq.late_row_report, trip_sql.LATE_ROW_REPORT_SQL),
    "trimmed_usage_summary": (sq.trimmed_usage_summary, trip_sql.TRIMMED_USAGE_SUMMARY_SQL),
    "rejected_rows_report": (sq.rejected_rows_report, trip_sql.REJECTED_ROWS_REPORT_SQL),
    "monthly_usage_sql": (sq.monthly_usage_sql, trip_sql.MONTHLY_USAGE_SQL_SQL),
    "crosscheck_monthly": (sq.crosscheck_monthly, trip_sql.CROSSCHECK_MONTHLY_SQL),
    "column_null_profile": (sq.column_null_profile, trip_sql.COLUMN_NULL_PROFILE_SQL),
    "duplicate_record_report": (sq.duplicate_record_report, trip_sql.DUPLICATE_RECORD_REPORT_SQL),
    "file_manifest": (sq.file_manifest, quality_sql.FILE_MANIFEST_SQL),
    "check_year_complete": (sq.check_year_complete, quality_sql.CHECK_YEAR_COMPLETE_SQL),
    "check_bom": (sq.check_bom, quality_sql.CHECK_BOM_SQL),
    "largest_file": (sq.largest_file, quality_sql.LARGEST_FILE_SQL),
    "count_file_rows": (sq.count_file_rows, quality_sql.COUNT_FILE_ROWS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    query, sql = CASES[name]
    df = query(spark, data_dir)
    names, expected = duckdb_rows(data_dir, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    problem = same_rows([tuple(r) for r in df.collect()], expected)
    assert problem is None, f"{name} on {folder}: {problem}"
