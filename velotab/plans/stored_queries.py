"""Queries over the stored tables of one data folder.

Each function takes a Spark session and the folder holding the Parquet tables
(``rental_records``, ``legacy_lines``, ``rental_files``, ``stations``), reads
what it needs and returns a lazy DataFrame. Parameters default to the usual
reporting setup: current year 2025, baseline year 2021, legacy year 2017.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotab.operators import cleaning, compare, cube, fleet, partials, profiles, quality, stations, usage
from velotab.plans import history, ingest_jobs, reports
from velotab.sources import landing, legacy, tables
from velotab.sources.deliveries import select_delivered
from velotab.sources.workspace import materialize_small, new_work_folder
from velotab.schema import TRIP_COLUMNS
from velotab.sources.deliveries import scan_year_records as _scan_year_records

CURRENT_YEAR = 2025
BASE_YEAR = 2021
LEGACY_YEAR = 2017


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.rental_records(spark, data_dir)


def _year_trips(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return cleaning.year_trips(_records(spark, data_dir), year)


# Raw records, parsing and cleaning.


def scan_year_records(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return _scan_year_records(_records(spark, data_dir), year)


def parse_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_trips(_records(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(cleaning.parse_trips(_records(spark, data_dir)))


def year_trips(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return _year_trips(spark, data_dir, year)


def clean_row_count(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return usage.clean_row_count(_year_trips(spark, data_dir, year))


# One year's usage tables.


def monthly_usage(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return usage.monthly_usage(_year_trips(spark, data_dir, year))


def hourly_usage(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return usage.hourly_usage(_year_trips(spark, data_dir, year))


def usage_summary(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return usage.usage_summary(_year_trips(spark, data_dir, year))


def duration_distribution(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return usage.duration_distribution(_year_trips(spark, data_dir, year))


def distance_distribution(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return usage.distance_distribution(_year_trips(spark, data_dir, year))


def top_stations(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR, k: int = 10) -> DataFrame:
    return usage.top_stations(_year_trips(spark, data_dir, year), k)


def peak_month(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return usage.peak_month(monthly_usage(spark, data_dir, year))


def peak_hour(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return usage.peak_hour(hourly_usage(spark, data_dir, year))


def hourly_share(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return usage.hourly_share(hourly_usage(spark, data_dir, year))


def season_usage(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return usage.season_usage(monthly_usage(spark, data_dir, year))


def hour_band_metrics(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return usage.hour_band_metrics(hourly_usage(spark, data_dir, year))


# Per-month-file partials of one year's folders and their merges.


def _file_month_trips(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return partials.folder_year_trips(_records(spark, data_dir), year)


def union_monthly(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return partials.union_monthly(_file_month_trips(spark, data_dir, year))


def hourly_usage_by_month(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return partials.hourly_usage_by_month(_file_month_trips(spark, data_dir, year), year)


def usage_summary_by_month(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return partials.usage_summary_by_month(_file_month_trips(spark, data_dir, year), year)


def merge_hourly(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return partials.merge_hourly(hourly_usage_by_month(spark, data_dir, year))


def merge_summaries(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return partials.merge_summaries(usage_summary_by_month(spark, data_dir, year))


def peak_hour_by_month(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return partials.peak_hour_by_month(hourly_usage_by_month(spark, data_dir, year))


def reconcile_total(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR, expected: int | None = None
) -> DataFrame:
    """Merged monthly counts against an expected total; by default the clean rows
    of the year's accepted files, counted directly."""
    file_month_trips = _file_month_trips(spark, data_dir, year)
    if expected is None:
        expected = file_month_trips.agg(F.count(F.lit(1)).alias("expected"))
    return partials.reconcile_total(partials.union_monthly(file_month_trips), expected)


# Two-year comparisons: both years come from one scan, aggregated by year.


def _two_year_cube(spark: SparkSession, data_dir: str, base: int, year: int) -> DataFrame:
    """Both years' usage cells from one scan, kept in the checkpoint folder: at most
    2 * 8,640 rows, from which every comparison table is derived."""
    trips = cleaning.years_trips(_records(spark, data_dir), [base, year])
    return materialize_small(spark, cube.usage_cube(trips, by="year"))


def _comparison_parts(spark: SparkSession, data_dir: str, base: int, year: int):
    c = _two_year_cube(spark, data_dir, base, year)
    monthly = cube.monthly_from_cube(c, by="year")
    hourly = cube.hourly_from_cube(c, by="year")
    summary = cube.summary_from_cube(c, by="year")
    comparison = compare.monthly_comparison(monthly, base, year)
    return hourly, summary, comparison


def _both_years(spark: SparkSession, data_dir: str, base: int, year: int) -> DataFrame:
    return cleaning.years_trips(_records(spark, data_dir), [base, year])


def monthly_comparison(
    spark: SparkSession, data_dir: str, base: int = BASE_YEAR, year: int = CURRENT_YEAR
) -> DataFrame:
    monthly = usage.monthly_usage(_both_years(spark, data_dir, base, year), by="year")
    return compare.monthly_comparison(monthly, base, year)


def hourly_share_comparison(
    spark: SparkSession, data_dir: str, base: int = BASE_YEAR, year: int = CURRENT_YEAR
) -> DataFrame:
    hourly = usage.hourly_usage(_both_years(spark, data_dir, base, year), by="year")
    return compare.hourly_share_comparison(hourly, base, year)


def summary_change(
    spark: SparkSession, data_dir: str, base: int = BASE_YEAR, year: int = CURRENT_YEAR
) -> DataFrame:
    summary = usage.usage_summary(_both_years(spark, data_dir, base, year), by="year")
    return compare.summary_change(summary, base, year)


def season_growth(
    spark: SparkSession, data_dir: str, base: int = BASE_YEAR, year: int = CURRENT_YEAR
) -> DataFrame:
    return compare.season_growth(monthly_comparison(spark, data_dir, base, year))


def comparison_metrics(
    spark: SparkSession, data_dir: str, base: int = BASE_YEAR, year: int = CURRENT_YEAR
) -> DataFrame:
    hourly, summary, comparison = _comparison_parts(spark, data_dir, base, year)
    return compare.comparison_metrics(hourly, summary, comparison, base, year)


def comparison_scorecard(
    spark: SparkSession, data_dir: str, base: int = BASE_YEAR, year: int = CURRENT_YEAR
) -> DataFrame:
    hourly, summary, comparison = _comparison_parts(spark, data_dir, base, year)
    return compare.comparison_scorecard(hourly, summary, comparison, base, year)


# File listings and legacy lines.


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.rental_files(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.legacy_lines(spark, data_dir)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.file_manifest(_files(spark, data_dir))


def check_year_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_year_complete(_files(spark, data_dir))


def detect_file_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.detect_file_encoding(_files(spark, data_dir))


def check_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_bom(_files(spark, data_dir))


def check_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_headers(_files(spark, data_dir))


def largest_file(spark: SparkSession, data_dir: str, prefix: str = "landing/") -> DataFrame:
    return quality.largest_file(_files(spark, data_dir), prefix)


def check_field_counts(spark: SparkSession, data_dir: str, sample_rows: int | None = 1000) -> DataFrame:
    return quality.check_field_counts(_lines(spark, data_dir), sample_rows)


def count_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.count_file_rows(_lines(spark, data_dir))


def head_sample(spark: SparkSession, data_dir: str, n: int = 999) -> DataFrame:
    return quality.head_sample(_lines(spark, data_dir), _files(spark, data_dir), n)


# Raw-record quality.


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_null_profile(_records(spark, data_dir))


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_record_report(_records(spark, data_dir))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_row_report(cleaning.accepted_clean_trips(_records(spark, data_dir)))


def monthly_usage_sql(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return quality.monthly_usage_sql(spark, scan_year_records(spark, data_dir, year))


def crosscheck_monthly(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return quality.crosscheck_monthly(
        monthly_usage_sql(spark, data_dir, year), monthly_usage(spark, data_dir, year)
    )


def preview_trips(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR, n: int = 10) -> DataFrame:
    return scan_year_records(spark, data_dir, year).select(
        "rent_datetime", "rent_station_name", "return_station_name", "use_min", "use_distance_m"
    ).limit(int(n))


# Stations.


def station_usage(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return stations.station_usage(_year_trips(spark, data_dir, year))


def station_growth(
    spark: SparkSession, data_dir: str, base: int = BASE_YEAR, year: int = CURRENT_YEAR
) -> DataFrame:
    trips = cleaning.years_trips(_records(spark, data_dir), [base, year])
    return stations.station_growth(trips, base, year)


def station_flow_matrix(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return stations.station_flow_matrix(_year_trips(spark, data_dir, year))


def station_net_flow_daily(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return stations.station_net_flow_daily(_year_trips(spark, data_dir, year))


def station_rename_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_rename_report(cleaning.accepted_clean_trips(_records(spark, data_dir)))


def district_usage(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return stations.district_usage(_year_trips(spark, data_dir, year), tables.stations(spark, data_dir))


def bike_relocation_count(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return stations.bike_relocation_count(_year_trips(spark, data_dir, year))


def station_capacity_alerts(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return stations.station_capacity_alerts(_year_trips(spark, data_dir, year), tables.stations(spark, data_dir))


def station_rebalancing_need(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return stations.station_rebalancing_need(_year_trips(spark, data_dir, year), tables.stations(spark, data_dir))


def district_scooter_comparison(
    spark: SparkSession, data_dir: str, base: int = BASE_YEAR, year: int = CURRENT_YEAR
) -> DataFrame:
    rides = tables.read_table(spark, data_dir, tables.SCOOTER_RIDES)
    trips = _both_years(spark, data_dir, base, year)
    return stations.district_scooter_comparison(trips, tables.stations(spark, data_dir), rides, base, year)


# Profiles.


def weather_holiday_usage(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    calendar = tables.read_table(spark, data_dir, tables.DAY_CALENDAR)
    return profiles.weather_holiday_usage(_year_trips(spark, data_dir, year), calendar, year)


def weekday_hour_usage(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return profiles.weekday_hour_usage(_year_trips(spark, data_dir, year))


def age_gender_usage(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return profiles.age_gender_usage(_year_trips(spark, data_dir, year), year)


def distinct_bikes_per_month(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return profiles.distinct_bikes_per_month(_year_trips(spark, data_dir, year))


def approx_distinct_bikes(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return profiles.approx_distinct_bikes(_year_trips(spark, data_dir, year))


def duration_quantiles_approx(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return profiles.duration_quantiles_approx(_year_trips(spark, data_dir, year))


def trimmed_usage_summary(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return profiles.trimmed_usage_summary(_year_trips(spark, data_dir, year))


def feed_monthly_usage(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return profiles.feed_monthly_usage(_year_trips(spark, data_dir, year))


def user_type_monthly_usage(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return profiles.user_type_monthly_usage(_year_trips(spark, data_dir, year))


def bike_type_usage(
    spark: SparkSession, data_dir: str, base: int = BASE_YEAR, year: int = CURRENT_YEAR
) -> DataFrame:
    return profiles.bike_type_usage(cleaning.years_trips(_records(spark, data_dir), [base, year]))


def round_trip_share(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return stations.round_trip_share(_year_trips(spark, data_dir, year))


def dock_turnover(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return stations.dock_turnover(_year_trips(spark, data_dir, year), tables.stations(spark, data_dir))


def return_time_check(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return quality.return_time_check(_year_trips(spark, data_dir, year))


def bike_service_list(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return fleet.bike_service_list(_year_trips(spark, data_dir, year), year)


def peak_bikes_in_use(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    return fleet.peak_bikes_in_use(cleaning.accepted_clean_trips(_records(spark, data_dir)), year)


def incomplete_station_data(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = history.all_clean_trips(_records(spark, data_dir), _lines(spark, data_dir))
    return fleet.incomplete_station_data(trips, tables.read_table(spark, data_dir, tables.STATION_LIST))


# Legacy baseline.


def legacy_year_monthly(spark: SparkSession, data_dir: str, year: int = LEGACY_YEAR) -> DataFrame:
    """Monthly trips of a legacy year, from its CP949 lines."""
    trips = legacy.legacy_clean_trips(_lines(spark, data_dir))
    return usage.monthly_usage(trips.filter(F.year("rent_ts") == F.lit(int(year))))


def legacy_baseline_comparison(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR, base: int = LEGACY_YEAR
) -> DataFrame:
    base_monthly = legacy_year_monthly(spark, data_dir, base)
    cur_monthly = monthly_usage(spark, data_dir, year)
    both = compare.tag_years(base_monthly, base, cur_monthly, year)
    return compare.monthly_comparison(both, base, year)


def multi_year_monthly_trend(spark: SparkSession, data_dir: str, legacy_year: int = LEGACY_YEAR) -> DataFrame:
    trips = cleaning.accepted_clean_trips(_records(spark, data_dir))
    current = usage.monthly_usage(trips.withColumn("year", F.year("rent_ts")), by="year")
    old = legacy_year_monthly(spark, data_dir, legacy_year).withColumn("year", F.lit(int(legacy_year)))
    return profiles.multi_year_monthly_trend(current.unionByName(old))


# Whole jobs. Their outputs go to a new folder under the session's checkpoint folder.

ALL_DELIVERIES = "landing/*/*/*.csv"


def yearly_usage_report(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    records = select_delivered(_records(spark, data_dir), ALL_DELIVERIES)
    return reports.yearly_usage_report(spark, records, year, new_work_folder(spark, "yearly_usage_report"))


def two_year_comparison_report(
    spark: SparkSession, data_dir: str, base: int = BASE_YEAR, year: int = CURRENT_YEAR
) -> DataFrame:
    work = new_work_folder(spark, "two_year_comparison_report")
    return reports.two_year_comparison_report(
        spark, _records(spark, data_dir), base, year, f"{work}/results", saved_dir=f"{work}/saved"
    )


def legacy_comparison_report(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR, base: int = LEGACY_YEAR
) -> DataFrame:
    out = new_work_folder(spark, "legacy_comparison_report")
    return reports.legacy_comparison_report(spark, _lines(spark, data_dir), _records(spark, data_dir), base, year, out)


def trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_folder(spark, "trip_history")
    return history.write_trip_history(
        spark, _records(spark, data_dir), _lines(spark, data_dir), tables.stations(spark, data_dir), out
    )


def year_file_preparation(spark: SparkSession, data_dir: str, year: int = LEGACY_YEAR) -> DataFrame:
    mapping = new_work_folder(spark, "year_file_preparation")
    return ingest_jobs.prepare_year_files(_files(spark, data_dir), year, mapping)


def year_delivery_validation(
    spark: SparkSession, data_dir: str, year: int = LEGACY_YEAR, sample_rows: int | None = 1000
) -> DataFrame:
    return ingest_jobs.validate_year_delivery(_lines(spark, data_dir), year, sample_rows)


def sample_extraction(spark: SparkSession, data_dir: str, n: int = 999) -> DataFrame:
    out = new_work_folder(spark, "sample_extraction")
    return ingest_jobs.extract_sample(_lines(spark, data_dir), _files(spark, data_dir), out, n)


def encoding_conversion(spark: SparkSession, data_dir: str, year: int = LEGACY_YEAR) -> DataFrame:
    out = new_work_folder(spark, "encoding_conversion")
    return ingest_jobs.convert_year_encoding(_lines(spark, data_dir), year, f"{out}/converted", f"{out}/report")


def legacy_delivery_ingest(spark: SparkSession, data_dir: str, year: int = LEGACY_YEAR) -> DataFrame:
    work = new_work_folder(spark, "legacy_delivery_ingest")
    ingest_jobs.ingest_legacy_year(_lines(spark, data_dir), year, f"{work}/landed", f"{work}/quarantine")
    landed = spark.read.parquet(f"{work}/landed")
    return landed.select(
        *TRIP_COLUMNS, "source_file", F.col("file_year").cast("int"), F.col("file_month").cast("int"), "line_no"
    )


def land_year_trips(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    """Land the year and read it back."""
    root = new_work_folder(spark, "land_year_trips")
    rows = landing.accepted_year_records(_records(spark, data_dir), year)
    landing.land_year(rows, root, year)
    return landing.read_landed(spark, root).filter(F.col("file_year") == F.lit(int(year)))


def monthly_partition_upsert(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR, month: int = 3
) -> DataFrame:
    """Land the year, refresh one month twice, and read the landed year back."""
    root = new_work_folder(spark, "monthly_partition_upsert")
    rows = landing.accepted_year_records(_records(spark, data_dir), year)
    landing.land_year(rows, root, year)
    landing.refresh_month(rows, root, year, month)
    landing.refresh_month(rows, root, year, month)
    return landing.read_landed(spark, root).filter(F.col("file_year") == F.lit(int(year)))


def rejected_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    quarantine = new_work_folder(spark, "rejected_rows")
    return ingest_jobs.quarantine_rejected_rows(_records(spark, data_dir), quarantine)


def reload_saved_results(spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR) -> DataFrame:
    """Save the year's monthly, hourly and summary results as CSV and reload them;
    returns the reloaded summary."""
    c = materialize_small(spark, cube.usage_cube(_year_trips(spark, data_dir, year)))
    results = {
        "monthly_usage": cube.monthly_from_cube(c),
        "hourly_usage": cube.hourly_from_cube(c),
        "usage_summary": cube.summary_from_cube(c),
    }
    reloaded = ingest_jobs.save_and_reload(spark, results, new_work_folder(spark, "saved_results"))
    return reloaded["usage_summary"]
