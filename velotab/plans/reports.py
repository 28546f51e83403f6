"""Whole report jobs: the yearly usage report and the two-year comparison report.

Both compute their aggregates in as few passes over the records as possible,
keep the small aggregates in the session's checkpoint folder (so a lost
executor does not force a rescan), write each result as one CSV file and
return every result stacked in long form.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotab.functions.labels import distance_group, duration_group, label_of_month_key, month_key, month_label_of, wall_clock_hour
from velotab.functions.paths import file_name_of, in_year_folder, suffix_month
from velotab.operators import compare, cube, partials, usage
from velotab.operators.cleaning import accepted_records, clean_trips, parse_trips, year_trips
from velotab.sources.deliveries import bind_trip_schema
from velotab.sources.legacy import legacy_clean_trips
from velotab.sources.results import read_result_csv, result_exists, write_result_csv
from velotab.sources.workspace import materialize_small

YEARLY_TABLES = (
    "monthly_usage",
    "hourly_usage",
    "station_top10",
    "usage_summary",
    "duration_distribution",
    "distance_distribution",
)
YEARLY_KEYS = {
    "monthly_usage": ["month"],
    "hourly_usage": ["hour"],
    "station_top10": ["rent_station_no", "rent_station_name"],
    "usage_summary": [],
    "duration_distribution": ["duration_group"],
    "distance_distribution": ["distance_group"],
}


def _numeric(dt: T.DataType) -> bool:
    return isinstance(dt, (T.NumericType,))


def long_form(df: DataFrame, table: str, keys: Sequence[str], with_text: bool = False) -> DataFrame:
    """Stack a result as (table, item, metric, value[, text]) rows.

    ``item`` joins the key values as text with ``|`` (null as ''), ``metric`` is a
    non-key column name; numbers go to ``value`` as doubles and, with
    ``with_text``, strings to ``text``.
    """
    item = (
        F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        if keys
        else F.lit("")
    )
    cells = []
    for field in df.schema.fields:
        if field.name in keys:
            continue
        numeric = _numeric(field.dataType)
        parts = [
            F.lit(field.name).alias("metric"),
            (F.col(field.name).cast("double") if numeric else F.lit(None).cast("double")).alias("value"),
        ]
        if with_text:
            parts.append((F.lit(None).cast("string") if numeric else F.col(field.name).cast("string")).alias("text"))
        elif not numeric:
            continue
        cells.append(F.struct(*parts))
    return df.select(F.lit(table).alias("table"), item.alias("item"), F.inline(F.array(*cells)))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _reliable(spark: SparkSession, df: DataFrame) -> DataFrame:
    return materialize_small(spark, df)


def _each_concurrently(items: Mapping[str, DataFrame], action: Callable[[str, DataFrame], object]) -> dict:
    """Run one Spark action per small result, submitted from a few driver threads
    so the independent jobs share the cluster instead of queueing one by one."""
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(items)))) as pool:
        futures = {name: pool.submit(action, name, df) for name, df in items.items()}
        return {name: f.result() for name, f in futures.items()}


def yearly_aggregate(records: DataFrame, year: int) -> DataFrame:
    """One pass over the records: usage cells and per-(station number, name) counts
    of ``year``'s trips from a single grouping-sets aggregation.

    Rows with ``_cells = 1`` are cells keyed by (month_key, hour, duration_group,
    distance_group); rows with ``_cells = 0`` are station-name counts.
    """
    trips = year_trips(records, year).select(
        month_key("rent_ts").alias("month_key"),
        wall_clock_hour("rent_ts").alias("hour"),
        duration_group("use_min_num").alias("duration_group"),
        distance_group("use_distance_m_num").alias("distance_group"),
        "rent_station_no",
        "rent_station_name",
        "use_min_num",
        "use_distance_m_num",
    )
    return trips.groupingSets([list(CELL_KEYS), list(STATION_KEYS)], *CELL_KEYS, *STATION_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("use_min_num").alias("sum_use_min"),
        F.min("use_min_num").alias("min_use_min"),
        F.max("use_min_num").alias("max_use_min"),
        F.sum("use_distance_m_num").alias("sum_distance_m"),
        F.min("use_distance_m_num").alias("min_distance_m"),
        F.max("use_distance_m_num").alias("max_distance_m"),
        F.grouping("rent_station_no").alias("_cells"),
    )


CELL_KEYS = ("month_key", "hour", "duration_group", "distance_group")
STATION_KEYS = ("rent_station_no", "rent_station_name")


def yearly_tables(aggregate: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The six usage tables from :func:`yearly_aggregate`."""
    measures = [c for c in aggregate.columns if c.startswith(("sum_", "min_", "max_"))]
    cells = aggregate.filter(F.col("_cells") == 1).select(*CELL_KEYS, "n", *measures)
    stations = aggregate.filter(F.col("_cells") == 0).select(*STATION_KEYS, F.col("n").alias("rental_count"))
    return {
        "monthly_usage": cube.monthly_from_cube(cells),
        "hourly_usage": cube.hourly_from_cube(cells),
        "station_top10": usage.rank_station_names(stations, k),
        "usage_summary": cube.summary_from_cube(cells),
        "duration_distribution": cube.duration_from_cube(cells),
        "distance_distribution": cube.distance_from_cube(cells),
    }


def yearly_usage_report(spark: SparkSession, records: DataFrame, year: int, output_dir: str) -> DataFrame:
    """Clean once, compute the six usage tables of ``year``, write each as one CSV
    under ``output_dir/<table>`` (replacing earlier output) and return them in
    long form (table, item, metric, value).

    ``records`` are raw records bound to the 17-column schema, for example
    ``velotab.sources.deliveries.select_delivered(records, pattern)`` or a CSV scan.
    The one aggregate is kept in the checkpoint folder; the six tables and the
    returned rows are re-aggregations of it.
    """
    tables = yearly_tables(_reliable(spark, yearly_aggregate(bind_trip_schema(records), year)))
    _each_concurrently(tables, lambda name, df: write_result_csv(df, f"{output_dir.rstrip('/')}/{name}"))
    return _stack([long_form(tables[n], n, YEARLY_KEYS[n]) for n in YEARLY_TABLES])


COMPARISON_TABLES = {
    "union_monthly": ["month_no", "month"],
    "hourly_usage_by_month": ["month_no", "hour"],
    "merge_hourly": ["hour"],
    "peak_hour_by_month": ["month_no"],
    "usage_summary_by_month": ["month_no"],
    "merge_summaries": [],
    "season_usage": ["season"],
    "monthly_comparison": ["month_no"],
    "season_growth": ["season"],
    "comparison_metrics": ["metric"],
    "comparison_scorecard": ["metric"],
    "hourly_share_comparison": ["hour"],
}


def _file_month_cells(records: DataFrame, year: int) -> DataFrame:
    fm = partials.folder_year_trips(records, year)
    return fm.groupBy("month_no", month_key("rent_ts").alias("month_key"), wall_clock_hour("rent_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("use_min_num").alias("sum_use_min"),
        F.min("use_min_num").alias("min_use_min"),
        F.max("use_min_num").alias("max_use_min"),
        F.sum("use_distance_m_num").alias("sum_distance_m"),
        F.min("use_distance_m_num").alias("min_distance_m"),
        F.max("use_distance_m_num").alias("max_distance_m"),
    )


def comparison_aggregate(records: DataFrame, folder_year: int, start_years: Sequence[int]) -> DataFrame:
    """One pass over the records: all that a comparison of years needs.

    Clean trips count when they were filed in ``folder_year``'s folders or started
    in one of ``start_years``. Rows with ``_cells = 1`` are keyed by
    (month_no, month_key, hour), where ``month_no`` is the file's month within
    ``folder_year`` and null for trips filed elsewhere; ``year`` is the start
    year. The row with ``_cells = 0`` counts the filed trips (``n_filed``) apart
    from any month, as a check on the merged months.
    """
    folder_year, path = int(folder_year), F.col("source_file")
    started = reduce(or_, (F.col("rent_datetime").startswith(f"{int(y):04d}-") for y in start_years))
    trips = clean_trips(parse_trips(accepted_records(records.filter(started | path.contains(f"/{folder_year}/")))))
    filed = F.when(in_year_folder(path, folder_year), suffix_month(file_name_of(path)))
    keyed = trips.select(
        filed.alias("month_no"),
        month_key("rent_ts").alias("month_key"),
        wall_clock_hour("rent_ts").alias("hour"),
        "use_min_num",
        "use_distance_m_num",
    ).filter(F.col("month_no").isNotNull() | F.floor(F.col("month_key") / 100).isin([int(y) for y in start_years]))
    keys = ["month_no", "month_key", "hour"]
    return keyed.groupingSets([keys, []], *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("month_no").alias("n_filed"),
        F.sum("use_min_num").alias("sum_use_min"),
        F.min("use_min_num").alias("min_use_min"),
        F.max("use_min_num").alias("max_use_min"),
        F.sum("use_distance_m_num").alias("sum_distance_m"),
        F.min("use_distance_m_num").alias("min_distance_m"),
        F.max("use_distance_m_num").alias("max_distance_m"),
        (F.lit(1) - F.grouping("hour")).alias("_cells"),
    ).withColumn("year", F.floor(F.col("month_key") / 100).cast("int"))


def _partials_from_cells(cells: DataFrame, year: int) -> dict[str, DataFrame]:
    union = (
        cells.groupBy("month_no", "month_key")
        .agg(F.sum("n").cast("long").alias("rental_count"))
        .select("month_no", label_of_month_key("month_key").alias("month"), "rental_count")
        .orderBy("month_no", "month")
    )
    hbm = (
        cells.groupBy("month_no", "hour")
        .agg(F.sum("n").cast("long").alias("rental_count"))
        .select("month_no", month_label_of(F.lit(int(year)), F.col("month_no")).alias("month"), "hour", "rental_count")
        .orderBy("month_no", "hour")
    )
    sbm = cube.summary_from_cube(cells.drop("month_key"), by="month_no").select(
        "month_no", month_label_of(F.lit(int(year)), F.col("month_no")).alias("month"), *usage.SUMMARY_COLUMNS
    )
    return {
        "union_monthly": union,
        "hourly_usage_by_month": hbm,
        "merge_hourly": partials.merge_hourly(hbm),
        "peak_hour_by_month": partials.peak_hour_by_month(hbm),
        "usage_summary_by_month": sbm,
        "merge_summaries": partials.merge_summaries(sbm),
    }


def _require_total(monthly: DataFrame, expected: int) -> None:
    check = partials.reconcile_total(monthly, expected).collect()[0]
    if not check.ok:
        raise partials.TotalMismatchError(f"merged monthly total {check.actual} != expected {check.expected}")


def _publish(spark: SparkSession, results: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write each result as one CSV and stack them in long form; each is derived once and kept for both."""
    kept = _each_concurrently(results, lambda name, df: _reliable(spark, df))
    _each_concurrently(kept, lambda name, df: write_result_csv(df, f"{output_dir.rstrip('/')}/{name}"))
    return _stack([long_form(kept[n], n, COMPARISON_TABLES[n], with_text=True) for n in COMPARISON_TABLES if n in kept])


def _saved_paths(saved_dir: str, year: int) -> dict[str, str]:
    return {name: f"{saved_dir.rstrip('/')}/{int(year)}/{name}" for name in ("monthly_usage", "hourly_usage", "usage_summary")}


def two_year_comparison_report(
    spark: SparkSession,
    records: DataFrame,
    base_year: int,
    cur_year: int,
    output_dir: str,
    saved_dir: str | None = None,
    expected_total: int | None = None,
) -> DataFrame:
    """Merge the current year's per-month results, compare with the baseline and
    publish twelve tables, after checking the merged total.

    The baseline's monthly, hourly and summary results are read from
    ``saved_dir/<base>/`` when saved there, and saved there after computing
    otherwise. Raises ``partials.TotalMismatchError`` before writing anything
    when the merged monthly counts do not add up to the expected total: the
    given one, or the year's clean trips counted apart from their months. The
    records are read once.
    """
    saved = _saved_paths(saved_dir, base_year) if saved_dir else None
    reuse = bool(saved) and all(result_exists(spark, p) for p in saved.values())
    aggregate = _reliable(spark, comparison_aggregate(records, cur_year, [cur_year] if reuse else [base_year, cur_year]))
    cells = aggregate.filter(F.col("_cells") == 1)
    parts = _partials_from_cells(cells.filter(F.col("month_no").isNotNull()).drop("year"), cur_year)

    counted = aggregate.filter(F.col("_cells") == 0).agg(F.coalesce(F.sum("n_filed"), F.lit(0)))
    _require_total(parts["union_monthly"], expected_total if expected_total is not None else counted.collect()[0][0])

    started = cells.filter(F.col("year").isin(int(base_year), int(cur_year)))
    by_year = {
        "monthly_usage": cube.monthly_from_cube(started, by="year"),
        "hourly_usage": cube.hourly_from_cube(started, by="year"),
        "usage_summary": cube.summary_from_cube(started, by="year"),
    }
    if reuse:
        for name, path in saved.items():
            current = by_year[name].filter(F.col("year") == F.lit(int(cur_year))).drop("year")
            by_year[name] = compare.tag_years(read_result_csv(spark, path, name), base_year, current, cur_year)
    elif saved:
        for name, path in saved.items():
            base_only = by_year[name].filter(F.col("year") == F.lit(int(base_year))).drop("year")
            write_result_csv(base_only, path)

    cur_monthly = by_year["monthly_usage"].filter(F.col("year") == F.lit(int(cur_year))).drop("year")
    comparison = compare.monthly_comparison(by_year["monthly_usage"], base_year, cur_year)
    results = dict(parts)
    results.update(
        {
            "season_usage": usage.season_usage(cur_monthly),
            "monthly_comparison": comparison,
            "season_growth": compare.season_growth(comparison),
            "comparison_metrics": compare.comparison_metrics(
                by_year["hourly_usage"], by_year["usage_summary"], comparison, base_year, cur_year
            ),
            "comparison_scorecard": compare.comparison_scorecard(
                by_year["hourly_usage"], by_year["usage_summary"], comparison, base_year, cur_year
            ),
            "hourly_share_comparison": compare.hourly_share_comparison(by_year["hourly_usage"], base_year, cur_year),
        }
    )
    return _publish(spark, results, output_dir)


def legacy_comparison_report(
    spark: SparkSession,
    lines: DataFrame,
    records: DataFrame,
    base_year: int,
    cur_year: int,
    output_dir: str,
    expected_total: int | None = None,
) -> DataFrame:
    """The full comparison of ``cur_year`` with a year that exists only as legacy lines.

    Both years' trips become usage cells, from which five tables are derived,
    written as one CSV each and returned in long form. Nothing is written when the
    current year's total differs from ``expected_total``, by default a separate
    count of its clean trips.
    """
    columns = ["rent_ts", "use_min_num", "use_distance_m_num"]
    current = year_trips(records, cur_year)
    old = legacy_clean_trips(lines).filter(F.year("rent_ts") == F.lit(int(base_year)))
    both = compare.tag_years(old.select(columns), base_year, current.select(columns), cur_year)
    cells = _reliable(spark, cube.usage_cube(both, by="year"))
    monthly, hourly, summary = (make(cells, by="year") for make in (cube.monthly_from_cube, cube.hourly_from_cube, cube.summary_from_cube))

    expected = expected_total if expected_total is not None else current.count()
    _require_total(monthly.filter(F.col("year") == F.lit(int(cur_year))), expected)

    comparison = compare.monthly_comparison(monthly, base_year, cur_year)
    results = {
        "monthly_comparison": comparison,
        "season_growth": compare.season_growth(comparison),
        "hourly_share_comparison": compare.hourly_share_comparison(hourly, base_year, cur_year),
        "comparison_metrics": compare.comparison_metrics(hourly, summary, comparison, base_year, cur_year),
        "comparison_scorecard": compare.comparison_scorecard(hourly, summary, comparison, base_year, cur_year).drop("interpretation"),
    }
    return _publish(spark, results, output_dir)


MONTH_RESULTS = ("monthly_usage", "hourly_usage", "usage_summary")


class MissingResultError(RuntimeError):
    """A saved monthly result is absent."""


def _month_paths(saved_dir: str, year: int, result: str) -> dict[int, str]:
    return {m: f"{saved_dir.rstrip('/')}/{int(year):04d}-{m:02d}/{result}" for m in range(1, 13)}


def save_monthly_results(spark: SparkSession, records: DataFrame, year: int, saved_dir: str) -> None:
    """Save each file month's counts per start month and hour and its summary, as one CSV each.

    ``saved_dir/<YYYY-MM>/<result>`` exists for all twelve months, also those without trips.
    """
    cells = _reliable(spark, _file_month_cells(records, year))
    results = {}
    for month in range(1, 13):
        of_month = cells.filter(F.col("month_no") == F.lit(month))
        tables = (cube.monthly_from_cube(of_month), cube.hourly_from_cube(of_month), cube.summary_from_cube(of_month))
        results |= {_month_paths(saved_dir, year, name)[month]: df for name, df in zip(MONTH_RESULTS, tables)}
    _each_concurrently(results, lambda path, df: write_result_csv(df, path))


def merge_saved_months(
    spark: SparkSession, saved_dir: str, year: int, output_dir: str, expected_total: int | None = None
) -> DataFrame:
    """Merge a year's 36 saved monthly results into six yearly tables, reading nothing else.

    Fails, naming the result, when one is absent, and when the merged monthly counts
    differ from ``expected_total`` (by default the trips that the saved summaries
    state); nothing is written then. Returns the six tables in long form.
    """
    paths = {name: _month_paths(saved_dir, year, name) for name in MONTH_RESULTS}
    missing = [path for by_month in paths.values() for path in by_month.values() if not result_exists(spark, path)]
    if missing:
        raise MissingResultError(f"no saved result at {', '.join(missing)}")
    file_month = F.regexp_extract(F.col("_metadata.file_path"), r"-([0-9]{2})/[^/]+/[^/]+\z", 1).cast("int")
    saved = {}
    for name, by_month in paths.items():
        rows = read_result_csv(spark, list(by_month.values()), name)
        saved[name] = _reliable(spark, rows.select(file_month.alias("month_no"), "*"))

    label = month_label_of(F.lit(int(year)), F.col("month_no"))
    hourly = saved["hourly_usage"].select("month_no", label.alias("month"), "hour", "rental_count")
    summaries = saved["usage_summary"].filter("row_count > 0").select("month_no", label.alias("month"), *usage.SUMMARY_COLUMNS)
    if expected_total is None:
        expected_total = summaries.agg(F.coalesce(F.sum("row_count"), F.lit(0))).collect()[0][0]
    _require_total(saved["monthly_usage"], expected_total)
    results = {
        "union_monthly": saved["monthly_usage"],
        "hourly_usage_by_month": hourly,
        "merge_hourly": partials.merge_hourly(hourly),
        "peak_hour_by_month": partials.peak_hour_by_month(hourly),
        "usage_summary_by_month": summaries,
        "merge_summaries": partials.merge_summaries(summaries),
    }
    return _publish(spark, results, output_dir)
