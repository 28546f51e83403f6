"""Comparisons between a baseline year and a current year.

The operators take *by-year* aggregates (a ``year`` column next to the usual
keys) and pivot them with conditional aggregation, so both years come from one
scan and one small shuffle instead of two scans and a join. ``tag_years``
builds such a table from two separately computed (or reloaded) aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotab.functions.formatting import fixed, grouped_count, signed, with_suffix
from velotab.functions.labels import SEASON_ORDER, category_rank, month_no_of_label, season_of_month
from velotab.functions.ratios import metres_to_km, multiple, percent_change, share_pct
from velotab.operators.usage import HOUR_BANDS


def tag_years(base: DataFrame, base_year: int, cur: DataFrame, cur_year: int) -> DataFrame:
    """Stack a baseline and a current aggregate with a ``year`` column."""
    return base.withColumn("year", F.lit(int(base_year))).unionByName(
        cur.withColumn("year", F.lit(int(cur_year)))
    )


def _of(year: int, value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.col("year") == F.lit(int(year)), value)


def monthly_comparison(monthly_by_year: DataFrame, base_year: int, cur_year: int) -> DataFrame:
    """Current-year months next to the baseline's count for the same month number.

    A month missing from the baseline gets a null base and growth; months only
    the baseline has are dropped.
    """
    m = monthly_by_year.withColumn("month_no", month_no_of_label("month"))
    return (
        m.groupBy("month_no")
        .agg(
            F.max(_of(cur_year, "month")).alias("month"),
            F.sum(_of(base_year, "rental_count")).cast("long").alias("rental_count_base"),
            F.sum(_of(cur_year, "rental_count")).cast("long").alias("rental_count_cur"),
        )
        .filter(F.col("rental_count_cur").isNotNull())
        .withColumn("growth_multiple", multiple("rental_count_cur", "rental_count_base"))
        .orderBy("month_no")
    )


def hourly_share_comparison(hourly_by_year: DataFrame, base_year: int, cur_year: int) -> DataFrame:
    """Hour shares of both years over the hours both have; shares are taken after matching."""
    pairs = (
        hourly_by_year.groupBy("hour")
        .agg(
            F.sum(_of(base_year, "rental_count")).cast("long").alias("rental_count_base"),
            F.sum(_of(cur_year, "rental_count")).cast("long").alias("rental_count_cur"),
        )
        .filter(F.col("rental_count_base").isNotNull() & F.col("rental_count_cur").isNotNull())
    )
    everything = Window.partitionBy()
    shares = pairs.withColumns(
        {
            "share_base_pct": share_pct("rental_count_base", F.sum("rental_count_base").over(everything)),
            "share_cur_pct": share_pct("rental_count_cur", F.sum("rental_count_cur").over(everything)),
        }
    )
    return shares.withColumn(
        "share_change_pp", F.col("share_cur_pct") - F.col("share_base_pct")
    ).orderBy("hour")


def summary_change(summary_by_year: DataFrame, base_year: int, cur_year: int) -> DataFrame:
    """One row: both years' mean minutes and mean km and the percent change of each."""
    row = summary_by_year.agg(
        F.max(_of(base_year, "avg_use_min")).alias("avg_use_min_base"),
        F.max(_of(cur_year, "avg_use_min")).alias("avg_use_min_cur"),
        F.max(_of(base_year, metres_to_km("avg_distance_m"))).alias("avg_distance_km_base"),
        F.max(_of(cur_year, metres_to_km("avg_distance_m"))).alias("avg_distance_km_cur"),
    )
    return row.select(
        "avg_use_min_base",
        "avg_use_min_cur",
        percent_change("avg_use_min_cur", "avg_use_min_base").alias("avg_use_min_change_pct"),
        "avg_distance_km_base",
        "avg_distance_km_cur",
        percent_change("avg_distance_km_cur", "avg_distance_km_base").alias("avg_distance_change_pct"),
    )


def season_growth(comparison: DataFrame) -> DataFrame:
    """The monthly comparison rolled up to seasons; growth is a ratio of sums."""
    return (
        comparison.groupBy(season_of_month("month_no").alias("season"))
        .agg(
            F.coalesce(F.sum("rental_count_base"), F.lit(0)).cast("long").alias("rental_count_base"),
            F.sum("rental_count_cur").cast("long").alias("rental_count_cur"),
        )
        .withColumn("growth_multiple", multiple("rental_count_cur", "rental_count_base"))
        .orderBy(category_rank("season", SEASON_ORDER))
    )


def _long(df: DataFrame, names: Mapping[str, Column]) -> DataFrame:
    """(name, value) rows from named double expressions over a small frame."""
    pairs = [F.struct(F.lit(k).alias("name"), v.cast("double").alias("value")) for k, v in names.items()]
    return df.select(F.inline(F.array(*pairs)))


def _wide(long_rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row with a column per name, from (name, value) rows."""
    return long_rows.agg(
        *[F.max(F.when(F.col("name") == F.lit(n), F.col("value"))).alias(n) for n in names]
    )


def _comparison_inputs(
    hourly_by_year: DataFrame,
    summary_by_year: DataFrame,
    comparison: DataFrame,
    base_year: int,
    cur_year: int,
) -> DataFrame:
    """One wide row holding every quantity the metrics and the scorecard need.

    Three small aggregates feed it: per-hour counts of both years pivoted into
    one row (totals, bands, each year's peak hour with the earliest hour winning
    ties, and the baseline's count at the current peak hour), the summary
    change, and the monthly comparison's baseline total and winter growth.
    """
    n = F.col("rental_count")
    per_hour = hourly_by_year.groupBy("hour").agg(
        F.sum(_of(base_year, n)).alias("base_n"), F.sum(_of(cur_year, n)).alias("cur_n")
    )

    def peak_key(side: str) -> Column:
        return F.struct(F.coalesce(F.col(side), F.lit(-1)), -F.col("hour"))

    aggs = {}
    for side in ("base", "cur"):
        count = F.col(f"{side}_n")
        aggs[f"total_rentals_{side}"] = F.coalesce(F.sum(count), F.lit(0))
        for band, hours in HOUR_BANDS.items():
            aggs[f"{band}_{side}"] = F.coalesce(F.sum(F.when(F.col("hour").isin(list(hours)), count)), F.lit(0))
        aggs[f"peak_hour_{side}"] = F.when(F.max(count).isNotNull(), F.max_by("hour", peak_key(f"{side}_n")))
    aggs["peak_count_cur"] = F.max("cur_n")
    aggs["base_count_at_cur_peak"] = F.when(F.max("cur_n").isNotNull(), F.max_by("base_n", peak_key("cur_n")))
    hour_row = per_hour.agg(*[v.cast("double").alias(k) for k, v in aggs.items()])
    hour_rows = _long(hour_row, {k: F.col(k) for k in aggs})

    change = summary_change(summary_by_year, base_year, cur_year)
    change_rows = _long(change, {c: F.col(c) for c in change.columns})

    winter = F.col("month_no").isin(1, 2, 12)
    comp_row = comparison.agg(
        F.sum("rental_count_base").alias("comparison_base_total"),
        F.when(
            F.count(F.when(winter, F.lit(1))) > 0,
            multiple(
                F.sum(F.when(winter, F.col("rental_count_cur"))),
                F.coalesce(F.sum(F.when(winter, F.col("rental_count_base"))), F.lit(0)),
            ),
        ).alias("winter_growth"),
    )
    comp_rows = _long(comp_row, {c: F.col(c) for c in comp_row.columns})

    names = list(aggs) + list(change.columns) + list(comp_row.columns)
    return _wide(hour_rows.unionByName(change_rows).unionByName(comp_rows), names)


# The metrics in report order: name, unit.
METRIC_UNITS = (
    ("total_base_rentals", "count"),
    ("total_cur_rentals", "count"),
    ("total_growth_multiple_base_to_cur", "multiple"),
    ("avg_use_min_base", "minute"),
    ("avg_use_min_cur", "minute"),
    ("avg_use_min_change_pct_base_to_cur", "percent"),
    ("avg_distance_km_base", "km"),
    ("avg_distance_km_cur", "km"),
    ("avg_distance_change_pct_base_to_cur", "percent"),
    ("morning_8_share_pct_base", "percent"),
    ("morning_8_share_pct", "percent"),
    ("morning_8_share_pp_change_base_to_cur", "percentage_point"),
    ("evening_17_19_share_pct_base", "percent"),
    ("evening_17_19_share_pct", "percent"),
    ("commute_8_17_18_19_share_pct_base", "percent"),
    ("commute_8_17_18_19_share_pct", "percent"),
    ("commute_share_pp_change_base_to_cur", "percentage_point"),
    ("hour_18_growth_multiple_base_to_cur", "multiple"),
    ("winter_growth_multiple_base_to_cur", "multiple"),
)


def _share(band: str, side: str) -> Column:
    return share_pct(F.col(f"{band}_{side}"), F.col(f"total_rentals_{side}"))


def comparison_metrics(
    hourly_by_year: DataFrame,
    summary_by_year: DataFrame,
    comparison: DataFrame,
    base_year: int,
    cur_year: int,
) -> DataFrame:
    """Nineteen named metrics in long form (metric, value, unit); value is a double."""
    w = _comparison_inputs(hourly_by_year, summary_by_year, comparison, base_year, cur_year)
    values = {
        "total_base_rentals": F.col("total_rentals_base"),
        "total_cur_rentals": F.col("total_rentals_cur"),
        "total_growth_multiple_base_to_cur": multiple("total_rentals_cur", "comparison_base_total"),
        "avg_use_min_base": F.col("avg_use_min_base"),
        "avg_use_min_cur": F.col("avg_use_min_cur"),
        "avg_use_min_change_pct_base_to_cur": F.col("avg_use_min_change_pct"),
        "avg_distance_km_base": F.col("avg_distance_km_base"),
        "avg_distance_km_cur": F.col("avg_distance_km_cur"),
        "avg_distance_change_pct_base_to_cur": F.col("avg_distance_change_pct"),
        "morning_8_share_pct_base": _share("morning_8", "base"),
        "morning_8_share_pct": _share("morning_8", "cur"),
        "morning_8_share_pp_change_base_to_cur": _share("morning_8", "cur") - _share("morning_8", "base"),
        "evening_17_19_share_pct_base": _share("evening_17_19", "base"),
        "evening_17_19_share_pct": _share("evening_17_19", "cur"),
        "commute_8_17_18_19_share_pct_base": _share("commute_8_17_19", "base"),
        "commute_8_17_18_19_share_pct": _share("commute_8_17_19", "cur"),
        "commute_share_pp_change_base_to_cur": _share("commute_8_17_19", "cur")
        - _share("commute_8_17_19", "base"),
        "hour_18_growth_multiple_base_to_cur": multiple("hour_18_cur", "hour_18_base"),
        "winter_growth_multiple_base_to_cur": F.col("winter_growth"),
    }
    rows = [
        F.struct(
            F.lit(name).alias("metric"),
            values[name].cast("double").alias("value"),
            F.lit(unit).alias("unit"),
        )
        for name, unit in METRIC_UNITS
    ]
    return w.select(F.inline(F.array(*rows)))


# Default interpretation text of each scorecard row.
SCORECARD_NOTES = {
    "total_rentals": "total trips, current year against the baseline",
    "peak_hour": "busiest start hour of each year; change is trips at the current peak hour",
    "morning_8_share": "share of trips starting at 08:00",
    "commute_share": "share of trips starting at 08:00 or 17:00-19:59",
    "avg_use_min": "mean trip minutes",
    "avg_distance_km": "mean trip distance in km",
}


def comparison_scorecard(
    hourly_by_year: DataFrame,
    summary_by_year: DataFrame,
    comparison: DataFrame,
    base_year: int,
    cur_year: int,
    notes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Six formatted rows: metric, value_base, value_cur, change, interpretation."""
    notes = {**SCORECARD_NOTES, **(notes or {})}
    w = _comparison_inputs(hourly_by_year, summary_by_year, comparison, base_year, cur_year)

    def pct(c: Column) -> Column:
        return with_suffix(fixed(c, 1), "%")

    def pp(c: Column) -> Column:
        return with_suffix(signed(c, 1), "pp")

    def times(c: Column) -> Column:
        return with_suffix(fixed(c, 2), "x")

    rows = {
        "total_rentals": (
            grouped_count("total_rentals_base"),
            grouped_count("total_rentals_cur"),
            times(multiple("total_rentals_cur", "total_rentals_base")),
        ),
        "peak_hour": (
            F.col("peak_hour_base").cast("long").cast("string"),
            F.col("peak_hour_cur").cast("long").cast("string"),
            times(multiple("peak_count_cur", "base_count_at_cur_peak")),
        ),
        "morning_8_share": (
            pct(_share("morning_8", "base")),
            pct(_share("morning_8", "cur")),
            pp(_share("morning_8", "cur") - _share("morning_8", "base")),
        ),
        "commute_share": (
            pct(_share("commute_8_17_19", "base")),
            pct(_share("commute_8_17_19", "cur")),
            pp(_share("commute_8_17_19", "cur") - _share("commute_8_17_19", "base")),
        ),
        "avg_use_min": (
            with_suffix(fixed("avg_use_min_base", 2), " min"),
            with_suffix(fixed("avg_use_min_cur", 2), " min"),
            with_suffix(signed("avg_use_min_change_pct", 1), "%"),
        ),
        "avg_distance_km": (
            with_suffix(fixed("avg_distance_km_base", 2), " km"),
            with_suffix(fixed("avg_distance_km_cur", 2), " km"),
            with_suffix(signed("avg_distance_change_pct", 1), "%"),
        ),
    }
    structs = [
        F.struct(
            F.lit(name).alias("metric"),
            b.alias("value_base"),
            c.alias("value_cur"),
            ch.alias("change"),
            F.lit(notes.get(name)).cast("string").alias("interpretation"),
        )
        for name, (b, c, ch) in rows.items()
    ]
    return w.select(F.inline(F.array(*structs)))
