"""Usage profiles beyond the yearly tables: weekdays, riders, bikes, feeds,
quantiles, trimmed summaries and multi-year trends."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotab.functions.labels import iso_weekday, label_of_month_key, month_key, month_no_of_label, wall_clock_hour
from velotab.functions.paths import feed_of
from velotab.functions.parsing import strip_white_space
from velotab.functions.ratios import multiple, share_pct
from velotab.operators.usage import HOUR_BANDS, summary_aggregates
from velotab.sources.workspace import checkpoint_root

# Rider age bands: (label, lowest age, highest age), in reporting order.
AGE_BANDS = (
    ("<20", None, 19),
    ("20-29", 20, 29),
    ("30-39", 30, 39),
    ("40-49", 40, 49),
    ("50-59", 50, 59),
    ("60+", 60, None),
)
UNKNOWN = "unknown"


def weekday_hour_usage(trips: DataFrame) -> DataFrame:
    """Trips per ISO weekday (1 = Monday) and start hour."""
    return (
        trips.groupBy(iso_weekday("rent_ts").alias("weekday"), wall_clock_hour("rent_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .orderBy("weekday", "hour")
    )


def age_band(birth_year: str | Column, year: int) -> Column:
    """Age band of a rider in ``year``; ``unknown`` unless the trimmed birth year is
    four digits from 1900 to ``year``."""
    text = strip_white_space(birth_year)
    born = F.when(text.rlike("^[0-9]{4}$"), text.cast("int"))
    valid = born.between(1900, int(year))
    age = F.lit(int(year)) - born
    expr = None
    for label, low, high in AGE_BANDS:
        cond = valid
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))


def gender_group(gender: str | Column) -> Column:
    """``M`` or ``F`` from the trimmed, upper-cased value, else ``unknown``."""
    g = F.upper(strip_white_space(gender))
    return F.when(g.isin("M", "F"), g).otherwise(F.lit(UNKNOWN))


def age_gender_usage(trips: DataFrame, year: int) -> DataFrame:
    """Trips per (age band, gender)."""
    return (
        trips.groupBy(age_band("birth_year", year).alias("age_band"), gender_group("gender").alias("gender"))
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .orderBy("age_band", "gender")
    )


def distinct_bikes_per_month(trips: DataFrame) -> DataFrame:
    """Exact distinct bikes (non-null, exact text) and trips per start month."""
    return (
        trips.groupBy(month_key("rent_ts").alias("_month"))
        .agg(F.count_distinct("bike_no").alias("bikes"), F.count(F.lit(1)).alias("rental_count"))
        .select(label_of_month_key("_month").alias("month"), "bikes", "rental_count")
        .orderBy("month")
    )


def approx_distinct_bikes(trips: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct bikes per start month, with exact trips.

    The sketch is merged map-side, so no month ever gathers its bike numbers in
    one place; ``relative_error`` is the sketch's standard error.
    """
    return (
        trips.groupBy(month_key("rent_ts").alias("_month"))
        .agg(
            F.approx_count_distinct("bike_no", relative_error).cast("double").alias("bikes_estimate"),
            F.count(F.lit(1)).alias("rental_count"),
        )
        .select(label_of_month_key("_month").alias("month"), "bikes_estimate", "rental_count")
        .orderBy("month")
    )


def duration_quantiles_approx(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of minutes per start month.

    Each value is an observed value whose rank is within ``n / accuracy`` of the
    exact rank.
    """
    q = F.percentile_approx("use_min_num", [0.5, 0.9, 0.99], accuracy)
    return (
        trips.groupBy(month_key("rent_ts").alias("_month"))
        .agg(F.count(F.lit(1)).alias("rental_count"), q.alias("_q"))
        .select(
            label_of_month_key("_month").alias("month"),
            "rental_count",
            F.col("_q")[0].alias("p50_use_min"),
            F.col("_q")[1].alias("p90_use_min"),
            F.col("_q")[2].alias("p99_use_min"),
        )
        .orderBy("month")
    )


def _ordered_bucket(v: Column) -> Column:
    """A bucket id that never decreases as the value grows: 16 buckets per power
    of two of ``|v| + 1``, mirrored for negative values. Finite doubles fall in
    at most 2 * 1024 * 16 buckets."""
    width = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(16.0))
    return F.when(v >= 0, width).otherwise(-width - F.lit(1))


def nearest_rank_cut(values: DataFrame, value_col: str, fraction: float) -> DataFrame:
    """One row, column ``cut``: the smallest value v such that at least ``fraction``
    of the non-null values are <= v (exact nearest-rank percentile); null when
    there are no values.
    """
    v = F.col(value_col)
    counts = values.filter(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return cut_from_counts(counts, fraction)


def cut_from_counts(counts: DataFrame, fraction: float) -> DataFrame:
    """:func:`nearest_rank_cut` from a table of distinct values ``v`` and their counts ``n``.

    Counts are summed per value-ordered bucket (a table of at most 32,768 rows),
    and only the bucket holding the target rank is scanned in value order.
    Nothing is collected and no task sees more than one bucket's values.
    """
    q = Fraction(str(fraction))
    num, den = q.numerator, q.denominator
    counts = counts.withColumn("b", _ordered_bucket(F.col("v")))
    buckets = counts.groupBy("b").agg(F.sum("n").alias("bn"))
    ordered = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumns(
        {
            "before": F.coalesce(F.sum("bn").over(ordered), F.lit(0)),
            "total": F.sum("bn").over(Window.partitionBy()),
        }
    )
    target = F.col("total") * F.lit(num)
    chosen = buckets.filter(
        (F.col("before") * F.lit(den) < target) & ((F.col("before") + F.col("bn")) * F.lit(den) >= target)
    ).select("b", "before", "total")
    inside = counts.join(F.broadcast(chosen), "b")
    running = F.sum("n").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    hits = inside.withColumn("cum", F.col("before") + running).filter(
        F.col("cum") * F.lit(den) >= F.col("total") * F.lit(num)
    )
    return hits.agg(F.min("v").alias("cut"))


def trimmed_usage_summary(trips: DataFrame, fraction: float = 0.99) -> DataFrame:
    """Usage summary after dropping trips above the nearest-rank ``fraction``
    percentile of minutes or of metres; the two cuts are reported too.

    Both measures' value counts come from one grouping-sets pass and are kept in
    the checkpoint folder; the summary is a second pass with the two cuts as
    scalar subqueries.
    """
    minutes, metres = "use_min_num", "use_distance_m_num"
    counts = trips.groupingSets([[minutes], [metres]], minutes, metres).agg(
        F.count(F.lit(1)).alias("n"), F.grouping(minutes).alias("_metres")
    )
    checkpoint_root(trips.sparkSession)
    counts = counts.checkpoint()
    min_counts = counts.filter((F.col("_metres") == 0) & F.col(minutes).isNotNull()).select(
        F.col(minutes).alias("v"), "n"
    )
    dist_counts = counts.filter((F.col("_metres") == 1) & F.col(metres).isNotNull()).select(
        F.col(metres).alias("v"), "n"
    )
    cm = cut_from_counts(min_counts, fraction).scalar()
    cd = cut_from_counts(dist_counts, fraction).scalar()
    kept = trips.filter((F.col(minutes) <= cm) & (F.col(metres) <= cd))
    return kept.agg(*summary_aggregates()).select(
        "*", cm.alias("cut_use_min"), cd.alias("cut_distance_m")
    )


def feed_monthly_usage(trips: DataFrame) -> DataFrame:
    """Trips per (feed, start month) with the feed's share of the month."""
    counts = (
        trips.groupBy(feed_of("source_file").alias("feed"), month_key("rent_ts").alias("_month"))
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .select("feed", label_of_month_key("_month").alias("month"), "rental_count")
    )
    month_total = F.sum("rental_count").over(Window.partitionBy("month"))
    return counts.withColumn("share_pct", share_pct(F.col("rental_count"), month_total)).orderBy(
        "month", "feed"
    )


def multi_year_monthly_trend(monthly_by_year: DataFrame) -> DataFrame:
    """Per (year, month number): trips, the latest earlier year with trips in the same
    month, its count and the growth multiple. Input: (year, month, rental_count)."""
    counts = monthly_by_year.groupBy("year", month_no_of_label("month").alias("month_no")).agg(
        F.sum("rental_count").cast("long").alias("rental_count")
    )
    previous = Window.partitionBy("month_no").orderBy("year")
    return (
        counts.select(
            F.col("year").cast("int").alias("year"),
            "month_no",
            "rental_count",
            F.lag("year").over(previous).cast("int").alias("prev_year"),
            F.lag("rental_count").over(previous).alias("prev_count"),
        )
        .withColumn("growth_multiple", multiple("rental_count", "prev_count"))
        .orderBy("year", "month_no")
    )


def user_type_monthly_usage(trips: DataFrame) -> DataFrame:
    """Trips per (rider category, start month) with the category's share of the month.

    Categories keep their exact text; a missing category is a group of its own.
    """
    counts = (
        trips.groupBy("user_type", month_key("rent_ts").alias("_month"))
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .select("user_type", label_of_month_key("_month").alias("month"), "rental_count")
    )
    month_total = F.sum("rental_count").over(Window.partitionBy("month"))
    return counts.withColumn("share_pct", share_pct(F.col("rental_count"), month_total)).orderBy(
        "month", F.asc_nulls_last("user_type")
    )


def bike_type_usage(trips_by_year: DataFrame) -> DataFrame:
    """Per (year, vehicle category): trips, mean minutes and mean metres."""
    return (
        trips_by_year.groupBy("year", "bike_type")
        .agg(
            F.count(F.lit(1)).alias("rental_count"),
            F.avg("use_min_num").alias("avg_use_min"),
            F.avg("use_distance_m_num").alias("avg_distance_m"),
        )
        .orderBy("year", F.asc_nulls_last("bike_type"))
    )


def weather_holiday_usage(trips: DataFrame, calendar: DataFrame, year: int) -> DataFrame:
    """One year's trips on workdays, weekends and holidays, by rain and ten-degree temperature band.

    Trips are summed per day first; the year's dates then meet the calendar, so
    days without trips and dates the calendar lacks count too.
    """
    commute = F.hour("rent_ts").isin(list(HOUR_BANDS["commute_8_17_19"]))
    per_day = trips.groupBy(F.to_date("rent_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("use_min_num").alias("minutes"), F.count_if(commute).alias("commute")
    )
    dates = F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    days = trips.sparkSession.range(1).select(F.explode(dates).alias("day"))
    known = calendar.filter(F.year("day") == F.lit(year)).select("day", "is_holiday", "mean_temp_c", "precipitation_mm")
    described = days.join(known, "day", "left").join(per_day, "day", "left")
    day_type = F.when(F.col("is_holiday"), "holiday").when(F.weekday("day") >= 5, "weekend").otherwise("workday")
    rain = F.when(F.col("precipitation_mm").isNull(), "unknown").when(F.col("precipitation_mm") > 0, "wet").otherwise("dry")
    band = (F.floor(F.col("mean_temp_c") / 10) * 10).cast("int")
    groups = described.groupBy(day_type.alias("day_type"), rain.alias("rain"), band.alias("temp_band_c")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rental_count"),
        F.sum("minutes").alias("_minutes"),
        F.sum("commute").alias("_commute"),
    )
    return groups.select(
        "day_type",
        "rain",
        "temp_band_c",
        "n_days",
        "rental_count",
        multiple("rental_count", "n_days").alias("trips_per_day"),
        multiple("_minutes", "rental_count").alias("avg_use_min"),
        share_pct("_commute", "rental_count").alias("commute_share_pct"),
    )
