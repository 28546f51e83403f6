"""The fleet seen over trips: bikes out at once, and each bike's mileage and whereabouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotab.functions.digests import record_digest
from velotab.functions.parsing import parse_wall_clock
from velotab.schema import TRIP_COLUMNS


def bike_service_list(trips: DataFrame, year: int) -> DataFrame:
    """Per bike of one year's trips: mileage, last known station, and idle days at the year's end.

    Exact repeated records count once; trips without a bike number are left out. The
    last trip has the latest start, then the greatest return time and station number as
    text. A digest stands for a record while repeats are dropped; bikes are then summed
    before they meet in one task.
    """
    kept = ["bike_no", "rent_ts", "return_datetime", "return_station_no", "use_min_num", "use_distance_m_num"]
    distinct = trips.filter(F.col("bike_no").isNotNull()).select(*kept, record_digest(TRIP_COLUMNS).alias("_record")).distinct()
    last = F.max(F.struct("rent_ts", "return_datetime", "return_station_no"))
    per_bike = distinct.groupBy("bike_no").agg(
        F.count(F.lit(1)).alias("rental_count"),
        (F.sum("use_distance_m_num") / 1000).alias("ridden_km"),
        F.sum("use_min_num").alias("ridden_min"),
        last.alias("_last"),
    )
    return per_bike.select(
        "bike_no",
        "rental_count",
        "ridden_km",
        "ridden_min",
        F.col("_last.rent_ts").alias("last_rent_ts"),
        F.col("_last.return_station_no").alias("last_station_no"),
        F.datediff(F.make_date(F.lit(int(year)), F.lit(12), F.lit(31)), F.col("_last.rent_ts")).alias("idle_days"),
    )


def peak_bikes_in_use(trips: DataFrame, year: int) -> DataFrame:
    """Per day of ``year``: the most bikes out in the same second, and the first such second.

    ``trips`` are clean trips of all years, since a bike may be out over New Year. A bike
    is out from its start to before its return; trips without a later return are left out
    and exact repeated records count once. Starts and returns are summed per second
    first. Each day is then followed on its own from the number out at midnight, which
    comes from the days' sums, so no task sees more than a day's seconds.
    """
    first, after = (F.lit(f"{y}-01-01 00:00:00").cast("timestamp_ntz") for y in (int(year), int(year) + 1))
    out = trips.withColumn("return_ts", parse_wall_clock("return_datetime")).filter("return_ts > rent_ts")
    out = out.filter((F.col("return_ts") > first) & (F.col("rent_ts") < after))
    distinct = out.select("rent_ts", "return_ts", record_digest(TRIP_COLUMNS).alias("_record")).distinct()
    moves = F.array(F.struct(F.greatest("rent_ts", first).alias("at"), F.lit(1).alias("change")), F.struct(F.col("return_ts").alias("at"), F.lit(-1).alias("change")))
    days = F.sequence(F.to_date(first), F.date_sub(F.to_date(after), 1))
    midnights = trips.sparkSession.range(1).select(F.explode(days).alias("at")).select(F.col("at").cast("timestamp_ntz"), F.lit(0).alias("change"))
    seconds = distinct.select(F.inline(moves)).filter(F.col("at") < after).unionByName(midnights)
    seconds = seconds.groupBy("at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at"))
    daily = seconds.groupBy("day").agg(F.sum("change").alias("_net"))  # at most 366 rows
    opening = daily.select("day", (F.sum("_net").over(Window.orderBy("day")) - F.col("_net")).alias("_opening"))
    running = F.col("_opening") + F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    followed = seconds.join(F.broadcast(opening), "day").select("day", "at", running.alias("in_use"))
    peak = followed.groupBy("day").agg(F.max("in_use").alias("peak_in_use"), F.min_by("at", F.struct(-F.col("in_use"), "at")).alias("peak_at"))
    return peak.filter("peak_in_use > 0")


def incomplete_station_data(trips: DataFrame, station_list: DataFrame) -> DataFrame:
    """Station numbers of trips that a station list lacks, with trips and first and last day.

    A trip counts once for each number it starts or ends at. Null, empty and blank
    numbers name no station. Numbers are counted before they meet the list.
    """
    numbers = F.array_distinct(F.array("rent_station_no", "return_station_no"))
    seen = trips.select(F.to_date("rent_ts").alias("day"), F.explode(numbers).alias("station_no")).filter(F.col("station_no").rlike(r"\S"))
    per_number = seen.groupBy("station_no").agg(F.count(F.lit(1)).alias("rental_count"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return per_number.join(station_list.select("station_no"), "station_no", "left_anti")
