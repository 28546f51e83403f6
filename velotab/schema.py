"""Column names, source headers and result schemas of trip records.

A delivered rental file is a CSV file with one header line and 17 text columns.
Every column stays a nullable string until parsing, because the deliveries carry
zero-padded station numbers, Hangul names and dirty measures.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 data columns of a rental record, in delivery order.
TRIP_COLUMNS = (
    "bike_no",
    "rent_datetime",
    "rent_station_no",
    "rent_station_name",
    "rent_rack_no",
    "return_datetime",
    "return_station_no",
    "return_station_name",
    "return_rack_no",
    "use_min",
    "use_distance_m",
    "birth_year",
    "gender",
    "user_type",
    "rent_station_id",
    "return_station_id",
    "bike_type",
)

# The header line a delivered file must carry: the 17 source header names, in order.
EXPECTED_HEADERS = (
    "자전거번호",
    "대여일시",
    "대여 대여소번호",
    "대여 대여소명",
    "대여거치대",
    "반납일시",
    "반납대여소번호",
    "반납대여소명",
    "반납거치대",
    "이용시간(분)",
    "이용거리(M)",
    "생년",
    "성별",
    "이용자종류",
    "대여대여소ID",
    "반납대여소ID",
    "자전거구분",
)

SOURCE_FILE = "source_file"
RAW_COLUMNS = TRIP_COLUMNS + (SOURCE_FILE,)
PARSED_COLUMNS = ("rent_ts", "use_min_num", "use_distance_m_num")

TRIP_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TRIP_COLUMNS])
RAW_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType(), True)])
LANDED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("file_year", T.IntegerType(), True),
        T.StructField("file_month", T.IntegerType(), True),
    ]
)

# Declared schemas of saved results, used when a saved year is read back.
MONTHLY_RESULT_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("rental_count", T.LongType())]
)
HOURLY_RESULT_SCHEMA = T.StructType(
    [T.StructField("hour", T.IntegerType()), T.StructField("rental_count", T.LongType())]
)
SUMMARY_RESULT_SCHEMA = T.StructType(
    [T.StructField("row_count", T.LongType())]
    + [
        T.StructField(name, T.DoubleType())
        for name in (
            "avg_use_min",
            "min_use_min",
            "max_use_min",
            "avg_distance_m",
            "min_distance_m",
            "max_distance_m",
        )
    ]
)
RESULT_SCHEMAS = {
    "monthly_usage": MONTHLY_RESULT_SCHEMA,
    "hourly_usage": HOURLY_RESULT_SCHEMA,
    "usage_summary": SUMMARY_RESULT_SCHEMA,
}
