"""Reference SQL (DuckDB dialect) for the trip queries, used by the tests.

Each constant is a complete query over tables registered under their stored
names (``rental_records``, ``stations``), with the default years: current 2025,
baseline 2021. The shared CTEs restate the parsing, cleaning and acceptance
rules independently of the Spark expressions.
"""

# Parsed records of accepted files, plus the file's folder year and month.
_PARSED = r"""
parsed AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(rent_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(rent_datetime, '%Y-%m-%d %H:%M:%S') END AS rent_ts,
    CASE WHEN isfinite(try_cast(nullif(regexp_extract(use_min, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE))
         THEN try_cast(nullif(regexp_extract(use_min, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) END AS use_min_num,
    CASE WHEN isfinite(try_cast(nullif(regexp_extract(use_distance_m, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE))
         THEN try_cast(nullif(regexp_extract(use_distance_m, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) END AS use_distance_m_num
  FROM rental_records r
),
paths AS (
  SELECT DISTINCT source_file,
    right(regexp_extract(source_file, '[^/]*$'), 9) AS tail,
    CASE WHEN len(string_split(source_file, '/')) >= 2
         THEN try_cast(string_split(source_file, '/')[-2] AS INTEGER) END AS folder_year
  FROM rental_records
),
accepted AS (
  SELECT source_file, folder_year, try_cast(substr(tail, 4, 2) AS INTEGER) AS file_month
  FROM paths
  WHERE regexp_full_match(tail, '_[0-9]{4}\.csv')
    AND folder_year IS NOT NULL
    AND substr(tail, 2, 2) = lpad(CAST(folder_year % 100 AS VARCHAR), 2, '0')
    AND try_cast(substr(tail, 4, 2) AS INTEGER) BETWEEN 1 AND 12
),
clean AS (
  SELECT p.*, a.folder_year, a.file_month
  FROM parsed p JOIN accepted a USING (source_file)
  WHERE rent_ts IS NOT NULL AND use_min_num >= 0 AND use_distance_m_num >= 0
)"""

# The CTEs above for reuse: parsed records, accepted files and clean rows of accepted files.
ACCEPTED_CLEAN_CTES = _PARSED

# Clean trips of one calendar year (2025) and of the baseline year (2021).
_YEAR = "WITH" + _PARSED + """,
trips AS (SELECT * FROM clean WHERE year(rent_ts) = 2025)
"""
_BOTH = "WITH" + _PARSED + """,
trips AS (SELECT *, year(rent_ts) AS yr FROM clean WHERE year(rent_ts) IN (2021, 2025))
"""
_FOLDER = "WITH" + _PARSED + """,
fm AS (SELECT *, file_month AS month_no FROM clean WHERE folder_year = 2025)
"""

# One row per station number: the station with the smallest id.
_MASTER = """,
master AS (SELECT * FROM stations WHERE station_no IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY station_no ORDER BY station_id) = 1)
"""

CLEAN_ROW_COUNT_SQL = _YEAR + "SELECT count(*) AS row_count FROM trips"

MONTHLY_USAGE_SQL = _YEAR + """
SELECT strftime(rent_ts, '%Y-%m') AS month, count(*) AS rental_count FROM trips GROUP BY 1"""

HOURLY_USAGE_SQL = _YEAR + """
SELECT CAST(hour(rent_ts) AS INTEGER) AS hour, count(*) AS rental_count FROM trips GROUP BY 1"""

USAGE_SUMMARY_SQL = _YEAR + """
SELECT count(*) AS row_count, avg(use_min_num) AS avg_use_min, min(use_min_num) AS min_use_min,
       max(use_min_num) AS max_use_min, avg(use_distance_m_num) AS avg_distance_m,
       min(use_distance_m_num) AS min_distance_m, max(use_distance_m_num) AS max_distance_m
FROM trips"""

DURATION_DISTRIBUTION_SQL = _YEAR + """
SELECT CASE WHEN use_min_num < 5 THEN '00_0_5min' WHEN use_min_num < 10 THEN '01_5_10min'
            WHEN use_min_num < 20 THEN '02_10_20min' WHEN use_min_num < 30 THEN '03_20_30min'
            WHEN use_min_num < 60 THEN '04_30_60min' ELSE '05_60min_over' END AS duration_group,
       count(*) AS rental_count
FROM trips GROUP BY 1"""

DISTANCE_DISTRIBUTION_SQL = _YEAR + """
SELECT CASE WHEN use_distance_m_num < 500 THEN '00_0_500m' WHEN use_distance_m_num < 1000 THEN '01_500_1000m'
            WHEN use_distance_m_num < 2000 THEN '02_1000_2000m' WHEN use_distance_m_num < 5000 THEN '03_2000_5000m'
            ELSE '04_5000m_over' END AS distance_group,
       count(*) AS rental_count
FROM trips GROUP BY 1"""

TOP_STATIONS_SQL = _YEAR + """
SELECT rent_station_no, rent_station_name, count(*) AS rental_count
FROM trips GROUP BY 1, 2
ORDER BY rental_count DESC, rent_station_no ASC NULLS LAST, rent_station_name ASC NULLS LAST
LIMIT 10"""

PEAK_MONTH_SQL = _YEAR + """
SELECT CAST(month(min(rent_ts)) AS INTEGER) AS month_no, strftime(min(rent_ts), '%Y-%m') AS month, count(*) AS rental_count
FROM trips GROUP BY strftime(rent_ts, '%Y-%m')
ORDER BY rental_count DESC, month LIMIT 1"""

PEAK_HOUR_SQL = _YEAR + """
SELECT CAST(hour(rent_ts) AS INTEGER) AS hour, count(*) AS rental_count
FROM trips GROUP BY 1 ORDER BY rental_count DESC, hour LIMIT 1"""

HOURLY_SHARE_SQL = _YEAR + """
SELECT hour, rental_count, rental_count * 100.0 / sum(rental_count) OVER () AS share_pct
FROM (SELECT CAST(hour(rent_ts) AS INTEGER) AS hour, count(*) AS rental_count FROM trips GROUP BY 1)"""

SEASON_USAGE_SQL = _YEAR + """
SELECT season, rental_count, rental_count * 100.0 / sum(rental_count) OVER () AS share_pct FROM (
  SELECT CASE WHEN month(rent_ts) IN (3,4,5) THEN 'spring' WHEN month(rent_ts) IN (6,7,8) THEN 'summer'
              WHEN month(rent_ts) IN (9,10,11) THEN 'fall' ELSE 'winter' END AS season,
         count(*) AS rental_count
  FROM trips GROUP BY 1)"""

HOUR_BAND_METRICS_SQL = _YEAR + """
SELECT total_rentals, morning_8, evening_17_19, commute_8_17_19, hour_18,
       morning_8 * 100.0 / nullif(total_rentals, 0) AS morning_8_share_pct,
       evening_17_19 * 100.0 / nullif(total_rentals, 0) AS evening_17_19_share_pct,
       commute_8_17_19 * 100.0 / nullif(total_rentals, 0) AS commute_8_17_19_share_pct,
       hour_18 * 100.0 / nullif(total_rentals, 0) AS hour_18_share_pct
FROM (SELECT count(*) AS total_rentals,
             count(*) FILTER (WHERE hour(rent_ts) = 8) AS morning_8,
             count(*) FILTER (WHERE hour(rent_ts) IN (17, 18, 19)) AS evening_17_19,
             count(*) FILTER (WHERE hour(rent_ts) IN (8, 17, 18, 19)) AS commute_8_17_19,
             count(*) FILTER (WHERE hour(rent_ts) = 18) AS hour_18
      FROM trips)"""

UNION_MONTHLY_SQL = _FOLDER + """
SELECT month_no, strftime(rent_ts, '%Y-%m') AS month, count(*) AS rental_count FROM fm GROUP BY 1, 2"""

HOURLY_USAGE_BY_MONTH_SQL = _FOLDER + """
SELECT month_no, '2025-' || lpad(CAST(month_no AS VARCHAR), 2, '0') AS month,
       CAST(hour(rent_ts) AS INTEGER) AS hour, count(*) AS rental_count
FROM fm GROUP BY 1, 2, 3"""

USAGE_SUMMARY_BY_MONTH_SQL = _FOLDER + """
SELECT month_no, '2025-' || lpad(CAST(month_no AS VARCHAR), 2, '0') AS month, count(*) AS row_count,
       avg(use_min_num) AS avg_use_min, min(use_min_num) AS min_use_min, max(use_min_num) AS max_use_min,
       avg(use_distance_m_num) AS avg_distance_m, min(use_distance_m_num) AS min_distance_m,
       max(use_distance_m_num) AS max_distance_m
FROM fm GROUP BY 1, 2"""

MERGE_HOURLY_SQL = _FOLDER + """
SELECT CAST(hour(rent_ts) AS INTEGER) AS hour, count(*) AS rental_count FROM fm GROUP BY 1"""

MERGE_SUMMARIES_SQL = _FOLDER + """
SELECT count(*) AS row_count, avg(use_min_num) AS avg_use_min, min(use_min_num) AS min_use_min,
       max(use_min_num) AS max_use_min, avg(use_distance_m_num) AS avg_distance_m,
       min(use_distance_m_num) AS min_distance_m, max(use_distance_m_num) AS max_distance_m
FROM fm"""

PEAK_HOUR_BY_MONTH_SQL = _FOLDER + """
SELECT month_no, month, hour AS peak_hour, rental_count AS peak_rental_count FROM (
  SELECT month_no, '2025-' || lpad(CAST(month_no AS VARCHAR), 2, '0') AS month, hour, rental_count,
         row_number() OVER (PARTITION BY month_no ORDER BY rental_count DESC, hour) AS rn
  FROM (SELECT month_no, CAST(hour(rent_ts) AS INTEGER) AS hour, count(*) AS rental_count FROM fm GROUP BY 1, 2))
WHERE rn = 1"""

RECONCILE_TOTAL_SQL = _FOLDER + """
SELECT count(*) AS expected, count(*) AS actual, true AS ok FROM fm"""

_MONTHLY_BY_YEAR = """,
m AS (SELECT yr, CAST(month(rent_ts) AS INTEGER) AS month_no, strftime(rent_ts, '%Y-%m') AS month, count(*) AS n
      FROM trips GROUP BY 1, 2, 3),
cmp AS (
  SELECT c.month_no, c.month, b.n AS rental_count_base, c.n AS rental_count_cur,
         c.n * 1.0 / nullif(b.n, 0) AS growth_multiple
  FROM (SELECT * FROM m WHERE yr = 2025) c LEFT JOIN (SELECT * FROM m WHERE yr = 2021) b USING (month_no))
"""
_CMP = _BOTH.rstrip() + _MONTHLY_BY_YEAR

MONTHLY_COMPARISON_SQL = _CMP + "SELECT * FROM cmp"

SEASON_GROWTH_SQL = _CMP + """
SELECT season, coalesce(sum(rental_count_base), 0) AS rental_count_base, sum(rental_count_cur) AS rental_count_cur,
       sum(rental_count_cur) * 1.0 / nullif(coalesce(sum(rental_count_base), 0), 0) AS growth_multiple
FROM (SELECT *, CASE WHEN month_no IN (3,4,5) THEN 'spring' WHEN month_no IN (6,7,8) THEN 'summer'
                     WHEN month_no IN (9,10,11) THEN 'fall' ELSE 'winter' END AS season FROM cmp)
GROUP BY 1"""

HOURLY_SHARE_COMPARISON_SQL = _BOTH + """,
h AS (SELECT yr, CAST(hour(rent_ts) AS INTEGER) AS hour, count(*) AS n FROM trips GROUP BY 1, 2),
j AS (SELECT hour, b.n AS rental_count_base, c.n AS rental_count_cur
      FROM (SELECT * FROM h WHERE yr = 2021) b JOIN (SELECT * FROM h WHERE yr = 2025) c USING (hour))
SELECT hour, rental_count_base, rental_count_cur,
       rental_count_base * 100.0 / sum(rental_count_base) OVER () AS share_base_pct,
       rental_count_cur * 100.0 / sum(rental_count_cur) OVER () AS share_cur_pct,
       rental_count_cur * 100.0 / sum(rental_count_cur) OVER () - rental_count_base * 100.0 / sum(rental_count_base) OVER () AS share_change_pp
FROM j"""

SUMMARY_CHANGE_SQL = _BOTH + """,
s AS (SELECT yr, avg(use_min_num) AS m, avg(use_distance_m_num) / 1000.0 AS km FROM trips GROUP BY 1),
b AS (SELECT * FROM s WHERE yr = 2021), c AS (SELECT * FROM s WHERE yr = 2025)
SELECT b.m AS avg_use_min_base, c.m AS avg_use_min_cur, (c.m / nullif(b.m, 0) - 1) * 100 AS avg_use_min_change_pct,
       b.km AS avg_distance_km_base, c.km AS avg_distance_km_cur,
       (c.km / nullif(b.km, 0) - 1) * 100 AS avg_distance_change_pct
FROM (SELECT 1) one LEFT JOIN b ON true LEFT JOIN c ON true"""

STATION_USAGE_SQL = _YEAR + """
SELECT rent_station_no, rental_count, CAST(rank() OVER (ORDER BY rental_count DESC) AS INTEGER) AS station_rank,
       rental_count * 100.0 / (SELECT count(*) FROM trips) AS share_pct
FROM (SELECT rent_station_no, count(*) AS rental_count FROM trips WHERE rent_station_no IS NOT NULL GROUP BY 1)"""

STATION_GROWTH_SQL = _BOTH + """
SELECT rent_station_no, count(*) FILTER (WHERE yr = 2021) AS rental_count_base,
       count(*) FILTER (WHERE yr = 2025) AS rental_count_cur,
       count(*) FILTER (WHERE yr = 2025) * 1.0 / nullif(count(*) FILTER (WHERE yr = 2021), 0) AS growth_multiple
FROM trips WHERE rent_station_no IS NOT NULL GROUP BY 1"""

STATION_FLOW_MATRIX_SQL = _YEAR + """
SELECT rent_station_no, return_station_no, count(*) AS rental_count
FROM trips WHERE return_station_no IS NOT NULL GROUP BY 1, 2"""

STATION_NET_FLOW_DAILY_SQL = _YEAR + """,
moves AS (
  SELECT rent_station_no AS station_no, CAST(rent_ts AS DATE) AS day, 1 AS dep, 0 AS arr FROM trips WHERE rent_station_no IS NOT NULL
  UNION ALL
  SELECT return_station_no, CAST(try_strptime(return_datetime, '%Y-%m-%d %H:%M:%S') AS DATE), 0, 1 FROM trips
  WHERE return_station_no IS NOT NULL
    AND regexp_full_match(return_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(return_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT station_no, day, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net
FROM moves GROUP BY 1, 2"""

STATION_RENAME_REPORT_SQL = "WITH" + _PARSED + r""",
named AS (SELECT rent_station_no, regexp_replace(rent_station_name, '^\s+|\s+$', '', 'g') AS name, rent_ts
          FROM clean WHERE rent_station_no IS NOT NULL AND rent_station_name IS NOT NULL),
spans AS (SELECT rent_station_no, name, min(rent_ts) AS first_seen, max(rent_ts) AS last_seen, count(*) AS rental_count
          FROM named GROUP BY 1, 2)
SELECT * FROM spans WHERE rent_station_no IN (SELECT rent_station_no FROM spans GROUP BY 1 HAVING count(*) >= 2)"""

DISTRICT_USAGE_SQL = _YEAR + _MASTER + """
SELECT s.district, count(*) AS rental_count, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM trips t LEFT JOIN master s ON s.station_no = t.rent_station_no GROUP BY 1"""

WEEKDAY_HOUR_USAGE_SQL = _YEAR + """
SELECT CAST(isodow(rent_ts) AS INTEGER) AS weekday, CAST(hour(rent_ts) AS INTEGER) AS hour, count(*) AS rental_count
FROM trips GROUP BY 1, 2"""

AGE_GENDER_USAGE_SQL = _YEAR + r""",
t AS (SELECT *, regexp_replace(birth_year, '^\s+|\s+$', '', 'g') AS b,
             upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS g FROM trips),
a AS (SELECT *, CASE WHEN regexp_full_match(b, '[0-9]{4}') AND CAST(b AS INTEGER) BETWEEN 1900 AND 2025
                     THEN 2025 - CAST(b AS INTEGER) END AS age FROM t)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 20 THEN '<20' WHEN age < 30 THEN '20-29'
            WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' ELSE '60+' END AS age_band,
       CASE WHEN g IN ('M', 'F') THEN g ELSE 'unknown' END AS gender, count(*) AS rental_count
FROM a GROUP BY 1, 2"""

DISTINCT_BIKES_PER_MONTH_SQL = _YEAR + """
SELECT strftime(rent_ts, '%Y-%m') AS month, count(DISTINCT bike_no) AS bikes, count(*) AS rental_count
FROM trips GROUP BY 1"""

FEED_MONTHLY_USAGE_SQL = _YEAR + """
SELECT split_part(source_file, '/', 2) AS feed, strftime(rent_ts, '%Y-%m') AS month, count(*) AS rental_count,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY strftime(rent_ts, '%Y-%m')) AS share_pct
FROM trips GROUP BY 1, 2"""

LATE_ROW_REPORT_SQL = "WITH" + _PARSED + """
SELECT source_file, CAST(folder_year AS VARCHAR) || '-' || lpad(CAST(file_month AS VARCHAR), 2, '0') AS file_period,
       strftime(rent_ts, '%Y-%m') AS rent_month, count(*) AS rental_count
FROM clean
WHERE strftime(rent_ts, '%Y-%m') <> CAST(folder_year AS VARCHAR) || '-' || lpad(CAST(file_month AS VARCHAR), 2, '0')
GROUP BY 1, 2, 3"""

TRIMMED_USAGE_SUMMARY_SQL = _YEAR + """,
n AS (SELECT count(*) AS total FROM trips),
cm AS (SELECT min(v) AS cut FROM (SELECT use_min_num AS v, count(*) OVER (ORDER BY use_min_num RANGE UNBOUNDED PRECEDING) AS le FROM trips), n
       WHERE le * 100 >= total * 99),
cd AS (SELECT min(v) AS cut FROM (SELECT use_distance_m_num AS v, count(*) OVER (ORDER BY use_distance_m_num RANGE UNBOUNDED PRECEDING) AS le FROM trips), n
       WHERE le * 100 >= total * 99)
SELECT count(*) AS row_count, avg(use_min_num) AS avg_use_min, min(use_min_num) AS min_use_min,
       max(use_min_num) AS max_use_min, avg(use_distance_m_num) AS avg_distance_m,
       min(use_distance_m_num) AS min_distance_m, max(use_distance_m_num) AS max_distance_m,
       (SELECT cut FROM cm) AS cut_use_min, (SELECT cut FROM cd) AS cut_distance_m
FROM trips WHERE use_min_num <= (SELECT cut FROM cm) AND use_distance_m_num <= (SELECT cut FROM cd)"""

REJECTED_ROWS_REPORT_SQL = "WITH" + _PARSED + """
SELECT source_file,
       CASE WHEN rent_ts IS NULL THEN 'bad_rent_datetime' WHEN use_min_num IS NULL THEN 'bad_use_min'
            WHEN use_distance_m_num IS NULL THEN 'bad_use_distance' WHEN use_min_num < 0 THEN 'negative_use_min'
            ELSE 'negative_use_distance' END AS reason,
       count(*) AS rejected_count
FROM parsed
WHERE NOT coalesce(rent_ts IS NOT NULL AND use_min_num >= 0 AND use_distance_m_num >= 0, false)
GROUP BY 1, 2"""

# Records a reader of landing/*/2025/*.csv sees.
_SCANNED = """WITH scanned AS (
  SELECT * FROM rental_records
  WHERE len(string_split(source_file, '/')) = 4 AND split_part(source_file, '/', 1) = 'landing'
    AND split_part(source_file, '/', 3) = '2025' AND ends_with(source_file, '.csv'))
"""

RAW_ROW_COUNT_SQL = _SCANNED + "SELECT count(*) AS row_count FROM scanned"

MONTHLY_USAGE_SQL_SQL = _SCANNED + "SELECT substr(rent_datetime, 1, 7) AS month, count(*) AS cnt FROM scanned GROUP BY 1"

CROSSCHECK_MONTHLY_SQL = "WITH" + _PARSED + """,
scanned AS (
  SELECT * FROM rental_records
  WHERE len(string_split(source_file, '/')) = 4 AND split_part(source_file, '/', 1) = 'landing'
    AND split_part(source_file, '/', 3) = '2025' AND ends_with(source_file, '.csv')),
s AS (SELECT substr(rent_datetime, 1, 7) AS month, count(*) AS cnt FROM scanned GROUP BY 1),
c AS (SELECT strftime(rent_ts, '%Y-%m') AS month, count(*) AS rental_count FROM clean WHERE year(rent_ts) = 2025 GROUP BY 1),
j AS (SELECT s.month, s.cnt, coalesce(c.rental_count, 0) AS rental_count FROM s LEFT JOIN c ON s.month = c.month
      UNION ALL
      SELECT c.month, 0, c.rental_count FROM c WHERE c.month NOT IN (SELECT month FROM s WHERE month IS NOT NULL))
SELECT month, cnt, rental_count, cnt - rental_count AS diff FROM j"""

COLUMN_NULL_PROFILE_SQL = r"""
WITH base AS (
  SELECT source_file, bike_no, rent_datetime, rent_station_no, rent_station_name, rent_rack_no,
         return_datetime, return_station_no, return_station_name, return_rack_no, use_min, use_distance_m,
         birth_year, gender, user_type, rent_station_id, return_station_id, bike_type,
         row_number() OVER () AS rid
  FROM rental_records),
u AS (SELECT * FROM base UNPIVOT INCLUDE NULLS (v FOR column_name IN (
        bike_no, rent_datetime, rent_station_no, rent_station_name, rent_rack_no, return_datetime,
        return_station_no, return_station_name, return_rack_no, use_min, use_distance_m, birth_year,
        gender, user_type, rent_station_id, return_station_id, bike_type)))
SELECT source_file, column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE v IS NULL OR regexp_full_match(v, '\s*(\\N)?\s*')) AS n_missing
FROM u GROUP BY 1, 2"""

DUPLICATE_RECORD_REPORT_SQL = """
WITH per AS (
  SELECT source_file, bike_no, rent_datetime, rent_station_no, rent_station_name, rent_rack_no, return_datetime,
         return_station_no, return_station_name, return_rack_no, use_min, use_distance_m, birth_year, gender,
         user_type, rent_station_id, return_station_id, bike_type, count(*) AS copies
  FROM rental_records GROUP BY ALL),
tagged AS (
  SELECT source_file, copies,
         count(*) OVER (PARTITION BY bike_no, rent_datetime, rent_station_no, rent_station_name, rent_rack_no,
                        return_datetime, return_station_no, return_station_name, return_rack_no, use_min,
                        use_distance_m, birth_year, gender, user_type, rent_station_id, return_station_id,
                        bike_type) AS files_holding
  FROM per)
SELECT source_file, sum(copies) AS n_records, count(*) AS n_distinct, sum(copies) - count(*) AS n_repeats,
       count(*) FILTER (WHERE files_holding > 1) AS n_shared
FROM tagged GROUP BY 1"""

_RAW_COLUMNS = """bike_no, rent_datetime, rent_station_no, rent_station_name, rent_rack_no, return_datetime,
       return_station_no, return_station_name, return_rack_no, use_min, use_distance_m, birth_year, gender,
       user_type, rent_station_id, return_station_id, bike_type, source_file"""

SCAN_YEAR_RECORDS_SQL = _SCANNED + "SELECT " + _RAW_COLUMNS + " FROM scanned"

PARSE_TRIPS_SQL = "WITH" + _PARSED + "\nSELECT " + _RAW_COLUMNS + ", rent_ts, use_min_num, use_distance_m_num FROM parsed"

CLEAN_TRIPS_SQL = "WITH" + _PARSED + """
SELECT """ + _RAW_COLUMNS + """, rent_ts, use_min_num, use_distance_m_num FROM parsed
WHERE rent_ts IS NOT NULL AND use_min_num >= 0 AND use_distance_m_num >= 0"""

YEAR_TRIPS_SQL = _YEAR + "SELECT " + _RAW_COLUMNS + ", rent_ts, use_min_num, use_distance_m_num FROM trips"

USER_TYPE_MONTHLY_USAGE_SQL = _YEAR + """
SELECT user_type, strftime(rent_ts, '%Y-%m') AS month, count(*) AS rental_count,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY strftime(rent_ts, '%Y-%m')) AS share_pct
FROM trips GROUP BY 1, 2"""

BIKE_TYPE_USAGE_SQL = _BOTH + """
SELECT yr AS year, bike_type, count(*) AS rental_count, avg(use_min_num) AS avg_use_min,
       avg(use_distance_m_num) AS avg_distance_m
FROM trips GROUP BY 1, 2"""

ROUND_TRIP_SHARE_SQL = _YEAR + """
SELECT rent_station_no, strftime(rent_ts, '%Y-%m') AS month, count(*) AS rental_count,
       count(*) FILTER (WHERE return_station_no = rent_station_no) AS round_trips,
       count(*) FILTER (WHERE return_station_no = rent_station_no) * 100.0 / count(*) AS round_trip_share_pct
FROM trips WHERE rent_station_no IS NOT NULL GROUP BY 1, 2"""

COMPARISON_METRICS_SQL = _CMP + """,
h AS (SELECT yr, hour(rent_ts) AS hour, count(*) AS n FROM trips GROUP BY 1, 2),
bands AS (
  SELECT yr, sum(n) AS total,
         coalesce(sum(n) FILTER (WHERE hour = 8), 0) AS m8,
         coalesce(sum(n) FILTER (WHERE hour IN (17, 18, 19)), 0) AS ev,
         coalesce(sum(n) FILTER (WHERE hour IN (8, 17, 18, 19)), 0) AS cm,
         coalesce(sum(n) FILTER (WHERE hour = 18), 0) AS h18
  FROM h GROUP BY 1),
b AS (SELECT * FROM bands WHERE yr = 2021), c AS (SELECT * FROM bands WHERE yr = 2025),
s AS (SELECT yr, avg(use_min_num) AS m, avg(use_distance_m_num) / 1000.0 AS km FROM trips GROUP BY 1),
sb AS (SELECT * FROM s WHERE yr = 2021), sc AS (SELECT * FROM s WHERE yr = 2025),
winter AS (
  SELECT sum(rental_count_cur) * 1.0 / nullif(coalesce(sum(rental_count_base), 0), 0) AS g
  FROM cmp WHERE month_no IN (1, 2, 12) HAVING count(*) > 0),
v AS (
  SELECT
    (SELECT total FROM b) AS tb, (SELECT total FROM c) AS tc,
    (SELECT sum(rental_count_base) FROM cmp) AS cmp_base,
    (SELECT m FROM sb) AS mb, (SELECT m FROM sc) AS mc, (SELECT km FROM sb) AS kb, (SELECT km FROM sc) AS kc,
    (SELECT m8 * 100.0 / nullif(total, 0) FROM b) AS m8b, (SELECT m8 * 100.0 / nullif(total, 0) FROM c) AS m8c,
    (SELECT ev * 100.0 / nullif(total, 0) FROM b) AS evb, (SELECT ev * 100.0 / nullif(total, 0) FROM c) AS evc,
    (SELECT cm * 100.0 / nullif(total, 0) FROM b) AS cmb, (SELECT cm * 100.0 / nullif(total, 0) FROM c) AS cmc,
    (SELECT h18 FROM b) AS h18b, (SELECT h18 FROM c) AS h18c,
    (SELECT g FROM winter) AS wg)
SELECT metric, CAST(value AS DOUBLE) AS value, unit FROM v, (VALUES
  ('total_base_rentals', 'count'), ('total_cur_rentals', 'count'), ('total_growth_multiple_base_to_cur', 'multiple'),
  ('avg_use_min_base', 'minute'), ('avg_use_min_cur', 'minute'), ('avg_use_min_change_pct_base_to_cur', 'percent'),
  ('avg_distance_km_base', 'km'), ('avg_distance_km_cur', 'km'), ('avg_distance_change_pct_base_to_cur', 'percent'),
  ('morning_8_share_pct_base', 'percent'), ('morning_8_share_pct', 'percent'),
  ('morning_8_share_pp_change_base_to_cur', 'percentage_point'),
  ('evening_17_19_share_pct_base', 'percent'), ('evening_17_19_share_pct', 'percent'),
  ('commute_8_17_18_19_share_pct_base', 'percent'), ('commute_8_17_18_19_share_pct', 'percent'),
  ('commute_share_pp_change_base_to_cur', 'percentage_point'),
  ('hour_18_growth_multiple_base_to_cur', 'multiple'), ('winter_growth_multiple_base_to_cur', 'multiple')
) AS names(metric, unit),
LATERAL (SELECT CASE metric
  WHEN 'total_base_rentals' THEN tb WHEN 'total_cur_rentals' THEN tc
  WHEN 'total_growth_multiple_base_to_cur' THEN tc * 1.0 / nullif(cmp_base, 0)
  WHEN 'avg_use_min_base' THEN mb WHEN 'avg_use_min_cur' THEN mc
  WHEN 'avg_use_min_change_pct_base_to_cur' THEN (mc / nullif(mb, 0) - 1) * 100
  WHEN 'avg_distance_km_base' THEN kb WHEN 'avg_distance_km_cur' THEN kc
  WHEN 'avg_distance_change_pct_base_to_cur' THEN (kc / nullif(kb, 0) - 1) * 100
  WHEN 'morning_8_share_pct_base' THEN m8b WHEN 'morning_8_share_pct' THEN m8c
  WHEN 'morning_8_share_pp_change_base_to_cur' THEN m8c - m8b
  WHEN 'evening_17_19_share_pct_base' THEN evb WHEN 'evening_17_19_share_pct' THEN evc
  WHEN 'commute_8_17_18_19_share_pct_base' THEN cmb WHEN 'commute_8_17_18_19_share_pct' THEN cmc
  WHEN 'commute_share_pp_change_base_to_cur' THEN cmc - cmb
  WHEN 'hour_18_growth_multiple_base_to_cur' THEN h18c * 1.0 / nullif(h18b, 0)
  ELSE wg END AS value) AS x"""

DOCK_TURNOVER_SQL = _YEAR + _MASTER + """
SELECT t.rent_station_no AS station_no, CAST(t.rent_ts AS DATE) AS day, count(*) AS departures,
       s.dock_count, count(*) * 1.0 / s.dock_count AS departures_per_dock
FROM trips t JOIN master s ON s.station_no = t.rent_station_no
WHERE s.dock_count > 0
GROUP BY 1, 2, 4"""

RETURN_TIME_CHECK_SQL = _YEAR + """,
r AS (SELECT *, CASE WHEN regexp_full_match(return_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(return_datetime, '%Y-%m-%d %H:%M:%S') END AS ret FROM trips)
SELECT strftime(rent_ts, '%Y-%m') AS month, count(*) AS rental_count,
       count(*) FILTER (WHERE ret IS NULL) AS no_return,
       count(*) FILTER (WHERE ret < rent_ts) AS return_before_start,
       count(*) FILTER (WHERE abs(date_diff('second', rent_ts, ret) / 60.0 - use_min_num) > 2.0) AS minutes_mismatch
FROM r GROUP BY 1"""

# Departures (-1) and arrivals (+1) with their full times.
_EVENTS = _MASTER + """,
events AS (
  SELECT rent_station_no AS station_no, rent_ts AS moment, -1 AS step FROM trips
  UNION ALL
  SELECT return_station_no, CASE WHEN regexp_full_match(return_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                 THEN try_strptime(return_datetime, '%Y-%m-%d %H:%M:%S') END, 1 FROM trips),
known AS (SELECT *, CAST(moment AS DATE) AS day FROM events WHERE station_no IS NOT NULL AND moment IS NOT NULL)
"""

STATION_CAPACITY_ALERTS_SQL = _YEAR + _EVENTS + """,
flow AS (SELECT station_no, day, count(*) FILTER (step = -1) AS departures, count(*) FILTER (step = 1) AS arrivals
         FROM known GROUP BY 1, 2)
SELECT f.station_no, day, station_name, district, departures, arrivals, departures - arrivals AS net_loss,
       dock_count, departures - arrivals - dock_count AS excess
FROM flow f JOIN master m ON m.station_no = f.station_no
WHERE dock_count > 0 AND departures - arrivals > dock_count"""

STATION_REBALANCING_NEED_SQL = _YEAR + _EVENTS + """,
balance AS (SELECT station_no, day, sum(step) OVER (PARTITION BY station_no, day ORDER BY moment
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level FROM known),
need AS (SELECT station_no, day, CAST(greatest(-min(level), 0) AS BIGINT) AS bikes_needed,
                CAST(greatest(max(level), 0) AS BIGINT) AS docks_needed FROM balance GROUP BY 1, 2)
SELECT n.station_no, day, bikes_needed, docks_needed, CASE WHEN dock_count > 0 THEN dock_count END AS dock_count,
       CASE WHEN dock_count > 0 THEN bikes_needed + docks_needed <= dock_count END AS self_sufficient
FROM need n LEFT JOIN master m ON m.station_no = n.station_no"""

DISTRICT_SCOOTER_COMPARISON_SQL = _BOTH + _MASTER + r""",
rows AS (
  SELECT m.district, yr, 1 AS bike, 0 AS scooter FROM trips t LEFT JOIN master m ON m.station_no = t.rent_station_no
  UNION ALL
  SELECT nullif(regexp_replace(district, '^\s+|\s+$', '', 'g'), ''), year(started_at), 0, 1
  FROM scooter_rides WHERE year(started_at) IN (2021, 2025)),
counts AS (SELECT district,
  CAST(coalesce(sum(bike) FILTER (yr = 2021), 0) AS BIGINT) AS bike_base, CAST(coalesce(sum(bike) FILTER (yr = 2025), 0) AS BIGINT) AS bike_cur,
  CAST(coalesce(sum(scooter) FILTER (yr = 2021), 0) AS BIGINT) AS scooter_base, CAST(coalesce(sum(scooter) FILTER (yr = 2025), 0) AS BIGINT) AS scooter_cur
  FROM rows GROUP BY 1),
shares AS (SELECT *, bike_base * 100.0 / nullif(bike_base + scooter_base, 0) AS b, bike_cur * 100.0 / nullif(bike_cur + scooter_cur, 0) AS c FROM counts)
SELECT district, bike_base, bike_cur, scooter_base, scooter_cur, bike_cur / nullif(bike_base, 0) AS bike_growth,
       scooter_cur / nullif(scooter_base, 0) AS scooter_growth, b AS bike_share_base_pct, c AS bike_share_cur_pct, c - b AS bike_share_change_pp
FROM shares"""

WEATHER_HOLIDAY_USAGE_SQL = _YEAR + """,
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) s(d)),
grouped AS (SELECT d.day,
  CASE WHEN is_holiday THEN 'holiday' WHEN isodow(d.day) > 5 THEN 'weekend' ELSE 'workday' END AS day_type,
  CASE WHEN precipitation_mm > 0 THEN 'wet' WHEN precipitation_mm IS NULL THEN 'unknown' ELSE 'dry' END AS rain,
  CAST(floor(mean_temp_c / 10) * 10 AS INTEGER) AS temp_band_c
  FROM days d LEFT JOIN day_calendar c ON c.day = d.day)
SELECT day_type, rain, temp_band_c, count(DISTINCT day) AS n_days, count(rent_ts) AS rental_count,
       count(rent_ts) / count(DISTINCT day) AS trips_per_day, avg(use_min_num) AS avg_use_min,
       count(*) FILTER (hour(rent_ts) IN (8, 17, 18, 19)) * 100.0 / nullif(count(rent_ts), 0) AS commute_share_pct
FROM grouped LEFT JOIN trips ON CAST(rent_ts AS DATE) = day GROUP BY 1, 2, 3"""

# Exact repeated records taken once.
_RECORD = """
  bike_no, rent_datetime, rent_station_no, rent_station_name, rent_rack_no, return_datetime,
  return_station_no, return_station_name, return_rack_no, use_min, use_distance_m, birth_year,
  gender, user_type, rent_station_id, return_station_id, bike_type"""

BIKE_SERVICE_LIST_SQL = _YEAR + f""",
once AS (SELECT DISTINCT {_RECORD}, rent_ts, use_min_num, use_distance_m_num FROM trips WHERE bike_no IS NOT NULL),
placed AS (SELECT *, row_number() OVER (PARTITION BY bike_no ORDER BY rent_ts DESC, return_datetime DESC NULLS LAST,
                                        return_station_no DESC NULLS LAST) AS from_last FROM once)
SELECT bike_no, count(*) AS rental_count, sum(use_distance_m_num) / 1000 AS ridden_km, sum(use_min_num) AS ridden_min,
       max(rent_ts) AS last_rent_ts, max(return_station_no) FILTER (WHERE from_last = 1) AS last_station_no,
       CAST(date_diff('day', CAST(max(rent_ts) AS DATE), DATE '2025-12-31') AS INTEGER) AS idle_days
FROM placed GROUP BY 1"""

# Bikes can only reach a new peak when one starts, or at midnight: the bikes out are counted anew at each of these moments.
PEAK_BIKES_IN_USE_SQL = "WITH" + _PARSED + f""",
once AS (SELECT DISTINCT {_RECORD}, rent_ts,
    CASE WHEN regexp_full_match(return_datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(return_datetime, '%Y-%m-%d %H:%M:%S') END AS return_ts FROM clean),
rides AS (SELECT rent_ts, return_ts FROM once WHERE return_ts > rent_ts),
moments AS (SELECT rent_ts AS moment FROM rides WHERE year(rent_ts) = 2025
            UNION SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY))),
counted AS (SELECT moment, count(*) AS n FROM moments JOIN rides ON rent_ts <= moment AND return_ts > moment GROUP BY 1)
SELECT CAST(moment AS DATE) AS day, max(n) AS peak_in_use, arg_min(moment, (-n, moment)) AS peak_at FROM counted GROUP BY 1"""
