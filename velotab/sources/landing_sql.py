"""Reference SQL (DuckDB dialect) for the landed trip table, used by the tests:
the rows a load of 2025 must leave, over ``rental_records`` registered under its name."""

# Accepted files' records with their folder year and period month.
ACCEPTED_RECORDS_SQL = r"""
WITH p AS (
  SELECT r.*, string_split(source_file, '/') AS parts, right(regexp_extract(source_file, '[^/]*$'), 9) AS tail
  FROM rental_records r),
a AS (
  SELECT *, CASE WHEN len(parts) >= 2 THEN try_cast(parts[-2] AS INTEGER) END AS folder_year FROM p)
SELECT bike_no, rent_datetime, rent_station_no, rent_station_name, rent_rack_no, return_datetime,
       return_station_no, return_station_name, return_rack_no, use_min, use_distance_m, birth_year, gender,
       user_type, rent_station_id, return_station_id, bike_type, source_file,
       folder_year AS file_year, CAST(substr(tail, 4, 2) AS INTEGER) AS file_month
FROM a
WHERE regexp_full_match(tail, '_[0-9]{4}\.csv') AND folder_year IS NOT NULL
  AND substr(tail, 2, 2) = lpad(CAST(folder_year % 100 AS VARCHAR), 2, '0')
  AND try_cast(substr(tail, 4, 2) AS INTEGER) BETWEEN 1 AND 12"""

# The landed rows of 2025: accepted files in folders ending with /2025.
LANDED_YEAR_SQL = "SELECT * FROM (" + ACCEPTED_RECORDS_SQL + ") WHERE file_year = 2025 AND ends_with(regexp_extract(source_file, '^(.*)/[^/]*$', 1), '/2025')"
