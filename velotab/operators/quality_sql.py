"""Reference SQL (DuckDB dialect) for the file-listing and raw-line checks, used
by the tests. Tables are registered under their stored names."""

FILE_MANIFEST_SQL = r"""
WITH f AS (
  SELECT *, try_cast(regexp_extract(folder, '[^/]*$') AS INTEGER) AS year, right(file_name, 9) AS tail
  FROM rental_files WHERE ends_with(file_name, '.csv')),
s AS (
  SELECT *, CASE WHEN NOT regexp_full_match(tail, '_[0-9]{4}\.csv') THEN 'missing_period'
                 WHEN year IS NULL OR substr(tail, 2, 2) <> lpad(CAST(year % 100 AS VARCHAR), 2, '0') THEN 'wrong_year'
                 WHEN NOT (try_cast(substr(tail, 4, 2) AS INTEGER) BETWEEN 1 AND 12) THEN 'bad_month'
                 ELSE 'ok' END AS status
  FROM f)
SELECT file_path, folder, file_name, size_bytes, year,
       CASE WHEN status = 'ok' THEN try_cast(substr(tail, 4, 2) AS INTEGER) END AS month_no,
       CASE WHEN status = 'ok' THEN 'trips_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_' || substr(tail, 4, 2) || '.csv' END AS canonical_name,
       status
FROM s"""

CHECK_YEAR_COMPLETE_SQL = """
WITH m AS (""" + FILE_MANIFEST_SQL + """)
SELECT d.folder,
       count(m.file_path) FILTER (WHERE m.status = 'ok') AS n_files,
       count(DISTINCT m.month_no) FILTER (WHERE m.status = 'ok' AND m.size_bytes > 0) AS n_months,
       count(m.file_path) FILTER (WHERE m.status = 'ok') = 12
         AND count(DISTINCT m.month_no) FILTER (WHERE m.status = 'ok' AND m.size_bytes > 0) = 12 AS ok
FROM (SELECT DISTINCT folder FROM rental_files) d LEFT JOIN m USING (folder)
GROUP BY 1"""

CHECK_BOM_SQL = """
SELECT file_path, upper(hex(head[1:3])) AS first_bytes_hex, upper(hex(head[1:3])) = 'EFBBBF' AS has_bom
FROM rental_files WHERE ends_with(file_name, '.csv')"""

LARGEST_FILE_SQL = """
SELECT file_path, size_bytes FROM rental_files
WHERE starts_with(file_path, 'landing/') AND ends_with(file_name, '.csv') AND size_bytes > 0
ORDER BY size_bytes DESC, file_path LIMIT 1"""

COUNT_FILE_ROWS_SQL = """
WITH per AS (SELECT file_path, count(*) - 1 AS data_rows, 1 AS n_files FROM legacy_lines GROUP BY 1)
SELECT file_path, data_rows, CAST(n_files AS BIGINT) AS n_files FROM per
UNION ALL
SELECT NULL, sum(data_rows), sum(n_files) FROM per"""
