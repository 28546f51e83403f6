"""Reading and writing: CSV deliveries, saved results, the SQL table, landing,
legacy CP949 lines and header checks, on small inputs the tests build."""

import os

import pytest
from pyspark.sql import functions as F
from velotab.operators import quality
from velotab.plans import ingest_jobs
from velotab.schema import EXPECTED_HEADERS, RAW_SCHEMA, TRIP_COLUMNS
from velotab.sources import catalog, deliveries, landing
from velotab.sources.results import read_result_csv, write_result_csv

HEADER = ",".join(EXPECTED_HEADERS)
# Made-up delivery lines for the tests: a quoted name with a comma and quotes,
# a leading-zero station number, an empty field and extended Hangul.
LINES = [
    'CYC-1,2025-03-01 08:00:00,00042,"똠, ""역"" 앞",3,2025-03-01 08:10:00,00007,B,4,10,1200.5,1990,M,내국인,ST-1,ST-2,일반',
    "CYC-2,2025-03-02 18:00:00,00042,A,3,,00007,B,4,-1,300,\\N,,내국인,ST-1,ST-2,일반",
]


def _write(path, lines, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")


def test_csv_scan_keeps_text_and_source(spark, scratch):
    _write(f"{scratch}/landing/z/2025/trips_z_2503.csv", [HEADER] + LINES)
    df = deliveries.scan_trip_csv(spark, f"{scratch}/landing/*/2025/*.csv", store_root=scratch)
    rows = df.orderBy("bike_no").collect()
    assert df.columns == list(TRIP_COLUMNS) + ["source_file"]
    assert rows[0].rent_station_no == "00042"
    assert rows[0].rent_station_name == '똠, "역" 앞'
    assert rows[0].source_file == "landing/z/2025/trips_z_2503.csv"
    assert rows[1].return_datetime is None and rows[1].birth_year == "\\N"


def test_schema_with_other_column_count_is_refused(spark):
    df = spark.createDataFrame([tuple("x" * 16)], ", ".join(f"c{i} string" for i in range(16)))
    with pytest.raises(deliveries.DeliverySchemaError):
        deliveries.bind_trip_schema(df)


def test_pattern_selection_matches_glob(spark):
    paths = ["landing/a/2025/x_2501.csv", "landing/b/2025/sub/x_2501.csv", "landing/a/2021/x_2101.csv", "landing/a/2025/readme.txt"]
    df = spark.createDataFrame([tuple([None] * 17) + (p,) for p in paths], RAW_SCHEMA)
    got = [r.source_file for r in deliveries.select_delivered(df, "landing/*/2025/*.csv").collect()]
    assert got == ["landing/a/2025/x_2501.csv"]


def test_sql_table_counts_rows_and_keeps_files(spark, scratch):
    _write(f"{scratch}/landing/z/2025/trips_z_2503.csv", [HEADER] + LINES)
    catalog.register_trip_table(spark, "test_trips_2025", f"{scratch}/landing/z/2025")
    assert catalog.raw_row_count(spark, "test_trips_2025").collect()[0].row_count == 2
    catalog.register_trip_table(spark, "test_trips_2025", f"{scratch}/landing/z/2025")
    spark.sql("DROP TABLE test_trips_2025")
    assert os.path.exists(f"{scratch}/landing/z/2025/trips_z_2503.csv")


def test_saved_results_round_trip(spark, scratch):
    df = spark.createDataFrame([(5, 1.0 / 3, None, 7.25, 1e-300, 0.0, 123456789.123)], "row_count long, avg_use_min double, min_use_min double, max_use_min double, avg_distance_m double, min_distance_m double, max_distance_m double")
    write_result_csv(df, f"{scratch}/usage_summary")
    back = read_result_csv(spark, f"{scratch}/usage_summary", "usage_summary")
    assert back.schema == df.schema
    assert back.collect() == df.collect()


def _landed(spark, rows):
    return spark.createDataFrame(
        [tuple([f"r{i}"] + [None] * 16) + (f"landing/z/{y}/x_{y % 100:02d}{m:02d}.csv", y, m) for i, (y, m) in enumerate(rows)],
        "bike_no string, " + ", ".join(f"{c} string" for c in TRIP_COLUMNS[1:]) + ", source_file string, file_year int, file_month int",
    )


def test_landing_reload_and_refresh(spark, scratch):
    root = f"{scratch}/landed"
    rows = _landed(spark, [(2024, 1), (2024, 2), (2025, 1), (2025, 2), (2025, 3)])
    landing.land_year(rows, root, 2024)
    landing.land_year(rows, root, 2025)
    landing.land_year(rows, root, 2025)
    assert landing.read_landed(spark, root).count() == 5
    landing.refresh_month(rows, root, 2025, 2)
    landing.refresh_month(rows, root, 2025, 2)
    assert sorted((r.file_year, r.file_month) for r in landing.read_landed(spark, root).collect()) == [
        (2024, 1), (2024, 2), (2025, 1), (2025, 2), (2025, 3)
    ]
    with pytest.raises(landing.EmptyInputError):
        landing.land_year(rows.limit(0), root, 2024)
    assert landing.read_landed(spark, root).filter("file_year = 2024").count() == 2


def test_resumable_load_lands_each_month_once(spark, scratch):
    root, ledger = f"{scratch}/landed", f"{scratch}/ledger"
    rows = _landed(spark, [(2025, m) for m in (1, 1, 2, 3, 4)])
    assert landing.load_year_resumably(spark, rows, root, ledger, 2025, max_months=2) == [1, 2]
    landing.refresh_month(rows, root, 2025, 3)  # written but never recorded, as after a crash
    assert landing.load_year_resumably(spark, rows, root, ledger, 2025) == [3, 4]
    assert landing.read_landed(spark, root).count() == 5


def _lines(spark, path, lines, encoding="cp949"):
    data = [(path, i + 1, bytearray(line.encode(encoding))) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "file_path string, line_no long, line binary")


def test_field_counts_ignore_quoted_commas(spark):
    df = _lines(spark, "landing/z/2017/x_1701.csv", [HEADER, LINES[0], "", "a,\"b,c\",d"])
    found = {(r.row_no, r.n_fields) for r in quality.check_field_counts(df).collect()}
    assert found == {(3, 0), (4, 3)}


def _listing(spark, rows):
    return spark.createDataFrame(
        [(f"{folder}/{name}", folder, name, size, bytearray(head)) for folder, name, size, head in rows],
        "file_path string, folder string, file_name string, size_bytes long, head binary",
    ).withColumn("modified_at", F.lit(None).cast("timestamp_ntz"))


def test_encoding_bom_and_headers(spark):
    utf = (HEADER + "\r\n").encode("utf-8")
    rows = [
        ("landing/z/2021", "a_2101.csv", 999, b"\xef\xbb\xbf" + utf),
        ("landing/z/2025", "a_2501.csv", 999, utf),
        ("landing/z/2017", "a_1701.csv", 999, (HEADER + "\r\n").encode("cp949")),
        ("landing/z/2017", "a_1702.csv", 999, (",".join(reversed(EXPECTED_HEADERS))).encode("cp949")),
        ("landing/z/2021", "a_2107.csv", 0, b""),
        ("landing/z/2025", "readme.txt", 10, b"hello"),
    ]
    files = _listing(spark, rows)
    enc = {r.file_path.split("/")[-1]: r.encoding for r in quality.detect_file_encoding(files).collect()}
    assert enc == {"a_2101.csv": "utf-8-sig", "a_2501.csv": "utf-8-sig", "a_1701.csv": "cp949", "a_1702.csv": "cp949"}
    bom = {r.file_path.split("/")[-1]: (r.first_bytes_hex, r.has_bom) for r in quality.check_bom(files).collect()}
    assert bom["a_2101.csv"] == ("EFBBBF", True) and bom["a_2107.csv"] == ("", False)
    heads = {r.file_path.split("/")[-1]: (r.n_fields, r.header_ok) for r in quality.check_headers(files).collect()}
    assert heads == {"a_2101.csv": (17, True), "a_2501.csv": (17, True), "a_1701.csv": (17, True), "a_1702.csv": (17, False)}


def test_year_preparation_refuses_incomplete_year(spark):
    full = [("landing/z/2017", f"x_17{m:02d}.csv", 10, b"x") for m in range(1, 13)]
    assert ingest_jobs.prepare_year_files(_listing(spark, full), 2017).count() == 12
    gap = full[:6] + [("landing/z/2017", "x_1707.csv", 0, b"")] + full[7:]
    with pytest.raises(ingest_jobs.YearRejectedError):
        ingest_jobs.prepare_year_files(_listing(spark, gap), 2017)
    stray = full + [("landing/z/2017", "x_sample.csv", 10, b"x")]
    with pytest.raises(ingest_jobs.YearRejectedError):
        ingest_jobs.prepare_year_files(_listing(spark, stray), 2017)


def test_year_validation_reports_every_file(spark):
    swapped = list(EXPECTED_HEADERS)
    swapped[2], swapped[3] = swapped[3], swapped[2]
    good = _lines(spark, "landing/z/2017/x_1701.csv", [HEADER] + LINES + ["a,b"])
    bad = _lines(spark, "landing/z/2017/x_1705.csv", [",".join(swapped)] + LINES)
    other = _lines(spark, "landing/z/2021/x_2101.csv", [HEADER] + LINES)
    lines = good.unionByName(bad).unionByName(other)
    rows = {r.file_path: r for r in ingest_jobs.validate_year_delivery(lines, 2017).collect()}
    assert set(rows) == {"landing/z/2017/x_1701.csv", "landing/z/2017/x_1705.csv"}
    a, b = rows["landing/z/2017/x_1701.csv"], rows["landing/z/2017/x_1705.csv"]
    assert (a.header_ok, a.bad_rows, a.data_rows, a.ok) == (True, 1, 3, False)
    assert (b.header_ok, b.bad_rows, b.data_rows, b.ok) == (False, 0, 2, False)
    with pytest.raises(ingest_jobs.DeliveryValidationError):
        ingest_jobs.run_year_delivery_validation(lines, 2017)


def test_sample_is_utf8_with_bom_in_file_order(spark, scratch):
    lines = [HEADER] + LINES * 3
    df = _lines(spark, "landing/z/2017/x_1701.csv", lines)
    small = _lines(spark, "landing/z/2017/x_1702.csv", [HEADER, LINES[1]])
    files = _listing(
        spark,
        [("landing/z/2017", "x_1701.csv", 5000, (HEADER + "\r\n").encode("cp949")), ("landing/z/2017", "x_1702.csv", 100, b"x")],
    )
    rows = ingest_jobs.extract_sample(df.unionByName(small), files, f"{scratch}/sample", n=4).collect()
    assert [r.row_no for r in rows] == [0, 1, 2, 3, 4] and rows[0].encoding == "cp949"
    part = [f for f in os.listdir(f"{scratch}/sample") if f.startswith("part-")][0]
    with open(f"{scratch}/sample/{part}", encoding="utf-8") as f:
        text = f.read()
    assert text.startswith("\ufeff" + HEADER) and text.splitlines()[1:5] == lines[1:5]


def test_conversion_decodes_each_file_in_order(spark, scratch):
    # Made-up lines: extended Hangul and one byte that is not valid CP949.
    raw = [bytearray(HEADER.encode("cp949")), bytearray("똠방각하,1".encode("cp949")), bytearray(b"x,\xff")]
    df = spark.createDataFrame(
        [("landing/z/2017/자전거 z_1701.csv", i + 1, b) for i, b in enumerate(raw)], "file_path string, line_no long, line binary"
    )
    decoded = ingest_jobs.convert_year_encoding(df, 2017, f"{scratch}/converted").orderBy("line_no").collect()
    assert [r.text for r in decoded] == [HEADER, "똠방각하,1", "x,"]
    back = spark.read.text(f"{scratch}/converted/2017").collect()
    assert sorted(r.value for r in back) == sorted([HEADER, "똠방각하,1", "x,"])
    first = os.path.join(scratch, "converted", "2017", sorted(f for f in os.listdir(f"{scratch}/converted/2017") if "=" in f)[0])
    written = open(os.path.join(first, next(f for f in os.listdir(first) if f.startswith("part"))), "rb").read()
    report = ingest_jobs.conversion_report(spark, f"{scratch}/converted/2017").collect()
    assert [(r.line_no, r.text) for r in report] == list(enumerate(written.decode().split("\n")[:3], 1))[: len(report)]
    assert {r.first_bytes_hex for r in report} == {written[:3].hex().upper()}
    with pytest.raises(landing.EmptyInputError):
        ingest_jobs.convert_year_encoding(df, 2016, f"{scratch}/none")


def test_ingest_keeps_the_reasons_when_every_file_is_refused(spark, scratch):
    """Made-up lines under a header that no delivery has."""
    rows = [("landing/z/2017/x_1701.csv", n, line.encode("cp949")) for n, line in enumerate(["wrong,header", "a,b"], 1)]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line binary")
    with pytest.raises(landing.EmptyInputError):
        ingest_jobs.ingest_legacy_year(lines, 2017, f"{scratch}/landed", f"{scratch}/quarantine")
    assert spark.read.parquet(f"{scratch}/quarantine/files").count() == 1 and not os.path.exists(f"{scratch}/landed")


def test_submit_runs_jobs_on_delivered_files(spark, scratch):
    from velotab.plans import submit

    _write(f"{scratch}/landing/z/2025/trips_z_2503.csv", [HEADER] + LINES)
    _write(f"{scratch}/landing/z/2025/trips_z_sample.csv", [HEADER] + LINES)
    pattern = f"{scratch}/landing/*/*/*.csv"
    submit.main(["yearly-report", "--input", pattern, "--store-root", scratch, "--year", "2025", "--output", f"{scratch}/out"], spark)
    monthly = spark.read.option("header", "true").csv(f"{scratch}/out/monthly_usage").collect()
    assert [(r.month, r.rental_count) for r in monthly] == [("2025-03", "1")]
    submit.main(["land-year", "--input", pattern, "--store-root", scratch, "--year", "2025", "--landing", f"{scratch}/landed"], spark)
    assert landing.read_landed(spark, f"{scratch}/landed").count() == 2
    legacy_dir = f"{scratch}/landing/z/2017"
    os.makedirs(legacy_dir)
    with open(f"{legacy_dir}/x_1703.csv", "wb") as f:
        f.write(b"\r\n".join(line.encode("cp949") for line in [HEADER] + LINES) + b"\r\n")
    submit.main(["validate-legacy", "--input", f"{legacy_dir}/*.csv", "--store-root", scratch, "--year", "2017"], spark)
