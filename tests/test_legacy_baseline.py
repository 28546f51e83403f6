"""The legacy baseline and the multi-year trend against a plain-Python version:
CP949 decoding with the codec, CSV splitting with the csv module and parsing
with datetime, over the whole legacy table."""

import csv
import datetime as dt
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from velotab.operators.cleaning import accepted_clean_trips
from velotab.plans import stored_queries as sq
from velotab.plans.history import write_trip_history
from velotab.schema import EXPECTED_HEADERS
from velotab.sources import tables

SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
NUMBER = re.compile(r"\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*")
PERIOD = re.compile(r"_([0-9]{2})([0-9]{2})\.csv")


def _accepted(path):
    parts = path.split("/")
    if len(parts) < 2 or not parts[-2].isdigit():
        return False
    m = PERIOD.search(parts[-1][-9:])
    if not m or not parts[-1].endswith(".csv"):
        return False
    return m.group(1) == f"{int(parts[-2]) % 100:02d}" and 1 <= int(m.group(2)) <= 12


def _time(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _measure(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    value = float(text.strip())
    return value if math.isfinite(value) else None


def _legacy_trips(data_dir):
    """(path, fields, start, minutes, metres) of every clean legacy trip."""
    for row in pq.read_table(f"{data_dir}/legacy_lines.parquet").to_pylist():
        if row["line_no"] < 2 or not _accepted(row["file_path"]):
            continue
        text = bytes(row["line"]).decode("cp949", "ignore")
        fields = next(csv.reader([text]), [])
        if len(fields) != 17:
            continue
        fields = [f if f != "" else None for f in fields]
        start, minutes, metres = _time(fields[1]), _measure(fields[9]), _measure(fields[10])
        if start is None or minutes is None or metres is None or minutes < 0 or metres < 0:
            continue
        yield row["file_path"], fields, start, minutes, metres


def _legacy_monthly(data_dir, year=2017):
    return Counter(f"{t[2]:%Y-%m}" for t in _legacy_trips(data_dir) if t[2].year == year)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_legacy_monthly_matches_plain_python(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    got = {r.month: r.rental_count for r in sq.legacy_year_monthly(spark, data_dir).collect()}
    assert got == dict(_legacy_monthly(data_dir))


def test_multi_year_trend_uses_latest_earlier_year(spark):
    data_dir = f"{data_root()}/sf0.01"
    rows = sq.multi_year_monthly_trend(spark, data_dir).collect()
    counts = {(r.year, r.month_no): r.rental_count for r in rows}
    legacy = _legacy_monthly(data_dir)
    for month, n in legacy.items():
        assert counts[(2017, int(month[5:]))] == n
    for r in rows:
        earlier = [y for (y, m) in counts if m == r.month_no and y < r.year]
        prev = max(earlier) if earlier else None
        assert r.prev_year == prev
        assert r.prev_count == (counts[(prev, r.month_no)] if prev else None)
        if prev:
            assert r.growth_multiple == pytest.approx(r.rental_count / counts[(prev, r.month_no)])



CANDIDATES = ("utf-8-sig", "utf-8", "cp949", "euc-kr")


def _encoding(head, size):
    import codecs

    for name in CANDIDATES:
        try:
            codecs.getincrementaldecoder(name)("strict").decode(bytes(head), final=len(head) >= size)
        except UnicodeDecodeError:
            continue
        return name
    return None


def _listing(data_dir):
    return [r for r in pq.read_table(f"{data_dir}/rental_files.parquet").to_pylist() if r["file_name"].endswith(".csv")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encodings_and_headers_match_plain_python(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    files = [r for r in _listing(data_dir) if r["size_bytes"] > 0]
    want_enc = {r["file_path"]: _encoding(r["head"], r["size_bytes"]) for r in files}
    got_enc = {r.file_path: r.encoding for r in sq.detect_file_encoding(spark, data_dir).collect()}
    assert got_enc == want_enc
    want_head = {}
    for r in files:
        enc = want_enc[r["file_path"]]
        if enc is None:
            want_head[r["file_path"]] = False
            continue
        text = bytes(r["head"]).decode(enc, "replace").lstrip("\ufeff")
        line = re.split(r"[\r\n]", text, maxsplit=1)[0]
        fields = next(csv.reader([line]), [])
        want_head[r["file_path"]] = tuple(fields) == EXPECTED_HEADERS
    got_head = {r.file_path: r.header_ok for r in sq.check_headers(spark, data_dir).collect()}
    assert got_head == want_head


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_head_sample_and_legacy_ingest_match_plain_python(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    lines = pq.read_table(f"{data_dir}/legacy_lines.parquet").to_pylist()
    sizes = {r["file_path"]: r["size_bytes"] for r in _listing(data_dir)}
    present = {r["file_path"] for r in lines}
    largest = sorted(present, key=lambda p: (-sizes.get(p, -1), p))[0]
    want = sorted(
        (r["line_no"] - 1, bytes(r["line"]).decode("cp949", "ignore"))
        for r in lines
        if r["file_path"] == largest and r["line_no"] <= 1000
    )
    got = sorted((r.row_no, r.text) for r in sq.head_sample(spark, data_dir).collect())
    assert got == want

    header_ok = {}
    for r in lines:
        if r["line_no"] == 1:
            text = bytes(r["line"]).decode("cp949", "replace").lstrip("\ufeff")
            header_ok[r["file_path"]] = tuple(next(csv.reader([text]), [])) == EXPECTED_HEADERS
    expected = []
    for r in lines:
        path = r["file_path"]
        if "/2017/" not in path or not _accepted(path) or not header_ok.get(path) or r["line_no"] < 2:
            continue
        fields = next(csv.reader([bytes(r["line"]).decode("cp949", "ignore")]), [])
        if len(fields) == 17:
            expected.append((path, r["line_no"], *(f or None for f in fields)))
    landed = [(r.source_file, r.line_no, *r[:17]) for r in sq.legacy_delivery_ingest(spark, data_dir).collect()]
    assert Counter(landed) == Counter(expected)


def _field_count(raw):
    text = raw.decode("latin-1")
    if text == "":
        return 0
    return re.sub(r'"[^"]*"', "", text).count(",") + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_field_counts_validation_and_conversion_match_plain_python(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    lines = pq.read_table(f"{data_dir}/legacy_lines.parquet").to_pylist()
    bad = {
        (r["file_path"], r["line_no"], _field_count(bytes(r["line"])))
        for r in lines
        if 2 <= r["line_no"] <= 1001 and _field_count(bytes(r["line"])) != 17
    }
    got = {(r.file_path, r.row_no, r.n_fields) for r in sq.check_field_counts(spark, data_dir).collect()}
    assert got == bad

    per_file = {}
    for r in lines:
        if not r["file_path"].rsplit("/", 1)[0].endswith("/2017"):
            continue
        f = per_file.setdefault(r["file_path"], {"rows": -1, "bad": 0, "header": False})
        f["rows"] += 1
        if r["line_no"] == 1:
            text = bytes(r["line"]).decode("cp949", "replace").lstrip("\ufeff")
            f["header"] = tuple(next(csv.reader([text]), [])) == EXPECTED_HEADERS
        elif r["line_no"] <= 1001 and _field_count(bytes(r["line"])) != 17:
            f["bad"] += 1
    got = {r.file_path: (r.header_ok, r.bad_rows, r.data_rows, r.ok) for r in sq.year_delivery_validation(spark, data_dir).collect()}
    assert got == {p: (f["header"], f["bad"], f["rows"], f["header"] and f["bad"] == 0) for p, f in per_file.items()}

    converted = {(r.file_path, r.line_no): r.text for r in sq.encoding_conversion(spark, data_dir).collect()}
    assert converted == {
        (r["file_path"], r["line_no"]): bytes(r["line"]).decode("cp949", "ignore")
        for r in lines
        if r["file_path"].rsplit("/", 1)[0].endswith("/2017")
    }


def test_sample_extraction_and_preview_show_stored_text(spark):
    data_dir = f"{data_root()}/sf0.01"
    sample = [(r.file_path, r.row_no, r.text) for r in sq.sample_extraction(spark, data_dir).collect()]
    assert sample == [tuple(r) for r in sq.head_sample(spark, data_dir).collect()]
    shown = ["rent_datetime", "rent_station_name", "return_station_name", "use_min", "use_distance_m"]
    preview = sq.preview_trips(spark, data_dir)
    stored = Counter(map(tuple, sq.scan_year_records(spark, data_dir).select(shown).collect()))
    rows = Counter(map(tuple, preview.collect()))
    assert preview.columns == shown and rows.total() == 10 and rows <= stored


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_full_legacy_comparison_matches_plain_python(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    rows = {(r.table, r.item, r.metric): r.text if r.value is None else r.value for r in sq.legacy_comparison_report(spark, data_dir).collect()}
    old = [t for t in _legacy_trips(data_dir) if t[2].year == 2017]
    for r in sq.legacy_baseline_comparison(spark, data_dir).collect():
        assert rows["monthly_comparison", str(r.month_no), "rental_count_base"] == r.rental_count_base
        assert rows["monthly_comparison", str(r.month_no), "growth_multiple"] == r.growth_multiple
    metric = lambda name: rows["comparison_metrics", name, "value"]
    assert metric("total_base_rentals") == len(old) and metric("total_cur_rentals") == sq.clean_row_count(spark, data_dir).collect()[0][0]
    assert metric("avg_use_min_base") == pytest.approx(sum(t[3] for t in old) / len(old))
    assert metric("avg_distance_km_base") == pytest.approx(sum(t[4] for t in old) / len(old) / 1000)
    at_eight = sum(t[2].hour == 8 for t in old)
    assert metric("morning_8_share_pct_base") == pytest.approx(100 * at_eight / len(old))
    assert rows["hourly_share_comparison", "8", "rental_count_base"] == at_eight
    assert rows["comparison_scorecard", "total_rentals", "value_base"] == f"{len(old):,}"
    assert rows["season_growth", "summer", "rental_count_base"] == sum(t[2].month in (6, 7, 8) for t in old)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_history_holds_every_clean_trip_once(spark, folder, scratch):
    data_dir = f"{data_root()}/{folder}"
    stations = {}
    for r in sorted(pq.read_table(f"{data_dir}/stations.parquet").to_pylist(), key=lambda r: r["station_id"]):
        if r["station_no"] is not None:
            stations.setdefault(r["station_no"], (r["station_name"], r["district"]))
    place = lambda number: (number, *stations.get(number, (None, None)))
    want = Counter(
        (t[2].year, t[2].month, f[0], t[2], *place(f[2]), _time(f[5]), *place(f[6]), t[3], t[4], f[11], f[12], f[13], f[16], t[0])
        for t in _legacy_trips(data_dir)
        for f in [t[1]]
    )
    source = [tables.rental_records(spark, data_dir), tables.legacy_lines(spark, data_dir), tables.stations(spark, data_dir)]
    for _ in range(2):
        table = write_trip_history(spark, *source, scratch)
    old = table.where("source_file like '%/2017/%'")
    assert Counter(map(tuple, old.collect())) == want
    assert table.count() == want.total() + accepted_clean_trips(source[0]).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_numbers_missing_from_the_station_list(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    listed = {r["station_no"] for r in pq.read_table(f"{data_dir}/station_list.parquet").to_pylist()}
    trips = [(t[2], t[1][2], t[1][6]) for t in _legacy_trips(data_dir)]
    current = accepted_clean_trips(tables.rental_records(spark, data_dir)).select("rent_ts", "rent_station_no", "return_station_no")
    want = {}
    for start, *ends in [*trips, *map(tuple, current.collect())]:
        for number in {n for n in ends if n and n.strip() and n not in listed}:
            n, first, last = want.get(number, (0, start.date(), start.date()))
            want[number] = (n + 1, min(first, start.date()), max(last, start.date()))
    assert want and {r.station_no: tuple(r)[1:] for r in sq.incomplete_station_data(spark, data_dir).collect()} == want
