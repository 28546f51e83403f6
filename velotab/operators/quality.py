"""Data-quality checks over file listings, raw lines and raw records.

Checks return findings tables instead of raising; the jobs in ``velotab.plans``
decide when a finding fails a run. Listings have one row per delivered file and
stay small; line and record checks aggregate per file before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotab.functions.csvtext import field_count, first_line, split_fields
from velotab.functions.digests import record_digest
from velotab.functions.encodings import decode_bytes, decode_with_named_encoding, detect_encoding
from velotab.functions.labels import label_of_month_key, month_key
from velotab.functions.paths import (
    STATUS_OK,
    canonical_name,
    file_name_of,
    folder_year,
    is_csv,
    path_year,
    period_status,
    suffix_month,
)
from velotab.operators.cleaning import REJECT_REASONS, reject_reason
from velotab.schema import EXPECTED_HEADERS, TRIP_COLUMNS

BOM_HEX = "EFBBBF"


# File listings.


def file_manifest(files: DataFrame) -> DataFrame:
    """Delivered CSV files with their period, canonical name and acceptance status."""
    csv = files.filter(is_csv("file_name"))
    year = folder_year("folder")
    status = period_status("file_name", year)
    with_status = csv.select(
        "file_path", "folder", "file_name", "size_bytes", year.alias("year"), status.alias("status")
    )
    ok = F.col("status") == F.lit(STATUS_OK)
    month_no = F.when(ok, suffix_month("file_name"))
    return with_status.select(
        "file_path",
        "folder",
        "file_name",
        "size_bytes",
        "year",
        month_no.alias("month_no"),
        F.when(ok, canonical_name(F.col("year"), suffix_month("file_name"))).alias("canonical_name"),
        "status",
    )


def check_year_complete(files: DataFrame) -> DataFrame:
    """Per folder: accepted files, distinct non-empty accepted months, and whether
    both are exactly twelve. Folders without any CSV file are listed too."""
    status = F.when(is_csv("file_name"), period_status("file_name", folder_year("folder")))
    accepted = F.coalesce(status == F.lit(STATUS_OK), F.lit(False))
    month = F.when(accepted & (F.col("size_bytes") > 0), suffix_month("file_name"))
    per_folder = files.groupBy("folder").agg(
        F.count(F.when(accepted, F.lit(1))).alias("n_files"),
        F.count_distinct(month).alias("n_months"),
    )
    return per_folder.withColumn(
        "ok", (F.col("n_files") == 12) & (F.col("n_months") == 12)
    ).orderBy("folder")


def largest_file(files: DataFrame, prefix: str = "landing/") -> DataFrame:
    """The largest non-empty CSV file under a path prefix; ties go to the smaller path."""
    candidates = files.filter(
        F.col("file_path").startswith(prefix) & is_csv("file_name") & (F.col("size_bytes") > 0)
    )
    return candidates.orderBy(F.desc("size_bytes"), F.asc("file_path")).limit(1).select(
        "file_path", "size_bytes"
    )


def detect_file_encoding(files: DataFrame) -> DataFrame:
    """Encoding of each non-empty CSV file, judged from its first bytes."""
    nonempty = files.filter(is_csv("file_name") & (F.col("size_bytes") > 0))
    return nonempty.select("file_path", detect_encoding("head", "size_bytes").alias("encoding"))


def check_bom(files: DataFrame) -> DataFrame:
    """First three bytes of every CSV file in hex and whether they are a UTF-8 BOM."""
    first = F.hex(F.substring("head", 1, 3))
    return files.filter(is_csv("file_name")).select(
        "file_path",
        first.alias("first_bytes_hex"),
        (first == F.lit(BOM_HEX)).alias("has_bom"),
    )


def header_matches(fields: Column) -> Column:
    """True when a struct of 17 parsed header fields equals the expected names in order."""
    test = F.lit(True)
    for i, name in enumerate(EXPECTED_HEADERS):
        test = test & F.coalesce(fields[f"c{i}"] == F.lit(name), F.lit(False))
    return test


def _header_fields(line: Column) -> Column:
    return split_fields(line, [f"c{i}" for i in range(len(EXPECTED_HEADERS))])


def check_headers(files: DataFrame) -> DataFrame:
    """Whether each non-empty CSV file's first line holds exactly the 17 expected headers."""
    nonempty = files.filter(is_csv("file_name") & (F.col("size_bytes") > 0))
    detected = nonempty.select(
        "file_path", "head", detect_encoding("head", "size_bytes").alias("encoding")
    )
    text = decode_with_named_encoding("head", "encoding")
    lines = detected.select("file_path", "encoding", first_line(text).alias("line"))
    n = field_count("line")
    ok = (
        F.col("encoding").isNotNull()
        & F.coalesce(n == F.lit(len(EXPECTED_HEADERS)), F.lit(False))
        & header_matches(_header_fields(F.col("line")))
    )
    return lines.select("file_path", n.alias("n_fields"), F.coalesce(ok, F.lit(False)).alias("header_ok"))


# Raw legacy lines.


def latin1_text(line: str | Column) -> Column:
    """Bytes as ISO-8859-1 text: one character per byte, so commas and quotes keep
    their positions whatever the real encoding of the other bytes."""
    line = F.col(line) if isinstance(line, str) else line
    return F.decode(line, "ISO-8859-1")


def check_field_counts(lines: DataFrame, sample_rows: int | None = 1000) -> DataFrame:
    """Sampled records (line 2 to ``sample_rows + 1``) without exactly 17 fields.

    With ``sample_rows=None`` every line from 2 on is checked.
    """
    sampled = lines.filter(F.col("line_no") >= 2)
    if sample_rows is not None:
        sampled = sampled.filter(F.col("line_no") <= int(sample_rows) + 1)
    counted = sampled.select(
        "file_path", F.col("line_no").alias("row_no"), field_count(latin1_text("line")).alias("n_fields")
    )
    return counted.filter(F.col("n_fields") != F.lit(len(TRIP_COLUMNS)))


def count_file_rows(lines: DataFrame) -> DataFrame:
    """Data rows per file (physical lines minus the header) and a total row with a null path."""
    per_file = lines.groupBy("file_path").agg(
        (F.count(F.lit(1)) - F.lit(1)).alias("data_rows"), F.lit(1).cast("long").alias("n_files")
    )
    return (
        per_file.rollup("file_path")
        .agg(
            F.sum("data_rows").cast("long").alias("data_rows"),
            F.sum("n_files").cast("long").alias("n_files"),
            F.grouping("file_path").alias("_total"),
        )
        .orderBy("_total", "file_path")
        .drop("_total")
    )


def decode_lines(lines: DataFrame, encoding: str = "cp949", errors: str = "ignore") -> DataFrame:
    """Lines as text: (file_path, line_no, text); bad bytes dropped by default."""
    return lines.select("file_path", "line_no", decode_bytes("line", encoding, errors).alias("text"))


def legacy_header_check(lines: DataFrame) -> DataFrame:
    """Per legacy file: whether line 1, decoded with bad bytes replaced, is the expected header."""
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_path", decode_bytes("line", "cp949", "replace").alias("text")
    )
    text = F.regexp_replace(F.col("text"), "^\ufeff", "")
    n = field_count(text)
    ok = F.coalesce(n == F.lit(len(EXPECTED_HEADERS)), F.lit(False)) & header_matches(_header_fields(text))
    return headers.select("file_path", F.coalesce(ok, F.lit(False)).alias("header_ok"))


def head_sample(
    lines: DataFrame, files: DataFrame | None = None, n: int = 999, file_path: str | None = None, encoding: str = "cp949"
) -> DataFrame:
    """The header and first ``n`` records of one file, decoded, in file order.

    Without ``file_path`` the file is the largest (by listed size, ties to the
    smaller path) of the files present in ``lines``.
    """
    head = lines.filter(F.col("line_no") <= int(n) + 1)
    if file_path is not None:
        chosen = head.filter(F.col("file_path") == F.lit(file_path))
    else:
        if files is None:
            raise ValueError("files is needed to choose the largest file")
        present = lines.select("file_path").distinct()
        largest = largest_file(files.join(present, "file_path", "left_semi"), prefix="").select("file_path")
        chosen = head.join(F.broadcast(largest), "file_path", "left_semi")
    return chosen.select(
        "file_path",
        (F.col("line_no") - 1).alias("row_no"),
        decode_bytes("line", encoding, "ignore").alias("text"),
    ).orderBy("row_no")


# Raw records.

_WS_OR_BACKSLASH = r"^\s*(\\N)?\s*$"


def is_missing(c: str | Column) -> Column:
    """Null, or empty or ``\\N`` once surrounding white space is removed.

    The first character decides most values without a regular expression.
    """
    c = F.col(c) if isinstance(c, str) else c
    first = F.ascii(c)
    may_be_missing = (first == 0) | (first == 92) | (first == 32) | first.between(9, 13)
    return c.isNull() | (may_be_missing & c.rlike(_WS_OR_BACKSLASH))


def column_null_profile(records: DataFrame) -> DataFrame:
    """Per (source_file, column): the file's rows and the column's missing values."""
    per_file = records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(is_missing(c), F.lit(1))).alias(c) for c in TRIP_COLUMNS],
    )
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in TRIP_COLUMNS]
    )
    return per_file.select("source_file", "n_rows", F.inline(cells)).select(
        "source_file", "column_name", "n_rows", "n_missing"
    )


def duplicate_record_report(records: DataFrame) -> DataFrame:
    """Per file: records, distinct records, repeats, and distinct records also found
    in another file. Records are equal when all 17 columns are (nulls equal).

    Copies collapse in the map-side partial aggregation, so a heavily repeated
    record never lands in one task as many rows. Only a digest of each record moves.
    """
    digests = records.select("source_file", record_digest(TRIP_COLUMNS).alias("record"))
    per_file = digests.groupBy("record", "source_file").agg(F.count(F.lit(1)).alias("copies"))
    files_holding = F.count(F.lit(1)).over(Window.partitionBy("record"))
    tagged = per_file.select("source_file", "copies", files_holding.alias("files_holding"))
    return tagged.groupBy("source_file").agg(
        F.sum("copies").cast("long").alias("n_records"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("n_repeats"),
        F.count(F.when(F.col("files_holding") > 1, F.lit(1))).alias("n_shared"),
    )


def late_row_report(accepted_clean: DataFrame) -> DataFrame:
    """Clean rows of accepted files whose start month differs from their file's period."""
    file_key = path_year("source_file") * 100 + suffix_month(file_name_of("source_file"))
    keyed = accepted_clean.select("source_file", file_key.alias("_file"), month_key("rent_ts").alias("_rent"))
    return (
        keyed.filter(F.col("_rent") != F.col("_file"))
        .groupBy("source_file", "_file", "_rent")
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .select(
            "source_file",
            label_of_month_key("_file").alias("file_period"),
            label_of_month_key("_rent").alias("rent_month"),
            "rental_count",
        )
        .orderBy("source_file", "rent_month")
    )


def with_reject_reason(parsed: DataFrame) -> DataFrame:
    """Parsed records that cleaning drops, with the first reason that applies."""
    return parsed.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull())


def rejected_counts(rejected: DataFrame) -> DataFrame:
    """Rejected records per (source_file, reason)."""
    order = F.array_position(F.array(*[F.lit(r) for r in REJECT_REASONS]), F.col("reason"))
    return (
        rejected.groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_count"))
        .orderBy("source_file", order)
    )


def monthly_usage_sql(spark, raw_year: DataFrame) -> DataFrame:
    """Raw records per first seven characters of the start text, in SQL, uncleaned."""
    return spark.sql(
        "SELECT substr(rent_datetime, 1, 7) AS month, count(*) AS cnt "
        "FROM {records} GROUP BY substr(rent_datetime, 1, 7) ORDER BY month",
        records=raw_year,
    )


def crosscheck_monthly(sql_counts: DataFrame, clean_monthly: DataFrame) -> DataFrame:
    """Raw (SQL) and clean monthly counts side by side, with their difference.

    Stacked and grouped instead of an outer join; the null month of the raw side
    stays a row of its own because the clean side never has one.
    """
    stacked = sql_counts.select("month", F.col("cnt"), F.lit(0).cast("long").alias("rental_count"))
    stacked = stacked.unionByName(
        clean_monthly.select("month", F.lit(0).cast("long").alias("cnt"), "rental_count")
    )
    return (
        stacked.groupBy("month")
        .agg(F.sum("cnt").cast("long").alias("cnt"), F.sum("rental_count").cast("long").alias("rental_count"))
        .withColumn("diff", F.col("cnt") - F.col("rental_count"))
        .orderBy("month")
    )


def return_time_check(trips: DataFrame, tolerance_min: float = 2.0) -> DataFrame:
    """Per start month: trips, trips without a parseable return time, returns before
    the start, and trips whose stated minutes differ from return minus start by more
    than ``tolerance_min`` minutes."""
    from velotab.functions.parsing import parse_wall_clock

    returned = parse_wall_clock("return_datetime")
    elapsed = F.timestamp_diff("SECOND", F.col("rent_ts"), returned) / F.lit(60.0)
    return (
        trips.groupBy(month_key("rent_ts").alias("_month"))
        .agg(
            F.count(F.lit(1)).alias("rental_count"),
            F.count(F.when(returned.isNull(), F.lit(1))).alias("no_return"),
            F.count(F.when(returned < F.col("rent_ts"), F.lit(1))).alias("return_before_start"),
            F.count(
                F.when(F.abs(elapsed - F.col("use_min_num")) > F.lit(float(tolerance_min)), F.lit(1))
            ).alias("minutes_mismatch"),
        )
        .select(
            label_of_month_key("_month").alias("month"),
            "rental_count",
            "no_return",
            "return_before_start",
            "minutes_mismatch",
        )
        .orderBy("month")
    )
