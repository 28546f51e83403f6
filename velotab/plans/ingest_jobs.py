"""Whole ingest jobs: file preparation, delivery validation, sampling, encoding
conversion, legacy ingest, quarantine of rejected rows and saved-result reloads.

Each job returns its findings or rows as a DataFrame. Jobs that gate a run
raise after computing their findings, so a caller always sees what failed.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotab.functions.paths import STATUS_OK
from velotab.operators import quality
from velotab.operators.cleaning import parse_trips
from velotab.sources import landing, legacy
from velotab.sources.partitioned import open_partition_files
from velotab.sources.delivered_files import first_bytes, read_delivered_folder
from velotab.sources.results import read_result_csv, write_result_csv


class YearRejectedError(RuntimeError):
    """A year's delivery has a badly named file or is not complete."""


class DeliveryValidationError(RuntimeError):
    """At least one legacy file failed validation."""


class NoFileError(RuntimeError):
    """No non-empty CSV file qualifies."""


def _year_files(files: DataFrame, year: int) -> DataFrame:
    return files.filter(F.col("folder").endswith(f"/{int(year)}"))


def prepare_year_files(
    files: DataFrame, year: int, mapping_path: str | None = None, findings_path: str | None = None
) -> DataFrame:
    """Map every CSV file of ``year``'s folders to its canonical monthly name.

    Refuses the year (raises, publishing nothing) when any file has no valid
    period for the year, a folder lacks 12 accepted files with 12 distinct
    non-empty months, or no file came at all. All badly named files are listed at
    ``findings_path`` when given. Otherwise writes the mapping to ``mapping_path`` when
    given and returns it.
    """
    year_files = _year_files(files, year)
    manifest = quality.file_manifest(year_files)
    bad = manifest.filter(F.col("status") != F.lit(STATUS_OK))
    if findings_path:
        write_result_csv(bad, findings_path)
    if found := bad.count():
        raise YearRejectedError(f"{year}: {found} files without a valid period")
    folders = quality.check_year_complete(year_files).agg(F.count("*").alias("all"), F.count_if(~F.col("ok")).alias("incomplete")).collect()[0]
    if folders.incomplete or not folders["all"]:
        raise YearRejectedError(f"{year}: {folders.incomplete} of {folders['all']} folders are incomplete")
    if mapping_path:
        write_result_csv(manifest.select("file_path", "canonical_name"), mapping_path)
    return manifest


def validate_year_delivery(lines: DataFrame, year: int, sample_rows: int | None = 1000) -> DataFrame:
    """Per legacy file of ``year``: exact header, sampled bad field counts, data rows, ok.

    The three per-file findings are stacked and grouped, not joined.
    """
    year_lines = legacy.year_lines(lines, year)
    headers = quality.legacy_header_check(year_lines).select(
        "file_path", F.col("header_ok").cast("int").alias("h"), F.lit(0).alias("b"), F.lit(0).alias("d")
    )
    bad = (
        quality.check_field_counts(year_lines, sample_rows)
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("b"))
        .select("file_path", F.lit(None).cast("int").alias("h"), "b", F.lit(0).alias("d"))
    )
    rows = (
        year_lines.groupBy("file_path")
        .agg((F.count(F.lit(1)) - F.lit(1)).alias("d"))
        .select("file_path", F.lit(None).cast("int").alias("h"), F.lit(0).alias("b"), "d")
    )
    per_file = (
        headers.unionByName(bad)
        .unionByName(rows)
        .groupBy("file_path")
        .agg(
            F.coalesce(F.max("h") == 1, F.lit(False)).alias("header_ok"),
            F.sum("b").cast("long").alias("bad_rows"),
            F.sum("d").cast("long").alias("data_rows"),
        )
    )
    return per_file.withColumn("ok", F.col("header_ok") & (F.col("bad_rows") == 0)).orderBy("file_path")


def run_year_delivery_validation(
    lines: DataFrame, year: int, sample_rows: int | None = 1000, findings_path: str | None = None
) -> tuple[DataFrame, int, int]:
    """Validate every file, write the findings, then fail when any file is not ok.

    Returns the findings, the total data rows and the number of files.
    """
    findings = validate_year_delivery(lines, year, sample_rows)
    if findings_path:
        write_result_csv(findings, findings_path)
    totals = findings.agg(
        F.coalesce(F.sum("data_rows"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("failed"),
    ).collect()[0]
    if not totals.files:
        raise DeliveryValidationError(f"{year}: no files were delivered")
    if totals.failed:
        raise DeliveryValidationError(f"{year}: {totals.failed} of {totals.files} files failed validation")
    return findings, int(totals.rows), int(totals.files)


def delivery_intake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Inspect a folder of delivered CSV files before anything is loaded: one row per file.

    A file is ok when its name states a month of its folder's year, its header is
    the expected one, and it has data rows, all with exactly 17 fields.
    """
    files, contents = read_delivered_folder(spark, folder)
    checks = (
        quality.file_manifest(files).select("file_path", "size_bytes", "status"),
        quality.detect_file_encoding(files),
        quality.check_bom(files).select("file_path", "has_bom"),
        quality.check_headers(files).select("file_path", "header_ok"),
        contents,
    )
    report = checks[0]
    for check in checks[1:]:
        report = report.join(check, "file_path", "left")
    report = report.withColumn("header_ok", F.coalesce("header_ok", F.lit(False)))
    sound = (F.col("status") == STATUS_OK) & F.col("header_ok") & (F.col("data_rows") > 0) & (F.col("bad_rows") == 0)
    return report.select(
        "file_path", "size_bytes", "status", "encoding", "has_bom", "header_ok", "data_rows", "bad_rows", sound.alias("ok")
    ).orderBy("file_path")


def require_sound_delivery(report: DataFrame) -> None:
    """The verdict on an intake report: raises when any file is not ok or there is none."""
    found = report.agg(F.count(F.lit(1)).alias("files"), F.count_if(~F.col("ok")).alias("failed")).collect()[0]
    if found.failed or not found.files:
        raise DeliveryValidationError(f"{found.failed} of {found.files} delivered files are not ok")


def sample_rows_of_largest(lines: DataFrame, files: DataFrame, n: int = 999, encoding: str = "cp949") -> DataFrame:
    """Header and first ``n`` records of the largest file, with its detected encoding."""
    sample = quality.head_sample(lines, files, n, encoding=encoding)
    encodings = quality.detect_file_encoding(files)
    return sample.join(F.broadcast(encodings.join(sample.select("file_path").distinct(), "file_path")), "file_path").select(
        "file_path", "encoding", "row_no", "text"
    ).orderBy("row_no")


def extract_sample(lines: DataFrame, files: DataFrame, output_path: str, n: int = 999, encoding: str = "cp949") -> DataFrame:
    """Write a readable UTF-8 sample (BOM, header first, file order) of the largest
    delivery, whose lines are read in ``encoding``, and return its rows. Fails when no
    non-empty CSV file exists."""
    if quality.largest_file(files).limit(1).count() == 0:
        raise NoFileError("no non-empty CSV file to sample")
    rows = sample_rows_of_largest(lines, files, n, encoding)
    if rows.limit(1).count() == 0:
        raise NoFileError("no delivered lines of a non-empty CSV file to sample")
    text = F.when(F.col("row_no") == 0, F.concat(F.lit("\ufeff"), F.col("text"))).otherwise(F.col("text"))
    ordered = rows.select("row_no", text.alias("value")).repartition(1).sortWithinPartitions("row_no")
    ordered.select("value").write.mode("overwrite").option("lineSep", "\n").text(output_path)
    return rows


def convert_year_encoding(lines: DataFrame, year: int, converted_root: str, report_path: str | None = None) -> DataFrame:
    """Decode one legacy year to UTF-8 text (bad bytes dropped) and replace that
    year's converted copy: ``converted_root/<year>/delivered=<escaped path>/`` holds
    exactly one file for each delivered one, its lines in order.

    Lines are decoded where they lie; then each file is sorted and written by one task,
    which spills to disk when the file is large. Fails on an empty year before anything
    is replaced. The start of the first converted file goes to ``report_path`` when
    given. Returns the decoded lines.
    """
    decoded = legacy.decode_legacy(legacy.year_lines(lines, year))
    if decoded.limit(1).count() == 0:
        raise landing.EmptyInputError(f"no legacy lines for {year}; nothing replaced")
    folder = f"{converted_root.rstrip('/')}/{int(year)}"
    (
        decoded.repartition("file_path")
        .sortWithinPartitions("file_path", "line_no")
        .select(F.col("file_path").alias("delivered"), F.col("text").alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", 0)
        .option("lineSep", "\n")
        .partitionBy("delivered")
        .text(folder)
    )
    if report_path:
        write_result_csv(conversion_report(lines.sparkSession, folder), report_path)
    return decoded


def conversion_report(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_path, line_no, first_bytes_hex, text)``: the first three bytes and lines of the
    first file in a folder of converted files, as written."""
    converted = spark.read.option("lineSep", "\n").text(folder)
    named = {unquote(unquote(path.rsplit("/", 2)[1])).removeprefix("delivered="): path for path in converted.inputFiles()}
    first = min(named)
    head = converted.where(F.col("delivered") == first).limit(3).collect()
    start = first_bytes(spark, unquote(named[first]), 3).hex().upper()
    rows = [(first, k, start, row["value"]) for k, row in enumerate(head, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, first_bytes_hex string, text string")


def ingest_legacy_year(
    lines: DataFrame, year: int, landing_root: str, quarantine_root: str
) -> DataFrame:
    """Land one legacy year's records, quarantining bad-header files and malformed lines.

    The landed table is partitioned by file year and month; a reload replaces
    only ``year``. Fails when no record is left to land, after the reasons are in
    quarantine and before the landed year is touched. Returns the landed records.
    """
    delivered = legacy.year_lines(lines, year)
    if delivered.limit(1).count() == 0:
        raise landing.EmptyInputError(f"no legacy lines for {year}; nothing replaced")
    result = legacy.legacy_records(delivered, check_header=True)
    records = result.records
    q = quarantine_root.rstrip("/")
    result.rejected_files.write.mode("overwrite").parquet(f"{q}/files/file_year={int(year)}")
    result.rejected_lines.write.mode("overwrite").parquet(f"{q}/lines/file_year={int(year)}")
    if records.limit(1).count() == 0:
        raise landing.EmptyInputError(f"no legacy records for {year}; the landed year stays, the reasons are in {q}")
    with open_partition_files(records.sparkSession):
        (
            records.drop("file_year")
            .write.mode("overwrite")
            .partitionBy("file_month")
            .parquet(f"{landing_root.rstrip('/')}/file_year={int(year)}")
        )
    return records


def quarantine_rejected_rows(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Write every record that cleaning drops, with its reason, to a quarantine
    table (partitioned by reason) and return the counts per (source_file, reason)
    read back from it."""
    rejected = quality.with_reject_reason(parse_trips(records))
    spark = records.sparkSession
    with open_partition_files(spark):
        rejected.write.mode("overwrite").partitionBy("reason").parquet(quarantine_path)
    return quality.rejected_counts(spark.read.schema(rejected.schema).parquet(quarantine_path))


def save_and_reload(spark: SparkSession, results: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write results (monthly_usage, hourly_usage, usage_summary) as CSV with a header
    and read them back with their declared schemas."""
    out = {}
    for name, df in results.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_result_csv(df, path)
        out[name] = read_result_csv(spark, path, name)
    return out
