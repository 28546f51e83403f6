"""The landed trip table: raw records as Parquet, partitioned by file year and month.

Layout: ``<root>/file_year=<Y>/file_month=<M>/part-*.parquet``. A full reload
replaces one year's folder and nothing else; a refresh replaces one month's
partition only (dynamic partition overwrite). A resumable load lands a year a few
months at a time and records each landed file in a ledger, so a restart skips
finished months and redoes the rest, late files included; Spark's commit protocol keeps an
unfinished month's output invisible.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotab.functions.paths import file_name_of, in_year_folder, is_accepted_path, suffix_month
from velotab.schema import RAW_COLUMNS
from velotab.sources.partitioned import open_partition_files
from velotab.sources.results import result_exists
from velotab.sources.workspace import checkpoint_root


class EmptyInputError(RuntimeError):
    """A load found no rows to land; nothing was replaced."""


def accepted_year_records(raw: DataFrame, year: int) -> DataFrame:
    """Records of accepted files in folders ending with ``/<year>``, with file_year
    and file_month; stray files are left out."""
    rows = raw.filter(F.col("source_file").contains(f"/{int(year)}/"))
    rows = rows.filter(in_year_folder("source_file", year) & is_accepted_path("source_file"))
    return rows.select(
        *RAW_COLUMNS,
        F.lit(int(year)).alias("file_year"),
        suffix_month(file_name_of("source_file")).alias("file_month"),
    )


def _require_rows(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        raise EmptyInputError(f"no rows to land for {what}; nothing replaced")


def land_year(landed_rows: DataFrame, root: str, year: int) -> None:
    """Replace year ``year`` of the landed table with ``landed_rows``.

    Empty input fails before anything is replaced. Other years are untouched.
    """
    rows = landed_rows.filter(F.col("file_year") == F.lit(int(year)))
    _require_rows(rows, f"year {year}")
    with open_partition_files(rows.sparkSession):
        (
            rows.drop("file_year")
            .write.mode("overwrite")
            .partitionBy("file_month")
            .parquet(f"{root.rstrip('/')}/file_year={int(year)}")
        )


def _rows_of_months(landed_rows: DataFrame, year: int, months: list[int]) -> DataFrame:
    """The rows of some months of a year.

    An accepted file of a month ends in ``_YYMM.csv``; stating that on ``source_file``
    lets Parquet skip other months' row groups.
    """
    rows = landed_rows
    if "source_file" in landed_rows.columns:
        ends = [F.col("source_file").endswith(f"_{int(year) % 100:02d}{int(m):02d}.csv") for m in months]
        rows = rows.filter(reduce(or_, ends))
    return rows.filter((F.col("file_year") == F.lit(int(year))) & F.col("file_month").isin([int(m) for m in months]))


def _replace_partitions(rows: DataFrame, root: str) -> None:
    """Replace the months that ``rows`` belong to, and no others, in one job."""
    with open_partition_files(rows.sparkSession):
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_year", "file_month")
            .parquet(root)
        )


def refresh_month(landed_rows: DataFrame, root: str, year: int, month: int) -> None:
    """Replace the (year, month) partition only; repeating a refresh changes nothing."""
    rows = _rows_of_months(landed_rows, year, [month])
    _require_rows(rows, f"{year}-{month:02d}")
    _replace_partitions(rows, root)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed table with its partition columns as integers."""
    df = spark.read.option("basePath", root).parquet(root)
    return df.select(*RAW_COLUMNS, F.col("file_year").cast("int"), F.col("file_month").cast("int"))


def _recorded_files(spark: SparkSession, ledger: str) -> DataFrame:
    """Files that the ledger marks as landed; none when there is no ledger yet."""
    schema = "source_file STRING, file_year INT, file_month INT"
    if not result_exists(spark, ledger):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(ledger)


def pending_months(spark: SparkSession, landed_rows: DataFrame, ledger: str, year: int) -> list[int]:
    """Months of ``year`` with rows from a file that the ledger does not mark as landed."""
    files = landed_rows.select("source_file", "file_month").distinct()
    done = _recorded_files(spark, ledger).filter(F.col("file_year") == F.lit(int(year))).select("source_file", "file_month")
    left = files.join(done, ["source_file", "file_month"], "left_anti").select("file_month").distinct().collect()
    return sorted(m.file_month for m in left)


def load_year_resumably(
    spark: SparkSession,
    landed_rows: DataFrame,
    root: str,
    ledger: str,
    year: int,
    max_months: int | None = None,
    months_at_once: int = 4,
) -> list[int]:
    """Land year ``year`` a few months at a time, skipping months whose files the ledger all marks as landed.

    Each job replaces ``months_at_once`` months with dynamic partition overwrite, so
    that they are read and written side by side. A month that a crash left half-written
    (or written but not recorded) is replaced, never duplicated; so is a finished month
    for which another file has arrived. Files are recorded only after their job commits,
    so an interruption costs the months of one job at most.
    ``max_months`` bounds the work of one run. Returns the months landed now.
    """
    rows = landed_rows.filter(F.col("file_year") == F.lit(int(year)))
    checkpoint_root(spark)
    files = rows.select("source_file", F.col("file_year").cast("int"), F.col("file_month").cast("int")).distinct().checkpoint()
    pending = pending_months(spark, files, ledger, year)[:max_months]
    for k in range(0, len(pending), months_at_once):
        months = pending[k : k + months_at_once]
        _replace_partitions(_rows_of_months(rows, year, months), root)
        files.filter(F.col("file_month").isin(months)).write.mode("append").parquet(ledger)
    return pending
