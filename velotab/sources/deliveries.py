"""Delivered UTF-8 CSV files as raw string records.

A delivery is read with a fixed, positional 17-column schema: no type
inference, and a file with any other number of columns is refused rather than
padded or truncated. Records keep the path of the file that held them in
``source_file``, relative to the store root, so path rules (period suffix,
folder year, feed) apply to records and listings alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotab.functions.paths import glob_to_regex, listed_path
from velotab.schema import SOURCE_FILE, TRIP_COLUMNS

# CSV reader options of the deliveries: header line, '"' quotes doubled inside fields.
DELIVERY_CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "mode": "PERMISSIVE",
}

_MISFIT = "_misfit_record"


class DeliverySchemaError(ValueError):
    """A delivery does not have exactly the 17 expected data columns."""


def year_pattern(year: int, root: str = "landing") -> str:
    """Path pattern selecting one year's files of every feed."""
    return f"{root}/*/{int(year)}/*.csv"


def bind_trip_schema(df: DataFrame) -> DataFrame:
    """Rename the data columns by position, refusing any count other than 17.

    A ``source_file`` column, when present, is kept after the data columns.
    """
    data_cols = [c for c in df.columns if c != SOURCE_FILE]
    if len(data_cols) != len(TRIP_COLUMNS):
        raise DeliverySchemaError(
            f"expected {len(TRIP_COLUMNS)} data columns, found {len(data_cols)}: {data_cols}"
        )
    renamed = [F.col(f"`{old}`").alias(new) for old, new in zip(data_cols, TRIP_COLUMNS)]
    extra = [F.col(SOURCE_FILE)] if SOURCE_FILE in df.columns else []
    return df.select(*renamed, *extra)


def select_delivered(records: DataFrame, pattern: str) -> DataFrame:
    """Records whose ``source_file`` matches a path pattern, as a glob reader would see them.

    ``*`` and ``?`` match within one path part, so ``landing/*/2025/*.csv``
    selects every feed's 2025 folder and nothing below it.
    """
    return records.filter(F.col(SOURCE_FILE).rlike(glob_to_regex(pattern)))


def scan_year_records(records: DataFrame, year: int, root: str = "landing") -> DataFrame:
    """One year's delivered records under the fixed schema, stray files included."""
    selected = select_delivered(records, year_pattern(year, root))
    return bind_trip_schema(selected)


def scan_trip_csv(spark: SparkSession, pattern: str, store_root: str | None = None) -> DataFrame:
    """Read delivered CSV files as 17 strings plus ``source_file``, whatever their headers say.

    Columns count by position. A record with more or fewer of them stops the read
    with its file's name, so nothing is cut off or filled up.

    ``pattern`` is a path or glob. ``source_file`` is the file's path relative
    to ``store_root`` when given (for example ``landing/zone1/2025/x_2501.csv``).
    """
    schema = ", ".join(f"`{c}` string" for c in (*TRIP_COLUMNS, _MISFIT))
    read = spark.read.options(**DELIVERY_CSV_OPTIONS).options(columnNameOfCorruptRecord=_MISFIT, columnPruning="false").schema(schema).csv(pattern)
    rows = read.select("*", listed_path(store_root).alias(SOURCE_FILE))
    problem = F.concat(F.lit(f"a record without exactly {len(TRIP_COLUMNS)} columns in "), F.col(SOURCE_FILE), F.lit(", which starts with "), F.coalesce(TRIP_COLUMNS[0], F.lit("nothing")))
    fits = F.when(F.col(_MISFIT).isNotNull(), F.raise_error(problem).cast("boolean")).otherwise(F.lit(True))
    return rows.where(fits).drop(_MISFIT)
