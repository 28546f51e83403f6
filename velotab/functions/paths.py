"""Rules that read only a delivered file's path.

Deliveries live in ``landing/<feed>/<year>/`` folders and name their period
with a ``_YYMM.csv`` suffix. A file is *accepted* when that period exists,
belongs to the folder's year and names a month 01-12. The same rule applies to
the file listing, to ``source_file`` of records and to legacy line files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_SUFFIX = r"_[0-9]{4}\.csv\z"

STATUS_OK = "ok"
STATUS_MISSING_PERIOD = "missing_period"
STATUS_WRONG_YEAR = "wrong_year"
STATUS_BAD_MONTH = "bad_month"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name_of(path: str | Column) -> Column:
    """The last ``/``-separated part of a path."""
    return F.substring_index(_col(path), "/", -1)


def folder_of(path: str | Column) -> Column:
    """Everything before the last ``/`` of a path ('' when there is none)."""
    path = _col(path)
    cut = F.length(path) - F.length(file_name_of(path)) - F.lit(1)
    return F.when(cut > 0, F.substring(path, F.lit(1), cut)).otherwise(F.lit(""))


def last_segment(path: str | Column) -> Column:
    """The last ``/``-separated part of a folder path."""
    return F.substring_index(_col(path), "/", -1)


def folder_year(folder: str | Column) -> Column:
    """The folder's last path segment as an integer, null when it is not one."""
    return last_segment(folder).try_cast("int")


def feed_of(path: str | Column) -> Column:
    """The feed, the second part of ``landing/<feed>/<year>/<file>``."""
    return F.split_part(_col(path), F.lit("/"), F.lit(2))


def is_csv(file_name: str | Column) -> Column:
    return _col(file_name).endswith(".csv")


def _period_tail(file_name: Column) -> Column:
    """The last 9 characters of a file name, where a ``_YYMM.csv`` suffix sits."""
    return F.substring(file_name, -9, 9)


def period_status(file_name: str | Column, year: str | Column) -> Column:
    """Acceptance status of a file name within a folder year.

    Checked in order: ``missing_period`` without a ``_YYMM.csv`` suffix,
    ``wrong_year`` when YY is not the folder year's last two digits,
    ``bad_month`` when MM is outside 01-12, else ``ok``.
    """
    file_name, year = _col(file_name), _col(year)
    tail = _period_tail(file_name)
    yy = F.substring(tail, 2, 2)
    mm = F.substring(tail, 4, 2).try_cast("int")
    year_digits = F.lpad((year % 100).cast("string"), 2, "0")
    return (
        F.when(~tail.rlike(PERIOD_SUFFIX), F.lit(STATUS_MISSING_PERIOD))
        .when(year.isNull() | (yy != year_digits), F.lit(STATUS_WRONG_YEAR))
        .when(~mm.between(1, 12), F.lit(STATUS_BAD_MONTH))
        .otherwise(F.lit(STATUS_OK))
    )


def suffix_month(file_name: str | Column) -> Column:
    """The MM of the ``_YYMM.csv`` suffix as an integer (null without a suffix)."""
    tail = _period_tail(_col(file_name))
    return F.when(tail.rlike(PERIOD_SUFFIX), F.substring(tail, 4, 2).try_cast("int"))


def path_year(path: str | Column) -> Column:
    """The year of the folder holding a file: the path's second-to-last part."""
    path = _col(path)
    return F.when(
        F.instr(path, "/") > 0, F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    ).try_cast("int")


def path_status(path: str | Column) -> Column:
    """Acceptance status of a full path, for files that must also end in ``.csv``."""
    path = _col(path)
    return period_status(file_name_of(path), path_year(path))


# One pattern for the whole acceptance rule: an integer folder year whose last two
# digits (zero-padded) are YY, then a file name ending in _YYMM.csv with MM 01-12.
ACCEPTED_TAIL = r"^(?:[0-9]*([0-9]{2})|([0-9]))/[^/]*_(?:\1|0\2)(?:0[1-9]|1[0-2])\.csv\z"


def is_accepted_path(path: str | Column) -> Column:
    """True when the path's file is accepted (never null).

    Equivalent to ``path_status(path) == 'ok'``, as one anchored regular
    expression over the last two path parts (folder year and file name), so
    the per-record cost stays low on long, non-ASCII paths.
    """
    tail = F.substring_index(_col(path), "/", -2)
    return F.coalesce(tail.rlike(ACCEPTED_TAIL), F.lit(False))


def status_accepts(path: str | Column) -> Column:
    return F.coalesce(path_status(path) == F.lit(STATUS_OK), F.lit(False))


def in_year_folder(path: str | Column, year: int) -> Column:
    """True when the path's folder ends with ``/<year>``."""
    return F.coalesce(folder_of(path).endswith(f"/{int(year)}"), F.lit(False))


def canonical_name(year: str | Column, month_no: str | Column, prefix: str = "trips") -> Column:
    """``<prefix>_YYYY_MM.csv`` for an accepted file."""
    return F.format_string(f"{prefix}_%04d_%02d.csv", _col(year), _col(month_no))


def listed_path(store_root: str | None = None, reported: str = "_metadata.file_path") -> Column:
    """A read file's path as the store lists it, relative to ``store_root`` when given.

    Reported paths are percent-encoded; a plus sign in them is a plus sign.
    """
    plain = F.regexp_replace(F.col(reported), r"^file:(//)?", "")
    path = F.url_decode(F.replace(plain, F.lit("+"), F.lit("%2B")))
    if not store_root:
        return path
    root = store_root.rstrip("/") + "/"
    root = root if root.startswith("/") or "://" in root else "/" + root
    return F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)


def glob_to_regex(pattern: str) -> str:
    """A path glob (``*`` and ``?`` stay within one path part) as an anchored regex."""
    out = ["^"]
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch in ".^$+{}[]()|\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    out.append("\\z")
    return "".join(out)
