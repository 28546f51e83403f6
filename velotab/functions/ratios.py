"""Comparisons of a current value with a baseline; a zero or missing base gives null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def multiple(cur: str | Column, base: str | Column) -> Column:
    """``cur / base`` as a double, null when the base is null or zero."""
    return F.try_divide(_col(cur).cast("double"), _col(base).cast("double"))


def percent_change(cur: str | Column, base: str | Column) -> Column:
    """``(cur / base - 1) * 100``, null when the base is null or zero."""
    return (multiple(cur, base) - F.lit(1.0)) * F.lit(100.0)


def share_pct(part: str | Column, total: str | Column) -> Column:
    """``part / total * 100``, null when the total is null or zero."""
    return multiple(part, total) * F.lit(100.0)


def metres_to_km(metres: str | Column) -> Column:
    return _col(metres) / F.lit(1000.0)
