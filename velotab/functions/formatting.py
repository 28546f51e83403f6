"""Human-readable numbers for scorecards.

Rounding works on the exact binary value, half to even, so 0.125 shows as
``0.12`` and 2.675 as ``2.67``; ``format_number`` rounds that way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grouped_count(c: str | Column) -> Column:
    """A count with comma thousands separators: ``1,234,567``."""
    return F.format_number(_col(c).cast("double"), 0)


def fixed(c: str | Column, decimals: int) -> Column:
    """A number with a fixed number of decimals and no separators."""
    return F.regexp_replace(F.format_number(_col(c).cast("double"), decimals), ",", "")


def signed(c: str | Column, decimals: int) -> Column:
    """As :func:`fixed`, with ``+`` before positive values (negatives keep ``-``)."""
    c = _col(c)
    return F.concat(F.when(c > 0, F.lit("+")).otherwise(F.lit("")), fixed(c, decimals))


def with_suffix(text: Column, suffix: str) -> Column:
    """Append a unit suffix; null stays null."""
    return F.concat(text, F.lit(suffix))
