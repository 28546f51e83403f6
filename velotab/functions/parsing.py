"""Typed views of the raw text columns.

Deliveries are dirty: times come with slashes, missing seconds or impossible
days, and measures carry thousands separators, ``NaN`` or ``n/a``. Every parser
here returns null for text it does not accept and never raises, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a start time: yyyy-MM-dd HH:mm:ss, 19 characters.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A decimal number with optional sign, fraction and exponent, allowing
# surrounding white space (the characters Spark's cast trims as well).
NUMBER_SHAPE = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

_INFINITY = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp, else null.

    The shape is checked first, so looser text such as a leading space or a
    missing seconds field is refused; the cast then refuses impossible calendar
    values such as day 32 or hour 24. ``timestamp_ntz`` keeps the wall clock,
    so the session time zone and daylight saving never move the value.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def parse_measure(c: str | Column) -> Column:
    """A measure as a finite double, else null (``'1e3'`` gives 1000, ``' 5 '`` gives 5).

    The shape test is a match-only regular expression and the value comes from
    Spark's own cast. Only text with an exponent, or absurdly long text, can
    overflow to infinity, so only that text pays for the finiteness check.
    """
    c = _col(c)
    value = c.try_cast("double")
    plain = (F.instr(c, "e") == 0) & (F.instr(c, "E") == 0) & (F.length(c) < 300)
    finite = F.when(F.abs(value) < F.lit(_INFINITY), value)
    return F.when(c.rlike(NUMBER_SHAPE), F.when(plain, value).otherwise(finite))


def strip_white_space(c: str | Column) -> Column:
    """Text with white space removed at both ends (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
