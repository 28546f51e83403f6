"""Grouping keys derived from times, measures and file periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bucket edges in minutes and the label of each bucket; the last label
# takes everything at or above the last edge. Lower edges are inclusive.
DURATION_EDGES = (5, 10, 20, 30, 60)
DURATION_LABELS = (
    "00_0_5min",
    "01_5_10min",
    "02_10_20min",
    "03_20_30min",
    "04_30_60min",
    "05_60min_over",
)

# Upper bucket edges in metres and their labels, by the same rule.
DISTANCE_EDGES = (500, 1000, 2000, 5000)
DISTANCE_LABELS = (
    "00_0_500m",
    "01_500_1000m",
    "02_1000_2000m",
    "03_2000_5000m",
    "04_5000m_over",
)

# Months of each season within one calendar year, in reporting order.
SEASON_MONTHS = {
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "fall": (9, 10, 11),
    "winter": (1, 2, 12),
}
SEASON_ORDER = tuple(SEASON_MONTHS)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(ts: str | Column) -> Column:
    """``yyyy-MM`` of a timestamp, built from its calendar fields."""
    ts = _col(ts)
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def month_key(ts: str | Column) -> Column:
    """``year * 100 + month`` of a timestamp: a cheap grouping key for months.

    Aggregations group on this integer and format the ``yyyy-MM`` label only on
    their (few) output rows with :func:`label_of_month_key`.
    """
    ts = _col(ts)
    return F.year(ts) * 100 + F.month(ts)


def label_of_month_key(key: str | Column) -> Column:
    """``yyyy-MM`` of a :func:`month_key`."""
    key = _col(key)
    return F.format_string("%04d-%02d", F.floor(key / 100).cast("int"), (key % 100).cast("int"))


def month_label_of(year: str | Column, month_no: str | Column) -> Column:
    """``YYYY-MM`` from a year and a month number."""
    return F.format_string("%04d-%02d", _col(year), _col(month_no))


def month_no_of_label(label: str | Column) -> Column:
    """Month number 1-12 of a ``yyyy-MM`` label."""
    return F.substring(_col(label), 6, 2).try_cast("int")


def wall_clock_hour(ts: str | Column) -> Column:
    """Hour 0-23 of a zone-less timestamp."""
    return F.hour(_col(ts))


def iso_weekday(ts: str | Column) -> Column:
    """ISO day of the week of a timestamp's date: 1 = Monday ... 7 = Sunday."""
    return F.weekday(F.to_date(_col(ts))) + 1


def bucket_label(value: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first bucket whose upper edge the value is below.

    ``labels`` has one more entry than ``edges``; the last one takes values at
    or above the last edge. Null values get a null label.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have exactly one entry more than edges")
    value = _col(value)
    expr = F.when(value < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(value < F.lit(edge), F.lit(label))
    return expr.when(value.isNotNull(), F.lit(labels[-1]))


def duration_group(minutes: str | Column) -> Column:
    return bucket_label(minutes, DURATION_EDGES, DURATION_LABELS)


def distance_group(metres: str | Column) -> Column:
    return bucket_label(metres, DISTANCE_EDGES, DISTANCE_LABELS)


def season_of_month(month_no: str | Column) -> Column:
    """Season of a month number (1, 2 and 12 of the same year are winter)."""
    month_no = _col(month_no)
    expr = None
    for season, months in SEASON_MONTHS.items():
        cond = month_no.isin(list(months))
        expr = F.when(cond, F.lit(season)) if expr is None else expr.when(cond, F.lit(season))
    return expr


def category_rank(c: str | Column, order: Sequence[str]) -> Column:
    """Position of a value in a declared order (1-based, 0 when absent), for sorting."""
    return F.array_position(F.array(*[F.lit(v) for v in order]), _col(c))
