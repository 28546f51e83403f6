"""Digests that stand for whole records in shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of several text columns. Each value is written with its length and a
    null as a mark of its own, so different records never share the hashed text."""
    values = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*values), 256))
