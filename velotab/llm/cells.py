"""Bounded groups for comparing the rows that share a bucket.

A bucket may hold any share of all rows. Buckets of up to ``tile_rows`` rows
become one cell. Larger ones are cut into tiles, and each pair of tiles becomes
a cell, so every pair of rows still meets while no task holds more than two
tiles at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BROADCAST_BUCKETS = 100_000


def bucket_cells(rows: DataFrame, payload: list[str], tile_rows: int) -> DataFrame:
    """``bucket``, ``low`` and ``high`` tile and ``members`` (payload and ``tile``) of each cell.

    ``rows`` has a column ``bucket`` (bigint) beside the payload columns, whose
    first one decides a row's tile. Cells with a single row are left out. In a
    cell whose tiles differ only pairs across the two tiles are new.
    """
    large = rows.groupBy("bucket").count().where(F.col("count") > tile_rows)
    large = large.select("bucket", F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles")).checkpoint()
    found = large.count()
    if found:
        tiled = rows.join(F.broadcast(large) if found <= _BROADCAST_BUCKETS else large, "bucket", "left")
        tiled = tiled.withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        tiled = tiled.withColumn("tile", F.pmod(F.xxhash64(F.lit("tile"), payload[0]), F.col("tiles")).cast("int"))
        placed = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        placed = placed.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
    else:
        placed = rows.withColumns({"tile": F.lit(0), "low": F.lit(0), "high": F.lit(0)})
    cells = placed.groupBy("bucket", "low", "high").agg(F.collect_list(F.struct(*payload, "tile")).alias("members"))
    return cells.where(F.size("members") > 1)
