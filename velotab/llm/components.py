"""Connected components of a link table, computed by joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotab.sources.workspace import checkpoint_root


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).collect()[0])


def _to_smallest(links: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest node among them and itself."""
    if keep_larger_only:
        around = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    else:
        around = links.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    smallest = around.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("m"))
    joined = around.join(smallest, "u")
    if keep_larger_only:
        tied = joined.where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    else:
        tied = joined.select(F.inline(F.array(F.struct(F.col("v").alias("hi"), F.col("m").alias("lo")), F.struct(F.col("u").alias("hi"), F.col("m").alias("lo")))))
    return tied.where("hi <> lo").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node but the smallest of each component.

    ``links`` holds two integer columns ``a`` and ``b``; repeats, self-links and
    both directions are fine. ``component`` is the smallest node that can be
    reached. Alternating star steps (Kiveris et al., 2014) halve long chains, so
    the number of rounds grows with the logarithm of the longest chain. Each
    round is kept in the checkpoint folder; no node list reaches the driver.
    """
    checkpoint_root(spark)
    current = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct().checkpoint()
    before = _signature(current)
    while before[0]:
        current = _to_smallest(_to_smallest(current, True), False).checkpoint()
        after = _signature(current)
        if after == before:
            break
        before = after
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
