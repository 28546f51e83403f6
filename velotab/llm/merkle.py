"""A Merkle tree over a dataset: one digest for all rows, and a proof for each row.

Every group of rows, such as a source, has a tree of its own; the groups' roots are
the leaves of a last tree, whose root stands for the dataset. Up to 16 neighbours
share a parent. A block of 256 neighbours keeps each of its levels as one string
of hexadecimal digests, so parents are digests of substrings of a fixed width, and
what lies left and right of a node in such a substring are its siblings. The blocks'
roots are grouped into blocks again until one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotab.sources.workspace import checkpoint_root

ARITY, _BLOCK_LEVELS = 16, 2
BLOCK = ARITY**_BLOCK_LEVELS
_DIGITS = 64  # of a digest
_BROADCAST_ROWS = 100_000
_PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it; ``-`` stands for null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to; it equals the dataset's root only for the very row that was proved."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings on a path as one string, level by level from the leaf, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= _BROADCAST_ROWS else df


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``position`` in their tree, in the given order, and the tree's number ``n`` of nodes.

    The rows are ranged over tasks, so a tree of any size is spread over many of
    them; only the sizes of each task's part of a tree are summed per tree.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = ranged.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)).checkpoint()
    parts = ranged.groupBy(F.col("tree").alias("_tree"), F.col("part").alias("_part")).agg(F.count("*").alias("here"), F.min("at").alias("first"))
    tree = Window.partitionBy("_tree")
    before = F.sum("here").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("here")
    parts = parts.select("_tree", "_part", (before - F.col("first")).alias("shift"), F.sum("here").over(tree).alias("n")).checkpoint()
    joined = ranged.join(_small(parts), F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part")))
    return joined.withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "_tree", "_part", "shift")


def _parents(level: Column) -> Column:
    """The level above one: digests of its substrings of ``ARITY`` digests, the last one maybe shorter."""
    width = ARITY * _DIGITS
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda k: F.sha2(F.substring(level, k * width + 1, F.lit(width)), 256)), "").cast("binary")


def _flanks(level: Column, index: Column) -> Column:
    """The siblings left and right of the node at an index of a level."""
    within = index % ARITY
    left = F.substring(level, (index - within) * _DIGITS + 1, within * _DIGITS)
    right = F.substring(level, (index + 1) * _DIGITS + 1, (ARITY - 1 - within) * _DIGITS)
    return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))


def _proved(nodes: DataFrame) -> DataFrame:
    """``(tree, position, node, row, path, top)`` of nodes ``(tree, n, position, node, row)``: the path to their tree's root, ``top``."""
    member = F.struct("position", "node", "row")
    blocks = nodes.groupBy("tree", "n", F.floor(F.col("position") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(member)).alias("members"))
    height = F.lit(0)
    for k in range(_BLOCK_LEVELS):
        height = height + (F.col("n") > ARITY**k).cast("int")
    steps = F.slice(F.array(*map(F.lit, range(_BLOCK_LEVELS))), F.lit(1), height)
    lowest = F.array(F.array_join("members.node", "").cast("binary"))
    levels = F.aggregate(steps, lowest, lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))
    blocks = blocks.withColumn("levels", levels).withColumn("block_root", F.element_at("levels", -1).cast("string")).checkpoint()
    higher = blocks.where(F.col("n") > BLOCK)
    if higher.isEmpty():
        blocks = blocks.withColumns({"above": F.array().cast(_PATH), "top": F.col("block_root")})
    else:
        roots = higher.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("position"), F.col("block_root").alias("node"), F.lit(None).cast("int").alias("row"))
        upper = _proved(roots).select(F.col("tree").alias("_tree"), F.col("position").alias("_block"), F.col("path").alias("_path"), "top")
        blocks = blocks.join(upper, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")), "left")
        blocks = blocks.withColumns({"above": F.coalesce("_path", F.array().cast(_PATH)), "top": F.coalesce("top", "block_root")})
    run, inside = F.col("run"), F.slice("levels", F.lit(2), F.greatest(F.size("levels") - 2, F.lit(0)))
    inner = F.transform(inside, lambda level, k: _flanks(level, F.floor(run / F.pow(F.lit(ARITY), k)).cast("int"))).cast(_PATH)
    runs = blocks.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.size("members") - 1) / ARITY).cast("int"))).alias("run"))
    width = ARITY * _DIGITS
    runs = runs.select(
        "tree",
        "top",
        F.concat(inner, "above").alias("above"),
        F.when(F.size("levels") > 1, F.substring(F.element_at("levels", 1), run * width + 1, F.lit(width)).cast("string")).alias("digests"),
        F.posexplode(F.slice("members", run * ARITY + 1, F.lit(ARITY))).alias("index", "member"),
    )
    own = F.when(F.col("digests").isNull(), F.array().cast(_PATH)).otherwise(F.array(_flanks(F.col("digests"), F.col("index"))).cast(_PATH))
    return runs.select("tree", "member.*", F.concat(own, "above").alias("path"), "top")


def prove_rows(spark: SparkSession, leaves: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path`` of every row.

    ``leaf`` holds the rows' digests. A group's rows are taken in the order of
    ``order`` (nulls first, equal ones by digest), the groups in the order of their
    names (null first, as bytes). Every 16 consecutive nodes, the last ones maybe
    fewer, become the digest of their joined digests, until one node is left: the
    group's ``subroot``. The subroots give the ``root`` in the same way. ``path``
    holds the siblings on the way from the leaf to the root, as ``folded_root``
    takes them. Other columns are kept, unless they are named like the new ones.
    An empty table gives an empty result.
    """
    checkpoint_root(spark)
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    nodes = leaves.select(F.col(group).alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("node"), F.struct(*kept).alias("row")).checkpoint()
    proved = _proved(_numbered(nodes, ["key", "node"]).drop("key"))
    groups = proved.select("tree", F.col("top").alias("node")).where("position = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("row"), "node").checkpoint()
    above = _proved(_numbered(groups, ["row"])).select(F.col("row").alias("_group"), F.col("path").alias("_above"), F.col("top").alias("root")).checkpoint()
    joined = proved.join(_small(above), F.col("tree").eqNullSafe(F.col("_group")))
    return joined.select("row.*", F.col("top").alias("subroot"), "root", F.concat("path", "_above").alias("path"))


def manifest(proved: DataFrame, group: str = "source") -> DataFrame:
    """``(group, n_rows, subroot, root)``: what to publish with a dataset, and to compare with another version's."""
    return proved.groupBy(group, "subroot", "root").agg(F.count("*").alias("n_rows")).select(group, "n_rows", "subroot", "root")
