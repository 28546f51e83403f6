"""Near copies among embeddings by randomised binary codes.

Vectors are rotated at random and reduced to the signs of their coordinates. A
stored factor makes the product of a code with another rotated vector an unbiased
estimate of the two vectors' cosine (Gao and Long, 2024), with an error that
shrinks with the dimension. Only pairs whose estimate comes within a confidence
bound of the threshold are computed exactly, in double precision.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from velotab.llm.cells import bucket_cells
from velotab.llm.components import connected_components
from velotab.llm.simhash import spanning_links
from velotab.sources.workspace import checkpoint_root

MIN_COSINE = 0.95
#: Share of the pairs right at the threshold that the search must be expected to find.
MIN_RECALL = 0.96
_LEAST_KEY_BITS, _BUCKET_ROWS = 12, 16
_DEVIATIONS = 5.0
_TILE = 1024


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & ~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0)


@lru_cache(maxsize=4)
def rotation(size: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same for each size and number."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    turned = q * np.sign(np.diag(r))
    turned.flags.writeable = False
    return turned


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first keeps extreme values finite."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def search_plan(rows: int, min_cosine: float, min_recall: float) -> tuple[int, int]:
    """The number of tables and of key bits for so many vectors.

    Keys grow with the logarithm of the rows, so that buckets keep their size. Two
    vectors agree on a sign bit with a chance that their angle gives, and tables are
    added until a pair at the threshold shares a bucket as often as asked.
    """
    bits = max(_LEAST_KEY_BITS, math.ceil(math.log2(max(1, rows) / _BUCKET_ROWS)))
    shared = (1 - math.acos(min(1.0, min_cosine)) / math.pi) ** bits
    return (math.ceil(math.log(1 - min_recall) / math.log(1 - shared)) if shared < 1 else 1), bits


def bucket_keys(units: np.ndarray, tables: int, key_bits: int) -> np.ndarray:
    """Each vector's key in every table: successive sign bits of its rotated forms."""
    size = units.shape[1]
    if not key_bits:
        return np.zeros((len(units), tables), dtype=np.int64)
    rounds = -(-tables * key_bits // size)
    signs = np.hstack([units @ rotation(size, 1 + k) > 0 for k in range(rounds)])[:, : tables * key_bits]
    return signs.reshape(len(units), tables, key_bits) @ (1 << np.arange(key_bits))


def close_pairs(units: np.ndarray, min_cosine: float):
    """Yield ``(i, j)`` index arrays, ``i < j``, of the vectors whose cosine reaches the threshold."""
    n, size = units.shape
    turned = units @ rotation(size, 0)
    codes = np.where(turned > 0, 1.0, -1.0) / np.sqrt(size)
    factor = (codes * turned).sum(axis=1)
    apart = np.sqrt(max(0.0, 1 - min_cosine**2))
    slack = _DEVIATIONS * apart * np.sqrt(np.maximum(0.0, 1 - factor**2)) / factor / np.sqrt(max(1, size - 1))
    for i in range(0, n, _TILE):
        for j in range(i, n, _TILE):
            estimate = codes[i : i + _TILE] @ turned[j : j + _TILE].T / factor[i : i + _TILE, None]
            a, b = np.nonzero(estimate >= min_cosine - slack[i : i + _TILE, None] - 1e-9)
            a, b = a + i, b + j
            a, b = a[a < b], b[a < b]
            for s in range(0, len(a), 100_000):
                x, y = a[s : s + 100_000], b[s : s + 100_000]
                near = np.einsum("ij,ij->i", units[x], units[y]) >= min_cosine
                yield x[near], y[near]


def _placed(tables: int, key_bits: int):
    def place(batches):
        for batch in batches:
            vectors = batch.column("vector")
            lengths = np.diff(vectors.offsets.to_numpy())
            flat, starts = vectors.flatten().to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()[:-1] - vectors.offsets[0].as_py()
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                given = flat[starts[rows, None] + np.arange(size)]
                keys = bucket_keys(unit_rows(given.astype(np.float64)), tables, key_bits)
                at = (int(size) << 40) + (np.arange(tables) << 32) + keys
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("first_id").take(pa.array(rows)),
                        batch.column("copies").take(pa.array(rows)),
                        pa.array([v.tobytes() for v in given], pa.binary()),
                        pa.array([k.astype("<i4").tobytes() for k in keys], pa.binary()),
                        pa.array(at.tolist(), pa.list_(pa.int64())),
                    ],
                    names=["first_id", "copies", "given", "keys", "buckets"],
                )

    return place


def _cell_links(min_cosine: float, number: str):
    """Per cell: links that join its near copies, and each vector's number of links first seen there."""

    def link(batches):
        for batch in batches:
            for bucket, low, high, members in zip(*(batch.column(c) for c in ("bucket", "low", "high", "members"))):
                rows = members.values
                given = np.frombuffer(b"".join(rows.field("given").to_pylist()), dtype=number).reshape(len(rows), -1)
                units = unit_rows(given.astype(np.float64))
                keys = np.frombuffer(b"".join(rows.field("keys").to_pylist()), dtype="<i4").reshape(len(rows), -1)
                ids, copies, tile = (rows.field(c).to_numpy() for c in ("first_id", "copies", "tile"))
                table, crossing = (bucket.as_py() >> 32) & 255, low.as_py() != high.as_py()
                counts, found = np.zeros(len(rows), dtype=np.int64), []
                for a, b in close_pairs(units, min_cosine):
                    new = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
                    if crossing:
                        new &= tile[a] != tile[b]
                    a, b = a[new], b[new]
                    np.add.at(counts, a, copies[b])
                    np.add.at(counts, b, copies[a])
                    found.append((a, b))
                moved, root = spanning_links(len(rows), found)
                linked = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids[moved], ids[linked]])), pa.array(np.concatenate([ids[root], ids[linked]])), pa.array(np.concatenate([np.zeros(len(moved), np.int64), counts[linked]]))],
                    names=["a", "b", "links"],
                )

    return link


def vector_groups(
    spark: SparkSession,
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector: str = "embedding",
    min_cosine: float = MIN_COSINE,
    min_recall: float = MIN_RECALL,
    tile_rows: int = 2048,
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` per vector; near copies share a component.

    Two vectors link when their cosine is at least ``min_cosine``. ``component_id``
    is the smallest id that links reach and ``kept`` marks its row. Pairs are
    sought among vectors that agree on some sign bits in one of several tables, which
    finds a share of ``min_recall`` of the pairs right at the threshold and nearly all
    closer ones; no pair below it links. With a ``min_recall`` of 1 all pairs are
    compared, in tiles, in a time that grows with the square of the table. Equal vectors
    collapse to one row first and always link. Rows with equal ids are vectors of their
    own, which one component takes in together. Vectors that are null, zero or hold null or
    non-finite components link with nothing, and neither do vectors of different
    sizes. Other columns are not read; an empty table gives an empty result.
    """
    checkpoint_root(spark)
    single = isinstance(vectors.schema[vector].dataType.elementType, FloatType)  # such vectors travel in half the bytes
    kind, number = ("array<float>", "float32") if single else ("array<double>", "float64")
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable(vector), F.col(vector).cast(kind)).alias("vector"))
    distinct = rows.where("vector is not null and id is not null").groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    tables, key_bits = (1, 0) if min_recall >= 1 else search_plan(distinct.count(), min_cosine, min_recall)
    coded = distinct.mapInArrow(_placed(tables, key_bits), "first_id bigint, copies bigint, given binary, keys binary, buckets array<bigint>")
    cells = bucket_cells(coded.select("first_id", "copies", "given", "keys", F.explode("buckets").alias("bucket")), ["first_id", "copies", "given", "keys"], tile_rows)
    found = cells.mapInArrow(_cell_links(min_cosine, number), "a bigint, b bigint, links bigint").checkpoint()
    groups = connected_components(spark, found.select("a", "b")).withColumnRenamed("node", "first_id")
    counts = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    known = distinct.join(groups, "first_id", "left").join(counts, "first_id", "left")
    known = known.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    joined = rows.join(known, "vector", "left")
    result = joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return result.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
