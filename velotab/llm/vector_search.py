"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector is cut into segments. By the Cauchy-Schwarz inequality two segments'
means and deviations bound their inner product from above. Coarse segments rule
out most candidates, finer ones most of the rest, and the survivors' products are
computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotab.sources.workspace import checkpoint_root

SEGMENTS = (4, 16)
BLOCK_QUERIES = 2048
BLOCK_CANDIDATES = 8192
BATCH_QUERIES = 16


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that the product of two rows bounds their inner product."""
    parts = [p for p in np.array_split(vectors, segments, axis=1) if p.shape[1]]
    scale = np.sqrt([p.shape[1] for p in parts])
    return np.hstack([np.stack([p.mean(axis=1) for p in parts], axis=1) * scale, np.stack([p.std(axis=1) for p in parts], axis=1) * scale])


def best_in_block(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """Yield ``(query row, ids, scores)`` of each query's ``k`` best other rows in a block of integer vectors.

    A few queries at a time share every product; a candidate stays while it may be among the best of any of them.
    """
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    lengths, longest = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1).max(initial=0.0)
    slack = 1e-9 * (1 + lengths * longest)
    # Doubles hold every sum of such products exactly up to 2**53, and multiply much faster than integers.
    exact = lengths.max(initial=0.0) * longest < 2**52
    queries, vectors = (np.trunc(x) if exact else x.astype(np.int64) for x in (queries, vectors))
    for start in range(0, len(queries), BATCH_QUERIES):
        batch = slice(start, start + BATCH_QUERIES)
        alive = np.arange(len(vectors))
        if len(alive) > k + 1:  # a query's own row may be one of them
            coarse = levels[0][0][batch] @ levels[0][1].T
            likely = vectors[np.argpartition(coarse, -k - 1, axis=1)[:, -k - 1 :]]
            least = (likely @ queries[batch, :, None]).min(axis=1) - slack[batch, None]
            alive = alive[(coarse >= least).any(axis=0)]
            del coarse, likely
            for of_queries, of_vectors in levels[1:]:
                alive = alive[(of_queries[batch] @ of_vectors[alive].T >= least).any(axis=0)]
        alive_rows, alive_ids = rows[alive], ids[alive]
        for query_row, scores in zip(query_rows[batch].tolist(), queries[batch] @ vectors[alive].T):
            best = np.arange(len(alive))
            if len(best) > k + 1:
                best = np.flatnonzero(scores >= np.partition(scores, -k - 1)[-k - 1])
            best = best[alive_rows[best] != query_row]
            best = best[np.lexsort((alive_ids[best], -scores[best]))[:k]]
            yield query_row, alive_ids[best], scores[best].astype(np.int64)


def _search(k: int):
    def search(block: pa.Table) -> pa.Table:
        asked = block.column("asked").to_numpy()
        ids, rows = (block.column(c).to_numpy() for c in ("id", "row"))
        vectors = block.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        names = dict(zip(rows[asked].tolist(), ids[asked].tolist()))
        best = best_in_block(vectors[asked], rows[asked], vectors[~asked], rows[~asked], ids[~asked], k)
        out = [(np.full(len(found), q), np.full(len(found), names[q]), found, scores) for q, found, scores in best]
        columns = map(np.concatenate, zip(*out)) if out else [np.empty(0, np.int64)] * 4
        return pa.table(dict(zip(("query_row", "query_id", "found_id", "score"), columns)))

    return search


def top_k(spark: SparkSession, vectors: DataFrame, is_query: str | Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, found_id, score)``: the ``k`` rows with the highest inner product for each row that ``is_query`` picks.

    ``vectors`` holds ``id`` and ``vector``, an array of whole numbers as doubles. A
    query's own row is no candidate, ties go to the smaller id, and only vectors of
    the same size meet. Rows with equal ids are rows of their own, as queries and as
    candidates. Null ids and null or empty vectors take no part. Every block of queries
    meets every block of candidates in a task of its own, so neither side is ever
    held whole. A table without rows or queries gives an empty result.
    """
    checkpoint_root(spark)
    picked = F.coalesce(F.expr(is_query) if isinstance(is_query, str) else is_query, F.lit(False))
    rows = vectors.where("id is not null and vector is not null and size(vector) > 0")
    rows = rows.select("id", "vector", F.size("vector").alias("width"), picked.alias("is_query"), F.monotonically_increasing_id().alias("row")).checkpoint()
    queries = rows.where("is_query")
    many = lambda df, size: 1 + df.count() // size
    across, down = many(rows, BLOCK_CANDIDATES), many(queries, BLOCK_QUERIES)
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["id", "row", "vector", "width"]
    candidates = rows.select(*columns, F.lit(False).alias("asked"), block(across).alias("right"), every(down).alias("down"))
    asked = queries.select(*columns, F.lit(True).alias("asked"), block(down).alias("down"), every(across).alias("right"))
    found = candidates.unionByName(asked).groupBy("width", "down", "right").applyInArrow(_search(k), "query_row bigint, query_id bigint, found_id bigint, score bigint")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "found_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "found_id", "score")
