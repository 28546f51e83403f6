"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotab.llm.cells import bucket_cells
from velotab.llm.components import connected_components
from velotab.llm.corpus import whole_text
from velotab.sources.workspace import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_BITS = 64
_HASHES_AT_ONCE = 65_536


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: each bit is the majority over the hashes of its word shingles.

    A-Z count as a-z; words end at ASCII white space; repeated shingles count
    each time. A text shorter than a shingle is one shingle, one without words
    gives zero, and a tie gives a zero bit.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), _SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(_BITS, dtype=np.int64)
    for i in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[i : i + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: str = "text", shingle_words: int = SHINGLE_WORDS):
    """The fingerprint of a text column as a bigint with the same 64 bits."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return simhash.asNondeterministic()(whole_text(text))


def _bucket_masks(max_bits: int) -> list[int]:
    """Masks of which two fingerprints within ``max_bits`` always agree on one.

    The bits are cut into ``max_bits + 2`` blocks. Differing bits touch at most
    ``max_bits`` of them, so at least two whole blocks agree.
    """
    edges = np.linspace(0, _BITS, max_bits + 3).astype(int).tolist()
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << _BITS) if mask >> (_BITS - 1) else mask


def close_pairs(codes: np.ndarray, max_bits: int, tile_rows: int = 512):
    """Yield ``(i, j)`` index arrays of the codes that differ in at most ``max_bits`` bits.

    The codes are sorted by population count and cut into tiles. Two tiles whose
    counts differ by more than the radius hold no pair and are skipped; the others
    are compared whole by exclusive-or and bit counts.
    """
    weights = np.bitwise_count(codes)
    order = np.argsort(weights, kind="stable")
    codes, weights = codes[order], weights[order].astype(int)
    for i in range(0, len(codes), tile_rows):
        last = weights[min(i + tile_rows, len(codes)) - 1]
        for j in range(i, len(codes), tile_rows):
            if weights[j] - last > max_bits:
                break
            differing = np.bitwise_count(codes[i : i + tile_rows, None] ^ codes[None, j : j + tile_rows])
            a, b = np.nonzero(differing <= max_bits)
            a, b = a + i, b + j
            yield order[a[a < b]], order[b[a < b]]


def spanning_links(n: int, pairs) -> tuple[np.ndarray, np.ndarray]:
    """Each of ``n`` nodes with the smallest node that the pairs connect it to, where they differ."""
    root = np.arange(n)
    for a, b in pairs:
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            if not apart.any():
                break
            np.minimum.at(root, high[apart], low[apart])
            while True:
                jumped = root[root]
                if (jumped == root).all():
                    break
                root = jumped
            a, b = a[apart], b[apart]
    moved = np.flatnonzero(root != np.arange(n))
    return moved, root[moved]


def _cell_links(max_bits: int):
    def link(batches):
        for batch in batches:
            members = batch.column("members")
            bounds = members.offsets.to_numpy() - members.offsets[0].as_py()
            rows = members.flatten()
            codes = rows.field("code").to_numpy().view(np.uint64)
            first = rows.field("first_id").to_numpy()
            out_a, out_b = [], []
            for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if e - s == 2:  # the most frequent cell
                    if (int(codes[s]) ^ int(codes[s + 1])).bit_count() <= max_bits:
                        out_a.append(first[s : s + 1])
                        out_b.append(first[s + 1 : e])
                    continue
                a, b = spanning_links(e - s, close_pairs(codes[s:e], max_bits))
                out_a.append(first[s:e][a])
                out_b.append(first[s:e][b])
            if out_a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out_a)), pa.array(np.concatenate(out_b))], names=["a", "b"])

    return link


def simhash_groups(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    tile_rows: int = 8192,
) -> DataFrame:
    """``(id, fingerprint, component_id)`` per document; near copies share a component.

    Fingerprints link when they differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach, the document itself
    included. ``fingerprint`` is a bigint. Other columns of ``docs`` are not read.
    Equal fingerprints collapse to their smallest id before anything is
    compared, so thousands of copies cost one row. A null id is kept, with the
    component of its fingerprint (null if no other id has it). Empty tables give
    empty results.
    """
    checkpoint_root(spark)
    codes = docs.select(F.col(id_col), fingerprint_column(text, shingle_words).alias("code")).checkpoint()
    first = codes.groupBy("code").agg(F.min(id_col).alias("first_id")).where("first_id is not null")
    keys = [F.xxhash64(F.lit(k), F.col("code").bitwiseAND(F.lit(_signed(m)))) for k, m in enumerate(_bucket_masks(max_bits))]
    placed = first.select("code", "first_id", F.explode(F.array(*keys)).alias("bucket"))
    links = bucket_cells(placed, ["code", "first_id"], tile_rows).select("members").mapInArrow(_cell_links(max_bits), "a bigint, b bigint")
    groups = connected_components(spark, links).withColumnRenamed("node", "first_id")
    by_code = first.join(groups, "first_id", "left").select("code", F.coalesce("component", "first_id").alias("component_id"))
    return codes.join(by_code, "code", "left").select(id_col, F.col("code").alias("fingerprint"), "component_id")
