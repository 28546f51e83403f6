"""Token files as wavelet matrices: one compressed file answers access, count and search.

A shard holds the ids of consecutive documents as bit planes. Each plane keeps
the ids in the order that the higher bits left them in, so the ids, the number
of times one occurs and the places where it does all come from the same bits.
Shards are rows of a Parquet folder, which any store that Spark reaches can hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotab.llm.corpus import whole_text
from velotab.llm.tokens import END_ID, share_tokenizer, worker_encoder

SHARD_TOKENS = 4_000_000
_BLOCK_BYTES = 64
_SHARD = "shard bigint, first_doc bigint, n_tokens bigint, zeros array<bigint>, planes array<binary>, ranks array<binary>, doc_ids binary, doc_ends binary"


class WaveletMatrix:
    """Succinct sequence of unsigned integers.

    ``planes`` run from the highest bit to the lowest; ``zeros`` counts each
    plane's zero bits and ``ranks`` the one bits before each 64-byte block.
    """

    def __init__(self, n: int, zeros: list[int], planes: list[np.ndarray], ranks: list[np.ndarray]):
        self.n, self.zeros, self.planes, self.ranks = n, zeros, planes, ranks

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(values.max()).bit_length()) if len(values) else 1
        now = values.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for level in range(bits - 1, -1, -1):
            ones = now & now.dtype.type(1 << level) != 0
            plane = np.packbits(ones, bitorder="little")
            blocks = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), _BLOCK_BYTES), dtype=np.uint32) if len(plane) else np.empty(0, np.uint32)
            planes.append(plane)
            ranks.append(np.append(np.uint32(0), np.cumsum(blocks, dtype=np.uint32)))
            now = np.concatenate([now.take(np.flatnonzero(~ones)), now.take(np.flatnonzero(ones))])  # faster than masks
            zeros.append(len(now) - int(ranks[-1][-1]))
        return cls(len(values), zeros, planes, ranks)

    def _ones(self, level: int, i: int) -> int:
        """One bits of a plane before position ``i``."""
        block, byte = i // (8 * _BLOCK_BYTES), i // 8
        count = int(self.ranks[level][block]) + int(np.bitwise_count(self.planes[level][block * _BLOCK_BYTES : byte]).sum())
        return count + (int(self.planes[level][byte]) & ((1 << i % 8) - 1)).bit_count() if i % 8 else count

    def _place(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th bit (from 0) of that value in a plane."""
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def _bits(self, value: int) -> list[int]:
        return [(value >> level) & 1 for level in range(len(self.planes) - 1, -1, -1)]

    def access(self, i: int) -> int:
        """The value at position ``i``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit, ones = (int(plane[i // 8]) >> i % 8) & 1, self._ones(level, i)
            value = 2 * value + bit
            i = self.zeros[level] + ones if bit else i - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        for level, bit in enumerate(self._bits(value)):
            a, b = self._ones(level, start), self._ones(level, end)
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if bit else (start - a, end - b)
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """How often a value occurs before position ``end``."""
        if value < 0 or value >> len(self.planes):
            return 0
        start, stop = self._range(value, self.n if end is None else end)
        return stop - start

    def select(self, value: int, k: int) -> int:
        """Position of the ``k``-th occurrence (from 0) of a value; ``IndexError`` if there are fewer."""
        if not 0 <= k < self.rank(value):
            raise IndexError(k)
        at = self._range(value, self.n)[0] + k
        for level, bit in reversed(list(enumerate(self._bits(value)))):
            at = self._place(level, bit, at - self.zeros[level] if bit else at)
        return at

    def values(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane upwards."""
        now = np.zeros(self.n, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            before = np.empty_like(now)
            before[~ones], before[ones] = now[: self.zeros[level]], now[self.zeros[level] :]
            now = before | (ones.astype(now.dtype) << now.dtype.type(len(self.planes) - 1 - level))
        return now


def _shard_row(shard: int, docs: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(x for _, x in docs), dtype="<u4")
    matrix = WaveletMatrix.build(ids)
    ends = np.cumsum([len(x) // 4 for _, x in docs], dtype="<i8")
    missing = np.iinfo(np.int64).min
    row = {
        "shard": shard,
        "first_doc": docs[0][0],
        "n_tokens": matrix.n,
        "zeros": matrix.zeros,
        "planes": [p.tobytes() for p in matrix.planes],
        "ranks": [r.tobytes() for r in matrix.ranks],
        "doc_ids": np.array([missing if d is None else d for d, _ in docs], dtype="<i8").tobytes(),
        "doc_ends": ends.tobytes(),
    }
    schema = pa.schema([("shard", pa.int64()), ("first_doc", pa.int64()), ("n_tokens", pa.int64()), ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary())), ("doc_ids", pa.binary()), ("doc_ends", pa.binary())])
    return pa.RecordBatch.from_pylist([row], schema=schema)


def write_token_shards(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_path: str | None = None, shard_tokens: int = SHARD_TOKENS) -> None:
    """Tokenise whole texts and write them, in ascending id order, as wavelet shards to a new folder.

    Each document ends with the end id, so a null or empty text has one token. A
    document never spans two shards. Rows with equal ids stay side by side in no
    set order; null ids come first. An empty table writes no shards.
    """
    shared = share_tokenizer(spark, tokenizer_path)
    end = np.array([END_ID], dtype="<u4").tobytes()

    def build(batches):
        encoder, held, size = worker_encoder(shared), [], 0
        shard = TaskContext.get().partitionId() << 32  # partitions are in id order
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                held.append((doc_id, ids + end))
                size += len(ids) // 4 + 1
                if size >= shard_tokens:
                    yield _shard_row(shard, held)
                    shard, held, size = shard + 1, [], 0
        if held:
            yield _shard_row(shard, held)

    ordered = docs.select("doc_id", whole_text().alias("raw")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(build, _SHARD).write.option("compression", "zstd").parquet(folder)


def open_shard(row) -> WaveletMatrix:
    """The wavelet matrix of one row of a shard folder."""
    planes = [np.frombuffer(p, dtype=np.uint8) for p in row["planes"]]
    return WaveletMatrix(row["n_tokens"], list(row["zeros"]), planes, [np.frombuffer(r, dtype="<u4") for r in row["ranks"]])


def count_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """``(first_doc, occurrences)`` of a token id in each shard, without decoding the shards."""

    def count(batches):
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("first_doc"), pa.array([open_shard(r).rank(token) for r in rows], pa.int64())], names=["first_doc", "occurrences"])

    return spark.read.schema(_SHARD).parquet(folder).mapInArrow(count, "first_doc bigint, occurrences bigint")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in a shard folder.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers. Only the sizes of the shards are summed in one
    place and broadcast, one row for some millions of tokens; the shards stay where
    they are read.
    """

    def decode(batches):
        missing = np.iinfo(np.int64).min
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                raw = open_shard(row).values().astype("<u4").tobytes()
                ends = np.frombuffer(row["doc_ends"], dtype="<i8")
                starts = np.append(0, ends[:-1])
                ids = [None if d == missing else d for d in np.frombuffer(row["doc_ids"], dtype="<i8").tolist()]
                parts = [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array(ids, pa.int64()), pa.array(starts + row["before"]), pa.array(ends - starts), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    shards = spark.read.schema(_SHARD).parquet(folder)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("shard", "n_tokens").select("shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return shards.join(F.broadcast(before), "shard").mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
