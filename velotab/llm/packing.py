"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotab.llm.corpus import whole_text
from velotab.llm.tokens import END_ID, share_tokenizer, worker_encoder

SEQUENCE_TOKENS = 2048
GROUP_TOKENS = 8_000_000
_PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def first_fit_decreasing(lengths: list[int], capacity: int, owners: list | None = None) -> list[int]:
    """The bin of each piece: longest first, each into the first bin with room.

    The free room of all bins lies in the leaves of a tournament tree whose
    inner nodes hold the larger of their children, so the first bin with room is
    found in as many steps as the tree is deep. Pieces with the same owner, other
    than None, go to different bins, unless there are more of them than full bins
    would hold all pieces.
    """
    leaves = 1
    while leaves < max(1, len(lengths)):
        leaves *= 2
    room = [capacity] * (2 * leaves)
    bins, used, least = [0] * len(lengths), {}, -(-sum(lengths) // capacity)
    counts = Counter(owners or ())
    for piece in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        need, node, owner = lengths[piece], 1, owners[piece] if owners else None
        apart = owner is not None and 1 < counts[owner] <= least
        if apart and owner in used:
            node = leaves + used[owner]
            while node % 2 or room[node + 1] < need:  # up to where bins further right have room
                node //= 2
            node += 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[piece] = node - leaves
        if apart:
            used[owner] = bins[piece]
        room[node] -= need
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins


class _Group:
    """Pieces of one randomised group of documents, packed when the group is full."""

    def __init__(self, capacity: int):
        self.capacity, self.tokens, self.pieces = capacity, 0, []

    def add(self, doc_id, ids: bytes) -> None:
        n = len(ids) // 4
        for s in range(0, n, self.capacity):
            self.pieces.append((doc_id, s, min(self.capacity, n - s), n, ids[4 * s : 4 * (s + self.capacity)]))
        self.tokens += n

    def packed(self, first_sequence: int) -> tuple[pa.RecordBatch, int]:
        lengths = [p[2] for p in self.pieces]
        full = [k for k, n in enumerate(lengths) if n == self.capacity]
        part = [k for k, n in enumerate(lengths) if n < self.capacity]
        sequence = dict(zip(full, range(len(full))))
        bins = first_fit_decreasing([lengths[k] for k in part], self.capacity, [self.pieces[k][0] for k in part])
        sequence.update((k, len(full) + b) for k, b in zip(part, bins))
        order = sorted(range(len(lengths)), key=lambda k: (sequence[k], k))
        offsets, last, at = [], None, 0
        for k in order:
            at = 0 if sequence[k] != last else at
            offsets.append(at)
            at, last = at + lengths[k], sequence[k]
        doc_ids, starts, sizes, totals, ids = zip(*(self.pieces[k] for k in order))
        numbers = np.array([sequence[k] for k in order], dtype=np.int64) + first_sequence
        columns = [pa.array(x, pa.int64()) for x in (doc_ids, starts, sizes, totals, numbers, offsets)]
        names = [c.split()[0] for c in _PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names=names), len(set(sequence.values()))


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Tokenise whole texts and pack them: one row per piece of a document.

    ``start`` is the piece's place in its document, ``offset`` its place in the
    sequence ``sequence_id``; ``ids`` holds its tokens as little-endian unsigned
    32-bit integers. Each document ends with the end id, so an empty or null text
    has one token. Documents longer than a sequence are cut at multiples of its
    length, others stay whole. Documents are dealt out by a hash of their id, and
    each group of about ``group_tokens`` tokens is packed on its own: memory is
    bounded and a lost task is repeated alone. Rows with the same id, such as copies
    of a document that a mixture repeats, share no sequence where there are enough
    of them. Null ids are packed like any other row; an empty table gives no rows.
    """
    shared = share_tokenizer(spark, tokenizer_path)
    end = np.array([END_ID], dtype="<u4").tobytes()

    def pack(batches):
        encoder = worker_encoder(shared)
        sequence, group = TaskContext.get().partitionId() << 36, _Group(sequence_tokens)
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                group.add(doc_id, ids + end)
                if group.tokens >= group_tokens:
                    out, used = group.packed(sequence)
                    sequence, group = sequence + used, _Group(sequence_tokens)
                    yield out
        if group.pieces:
            yield group.packed(sequence)[0]

    dealt = docs.select("doc_id", whole_text().alias("raw")).repartition(F.xxhash64("doc_id", F.length("raw")))
    return dealt.mapInArrow(pack, _PIECES)
