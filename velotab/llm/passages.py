"""Removal of passages that an earlier document already holds.

Documents are cut into short overlapping pieces whose place in the text depends on
the words alone, so a passage is cut alike wherever it stands. Pieces that may hold
the same windows of words meet in one bucket; short runs of words that stand in very
many surroundings do not decide where, so no bucket grows with them. There, shards of pieces become suffix
automata, and the other pieces are streamed through them: the matching statistics
tell which windows an earlier document holds. Blocks of documents settle equal
pieces among themselves first, so a passage in a third of all documents costs a
bucket one entry per block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotab.llm.corpus import whole_text
from velotab.sources.workspace import checkpoint_root

WINDOW_WORDS = 13
SHARD_WORDS = 100_000
_BLOCK_WINDOWS = 2_000_000
_BUCKET_BYTES = 6_000_000
_ANCHOR_WORDS = 4
#: A run of words in about this many surroundings is too frequent for an anchor; one in so many surroundings is counted.
_FREQUENT, _COUNTED_ONE_IN = 8192, 128
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NOBODY = np.iinfo(np.int64).max
_NO_RUNS, _PASSED_OVER = np.zeros(1, np.uint8), np.iinfo(np.uint64).max
#: Bits of the sketch of frequent runs: the fewest, the most, and the bytes of text for each. Filled at once by tasks in parts.
_LEAST_BITS, _MOST_BITS, _BYTES_A_BIT, _PART_BITS = 1 << 16, 1 << 27, 64, 1 << 16
_CODEC = pa.Codec("zstd", compression_level=6)
_ASKED = "bucket bigint, texts binary, anchors binary, owners binary, asked_piece binary, asked_place binary, known_owner binary, known_place binary, known_count binary, doc_ids binary, text_keys binary"
_FOUND = "doc_id bigint, text_key bigint, first bigint, count bigint"


def cut_pieces(words: list[bytes], size: int, frequent: np.ndarray = _NO_RUNS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, first, count)`` of each piece: ``count`` windows of ``size`` words from word ``first`` on.

    The windows of a piece share the smallest hash of the short runs of words in
    them, the anchor. Runs that the sketch ``frequent`` marks are passed over; a
    window that has no others is a piece of its own, with the hash of all its words
    as anchor. Equal windows thus have equal anchors in every document, whatever is marked.
    """
    short, count = min(_ANCHOR_WORDS, size), len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    single = _word_hashes(words)
    runs = _run_hashes(single, short)
    place = _marked_place(runs, 8 * len(frequent))
    passed_over = frequent[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
    runs[passed_over] = _PASSED_OVER
    anchors = runs[:count].copy()
    for k in range(1, size - short + 1):
        np.minimum(anchors, runs[k : k + count], out=anchors)
    if passed_over.any() and (whole := anchors == _PASSED_OVER).any():
        anchors[whole] = _run_hashes(single, size)[whole]
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    return _mixed(anchors[first]), first, np.diff(np.append(first, count))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def _run_hashes(single: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, from the words' own."""
    runs = np.zeros(len(single) - size + 1, dtype=np.uint64)
    for k in range(size):
        runs = runs * _STEP + single[k : k + len(runs)]
    return _mixed(runs)


def _marked_place(runs: np.ndarray, bits: int) -> np.ndarray:
    """The bit that stands for each run in a sketch of so many bits, a power of two."""
    return (runs & np.uint64(bits - 1)).astype(np.int64)


def frequent_runs(texts: DataFrame, size: int, text_bytes: int) -> np.ndarray:
    """A sketch of the short runs of words that stand in more than about ``_FREQUENT`` different surroundings.

    Surroundings are all words that a window around the run can hold, so they bound
    the different pieces with the run as anchor. Those with certain hashes are
    counted, the same ones in every document. The counts are of bits, each for all
    runs that share it, so the sketch has a fixed largest size, 16 MB, whatever the
    corpus holds; bits far above the average are set where all are busy. ``texts`` has
    one column of bytes.
    """
    short, bits = min(_ANCHOR_WORDS, size), _LEAST_BITS
    while bits < min(_MOST_BITS, text_bytes // _BYTES_A_BIT):
        bits *= 2

    def count(batches):
        edge = np.zeros(size - short, dtype=np.uint64)
        for batch in batches:
            found = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
            for text in batch.column(0).to_pylist():
                words = text.split()
                if len(words) >= size:
                    single = _word_hashes(words)
                    around = _run_hashes(np.concatenate([edge, single, edge]), 2 * size - short)
                    counted = around % np.uint64(_COUNTED_ONE_IN) == 0
                    found.append((_marked_place(_run_hashes(single, short)[counted], bits), around[counted]))
            place, around = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(around.view(np.int64))], names=["place", "around"])

    counted = texts.mapInArrow(count, "place bigint, around bigint").distinct().groupBy("place").count()
    checkpoint_root(texts.sparkSession)
    counted = counted.checkpoint()
    average = (counted.agg(F.sum("count")).collect()[0][0] or 0) / bits
    busy = counted.where(F.col("count") > max(_FREQUENT // _COUNTED_ONE_IN, 4 * average))

    def mark(part: pd.DataFrame) -> pd.DataFrame:
        marks = np.zeros(_PART_BITS, dtype=np.uint8)
        marks[part["place"].to_numpy() % _PART_BITS] = 1
        return pd.DataFrame({"part": [part["place"].iloc[0] // _PART_BITS], "marks": [np.packbits(marks, bitorder="little").tobytes()]})

    sketch = np.zeros(bits // 8, dtype=np.uint8)
    for part, marks in busy.groupBy(F.floor(F.col("place") / _PART_BITS)).applyInPandas(mark, "part bigint, marks binary").collect():
        sketch[part * _PART_BITS // 8 :][: _PART_BITS // 8] = np.frombuffer(marks, dtype=np.uint8)
    return sketch


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers whose high bits depend on all bits of the given ones."""
    numbers = (numbers ^ (numbers >> np.uint64(29))) * _STEP
    return numbers ^ (numbers >> np.uint64(32))


def suffix_automaton(pieces: list[list[int]], owners: list[int]) -> tuple[list[int], list[int], list[dict], list[int]]:
    """Suffix links, longest lengths, steps and first owners of the states for all runs of words in the pieces.

    Pieces come in ascending order of owner, so the owner that makes a state is
    the smallest one that holds its words.
    """
    links, lengths, steps, firsts = [-1], [0], [{}], [_NOBODY]

    def split(state: int, word: int, target: int) -> int:
        """The state for the target's shorter runs, which now also end elsewhere."""
        new = len(links)
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        steps.append(dict(steps[target]))
        firsts.append(firsts[target])
        links[target] = new
        while state != -1 and steps[state].get(word) == target:
            steps[state][word] = new
            state = links[state]
        return new

    for piece, owner in zip(pieces, owners):
        last = 0
        for word in piece:
            target = steps[last].get(word)
            if target is not None:
                last = target if lengths[target] == lengths[last] + 1 else split(last, word, target)
                continue
            new, state = len(links), last
            links.append(0)
            lengths.append(lengths[last] + 1)
            steps.append({})
            firsts.append(owner)
            while state != -1 and word not in steps[state]:
                steps[state][word] = new
                state = links[state]
            if state != -1:
                target = steps[state][word]
                links[new] = target if lengths[target] == lengths[state] + 1 else split(state, word, target)
            last = new
    links[0] = 0
    return links, lengths, steps, firsts


def first_owners(automaton, piece: list[int], size: int) -> list[int]:
    """The smallest owner of each window of ``size`` words, from the longest match that ends at each word."""
    links, lengths, steps, firsts = automaton
    found, state, matched = [], 0, 0
    for word in piece:
        target = steps[state].get(word)
        while target is None and state:
            state = links[state]
            matched = lengths[state]
            target = steps[state].get(word)
        if target is not None:
            state, matched = target, matched + 1
            while lengths[links[state]] >= size:
                state = links[state]
            matched = min(matched, lengths[state])
        found.append(firsts[state] if matched >= size else _NOBODY)
    return found[size - 1 :]


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compress well in small or slowly growing numbers."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return _squeeze(np.ascontiguousarray(planes).tobytes())


def _unpack(packed: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(_restore(packed), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + _CODEC.compress(data, asbytes=True)


def _restore(packed: bytes) -> bytes:
    size = int.from_bytes(packed[:8], "little")
    return _CODEC.decompress(packed[8:], size, asbytes=True) if size else b""


def _joined_runs(owner: np.ndarray, place: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same windows with runs that continue each other made one."""
    if not len(owner):
        return owner, place, count
    starts = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + count[:-1])))
    return owner[starts], place[starts], np.add.reduceat(count, starts)


class _Block:
    """The pieces of some documents, each distinct one held once."""

    def __init__(self, size: int, frequent: np.ndarray):
        self.size, self.frequent, self.windows, self.pieces = size, frequent, 0, {}
        self.rows, self.anchors, self.parts = [], [], []

    def add(self, doc_id: int, text_key: int, words: list[bytes]) -> None:
        anchors, first, count = cut_pieces(words, self.size, self.frequent)
        if not len(first):
            return
        number = np.empty(len(first), dtype=np.int64)
        for k, (start, end) in enumerate(zip(first.tolist(), (first + count + self.size - 1).tolist())):
            n = number[k] = self.pieces.setdefault(b" ".join(words[start:end]), len(self.pieces))
            if n == len(self.anchors):
                self.anchors.append(anchors[k])
        self.parts.append((number, np.full(len(first), len(self.rows)), first, count))
        self.rows.append((doc_id, text_key))
        self.windows += int(count.sum())

    def questions(self, buckets: int) -> pa.RecordBatch:
        """One row per bucket: the block's distinct pieces there, and an even part of the repeats it settled itself."""
        number, row, place, count = map(np.concatenate, zip(*self.parts))
        doc_ids, text_keys = np.array(self.rows, dtype=np.int64).T
        least = np.full(len(self.pieces), _NOBODY)
        np.minimum.at(least, number, doc_ids[row])
        known = doc_ids[row] > least[number]
        known_row, known_place, known_count = _joined_runs(row[known], place[known], count[known])
        anchors, pieces = np.array(self.anchors, dtype=np.uint64), list(self.pieces)
        order = np.argsort(anchors, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        asked = np.argsort(rank[number[~known]], kind="stable")
        piece, row, place = rank[number[~known]][asked], row[~known][asked], place[~known][asked]
        bucket = (((anchors[order] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
        used, edges = np.unique(bucket, return_index=True)
        edges = np.append(edges, len(bucket))
        cuts = np.searchsorted(piece, edges).tolist()
        shares = np.linspace(0, len(known_row), len(used) + 1).astype(int).tolist()
        out, edges = [], edges.tolist()
        for k, b in enumerate(used.tolist()):
            here, mine, asks = order[edges[k] : edges[k + 1]], slice(shares[k], shares[k + 1]), slice(cuts[k], cuts[k + 1])
            held, index = np.unique(np.concatenate([row[asks], known_row[mine]]), return_inverse=True)
            index, n = index.astype(np.uint32), cuts[k + 1] - cuts[k]
            numbers = (anchors[here].astype(np.uint32), index[:n], (piece[asks] - edges[k]).astype(np.uint32), place[asks].astype(np.uint32))
            settled = (index[n:], known_place[mine].astype(np.uint32), known_count[mine].astype(np.uint32))
            packed = map(_pack, (*numbers, *settled, doc_ids[held], text_keys[held]))
            out.append((b, _squeeze(b"\n".join([pieces[p] for p in here.tolist()])), *packed))
        names = _names(_ASKED)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(zip(*out))], names=names)


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def window_holders(pieces: list[list[int]], anchors: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """The smallest owner of every window of the pieces, which come in order of their anchors.

    Each shard's automaton meets the pieces that share an anchor with it: its own
    and, where an anchor is too frequent for one shard, those of the next shards.
    """
    starts = np.append(0, np.cumsum([len(p) + 1 - size for p in pieces], dtype=np.int64))
    holders = np.full(starts[-1], _NOBODY)
    shard = (np.cumsum([len(p) for p in pieces], dtype=np.int64) - 1) // SHARD_WORDS
    edges = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)).tolist()
    for low, high in zip(edges, edges[1:]):
        order = (low + np.argsort(owners[low:high], kind="stable")).tolist()
        automaton = suffix_automaton([pieces[k] for k in order], owners[order].tolist())
        first, last = np.searchsorted(anchors, anchors[low], "left"), np.searchsorted(anchors, anchors[high - 1], "right")
        found = [o for piece in pieces[first:last] for o in first_owners(automaton, piece, size)]
        part = holders[starts[first] : starts[last]]
        np.minimum(part, found, out=part)
    return holders


def _answers(size: int):
    def answer(asked: pa.Table) -> pa.Table:
        """The windows of one bucket that a smaller id holds.

        A piece whose anchor no other piece has shares no window with another.
        """
        pieces: dict[bytes, int] = {}
        anchors, asks, settled = [], [], []
        for row in asked.to_pylist():
            doc_ids, text_keys = _unpack(row["doc_ids"], np.int64), _unpack(row["text_keys"], np.int64)
            of = lambda name: _unpack(row[name], np.uint32)
            here = np.array([pieces.setdefault(p, len(pieces)) for p in _restore(row["texts"]).split(b"\n")])
            fresh = here >= len(anchors)
            anchors.extend(of("anchors")[fresh].tolist())
            owner, known = of("owners"), of("known_owner")
            asks.append((here[of("asked_piece")], doc_ids[owner], text_keys[owner], of("asked_place").astype(np.int64)))
            settled.append((doc_ids[known], text_keys[known], of("known_place").astype(np.int64), of("known_count").astype(np.int64)))
        piece, doc_id, text_key, place = map(np.concatenate, zip(*asks))
        anchors = np.array(anchors, dtype=np.uint32)
        order = np.argsort(anchors, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        anchors, piece, pieces = anchors[order], rank[piece], list(pieces)
        owners = np.full(len(order), _NOBODY)
        np.minimum.at(owners, piece, doc_id)
        windows = np.array([pieces[k].count(b" ") + 2 - size for k in order.tolist()])
        starts, holders = np.append(0, np.cumsum(windows)), np.repeat(owners, windows)
        _, index, uses = np.unique(anchors, return_inverse=True, return_counts=True)
        shared = uses[index] > 1
        if shared.any():
            words: dict[bytes, int] = {}
            similar = [[words.setdefault(w, len(words)) for w in pieces[k].split(b" ")] for k in order[shared].tolist()]
            holders[np.repeat(shared, windows)] = window_holders(similar, anchors[shared], owners[shared], size)
        each = windows[piece]
        within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        later = holders[np.repeat(starts[piece], each) + within] < np.repeat(doc_id, each)
        ask, place = np.repeat(np.arange(len(piece)), each)[later], (np.repeat(place, each) + within)[later]
        ask, place, count = _joined_runs(ask, place, np.ones(len(ask), dtype=np.int64))
        found = [(doc_id[ask], text_key[ask], place, count), *settled]
        return pa.table(dict(zip(_names(_FOUND), map(np.concatenate, zip(*found)))))

    return answer


def repeated_windows(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, text_key, first, count)``: the windows that also start in a document with a smaller id, as
    lists of runs of ``count`` windows from a ``first`` word on. ``text_key`` is the text's ``xxhash64``."""
    size = docs.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    buckets = 1 + size // _BUCKET_BYTES
    texts = docs.where("doc_id is not null").select("doc_id", whole_text().alias("raw"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_runs(texts.select("raw"), window_words, size))

    def ask(batches):
        block = _Block(window_words, frequent.value)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                block.add(row[0], row[1], row[2].split())
                if block.windows >= _BLOCK_WINDOWS:
                    yield block.questions(buckets)
                    block = _Block(window_words, frequent.value)
        if block.windows:
            yield block.questions(buckets)

    asked = texts.select("doc_id", F.xxhash64("raw"), "raw").mapInArrow(ask, _ASKED)
    answers = asked.groupBy("bucket").applyInArrow(_answers(window_words), _FOUND)
    return answers.groupBy("doc_id", "text_key").agg(F.collect_list("first").alias("first"), F.collect_list("count").alias("count"))


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` per document.

    A word goes if it lies in a run of ``window_words`` words that also occurs in
    a document with a smaller id, as the documents came in. Words end at ASCII
    white space and are compared as they are; the kept ones are joined by one
    space. Null, empty and short texts lose nothing. Rows with equal ids do not
    count against each other; a row without an id is neither cut nor compared.
    Other columns are not read. An empty table gives an empty result.
    """

    @F.pandas_udf("n_words bigint, n_removed bigint, kept_text string")
    def cut(texts: pd.Series, firsts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, count in zip(texts, firsts, counts):
            words = text.split()
            if first is None:
                rows.append((len(words), 0, b" ".join(words).decode()))
                continue
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + count + window_words - 1, -1)
            keep = np.cumsum(change)[:-1] == 0
            kept = [w for w, k in zip(words, keep.tolist()) if k]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    texts = docs.select("doc_id", whole_text().alias("raw")).withColumn("text_key", F.xxhash64("raw"))
    joined = texts.join(repeated_windows(docs, window_words), ["doc_id", "text_key"], "left")
    return joined.select("doc_id", cut.asNondeterministic()("raw", "first", "count").alias("cut")).select("doc_id", "cut.*")
