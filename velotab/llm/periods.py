"""Stretches of text that repeat themselves, such as a line or a phrase written over and over.

A run is a stretch of words with a period: words one period apart are equal. Texts
are laid side by side and their suffixes sorted by doubling, which also numbers the
blocks of 2, 4, 8... words. A run must hold one of the evenly spaced blocks of a size
that suits its period, and hold it again one period later. So each block looks for its
next places in the window behind it: range successors in a wavelet tree over the suffix
array. Blocks that overlap their next places stand in an arithmetic progression, which
is taken in one step. Every distance found is a candidate period.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotab.llm.corpus import whole_text

MIN_WORDS = 12
#: Words of the texts that are searched together; a longer text is searched alone.
GROUP_WORDS = 400_000
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def block_numbers(symbols: np.ndarray) -> list[np.ndarray]:
    """For blocks of 1, 2, 4... symbols, how many suffixes start with a smaller block than that at each place.

    Equal blocks have equal numbers; one that runs over the end equals no other. The list
    ends when all blocks differ, so the last numbers are the places' ranks in the suffix array.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    key, number, group, at = symbols[order], np.zeros(n, dtype=np.int32), np.zeros(n, dtype=np.int64), order
    levels = []
    while True:
        index = np.arange(len(at))
        new = np.append(True, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(new, index, 0))
        whole = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), index, 0))
        number = number.copy()
        number[at] = group + first - whole
        levels.append(number)
        shared = ~(new & np.append(new[1:], True))
        at = at[shared]
        if not len(at):
            return levels
        behind = at + (1 << (len(levels) - 1))
        key = number[at].astype(np.int64) * (n + 1) + np.where(behind < n, number[np.minimum(behind, n - 1)], -1) + 1
        order = np.argsort(key)
        at, key = at[order], key[order]
        group = number[at].astype(np.int64)


def same_ahead(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from the places ``a`` on equal those from ``b`` on, place by place, with ``a < b``."""
    n, length = len(levels[0]), np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + length, b + length
        length += ((y < n) & (levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)])).astype(np.int64) << k
    return length


def same_behind(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols before the places ``a`` equal those before ``b``, place by place, with ``a < b``."""
    length = np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a - length - (1 << k), b - length - (1 << k)
        length += ((x >= 0) & (levels[k][np.maximum(x, 0)] == levels[k][np.maximum(y, 0)])).astype(np.int64) << k
    return length


class RangeSuccessor:
    """A wavelet tree over numbers, as a matrix: the smallest number from a bound on within a range of places."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            high = (values >> bit & 1).astype(bool)
            self.zeros.append(np.append(0, np.cumsum(~high)).astype(np.int32))
            values = np.concatenate([values[~high], values[high]])

    def next(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray, none: int) -> np.ndarray:
        """The smallest value of at least ``bound`` at the places from ``low`` to before ``high``, or ``none``."""
        a, b, smaller = low, high, np.where(bound >> self.bits > 0, high - low, 0)
        for level, zeros in enumerate(self.zeros):
            one = bound >> (self.bits - 1 - level) & 1 == 1
            x, y = zeros[a], zeros[b]
            smaller = smaller + np.where(one & (bound >> self.bits == 0), y - x, 0)
            a, b = np.where(one, zeros[-1] + a - x, x), np.where(one, zeros[-1] + b - y, y)
        found = smaller < high - low
        a, b, rank, value = low[found], high[found], smaller[found], np.zeros(found.sum(), dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            x, y = zeros[a], zeros[b]
            one = rank >= y - x
            rank = np.where(one, rank - (y - x), rank)
            a, b = np.where(one, zeros[-1] + a - x, x), np.where(one, zeros[-1] + b - y, y)
            value += one.astype(np.int64) << (self.bits - 1 - level)
        result = np.full(len(low), none, dtype=np.int64)
        result[found] = value
        return result


def _repeats(levels: list[np.ndarray], places: RangeSuccessor, ranks: np.ndarray, level: int, least: int, most: int):
    """Yield ``(places, later places)`` of equal blocks from ``least`` to ``most`` apart, the first ones evenly spaced."""
    n, size = len(ranks), 1 << level
    start = np.arange(0, n, size)
    number = levels[level][start]
    count = np.bincount(levels[level], minlength=n)[number]
    start, number, count = (x[count > 1] for x in (start, number, count))
    low = ranks[number].astype(np.int64)
    high, bound, before = low + count, start + least, np.full(len(start), -n)
    while len(start):
        later = places.next(low, high, bound, 8 * n)
        near = later <= start + most
        start, low, high, before, later = (x[near] for x in (start, low, high, before, later))
        yield start, later
        step, bound = later - before, later + 1
        row = np.flatnonzero(2 * step <= size)
        if len(row):
            s, d, o = start[row], step[row], later[row]
            end = o + same_ahead(levels, o - d, o)
            last = o + (end - size - o) // d * d
            apart = s + d + same_ahead(levels, s, s + d) != end  # within one progression the true period is the step
            more = np.where(apart, np.maximum(0, np.minimum(last, s + most) - o) // d, 0)
            within = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
            yield np.repeat(s, more), np.repeat(o, more) + within * np.repeat(d, more)
            later[row], bound[row] = last, last + 1
        before = later


def find_runs(symbols: np.ndarray, min_length: int = MIN_WORDS) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, by start and period.

    A run has its smallest period, is at least twice as long as that and at least
    ``min_length``, of 12 or more, and cannot be made longer. Symbols of different
    texts must differ.
    """
    none = np.empty((0, 3), dtype=np.int64)
    levels = block_numbers(symbols) if len(symbols) else []
    if len(levels) < 3:  # no two places start with the same two symbols
        return none
    order = np.empty(len(symbols), dtype=np.int64)
    order[levels[-1]] = np.arange(len(symbols))
    shared = np.bincount(levels[1], minlength=len(symbols))[levels[1][order]] > 1
    ranks, places, found = np.cumsum(shared) - shared, RangeSuccessor(order[shared]), [none]
    for level in range(1, len(levels) - 1):
        size = 1 << level
        for a, b in _repeats(levels, places, ranks, level, 1 if level == 1 else 2 * size - 1, 4 * size - 2):
            before = same_behind(levels, a, b)
            length = b - a + before + same_ahead(levels, a, b)
            long = length >= np.maximum(min_length, 2 * (b - a))
            found.append(np.stack([(a - before)[long], length[long], (b - a)[long]], axis=1))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]  # multiples of a period give the same stretch
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: list[list[bytes]]):
    """Per text: its runs, and its words without what repeats a run's first period."""
    words = [w for text in texts for w in text]
    numbers = {w: k for k, w in enumerate(dict.fromkeys(words))}
    edges = np.append(0, np.cumsum([len(text) for text in texts]))
    owner = np.repeat(np.arange(len(texts)), np.diff(edges))
    runs = find_runs(owner * len(numbers) + np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(cover)[:-1] == 0
    cuts = np.searchsorted(runs[:, 0], edges)
    for k, text in enumerate(texts):
        own = runs[cuts[k] : cuts[k + 1]] - [edges[k], 0, 0]
        yield own, [w for w, keep in zip(text, kept[edges[k] : edges[k + 1]].tolist()) if keep] if len(own) else text


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, kept_text)``: each whole text's runs, and what is left with one period of each.

    Words end at ASCII white space and are compared as they are. ``runs`` lists
    ``start`` (a word's number), ``length`` and ``period`` by start and period. A word
    goes if any run holds it after that run's first period; the others are joined by
    one space. Null and empty texts have no words. Repeated and null doc_ids are
    handled row by row; other columns are not read. An empty table gives an empty result.
    """

    def batch_of(rows):
        ids, texts = zip(*rows)
        runs, kept = zip(*_collapsed(list(texts)))
        edges = np.append(0, np.cumsum([len(r) for r in runs])).astype(np.int32)
        fields = [pa.array(c) for c in np.concatenate(runs).T.copy()]
        listed = pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays(fields, names=["start", "length", "period"]))
        columns = [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), listed, pa.array([b" ".join(k).decode("utf-8", "replace") for k in kept], pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "kept_text"])

    def collapse(batches):
        for batch in batches:
            rows, words = [], 0
            for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = raw.as_py().split()
                if rows and words + len(text) > GROUP_WORDS:
                    yield batch_of(rows)
                    rows, words = [], 0
                rows.append((doc_id, text))
                words += len(text)
            if rows:
                yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("bigint"), whole_text()).mapInArrow(collapse, f"doc_id bigint, n_words bigint, runs {_RUNS}, kept_text string")
