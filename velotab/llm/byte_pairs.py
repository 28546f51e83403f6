"""Byte-level byte-pair encoding by the last token of every prefix.

Each prefix of a byte string has exactly one last token that its encoding can end
with: the one that may follow the last token of what stands before it. A table of
these tokens gives the encoding by walking back from the end. It grows with
appended bytes without a change to what it holds, and after an edit only the bytes
near it are looked at again.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotab.llm.corpus import whole_text

#: Texts are split by this pattern, and each match is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that no match of the pattern crosses: words with a space before them, and other white space.
_STRETCH = re.compile(f" ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
_LOOKED_AHEAD = 3  # characters that decide whether a match starts with a contraction
_KEPT_CHARS, _KEPT_STRETCHES = 64, 300_000
_BATCH_ROWS = 500


class BytePairEncoder:
    """Encodes by ``ranks``, the tokens' bytes and ids; lower ids merge first.

    All single bytes must be tokens. Tokens that merging never makes are only used
    for a match that equals them.
    """

    def __init__(self, ranks: dict[bytes, int]):
        import ahocorasick
        import regex

        self._split = regex.compile(PATTERN)
        self.ranks, self.texts = ranks, {i: t for t, i in ranks.items()}
        self._packed = {i: i.to_bytes(4, "little") for i in self.texts}
        self._starts: dict[int, tuple[int, ...]] = {}
        self._ends: dict[int, tuple[int, ...]] = {}
        self._tokens = ahocorasick.Automaton()
        for text, token in sorted(ranks.items(), key=lambda x: x[1] if len(x[0]) > 1 else -1):
            first, last = ((), ()) if len(text) == 1 else self._halves(text, token)
            if first is not None:
                self._starts[token], self._ends[token] = (*first, token), (*last, token)
                self._tokens.add_word(text.decode("latin-1"), (token, len(text)))
        self._tokens.make_automaton()
        self._longest = max(map(len, ranks))
        self._may_follow = lru_cache(1 << 16)(lambda a, b: self.texts[a] + self.texts[b] not in ranks and self._meet(a, b))
        self._known: dict[str, bytes] = {}

    def _halves(self, text: bytes, token: int):
        """What the token's first and last part start and end with, smallest first; None if merging never makes it."""
        for k in range(1, len(text)):
            a, b = self.ranks.get(text[:k]), self.ranks.get(text[k:])
            if a in self._ends and b in self._starts and self._meet(a, b):
                return self._starts[a], self._ends[b]
        return None, None

    def _meet(self, a: int, b: int) -> bool:
        """Whether both tokens are complete before anything merges across the border between them.

        Merges go by rank, and from left to right among equals. The tokens at the
        border grow through the last parts of one and the first parts of the other.
        """
        left, right = self._ends[a], self._starts[b]
        i = j = 0
        while i + 1 < len(left) or j + 1 < len(right):
            grown = left[i + 1] if i + 1 < len(left) else float("inf")
            other = right[j + 1] if j + 1 < len(right) else float("inf")
            across = self.ranks.get(self.texts[left[i]] + self.texts[right[j]])
            if across is not None and across < grown and across <= other:
                return False
            if grown <= other:
                i += 1
            else:
                j += 1
        return True

    def last_tokens(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``data``; ``last`` holds those already known and is extended."""
        last = [] if last is None else last
        done, may_follow = len(last), self._may_follow
        for end, (token, size) in self._tokens.iter(data.decode("latin-1"), max(0, done - self._longest + 1)):
            if end == done and (end + 1 == size or may_follow(last[end - size], token)):
                last.append(token)
                done += 1
        return last

    def changed_tokens(self, old: bytes, last: list[int], new: bytes) -> list[int]:
        """``last_tokens(new)`` from those of ``old``, looking only at the bytes near the change.

        Once as many tokens in a row as the longest one has bytes equal the old ones, all further ones do.
        """
        same = len(os.path.commonprefix([old, new]))
        tail = len(os.path.commonprefix([old[same:][::-1], new[same:][::-1]]))
        shift, table, end = len(old) - len(new), last[:same], len(new) - tail
        while len(table) < len(new):
            self.last_tokens(new[: max(end, len(table)) + self._longest], table)
            recent = range(max(end, len(table) - self._longest), len(table))
            if len(recent) == self._longest and all(table[k] == last[k + shift] for k in recent):
                return table + last[len(table) + shift :]
        return table

    def walk_back(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        ids, at = [], len(last)
        while at:
            ids.append(last[at - 1])
            at -= len(self.texts[ids[-1]])
        return ids[::-1]

    def pieces(self, text: str, start: int = 0):
        """Yield the ``(start, end)`` of each match of the pattern."""
        return (m.span() for m in self._split.finditer(text, start))

    def _encode_stretch(self, stretch: str) -> bytes:
        ids = b""
        for piece in self._split.findall(stretch):
            raw = piece.encode()
            whole = self.ranks.get(raw)
            ids += b"".join(map(self._packed.__getitem__, self.walk_back(self.last_tokens(raw)) if whole is None else [whole]))
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        stretches = _STRETCH.findall(text)
        ids = list(map(self._known.get, stretches))
        if None in ids:
            for k, found in enumerate(ids):
                if found is None:
                    stretch = stretches[k]
                    ids[k] = self._known.get(stretch) or self._encode_stretch(stretch)
                    if len(stretch) <= _KEPT_CHARS and len(self._known) < _KEPT_STRETCHES:
                        self._known[stretch] = ids[k]
        return b"".join(ids)


def decode_ids(texts: dict[int, bytes], ids: bytes) -> bytes:
    """The bytes that little-endian unsigned 32-bit token ids stand for; an unknown id raises ``KeyError``."""
    return b"".join(map(texts.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class EditedText:
    """A text whose encoding follows appends and edits; only the matches that they touch are encoded again."""

    def __init__(self, encoder: BytePairEncoder, text: str = ""):
        self._encoder, self.text = encoder, ""
        self._starts: list[int] = []
        self._tables: list[list[int]] = []
        self.append(text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``stop``."""
        text, shift = self.text[:start] + new + self.text[stop:], len(new) - (stop - start)
        ends = [*self._starts[1:], len(self.text)] if self._starts else []
        seen = len(self.text[:start].rstrip(_SPACES))  # white space is split by what follows all of it
        first = next((k for k, (a, b) in enumerate(zip(self._starts, ends)) if b >= seen or a + _LOOKED_AHEAD > start), len(ends))
        starts, tables, rest = [], [], len(ends)
        later = {a: k for k, a in enumerate(self._starts) if a >= stop}
        for a, b in self._encoder.pieces(text, self._starts[first] if first < len(ends) else len(self.text)):
            if a >= start + len(new) and a - shift in later:
                rest = later[a - shift]
                break
            old = first + len(starts)
            before = self.text[self._starts[old] : ends[old]].encode() if old < len(ends) else b""
            tables.append(self._encoder.changed_tokens(before, self._tables[old] if before else [], text[a:b].encode()))
            starts.append(a)
        self._starts = [*self._starts[:first], *starts, *(a + shift for a in self._starts[rest:])]
        self._tables = [*self._tables[:first], *tables, *self._tables[rest:]]
        self.text = text

    @property
    def ids(self) -> list[int]:
        return [token for table in self._tables for token in self._encoder.walk_back(table)]


def default_ranks_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and ids from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


_encoders: dict[int, BytePairEncoder] = {}


def _worker_encoder(shared) -> BytePairEncoder:
    """This Python worker's encoder for a broadcast vocabulary, kept between tasks."""
    key = hash(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = BytePairEncoder(read_ranks(shared.value))
    return _encoders[key]


def _share(spark: SparkSession, path: str | None):
    with open(path or default_ranks_path(), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _small(batches):
    """The same rows in batches of few, so that little is held beside the tokens' tables."""
    return (batch.slice(k, _BATCH_ROWS) for batch in batches for k in range(0, batch.num_rows, _BATCH_ROWS))


def encode_documents(spark: SparkSession, docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` of every whole text, without special tokens.

    ``ids`` are little-endian unsigned 32-bit integers. Null and empty texts have
    none. Repeated and null doc_ids are encoded row by row; other columns are not
    read. An empty table gives an empty result.
    """
    shared = _share(spark, ranks_path)

    def encode(batches):
        encoder = _worker_encoder(shared)
        for batch in _small(batches):
            ids = [encoder.encode(t.decode("utf-8", "replace")) for t in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), whole_text()).mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids binary")


def decode_documents(spark: SparkSession, encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)``: encoded documents with the bytes that their ids stand for."""
    shared = _share(spark, ranks_path)

    def decode(batches):
        texts = {rank: token for token, rank in read_ranks(shared.value).items()}
        for batch in _small(batches):
            decoded = pa.array([decode_ids(texts, i) for i in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=["doc_id", "n_tokens", "ids", "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode, "doc_id bigint, n_tokens bigint, ids binary, decoded binary")
