"""Fast exact tokenisation of whole texts with a vocabulary file of the ``tokenizers`` library.

The vocabularies used here never merge across white space, so a text's ids are
the ids of its words one after another. Texts are cut into words and looked up as
whole Arrow columns; only words that a Python worker has not kept are tokenised,
each once for some megabytes of text.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

END_ID = 1
_MARK = "\x01"
_CHUNK_BYTES = 16_000_000
#: Latin letters, without the one whose lower case is more than a letter.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]"
#: ASCII punctuation, without the apostrophe: some vocabularies keep it with the letters after it.
_SIGNS = r"[!-&(-/:-@\[-`{-~]"
_PLAIN_WORD = f"^(?P<letters>{_LETTERS}+)(?P<signs>{_SIGNS}*)$"


def _byte_letters() -> str:
    """The printable character that byte-level vocabularies write for each byte."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return "".join(chr(b if b in kept else next(others)) for b in range(256))


def default_tokenizer_path() -> str:
    """The word-end vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def share_tokenizer(spark: SparkSession, path: str | None = None):
    """Read a vocabulary file (a few MB) on the driver and broadcast its contents,
    so executors need no copy of the file."""
    with open(path or default_tokenizer_path(), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    ``max_words`` bounds the kept words; once full, further new words are
    tokenised once for each chunk of text they appear in.
    """

    def __init__(self, vocabulary_json: str, max_words: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._max_words = max_words
        self._words, self._word_ids = pa.array([], pa.string()), pa.array([], pa.large_binary())
        mark = self._ids(_MARK)
        self._mark_id = int(mark[0]) if len(mark) == 1 else None
        self._letters = _byte_letters()
        probes = (("Probe", ""), ("naïve", ","), ("Übermaß", "."), ("ÉLÈVE", "?!)"))
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._plain_words = all(self._letter_ids(w.lower()) + self._ids(s).tobytes() == self._ids(w + s).tobytes() for w, s in probes)
        self._plain_words &= not any(re.fullmatch(f"{_LETTERS}*{_SIGNS}*", t) for t in special)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _letter_ids(self, word: str) -> bytes:
        """Ids of a word of small Latin letters straight from the vocabulary's merges."""
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._tokenizer.model.tokenize(spelled)]).tobytes()

    def _tokenise(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Words share tokenizer calls, with a marker word in between."""
        found = {w: self._ids(w).tobytes() for w in words if _MARK in w or self._mark_id is None}
        together = [w for w in words if w not in found]
        for i in range(0, len(together), 2_000):
            part = together[i : i + 2_000]
            ids = self._ids(f" {_MARK} ".join(part))
            cuts = np.flatnonzero(ids == self._mark_id)
            starts, ends = np.append(0, cuts + 1), np.append(cuts, len(ids))
            raw = ids.tobytes()
            found.update((w, raw[4 * s : 4 * e]) for w, s, e in zip(part, starts.tolist(), ends.tolist(), strict=True))
        return [found[w] for w in words]

    def _look_up(self, parts: pa.StringArray) -> pa.LargeBinaryArray:
        """Ids of different words or parts of words; new ones are kept while there is room."""
        at = pc.index_in(parts, value_set=self._words)
        new = parts.filter(at.is_null())
        letters = pc.match_substring_regex(new, f"^{_LETTERS}+$") if self._plain_words else pa.repeat(False, len(new))
        ids = np.empty(len(new), dtype=object)
        by_letters = letters.to_numpy(zero_copy_only=False)
        ids[by_letters] = [self._letter_ids(w) for w in new.filter(letters).to_pylist()]
        ids[~by_letters] = self._tokenise(new.filter(pc.invert(letters)).to_pylist())
        new_ids = pa.array(ids, pa.large_binary())
        places = pa.array(np.arange(len(self._words), len(self._words) + len(new), dtype=np.int32))
        found = pa.concat_arrays([self._word_ids, new_ids]).take(pc.replace_with_mask(at, at.is_null(), places))
        if room := min(len(new), self._max_words - len(self._words)):
            self._words = pa.concat_arrays([self._words, new[:room]])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids[:room]])
        return found

    def _encode_words(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """Ids of different words. Plain ones are looked up as small letters and the signs after them."""
        if not self._plain_words:
            return self._look_up(words)
        plain = pc.extract_regex(words, _PLAIN_WORD)
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(plain, "letters")), words)
        parts = pa.concat_arrays([letters, pc.coalesce(pc.struct_field(plain, "signs"), "")]).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], pa.scalar(b"", pa.large_binary()))

    def encode(self, texts: list[bytes]):
        """Yield the ids of each UTF-8 text, in order."""
        begin = 0
        while begin < len(texts):
            end, size = begin, 0
            while end < len(texts) and (size == 0 or size + len(texts[end]) <= _CHUNK_BYTES):
                size += len(texts[end])
                end += 1
            split = pc.ascii_split_whitespace(pa.array(texts[begin:end], pa.binary()).view(pa.string()))
            words = split.flatten().dictionary_encode()
            ids = self._encode_words(words.dictionary).take(words.indices)
            yield from pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()
            begin = end


_encoders: dict[int, WordEncoder] = {}


def worker_encoder(shared) -> WordEncoder:
    """This Python worker's encoder for a broadcast vocabulary, kept between tasks."""
    key = hash(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(shared.value)
    return _encoders[key]
