"""The prefix encoder against the tiktoken library, on small made-up texts."""

import os
import random

import numpy as np
import pytest

from velotab.llm import byte_pairs

PARTS = ["a", "b", "the", " ", "  ", "\n", "\t", "'", "'s", "'re", "1", "23", "!", "--", "é", "한국", "　", "\x85", "\x1c", "Z", "ing", "<|endoftext|>"]
ODD = [None, "", " ", "x" * 30_000, "-" * 5_000 + "a", " \n" * 5_000, "naïve 한국어 😀 don't  stop", "the the the"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def both(request):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], request.param), "rb") as f:
        ranks = byte_pairs.read_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    return byte_pairs.BytePairEncoder(ranks), library.encode_ordinary


def _ids(raw):
    return np.frombuffer(raw, dtype="<u4").tolist()


def _texts(n, seed):
    chance = random.Random(seed)
    return ["".join(chance.choices(PARTS, k=chance.randint(0, 25))) for _ in range(n)]


def test_encoding_equals_the_library(both):
    encoder, encode = both
    for text in [t or "" for t in ODD] + _texts(3_000, 1):
        ids = encoder.encode(text)
        assert _ids(ids) == encode(text) and byte_pairs.decode_ids(encoder.texts, ids) == text.encode()


def test_every_prefix_has_its_own_last_token(both):
    encoder, encode = both
    word = "unbelievablyinternationalisation"
    table = encoder.last_tokens(word.encode())
    assert [encoder.walk_back(table[:k]) for k in range(1, len(word) + 1)] == [encode(word[:k]) for k in range(1, len(word) + 1)]


def test_edits_equal_a_new_encoding(both):
    encoder, encode = both
    chance = random.Random(2)
    for text in [*_texts(300, 3), "ab" * 2_000]:
        edited = byte_pairs.EditedText(encoder, text)
        for new in _texts(4, text):
            start = chance.randint(0, len(text))
            stop = min(len(text), start + chance.randint(0, 5))
            text = text[:start] + new + text[stop:]
            edited.replace(start, stop, new)
            assert edited.text == text and edited.ids == encode(text)
        edited.append("'s end")
        assert edited.ids == encode(text + "'s end")


def test_an_edit_looks_only_at_bytes_near_it(both, monkeypatch):
    encoder, _ = both
    old, looked_at = b"abcde" * 20_000, []
    table, plain = encoder.last_tokens(old), encoder.last_tokens
    monkeypatch.setattr(encoder, "last_tokens", lambda data, last: looked_at.append(-len(last)) or plain(data, last) and looked_at.append(len(last)))
    new = old[:700] + b"xyz" + old[705:]
    assert encoder.changed_tokens(old, table, new) == plain(new)
    assert sum(looked_at) < 1_000


def test_documents_round_trip(spark):
    rows = [(k, t, "clash") for k, t in enumerate(ODD)] + [(None, "no id", "x"), (1, "repeated id", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    back = byte_pairs.decode_documents(spark, byte_pairs.encode_documents(spark, docs)).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded).decode()) for r in back) == sorted((str(i), t or "") for i, t, _ in rows)
    assert all(r.n_tokens == len(r.ids) // 4 for r in back)
    assert byte_pairs.encode_documents(spark, docs.limit(0)).count() == 0
