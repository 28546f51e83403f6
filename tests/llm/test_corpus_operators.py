"""Corpus operators on small made-up rows, odd ones included, against plain Python.

Texts, credentials, transcripts and vectors here are invented for the tests.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from velotab.llm import mixing, packing, passages, quality, simhash, token_shards, vector_copies, vector_search
from velotab.llm.components import connected_components
from velotab.llm.tokens import WordEncoder, default_tokenizer_path

WORDS = [f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(600)]
COPY = " ".join(WORDS[:60])
TEXTS = [None, "", "one", " \t\n", COPY, COPY, COPY + " end", " ".join(WORDS[100:130] + WORDS[20:40]), "Übermaß, naïve! <|endoftext|> \x01 x", " ".join(WORDS * 40)]
DOCS = "doc_id bigint, text string, source string, lang string, tokens string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, None if k == 3 else "s", "en", "clash") for k, t in enumerate(TEXTS)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def _groups(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_simhash_groups_equal_all_pairs(spark, docs, nothing):
    code = {k: simhash.fingerprint((t or "").encode()) for k, t in enumerate(TEXTS)}
    want = _groups(list(code), lambda a, b: (code[a] ^ code[b]).bit_count() <= 3)
    got = {r.doc_id: r.component_id for r in simhash.simhash_groups(spark, docs, tile_rows=2).collect()}
    assert got == want and got[5] == 4
    assert simhash.simhash_groups(spark, nothing).count() == 0


def test_tiles_find_every_close_code():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 2**63, 300, dtype=np.uint64)
    codes[150:] = codes[:150] ^ (np.uint64(1) << rng.integers(0, 64, 150, dtype=np.uint64))
    got = {tuple(sorted(p)) for a, b in simhash.close_pairs(codes, 3, 16) for p in zip(a.tolist(), b.tolist())}
    assert got == {(i, j) for i in range(300) for j in range(i + 1, 300) if (int(codes[i]) ^ int(codes[j])).bit_count() <= 3}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert connected_components(spark, links).where("component = 0").count() == 199


def test_passages_equal_brute_force(docs, nothing):
    seen, want = {}, {}
    for k, t in enumerate(TEXTS):
        words = (t or "").encode().split()
        gone = [False] * len(words)
        for p in range(len(words) - 12):
            if seen.setdefault(tuple(words[p : p + 13]), k) < k:
                gone[p : p + 13] = [True] * 13
        want[k] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    assert {r[0]: tuple(r[1:]) for r in passages.remove_repeated_passages(docs).collect()} == want
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_suffix_automata_find_the_first_owner_of_every_window(monkeypatch):
    pieces = [[0, 1, 0, 1, 0, 1], [1, 0, 1, 0], [0, 1, 0, 1, 0, 1, 2], [2, 2, 2, 2, 2], [3, 0, 1, 0, 1]]
    owners, size = np.array([5, 9, 2, 2, 1]), 4
    windows = [(tuple(p[k : k + size]), o) for p, o in zip(pieces, owners.tolist()) for k in range(len(p) - size + 1)]
    want = [min(o for w, o in windows if w == window) for window, _ in windows]
    for shard_words in (1, 8, 1000):
        monkeypatch.setattr(passages, "SHARD_WORDS", shard_words)
        same_anchor = np.zeros(len(pieces), dtype=np.uint64)
        assert passages.window_holders(pieces, same_anchor, owners, size).tolist() == want


def test_a_short_line_in_many_documents_makes_no_large_group(spark):
    line, rng = [b"this", b"short", b"line", b"stands", b"in", b"very", b"many", b"of", b"the", b"texts"], np.random.default_rng(3)
    own = lambda: [b"%x" % n for n in rng.integers(0, 2**60, 12)]
    texts = [own() + line + own() for _ in range(30_000)]
    texts += [texts[7][3:], line + line, texts[9][:25], line + line]
    docs = spark.createDataFrame([(k, b" ".join(t).decode()) for k, t in enumerate(texts)], "doc_id bigint, text string").repartition(4)
    frequent = passages.frequent_runs(docs.select(F.col("text").cast("binary")), 13, 0)
    assert len(frequent) == 1 << 13 and 7 <= np.bitwise_count(frequent).sum() < 100
    anchors = np.concatenate([passages.cut_pieces(t, 13, frequent)[0] for t in texts])
    assert np.unique(anchors, return_counts=True)[1].max() < 12_000
    cut = passages.remove_repeated_passages(docs).where("n_removed > 0").select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, cut)) == [(30_000, 31), (30_002, 25), (30_003, 20)]


def test_passages_of_rows_with_equal_ids(spark):
    rows = [(1, COPY, "s", "en", ""), (2, COPY, "s", "en", ""), (2, "short", "s", "en", ""), (2, COPY, "s", "en", ""), (None, COPY, "s", "en", "")]
    cut = passages.remove_repeated_passages(spark.createDataFrame(rows, DOCS)).select("doc_id", "n_words", "n_removed").collect()
    assert sorted(map(tuple, cut), key=str) == sorted([(1, 60, 0), (2, 60, 60), (2, 1, 0), (2, 60, 60), (None, 60, 0)], key=str)


def _ids(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")


def test_packing_holds_every_token_once(spark, docs, nothing):
    rows = packing.pack_documents(spark, docs, sequence_tokens=64).orderBy("doc_id", "start").collect()
    for k, t in enumerate(TEXTS):
        assert b"".join(bytes(r.ids) for r in rows if r.doc_id == k) == _ids(t).tobytes()
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert packing.pack_documents(spark, nothing).count() == 0
    assert packing.first_fit_decreasing([5, 4, 3, 2], 7) == [0, 1, 1, 0]


def test_copies_go_to_different_bins():
    rng = np.random.default_rng(6)
    for _ in range(200):
        lengths, capacity = rng.integers(1, 60, 80).tolist(), 64
        owners = [None if k % 5 == 0 else int(k) for k in rng.integers(0, 30, 80)]
        lengths = [7 * (o % 8) + 1 if o else n for o, n in zip(owners, lengths)]
        bins = packing.first_fit_decreasing(lengths, capacity, owners)
        filled = np.bincount(bins, weights=lengths)
        assert filled.max() <= capacity and len(filled) <= 1.5 * sum(lengths) / capacity + 1
        placed = [(o, b) for o, b in zip(owners, bins) if o is not None]
        assert len(set(placed)) == len(placed)
    assert len(set(packing.first_fit_decreasing([1] * 20, 64, [3] * 20))) == 1


def test_token_shards_round_trip(spark, docs, nothing, scratch):
    token_shards.write_token_shards(spark, docs, f"{scratch}/t", shard_tokens=50)
    at = 0
    for r in token_shards.read_token_shards(spark, f"{scratch}/t").orderBy("doc_id").collect():
        assert (r.start, bytes(r.ids)) == (at, _ids(TEXTS[r.doc_id]).tobytes())
        at += r.n_tokens
    counted = token_shards.count_token(spark, f"{scratch}/t", 1).agg(F.sum("occurrences")).collect()[0][0]
    assert counted == len(TEXTS)
    token_shards.write_token_shards(spark, nothing, f"{scratch}/none")
    assert token_shards.read_token_shards(spark, f"{scratch}/none").count() == 0


def test_token_shards_are_read_without_a_shuffle(spark, docs, scratch):
    token_shards.write_token_shards(spark, docs, f"{scratch}/t", shard_tokens=50)
    plan = token_shards.read_token_shards(spark, f"{scratch}/t")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_words_are_tokenised_once_whatever_their_case_and_signs():
    with open(default_tokenizer_path(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read(), max_words=5)
    texts = ["Beach*** beach!! BEACH***", "", " beach\x0b beach!!\n", "don't Don'T a1b2 <|endoftext|> x<|ENDOFTEXT|>", "\x01 J\u030c \u0130 Übermaß?! \x85 \x1c", "<| |> <|startoftext|>!"]
    assert [ids + b"\x01\0\0\0" for ids in encoder.encode([t.encode() for t in texts[:3]])] == [_ids(t).tobytes() for t in texts[:3]]
    assert sorted(encoder._words.to_pylist()) == ["", "!!", "***", "beach"]
    for _ in range(2):
        assert [ids + b"\x01\0\0\0" for ids in encoder.encode([t.encode() for t in texts])] == [_ids(t).tobytes() for t in texts]
    assert len(encoder._words) == 5


def test_wavelet_matrix_answers():
    values = np.random.default_rng(2).integers(0, 40, 3000)
    matrix = token_shards.WaveletMatrix.build(values)
    assert (matrix.values() == values).all() and [matrix.access(i) for i in (0, 1777, 2999)] == values[[0, 1777, 2999]].tolist()
    places = np.flatnonzero(values == 7)
    assert matrix.rank(7) == len(places) and matrix.rank(7, 1000) == (places < 1000).sum() and matrix.rank(99) == 0
    assert [matrix.select(7, k) for k in range(len(places))] == places.tolist()


def test_mixing_reaches_its_targets(spark, nothing):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.when(F.col("id") % 4 > 0, "big").alias("source"), F.lit("en").alias("lang"))
    even = spark.createDataFrame([("big", 0.5), (mixing.MISSING, 0.5)], "source string, target double")
    mixed = mixing.mix_documents(spark, rows, {"source": even}, keep_share=0.4)
    share = {r.source: r.n for r in mixed.where("sampled").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert abs(share["big"] - 800) < 90 and abs(share[None] - 800) < 90 and mixed.count() == 4000
    assert mixing.mix_documents(spark, nothing).count() == 0


def test_mixing_repeats_rare_documents_to_reach_every_share(spark):
    rare = {"source": F.col("id") % 20 == 0, "lang": F.floor(F.col("id") / 20) % 10 == 0, "topic": F.floor(F.col("id") / 200) % 12 == 0}
    text = F.when(rare["topic"], "a b !!").otherwise("a b c")
    rows = spark.range(24_000).select(F.col("id").alias("doc_id"), text.alias("text"), *(F.when(rare[d], "rare").otherwise("common").alias(d) for d in ("source", "lang")))
    mixed = mixing.mix_documents(spark, rows).select("source", "lang", F.when(F.col("topic") == "promotion", "rare").otherwise("common").alias("topic"), "tokens", "copies")
    sample = mixed.groupBy("source", "lang", "topic").agg(F.sum(F.col("tokens") * F.col("copies")).alias("n")).collect()
    total = sum(r.n for r in sample)
    assert abs(total / (24_000 * 4) - mixing.KEEP_SHARE) < 0.01
    for d, part in (("source", 1 / 20), ("lang", 1 / 10), ("topic", 1 / 12)):
        want = part**0.5 / (part**0.5 + (1 - part) ** 0.5)
        assert abs(sum(r.n for r in sample if r[d] == "rare") / total - want) < 0.01


def test_quality_model_learns_line_forms(spark):
    good, bad = "Plain words in a line, as usual.\nAnd one more of them.", "LOUD!! LOUD!! NOISE!!\nNOISE!! ### $$$ LOUD!!"
    rows = [(k, f"{bad if k % 3 == 0 else good} {WORDS[k]}") for k in range(90)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(60)], "doc_id bigint, quality int")
    frame = spark.createDataFrame([*rows, (90, None), (91, "")], "doc_id bigint, text string")
    scores = {r.doc_id: r.s for r in frame.select("doc_id", quality.quality_column(quality.train_quality_model(frame, labels)).alias("s")).collect()}
    assert all((scores[k] >= 0.5) == (k % 3 > 0) for k in range(60, 90)) and scores[90] == scores[91]
    for few in (labels.limit(0), labels.where("quality = 1")):
        undecided = quality.train_quality_model(frame, few)
        assert {r.s for r in frame.select(quality.quality_column(undecided).alias("s")).collect()} == {0.5}


def test_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    rows = [*base, *(base[:20] + 0.01 * rng.standard_normal((20, 16))), base[0], np.zeros(16), np.full(16, np.nan)]
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)] + [(99, None)], "vec_id bigint, embedding array<double>")
    unit = {k: v / np.linalg.norm(v) for k, v in enumerate(rows[:61])}
    near = lambda a, b: a in unit and b in unit and unit[a] @ unit[b] >= 0.95
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_copies.vector_groups(spark, frame, tile_rows=4).collect()}
    root = _groups(list(got), near)
    assert got == {k: (sum(near(k, j) for j in got) - (k in unit), root[k], root[k] == k) for k in got}
    whole = spark.createDataFrame([(k, np.floor(9 * v).tolist()) for k, v in enumerate(rows[:61])], "id bigint, vector array<double>")
    best = vector_search.top_k(spark, whole, "id < 5", k=3).collect()
    z = np.floor(9 * np.array(rows[:61])).astype(int)
    assert {tuple(r) for r in best} == {(q, n + 1, int(i), int(z[q] @ z[i])) for q in range(5) for n, i in enumerate([i for i in np.lexsort((np.arange(61), -(z @ z[q]))) if i != q][:3])}


def test_best_vectors_of_odd_rows(spark, monkeypatch):
    """Repeated ids are rows of their own; nulls take no part; ties go to the smaller id."""
    monkeypatch.setattr(vector_search, "BLOCK_CANDIDATES", 7)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 3)
    rng = np.random.default_rng(8)
    rows = [(int(k), rng.integers(-2, 3, 4).astype(float).tolist()) for k in rng.integers(0, 12, 40)]
    odd = [(0, None), (None, [1.0] * 4), (0, []), (0, [9.0, 9.0])]
    table = spark.createDataFrame(rows + odd, "id bigint, vector array<double>")
    want = []
    for i, (query, v) in enumerate(rows):
        if query < 3:
            scores = sorted((-int(np.dot(v, w)), k) for j, (k, w) in enumerate(rows) if j != i)[:5]
            want += [(query, rank, k, -score) for rank, (score, k) in enumerate(scores, 1)]
    assert sorted(map(tuple, vector_search.top_k(spark, table, "id < 3").collect())) == sorted(want)
    assert vector_search.top_k(spark, table.limit(0), "id < 3").count() == vector_search.top_k(spark, table, "id < 0").count() == 0


@pytest.mark.parametrize("largest", [3, 2**27])
def test_best_in_block_shares_products_exactly(monkeypatch, largest):
    """Queries share products in batches; scores beyond the whole numbers that doubles hold stay exact."""
    monkeypatch.setattr(vector_search, "BATCH_QUERIES", 4)
    rng = np.random.default_rng(5)
    vectors, ids, rows = rng.integers(-largest, largest + 1, (50, 9)), rng.integers(0, 20, 50), np.arange(50)
    vectors[20:30] = vectors[20]  # ties
    for some in (rows, rows[:6], rows[:3], rows[:0]):
        found = list(vector_search.best_in_block(vectors[:30].astype(float), rows[:30], vectors[some].astype(float), some, ids[some], 5))
        assert [query for query, _, _ in found] == list(range(30))
        for query, best, scores in found:
            want = sorted((-int(vectors[query] @ vectors[j]), int(ids[j])) for j in some if j != query)[:5]
            assert [(-int(score), int(i)) for i, score in zip(best, scores)] == want


def test_recall_of_vector_copies_at_the_threshold(spark):
    rng, pairs, size = np.random.default_rng(9), 1_500, 64
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    a = unit(rng.standard_normal((pairs, size)))
    away = rng.standard_normal((pairs, size))
    away = unit(away - (away * a).sum(axis=1, keepdims=True) * a)
    cosine = rng.uniform(0.9501, 0.96, (pairs, 1))
    b = cosine * a + np.sqrt(1 - cosine**2) * away
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(np.concatenate([a, b]))], "vec_id bigint, embedding array<double>")
    linked = lambda recall: vector_copies.vector_groups(spark, frame, min_recall=recall).where("n_links = 1").count() / (2 * pairs)
    assert linked(vector_copies.MIN_RECALL) >= 0.94 and linked(1) == 1
    assert vector_copies.search_plan(50_000, 0.95, 0.96)[1] == 12 < vector_copies.search_plan(10**9, 0.95, 0.96)[1]
    assert vector_copies.vector_groups(spark, frame.limit(0)).count() == 0
