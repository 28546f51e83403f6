"""Runs of small made-up texts against all periods tried one by one."""

import random

from velotab.llm import periods


def _all_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(periods.MIN_WORDS, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def _kept(words, runs):
    gone = {k for s, n, p in runs for k in range(s + p, s + n)}
    return [w for k, w in enumerate(words) if k not in gone]


def _texts(count, seed):
    """Texts of few different words, many of them made of repeated stretches that repeat themselves inside."""
    chance = random.Random(seed)
    for _ in range(count):
        words = []
        while len(words) < chance.randint(0, 180):
            stretch = [b"%d" % chance.randrange(chance.choice([1, 2, 3, 30])) for _ in range(chance.randint(1, 25))]
            if chance.random() < 0.4:
                stretch = (stretch[: chance.randint(1, 4)] * 30)[: len(stretch)]
            words += stretch * chance.randint(1, 6) + stretch[: chance.randint(0, len(stretch))]
        yield words


def test_runs_equal_brute_force():
    texts = list(_texts(400, 1))
    for first in range(0, len(texts), 5):
        group = texts[first : first + 5]
        for words, (runs, kept) in zip(group, periods._collapsed(group)):
            want = _all_runs(words)
            assert sorted(map(tuple, runs.tolist())) == want and kept == _kept(words, want)


def test_successors_in_ranges():
    import numpy as np

    rng = np.random.default_rng(4)
    values = rng.permutation(300)
    low, high, bound = rng.integers(0, 150, 500), rng.integers(150, 301, 500), rng.integers(0, 700, 500)
    want = [min((v for v in values[a:b].tolist() if v >= x), default=-1) for a, b, x in zip(low, high, bound)]
    assert periods.RangeSuccessor(values).next(low, high, bound, -1).tolist() == want


def test_odd_documents(spark, monkeypatch):
    monkeypatch.setattr(periods, "GROUP_WORDS", 1_000)
    line = "one line of text that is there again and again \n"
    texts = [None, "", " \t\n", "x", line * 20, "é " * 30_000, f"start {line * 2}end", *(b" ".join(t).decode() for t in _texts(40, 2))]
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(None, line * 3, ""), (4, line * 20, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.kept_text) for r in periods.collapse_runs(docs).collect())
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else sorted(_all_runs(words), key=lambda r: (r[0], r[2]))
        want.append((str(doc_id), len(words), runs, " ".join(_kept(words, runs))))
    assert got == sorted(want)
    assert periods.collapse_runs(docs.limit(0)).count() == 0
