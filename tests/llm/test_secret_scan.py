"""The credential scan against plain regular expressions. All credentials here are made up for the tests."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from velotab.llm import secret_scan

ORDINARY = [
    "See https://example.org/2024/05/17/some-article-title",
    "getUserAccountSettingsById com_example_service_handler org/apache/commons/lang",
    "-" * 60,
    "a well-known-and-often-used-phrase",
    "AbstractSingletonProxyFactoryBean /usr/local/lib/site-packages/core/multiarray",
    "2024-05-17T12:30:00+00:00 Donaudampfschifffahrtsgesellschaft internationalisation",
]
PATTERNS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]


@pytest.fixture(scope="module")
def samples(spark):
    docs = spark.createDataFrame([(1, "The settlement of the northern river and its people was described by many authors.")], "doc_id bigint, text string")
    return secret_scan.labelled_samples(spark, docs, strings=4_000).checkpoint()


@pytest.fixture(scope="module")
def model(samples):
    return secret_scan.fit_random_string_model(samples)


def _found(spark, model, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r.doc_id: r for r in secret_scan.find_secrets(rows, model).collect()}


def test_error_rates_on_strings_kept_back(samples, model):
    kept_back = samples.where("pmod(xxhash64(token), 5) = 0 and length(token) >= 16")
    rates = {r.is_random: r.share for r in kept_back.groupBy("is_random").agg(F.avg(model.looks_random(F.col("token")).cast("int")).alias("share")).collect()}
    assert rates[False] <= 0.01 and rates[True] >= 0.95


def test_ordinary_names_stay(spark, model):
    assert all(r.secret_spans == [] and r.masked_text == r.text for r in _found(spark, model, ORDINARY).values())


def test_fixed_patterns_equal_plain_python(spark, model):
    chance, parts = random.Random(3), ["password", "Token", "api_key", "API", "_KEY", "SECRET", "AKIA", "ABCDEFGHIJKLMNOPQ", "0a" * 12, "f" * 23, "=", ":", " ", "'", "x9/", "é😀", "abc.de", "\n"]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 30))) for _ in range(1_500)] + [None, ""]
    for k, r in _found(spark, model, texts).items():
        text = texts[k] or ""
        want = sorted((m.start(), kind, m.end()) for kind, (_, pattern, good) in enumerate(PATTERNS) for m in pattern.finditer(text) if good(m))
        got = [(s.start, s.kind, s.end) for s in r.secret_spans]
        assert [s for s in got if s[1] < 3] == want
        more = [s for s in got if s[1] == 3]
        assert all(b <= s or e <= a for a, _, b in more for s, _, e in want)
        gone = {i for a, _, b in got for i in range(a, b)}
        left = "".join("\0" if i in gone else c for i, c in enumerate(text))
        assert r.masked_text == (None if texts[k] is None else re.sub("\0+", "[SECRET]", left))


def test_random_strings_are_masked(spark, model):
    made_up = "gX9_kQ2vZt7LmW4pRb8sYd3HnJc6"
    got = _found(spark, model, [f"the key {made_up} and understandablewords", made_up * 2])
    assert got[0].masked_text == "the key [SECRET] and understandablewords" and secret_scan.KINDS[got[0].secret_spans[0].kind] == "random"
    assert got[1].masked_text == "[SECRET]"


def test_many_matches_take_time_in_line(spark, model):
    text = lambda n: " ".join(hashlib.sha256(b"%d" % k).hexdigest() for k in range(n))
    seconds = []
    for n in (3_000, 3_000, 30_000):
        start = time.monotonic()
        assert len(_found(spark, model, [text(n)])[0].secret_spans) == n
        seconds.append(time.monotonic() - start)
    assert seconds[2] < 20 * max(seconds[1], 0.5)


def test_odd_tables(spark, model):
    """Clashing columns are replaced, others kept, repeated rows treated alike; without both labels nothing looks random."""
    rows = spark.createDataFrame([(1, "token=abcdefgh", "x", 7)] * 2, "doc_id bigint, text string, secret_spans string, masked_text int")
    assert [r.masked_text for r in secret_scan.find_secrets(rows, model).collect()] == ["[SECRET]"] * 2
    assert secret_scan.find_secrets(rows.limit(0), model).count() == 0
    nothing = spark.createDataFrame([], "token string, is_random boolean")
    undecided = secret_scan.fit_random_string_model(nothing)
    assert secret_scan.find_secrets(spark.createDataFrame([("gX9_kQ2vZt7LmW4pRb8sYd3HnJc6",)], "text string"), undecided).collect()[0].secret_spans == []
