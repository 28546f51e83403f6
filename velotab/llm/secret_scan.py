"""Credentials in whole texts: fixed patterns, and random strings found by character models.

Everything here is a column expression, so the scan runs inside Spark's own
operators. A span is ``(start, end, kind)`` in code points, its end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_CHARS = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
#: Stands in a text for each character of the spans found so far.
_COVER = "\uffff"
CANDIDATE = rf"(?<![A-Za-z0-9+/_={_COVER}-])[A-Za-z0-9+/_=-]{{16,}}+(?!{_COVER})"
SAMPLE_DOCUMENTS = 2_000
SAMPLE_STRINGS = 10_000
MASK = "[SECRET]"
#: At most this share of ordinary identifiers kept back from training may look random.
MAX_FALSE_SHARE = 0.001
#: Words that names in code, configuration and web addresses are made of.
NAME_WORDS = """
access account action add address admin alert all api app archive article asset auth backup base batch binary block blog branch browser
buffer build by cache call card category channel check child class client cloud code column comment commons commit config connect content
context count create current custom data database date day default delete design detail device docs document domain download edit empty
engine entity error event example export factory feature field file filter first folder form format frame from gateway get global graph
group guide handler hash header health help history home host html http icon id image import index info input install internal is item
java job json key language last layout library license link list load local log login manager map mark media member memory menu message
method mobile model module monitor name network new next node not number object of old on open option order org output owner package page
parser path payment phone photo platform player plugin policy port post press price print product profile
""".split()

_FIRST, _CHARS = 43, 80  # code points '+' to 'z', which hold every character of a candidate
_SPANS = "array<struct<start:int,end:int,kind:int>>"
_CHUNK = 128


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


@dataclass(frozen=True)
class RandomStringModel:
    """Log-likelihood ratio of each character pair, random strings against identifiers, and the
    mean ratio from which on a string counts as random."""

    ratios: tuple[float, ...]
    threshold: float = 0.0

    def mean_ratio(self, token: Column) -> Column:
        """Log ratio per character pair of a string; strings of one character have 0."""
        table = F.split(F.lit(",".join(f"{r:.2f}" for r in self.ratios)), ",").cast("array<double>")
        code = lambda c: F.ascii(c) - _FIRST
        begin = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

        def step(seen, char):
            pair = F.element_at(table, (seen["last"] * _CHARS + code(char) + 1).cast("int"))
            return F.struct(code(char).alias("last"), (seen["sum"] + F.when(seen["last"] >= 0, pair).otherwise(0.0)).alias("sum"))

        return F.aggregate(F.split(token, ""), begin, step, lambda seen: seen["sum"]) / F.greatest(F.length(token) - 1, F.lit(1))

    def looks_random(self, token: Column) -> Column:
        return ~token.rlike("^[0-9]+$") & (self.mean_ratio(token) > self.threshold)


def fit_random_string_model(samples: DataFrame) -> RandomStringModel:
    """Character-pair models of both labels from ``(token, is_random)`` rows.

    Four fifths of the tokens, by their hash, are counted by Spark; at most 12,800
    counts reach the driver. The others set the threshold: half-way between the
    ordinary and the random ones, or higher where that would take more than
    ``MAX_FALSE_SHARE`` of the ordinary ones for random. Null and empty tokens are left
    out. Rare pairs lean on how common their second character is, so unseen ones stay
    finite. Without samples of both labels nothing looks random.
    """
    usable = samples.where("length(token) > 1").withColumn("held_out", F.pmod(F.xxhash64("token"), F.lit(5)) == 0)
    chars = F.split("token", "")
    pairs = F.arrays_zip(chars.alias("a"), F.slice(chars, 2, F.size(chars) - 1).alias("b"))
    seen = usable.where("not held_out").select("is_random", F.explode(pairs).alias("p")).select("is_random", (F.ascii("p.a") - _FIRST).alias("a"), (F.ascii("p.b") - _FIRST).alias("b"))
    inside = seen.where(F.col("a").between(0, _CHARS - 1) & F.col("b").between(0, _CHARS - 1))
    counts = {(r.is_random, r.a, r.b): r["count"] for r in inside.groupBy("is_random", "a", "b").count().collect()}
    logs = {}
    for label in (True, False):
        seen = [[counts.get((label, a, b), 0) for b in range(_CHARS)] for a in range(_CHARS)]
        single = [1 + sum(row[b] for row in seen) for b in range(_CHARS)]
        common = [n / sum(single) for n in single]
        logs[label] = [math.log((n + p) / (sum(row) + 1)) for row in seen for n, p in zip(row, common)]
    ratios = tuple(x - y for x, y in zip(logs[True], logs[False]))
    score = RandomStringModel(ratios).mean_ratio(F.col("token"))
    share = lambda p: F.percentile_approx("score", F.lit(p), F.lit(100_000))
    levels = usable.where("held_out").select("is_random", score.alias("score")).groupBy("is_random").agg(share(1 - MAX_FALSE_SHARE).alias("high"), share(0.5).alias("middle")).collect()
    level = {r.is_random: r for r in levels}
    if len(level) < 2:
        return RandomStringModel(ratios, math.inf)
    return RandomStringModel(ratios, max(level[False].high, (level[False].middle + level[True].middle) / 2))


def _written_as_names(words: Column, style: Column) -> Column:
    """Words joined as names are in code, addresses and dates, in one of ten styles."""
    joined = lambda mark, each=lambda w: w: F.array_join(F.transform(words, each), mark)
    lower, number = F.lower, F.abs(F.xxhash64(F.array_join(words, " ")))
    day = F.date_format(F.date_add(F.lit("1995-01-01").cast("date"), (number % 15_000).cast("int")), "yyyy/MM/dd")
    camel = joined("", lambda w: F.initcap(w))
    forms = [
        joined("_", lower), joined("-", lower), joined("/", lower), camel, joined("_", F.upper), joined("", lower),
        F.concat(F.lower(F.substring(camel, 1, 1)), F.substring(camel, F.lit(2), F.length(camel))),
        F.concat(F.lit("/"), day, F.lit("/"), joined("-", lower)),
        F.concat(joined("-", lower), F.lit("-"), F.translate(day, "/", "-"), F.lit("-"), (number % 1000).cast("string")),
        F.concat(joined("/", lower), F.lit("/"), (number % 10_000_000).cast("string"), F.lit("/page="), (number % 50).cast("string")),
    ]
    chosen = F.pmod(style, F.lit(len(forms)))
    return F.coalesce(*(F.when(chosen == k, form) for k, form in enumerate(forms)))


def labelled_samples(spark: SparkSession, docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS, strings: int = SAMPLE_STRINGS) -> DataFrame:
    """``(token, is_random)``: random strings made from digests, and ordinary names.

    Names are made of ``NAME_WORDS`` and of some neighbouring words in at
    most ``max_documents`` documents, which are picked by a hash of their id; what the fixed
    patterns match there is cut out first. Rows of one mark, as under a heading, are ordinary too.
    """
    digest = F.concat(F.sha2(F.col("id").cast("string"), 256), F.sha2(F.concat(F.lit("more"), F.col("id")), 256))
    printed, size = F.translate(F.base64(F.unhex(digest)), "=\r\n", ""), (16 + F.col("id") % 49).cast("int")
    made = F.array(digest, printed, F.translate(printed, "+/", "-_"), F.regexp_replace(printed, "[+/]", ""), F.regexp_replace(F.upper(printed), "[+/]", ""))
    positive = spark.range(strings).select(F.explode(F.transform(made, lambda s: F.substring(s, F.lit(1), size))).alias("token"), F.lit(True).alias("is_random"))

    vocabulary = F.split(F.lit(" ".join(NAME_WORDS)), " ")
    pick = lambda k: F.element_at(vocabulary, (F.pmod(F.xxhash64("id", F.lit(1) * k), F.lit(len(NAME_WORDS))) + 1).cast("int"))
    names = spark.range(2 * strings).select(F.transform(F.sequence(F.lit(1), (2 + F.pmod(F.xxhash64("id"), F.lit(4))).cast("int")), pick).alias("words"), F.col("id").alias("style"))
    picked = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    plain = F.regexp_replace("text", F.lit(f"{ASSIGNMENT}|{ACCESS_KEY}|{HEX_STRING}"), F.lit(" "))
    words = F.regexp_extract_all(plain, F.lit("[A-Za-z]{2,}"), F.lit(0))
    group = lambda every, k: F.struct(F.slice(every, 9 * k + 1, F.lit(3)).alias("words"), k.alias("style"))
    groups = _let(words, lambda every: F.transform(F.sequence(F.lit(0), F.floor(F.size(every) / 9)), lambda k: group(every, k)))
    found = docs.join(F.broadcast(picked), "doc_id", "left_semi").where("text is not null").select(F.inline(groups))
    written = names.unionByName(found).select(_written_as_names(F.col("words"), F.col("style")).alias("token"))
    marks = spark.range(600).select(F.repeat(F.element_at(F.split(F.lit("- = _ / + x"), " "), (F.col("id") % 6 + 1).cast("int")), (16 + F.col("id") / 6).cast("int")).alias("token"))
    return positive.unionByName(written.unionByName(marks).select("token", F.lit(False).alias("is_random")))


def _matches(text: Column, pattern: str, good: Callable[[Column], Column]) -> Column:
    """``(gap, match, good)`` of every match, the text before it since the last one, and of the end of the text."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    whole = F.arrays_zip(between.alias("gap"), found.alias("match"))
    return F.transform(whole, lambda p: F.struct(p["gap"].alias("gap"), F.coalesce(p["match"], F.lit("")).alias("match"), F.coalesce(good(p["match"]), F.lit(False)).alias("good")))


def _placed(matches: Column, kind: str) -> Column:
    """Spans of the good matches. They are placed in chunks, so that the time grows in line with their number."""
    size = lambda m: F.length(m["gap"]) + F.length(m["match"])

    def in_chunk(part: Column, start: Column) -> Column:
        def step(seen, m):
            begin = seen["at"] + F.length(m["gap"])
            end = begin + F.length(m["match"])
            span = F.array(F.struct(begin.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind")))
            return F.struct(end.alias("at"), F.when(m["good"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

        return F.aggregate(part, F.struct(start.alias("at"), F.array().cast(_SPANS).alias("spans")), step, lambda seen: seen["spans"])

    def in_text(parts: Column) -> Column:
        chunk = lambda k: F.slice(parts, k * _CHUNK + 1, F.lit(_CHUNK))
        numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / _CHUNK).cast("int"))
        length = lambda k: F.aggregate(chunk(k), F.lit(0), lambda n, m: n + size(m))
        starts = F.aggregate(numbers, F.array(F.lit(0)), lambda done, k: F.concat(done, F.array(F.element_at(done, -1) + length(k))))
        return _let(starts, lambda at: F.flatten(F.transform(numbers, lambda k: in_chunk(chunk(k), F.element_at(at, k + 1)))))

    return _let(matches, in_text)


def _covered(matches: Column, text: Column, cover: Callable[[Column], Column]) -> Column:
    """The text with ``cover`` in place of its good matches; null ``matches`` leave it as it is."""
    shown = lambda m: F.concat(m["gap"], F.when(m["good"], cover(m["match"])).otherwise(m["match"]))
    return F.coalesce(F.array_join(F.transform(matches, shown), ""), text)


def _both(text: Column, a: Column, b: Column) -> Column:
    """The text with what either of two versions of it covers; only texts with both kinds of matches are gone through."""
    chars = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: F.when(y == _COVER, y).otherwise(x))
    return F.when(a == text, b).when(b == text, a).otherwise(F.array_join(chars, ""))


def find_secrets(docs: DataFrame, model: RandomStringModel, text: str = "text") -> DataFrame:
    """``docs`` with ``secret_spans``, found in the whole text and in order of start and kind, and ``masked_text``.

    Kinds are indexes into ``KINDS``. ``assign`` is a credential word with a value
    of 6 characters or more, ``access`` an access-key id, ``hex`` a run of 24 or
    more hexadecimal digits; these never overlap within a kind. ``random`` is a
    string of 16 or more credential characters, not all digits, that the model
    finds likelier random than an ordinary name and that meets no other span.
    ``masked_text`` has ``MASK`` for each stretch that spans cover. Null and empty
    texts have no spans and stay as they are; very long texts and many matches take
    time in line with their number. Rows are handled one by one, repeated ones alike.
    Input columns named like the new ones are replaced; all others are kept. An empty
    table gives an empty result.
    """
    whole, always = F.coalesce(F.col(text), F.lit("")), lambda match: match.isNotNull()
    valued = lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= MIN_VALUE_CHARS
    base = {"assign": (ASSIGNMENT, valued), "access": (ACCESS_KEY, always), "hex": (HEX_STRING, always)}
    found = docs.withColumns({f"_{kind}": F.when(whole.rlike(pattern), _matches(whole, pattern, good)) for kind, (pattern, good) in base.items()})
    covered = [_covered(F.col(f"_{kind}"), whole, lambda match: F.repeat(F.lit(_COVER), F.length(match))) for kind in base]
    found = found.withColumn("_rest", _both(whole, covered[0], covered[1])).withColumn("_rest", _both(whole, F.col("_rest"), covered[2]))
    rest = F.col("_rest")
    found = found.withColumn("_random", F.when(rest.rlike(CANDIDATE), _matches(rest, CANDIDATE, model.looks_random)))
    spans = [F.when(F.exists(f"_{kind}", lambda m: m["good"]), _placed(F.col(f"_{kind}"), kind)).otherwise(F.array().cast(_SPANS)) for kind in KINDS]
    ordered = F.array_sort(F.concat(*spans), lambda a, b: _by_start_and_kind(a) - _by_start_and_kind(b))
    left = _covered(F.col("_random"), rest, lambda _: F.lit(_COVER))
    masked = F.when(left == whole, F.col(text)).otherwise(F.regexp_replace(left, f"{_COVER}+", MASK))
    return found.withColumns({"secret_spans": ordered, "masked_text": masked}).drop("_rest", *(f"_{kind}" for kind in KINDS))


def _by_start_and_kind(span: Column) -> Column:
    return span["start"] * len(KINDS) + span["kind"]


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
