"""Sampling documents so that sources, languages and topics reach target shares of the tokens.

Everything here is DataFrame operations. Documents are summed into cells of
source, language and topic. Iterative proportional fitting rakes the cells'
weights until each dimension has its target shares, and each document is then
left out, kept or repeated at its cell's rate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotab.sources.workspace import checkpoint_root

DIMENSIONS = ("source", "lang", "topic")
#: The first pattern found in a text names its topic.
TOPICS = (("legal", r"(?i)\b(licen[cs]e|copyright|warranty)\b"), ("contact", r"@|https?://|www\."), ("tabular", r"\|"), ("promotion", r"!!"))
OTHER_TOPIC = "general"
MISSING = "(none)"
TEMPERATURE = 0.5
KEEP_SHARE = 0.5
_ROUNDS, _MAX_BLOCKS, _TOLERANCE = 5, 10, 1e-3
_BROADCAST_CELLS = 100_000


def topic_column(text: str = "text", rules=TOPICS) -> Column:
    """A coarse topic of a text by the first rule that fits."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.coalesce(*(F.when(whole.rlike(pattern), F.lit(name)) for name, pattern in rules), F.lit(OTHER_TOPIC))


def token_count(text: str = "text") -> Column:
    """Words and marks of a text, and one for its end."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+")).cast("long") + 1


def tempered_targets(cells: DataFrame, dimension: str, temperature: float = TEMPERATURE) -> DataFrame:
    """``(dimension, target)``: present token shares raised to ``temperature`` and scaled to one."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), F.lit(temperature)).alias("power"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("power").alias("all")))).select(dimension, (F.col("power") / F.col("all")).alias("target"))


def rake(spark: SparkSession, cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``weight``, whose sums over each dimension reach the targets.

    ``targets`` has one table ``(dimension, target)`` per dimension; values it does
    not name get no weight. Weights are kept in the checkpoint folder after every
    few rounds, and raking ends when no marginal is off by more than a thousandth,
    or after 50 rounds where the targets cannot all be met.
    """
    checkpoint_root(spark)
    named = cells
    for d, table in targets.items():
        named = named.join(table.select(d, F.col("target").alias(f"_to_{d}")), d, "left").fillna(0.0, [f"_to_{d}"])
    now = named.withColumn("weight", F.col("tokens").cast("double"))
    share = lambda d: F.sum("weight").over(Window.partitionBy(d))
    for _ in range(_MAX_BLOCKS):
        for d in [*targets] * _ROUNDS:
            now = now.withColumn("weight", F.when(share(d) > 0, F.col("weight") * F.col(f"_to_{d}") / share(d)).otherwise(0.0))
        now = now.checkpoint()
        off = now.select(F.greatest(F.lit(0.0), *(F.abs(share(d) - F.col(f"_to_{d}")) for d in targets)).alias("off"))
        if (off.agg(F.max("off")).collect()[0][0] or 0.0) <= _TOLERANCE:
            break
    return now.drop(*(f"_to_{d}" for d in targets))


def sampling_rates(raked: DataFrame, keep_share: float = KEEP_SHARE) -> DataFrame:
    """``raked`` with ``rate``: how many copies of each document of a cell are expected.

    Rates are proportional to weight over tokens and scaled so that the sample
    holds ``keep_share`` times the tokens of the input. Cells that hold less than
    their part of the sample have rates above one: their documents are repeated.
    """
    tokens, weight = raked.agg(F.sum("tokens"), F.sum("weight")).collect()[0]
    scale = keep_share * tokens / weight if weight else 0.0
    return raked.withColumn("rate", F.col("weight") * scale / F.col("tokens"))


def mix_documents(
    spark: SparkSession,
    docs: DataFrame,
    targets: dict[str, DataFrame] | None = None,
    keep_share: float = KEEP_SHARE,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``topic``, ``tokens``, ``rate``, ``copies`` and ``sampled``.

    ``copies`` says how often the sample holds the document: the whole part of its
    cell's ``rate``, and one more with the chance of the remainder. ``sampled``
    tells whether that is at least once.

    ``targets`` holds a table ``(dimension, target)`` of token shares for source,
    lang or topic; a dimension without one is flattened by ``TEMPERATURE``. The
    choice depends on ``doc_id`` and ``seed`` alone, so repeated runs agree and
    rows with the same id share one fate. A null source or language forms its own
    group, ``(none)``. Input columns named like the new ones are replaced. An
    empty table gives an empty result.
    """
    value = lambda d: F.coalesce(F.col(d), F.lit(MISSING))
    typed = docs.withColumns({"topic": topic_column(), "tokens": token_count()})
    checkpoint_root(spark)
    cells = typed.groupBy(*(value(d).alias(d) for d in DIMENSIONS)).agg(F.sum("tokens").alias("tokens")).checkpoint()
    wanted = {d: (targets or {}).get(d) if (targets or {}).get(d) is not None else tempered_targets(cells, d) for d in DIMENSIONS}
    rates = sampling_rates(rake(spark, cells, wanted), keep_share).select(*(F.col(d).alias(f"_{d}") for d in DIMENSIONS), F.col("rate").alias("_rate"))
    small = F.broadcast(rates) if rates.count() <= _BROADCAST_CELLS else rates
    joined = typed.join(small, reduce(lambda a, b: a & b, (value(d) == F.col(f"_{d}") for d in DIMENSIONS)), "left")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    copies = (F.floor("_rate") + (draw < F.col("_rate") - F.floor("_rate")).cast("int")).cast("int")
    return joined.withColumns({"rate": F.col("_rate"), "copies": copies, "sampled": copies > 0}).drop("_rate", *(f"_{d}" for d in DIMENSIONS))
