"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its score depends on its own form and on that of the
lines beside it, and neighbouring lines influence each other's label. The
probability that a line is good, from the forward-backward marginals, counts by
the line's length towards the document's quality.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotab.llm.corpus import whole_text

TRAIN_DOCUMENTS = 4_000
THRESHOLD = 0.3
_TRAIN_LINES = 64
_DOCUMENTS_AT_ONCE = 256
_LOWER = bytes(range(97, 123))
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_PLAIN_MARKS = b".,;:'\"?()- \t\r"
_HIGH = bytes(range(128, 256))
_FORM = 9


@dataclass(frozen=True)
class LineModel:
    """``weights`` score a line as good (positive) or bad; ``moves[i, j]`` scores label i before label j."""

    weights: np.ndarray
    moves: np.ndarray


def line_form(line: bytes) -> tuple[float, ...]:
    """Shares of capitals, digits and unusual marks, repetition, and length of one line."""
    n = len(line)
    if not n:
        return (0.0,) * (_FORM - 1) + (1.0,)
    rest = line.translate(None, _LOWER)
    no_upper = rest.translate(None, _UPPER)
    no_digit = no_upper.translate(None, _DIGITS)
    marks = no_digit.translate(None, _PLAIN_MARKS + _HIGH)
    words = line.split()
    repeats = sum(map(eq, words, words[1:])) / len(words) if words else 0.0
    return (
        (len(rest) - len(no_upper)) / n,
        (len(no_upper) - len(no_digit)) / n,
        len(marks) / n,
        1.0 if len(marks) * 20 > n else 0.0,
        1.0 - len(set(words)) / len(words) if words else 0.0,
        repeats,
        1.0 if repeats > 0.2 else 0.0,
        min(n, 400) / 400,
        0.0,
    )


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Per line: own form, the form of the lines before and after, and a constant; and the line lengths."""
    lines = text.split(b"\n")
    form = np.array([line_form(x) for x in lines], dtype=np.float64)
    edge = np.zeros((1, _FORM))
    before, after = np.vstack([edge, form[:-1]]), np.vstack([form[1:], edge])
    return np.hstack([form, before, after, np.ones((len(form), 1))]), np.array([len(x) for x in lines], dtype=np.float64)


def _padded(chains: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, chains))
    out, there = np.zeros((len(chains), longest)), np.zeros((len(chains), longest), dtype=bool)
    for i, c in enumerate(chains):
        out[i, : len(c)], there[i, : len(c)] = c, True
    return out, there


def marginals(scores: np.ndarray, there: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` (chains x lines) favour the label good; ``there`` marks real lines,
    which come first in each row. Gives the probability of good per line and the
    expected number of each move over all chains.
    """
    n, t = scores.shape
    local = np.stack([np.exp(-np.clip(scores, 0, 60)), np.exp(np.clip(scores, -60, 0))], axis=2)
    step = np.exp(moves - moves.max())
    ahead, behind = np.ones((n, t, 2)), np.ones((n, t, 2))
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for k in range(1, t):
        now = (ahead[:, k - 1] @ step) * local[:, k]
        ahead[:, k] = now / now.sum(axis=1, keepdims=True)
    for k in range(t - 2, -1, -1):
        now = (behind[:, k + 1] * local[:, k + 1]) @ step.T
        behind[:, k] = np.where(there[:, k + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
    both = ahead * behind
    good = both[:, :, 1] / both.sum(axis=2)
    pairs = ahead[:, :-1, :, None] * step * (behind[:, 1:] * local[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return good, (pairs * there[:, 1:, None, None]).sum(axis=(0, 1))


def fit_line_model(chains: list[np.ndarray], labels: list[int], steps: int = 200, rate: float = 0.4, decay: float = 1e-4) -> LineModel:
    """Gradient ascent on the conditional likelihood; all lines of a text carry its label."""
    cut = [(c[i : i + _TRAIN_LINES], y) for c, y in zip(chains, labels, strict=True) for i in range(0, len(c), _TRAIN_LINES)]
    cut.sort(key=lambda x: len(x[0]))
    groups = []
    for i in range(0, len(cut), 512):
        part = cut[i : i + 512]
        rows = np.vstack([c for c, _ in part])
        _, there = _padded([np.zeros(len(c)) for c, _ in part])
        truth = np.array([y for _, y in part], dtype=float)
        moved = np.array([[((1 - truth) * (there.sum(axis=1) - 1)).sum(), 0.0], [0.0, (truth * (there.sum(axis=1) - 1)).sum()]])
        groups.append((rows, there, np.repeat(truth, there.sum(axis=1)), moved))
    total = sum(len(g[0]) for g in groups)
    params = np.zeros(groups[0][0].shape[1] + 4)
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        slope = -decay * params
        for rows, there, truth, moved in groups:
            scores = np.zeros(there.shape)
            scores[there] = rows @ params[:-4]
            good, pairs = marginals(scores, there, params[-4:].reshape(2, 2))
            slope[:-4] += rows.T @ (truth - good[there]) / total
            slope[-4:] += (moved - pairs).ravel() / total
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        params = params + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return LineModel(params[:-4], params[-4:].reshape(2, 2))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_documents: int = TRAIN_DOCUMENTS) -> LineModel:
    """Learn from at most ``max_documents`` labelled documents, picked by a hash of their id.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null
    in either are left out. Only the text is an input of the model. Unless both
    labels occur there is nothing to tell apart: every text then scores 0.5.
    """
    picked = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    wanted = docs.select("doc_id", whole_text().alias("raw")).join(F.broadcast(picked), "doc_id")

    def features(batches):
        for batch in batches:
            rows = [text_features(t)[0].astype("<f4").tobytes() for t in batch.column("raw").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality").cast(pa.int32()), pa.array(rows, pa.binary())], names=["doc_id", "quality", "lines"])

    found = wanted.mapInArrow(features, "doc_id bigint, quality int, lines binary").toPandas().sort_values("doc_id", kind="stable")
    width = 3 * _FORM + 1
    if set(found["quality"]) != {0, 1}:
        return LineModel(np.zeros(width), np.zeros((2, 2)))
    chains = [np.frombuffer(x, dtype="<f4").reshape(-1, width).astype(float) for x in found["lines"]]
    return fit_line_model(chains, found["quality"].tolist())


def text_scores(texts: list[bytes], model: LineModel) -> np.ndarray:
    """Quality of each text: its lines' probabilities of being good, weighted by length."""
    out = np.zeros(len(texts))
    for i in range(0, len(texts), _DOCUMENTS_AT_ONCE):
        seen = [text_features(t) for t in texts[i : i + _DOCUMENTS_AT_ONCE]]
        order = sorted(range(len(seen)), key=lambda k: len(seen[k][1]))
        while order:
            longest = len(seen[order[-1]][1])
            group = [k for k in order if 2 * len(seen[k][1]) > longest]
            order = order[: len(order) - len(group)]
            scores, there = _padded([seen[k][0] @ model.weights for k in group])
            good, _ = marginals(scores, there, model.moves)
            weight, _ = _padded([seen[k][1] + 1e-6 for k in group])
            out[np.array(group) + i] = (good * weight).sum(axis=1) / weight.sum(axis=1)
    return np.clip(out, 0.0, 1.0)


def quality_column(model: LineModel, text: str = "text"):
    """The quality score (0 to 1) of a text column. Null and empty texts are one empty line
    and get the score the model gives such a line."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(text_scores(texts.tolist(), model))

    return score.asNondeterministic()(whole_text(text))
