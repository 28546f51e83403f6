"""Recovering speakers in plain transcripts, and rendering their turns in one format.

A hidden Markov model reads a transcript line by line. Its states are a speaker's
first line and further lines; what it sees of a line is the speaker marker, if
any, and the line's form. Line forms and the order of speakers are counted in
labelled conversations; how often turns carry markers is learned from the
transcripts themselves by expectation maximisation. Viterbi decoding gives the
likeliest speakers even where markers are missing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotab.llm.corpus import whole_text

ROLES = ("system", "user", "assistant")
#: Names that open a speaker's turn.
SPEAKERS = {"system": ("system", "instructions"), "user": ("user", "human", "customer", "q"), "assistant": ("assistant", "ai", "bot", "agent", "a")}
_NAMES = {name: role for role, names in SPEAKERS.items() for name in names}
MARKER = re.compile(r"^\s*(?:[#>*\[<|]+\s*)?(" + "|".join(sorted(_NAMES, key=len, reverse=True)) + r")\s*(?:[\]>|*]+\s*:?|:)\s*", re.IGNORECASE)
_STATES = 2 * len(ROLES)  # the first line of each role's turn, then its further lines
_FORMS = 20
#: Where learning starts: the chance that a turn opens with its own role's marker, with another's, or that a further line has one.
_OWN_MARKER, _OTHER_MARKER, _STRAY_MARKER = 0.6, 0.005, 0.001
_START_LINES = 10  # the starting values count as much as this many lines of each state
_TABLE_LINES = 200_000


def line_form(line: str) -> int:
    """A line's length on a logarithmic scale, and whether it asks something."""
    return 2 * min(_FORMS // 2 - 1, max(0, len(line).bit_length() - 4)) + line.rstrip().endswith("?")


def read_marker(line: str) -> tuple[int, str]:
    """The role that a line's marker names, or -1, and the line without it."""
    found = MARKER.match(line)
    return (ROLES.index(_NAMES[found[1].lower()]), line[found.end() :]) if found else (-1, line)


@dataclass(frozen=True)
class SpeakerModel:
    """Logarithms of the probabilities of the first state, of moves, and of a line's form and marker in each state.

    The last column of ``markers`` stands for lines without one.
    """

    begin: np.ndarray
    moves: np.ndarray
    forms: np.ndarray
    markers: np.ndarray


def fit_speaker_model(turns: DataFrame) -> SpeakerModel:
    """Count line forms and role changes over all labelled turns ``(conv_id, turn, role, text)``.

    Turns with another or no role are left out. Every event starts from one made-up
    sighting, so an empty table gives an even model.
    """

    def count(batches):
        for batch in batches:
            seen = np.zeros((len(ROLES), 2, _FORMS), dtype=np.int64)
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                for k, line in enumerate(text.split("\n")):
                    seen[ROLES.index(role), min(k, 1), line_form(line)] += 1
            role, later, form = np.nonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (role, later, form, seen[role, later, form])], names=["role", "later", "form", "n"])

    known = turns.where(F.col("role").isin(*ROLES)).select("conv_id", F.col("turn").cast("long").alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text"))
    forms = np.ones((_STATES, _FORMS))
    lines = known.mapInArrow(count, "role bigint, later bigint, form bigint, n bigint").groupBy("role", "later", "form").agg(F.sum("n").alias("n"))
    for r in lines.collect():
        forms[r.role + len(ROLES) * r.later, r.form] += r.n
    roles = known.select("conv_id", "turn", "role")
    following = roles.select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("role").alias("next"))
    changes, begin = np.ones((len(ROLES), len(ROLES))), np.full(_STATES, 1e-9)
    for r in roles.join(following, ["conv_id", "turn"]).groupBy("role", "next").count().collect():
        changes[ROLES.index(r.role), ROLES.index(r.next)] += r["count"]
    for r in roles.where("turn = 0").groupBy("role").count().collect():
        begin[ROLES.index(r.role)] += r["count"]
    begin[: len(ROLES)] += 1
    first, later = forms[: len(ROLES)].sum(axis=1), forms[len(ROLES) :].sum(axis=1)
    ends = first / (first + later)  # the chance that a line is its turn's last
    moves = np.full((_STATES, _STATES), 1e-12)
    for r in range(len(ROLES)):
        for state in (r, r + len(ROLES)):
            moves[state, : len(ROLES)] += ends[r] * changes[r] / changes[r].sum()
            moves[state, r + len(ROLES)] += 1 - ends[r]
    return SpeakerModel(np.log(begin / begin.sum()), np.log(moves), np.log(forms / forms.sum(axis=1, keepdims=True)), np.log(_first_markers()))


def _first_markers() -> np.ndarray:
    """The chance of each marker (the last column: none) in each state before any transcript is read."""
    n = len(ROLES)
    seen = np.full((_STATES, n + 1), _STRAY_MARKER)
    seen[:n, :n] = _OTHER_MARKER
    seen[np.arange(n), np.arange(n)] = _OWN_MARKER
    seen[:, n] = 1 - seen[:, :n].sum(axis=1)
    return seen


def marker_counts(texts: list[str], model: SpeakerModel) -> np.ndarray:
    """How often each state is expected to have shown each marker in the texts, by the forward-backward algorithm.

    Texts of similar length are worked through side by side. Places after a text's
    end fit every state equally and are not counted.
    """
    none, past = len(ROLES), len(ROLES) + 1
    read = ([read_marker(line) for line in text.split("\n")] for text in texts)
    lines = sorted(([(marker if marker >= 0 else none, line_form(line)) for marker, line in told] for told in read), key=len)
    markers, forms = (np.hstack([scores, np.zeros((_STATES, 1))]) for scores in (model.markers, model.forms))
    begin, moves, totals = np.exp(model.begin), np.exp(model.moves), np.zeros((_STATES, none + 1))
    scaled = lambda x: x / x.sum(axis=-1, keepdims=True)
    while lines:
        longest = len(lines[-1])
        some = lines[-max(1, _TABLE_LINES // longest) :]
        del lines[-len(some) :]
        marker, form = np.full((longest, len(some)), past), np.full((longest, len(some)), _FORMS)
        for k, told in enumerate(some):
            marker[: len(told), k], form[: len(told), k] = np.transpose(told)
        fit = np.exp(markers.T[marker] + forms.T[form])
        ahead, behind = np.empty_like(fit), np.ones_like(fit)
        ahead[0] = scaled(begin * fit[0])
        for t in range(1, longest):
            ahead[t] = scaled(ahead[t - 1] @ moves * fit[t])
        for t in range(longest - 2, -1, -1):
            behind[t] = scaled((behind[t + 1] * fit[t + 1]) @ moves.T)
        states = scaled(ahead * behind)
        for m in range(none + 1):
            totals[:, m] += states[marker == m].sum(axis=0)
    return totals


def learn_markers(transcripts: DataFrame, model: SpeakerModel, text: str = "text", rounds: int = 5, tolerance: float = 0.005) -> SpeakerModel:
    """``model`` with the marker probabilities that fit the transcripts best.

    Each round reads all transcripts, null and blank ones aside, and adds up the
    expected sightings of every marker in every state: at most 24 numbers reach
    the driver. Learning ends once no probability moves by more than ``tolerance``.
    Without transcripts the model stays as it is.
    """
    texts = transcripts.select(whole_text(text).alias("raw"))
    for _ in range(rounds):

        def count(batches, model=model):
            for batch in batches:
                told = [t for t in (raw.decode() for raw in batch.column("raw").to_pylist()) if t.strip()]
                totals = marker_counts(told, model)
                state, marker = np.nonzero(totals)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (state, marker, totals[state, marker])], names=["state", "marker", "n"])

        seen = _START_LINES * _first_markers()
        sums = texts.mapInArrow(count, "state bigint, marker bigint, n double").groupBy("state", "marker").agg(F.sum("n").alias("n")).collect()
        if not sums:
            return model
        for r in sums:
            seen[r.state, r.marker] += r.n
        learned = seen / seen.sum(axis=1, keepdims=True)
        moved = np.abs(learned - np.exp(model.markers)).max()
        model = replace(model, markers=np.log(learned))
        if moved <= tolerance:
            break
    return model


def split_turns(text: str, model: SpeakerModel) -> list[tuple[str, str]]:
    """The transcript's turns as ``(role, text)``, markers removed."""
    read = [read_marker(line) for line in text.split("\n")]
    seen = model.markers[:, [m for m, _ in read]] + model.forms[:, [line_form(line) for _, line in read]]
    score, back = model.begin + seen[:, 0], np.zeros((len(read), _STATES), dtype=np.int8)
    for t in range(1, len(read)):
        ways = score[:, None] + model.moves
        back[t] = ways.argmax(axis=0)
        score = ways.max(axis=0) + seen[:, t]
    state, path = int(score.argmax()), []
    for t in range(len(read) - 1, -1, -1):
        path.append(state)
        state = int(back[t, state])
    turns: list[tuple[str, list[str]]] = []
    for state, (_, line) in zip(reversed(path), read):
        if state < len(ROLES) or not turns:
            turns.append((ROLES[state % len(ROLES)], []))
        turns[-1][1].append(line)
    return [(role, "\n".join(lines)) for role, lines in turns]


def render_turns(turns: list[tuple[str, str]]) -> str:
    """Each turn as its role between bars, its text on the next lines, and an end mark."""
    return "".join(f"<|{role}|>\n{text.strip()}\n<|end|>\n" for role, text in turns)


def format_transcripts(transcripts: DataFrame, model: SpeakerModel, id_col: str = "conv_id", text: str = "text") -> DataFrame:
    """``(id, n_turns, roles, rendered)`` for each transcript.

    ``roles`` lists the speakers in order. A null or blank transcript has no turns
    and an empty rendering. Repeated ids are handled row by row; other columns
    are not read.
    """
    schema = f"{id_col} bigint, n_turns int, roles array<string>, rendered string"

    def render(batches):
        for batch in batches:
            texts = [t.decode() for t in batch.column("raw").to_pylist()]
            turns = [split_turns(t, model) if t.strip() else [] for t in texts]
            columns = [batch.column(0), pa.array([len(t) for t in turns], pa.int32()), pa.array([[r for r, _ in t] for t in turns], pa.list_(pa.string())), pa.array([render_turns(t) for t in turns], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "n_turns", "roles", "rendered"])

    return transcripts.select(F.col(id_col).cast("bigint").alias(id_col), whole_text(text).alias("raw")).mapInArrow(render, schema)
