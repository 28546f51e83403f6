"""Speakers recovered from plain transcripts; all chat turns here are made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from velotab.llm import transcripts

TURNS = "conv_id bigint, turn int, role string, text string"
TOLD = "conv_id bigint, text string"


def _conversation(rng, turns=6):
    """Short questions and long answers of one to three lines."""
    line = lambda low, high: "x" * rng.randint(low, high)
    return [(role, "\n".join(line(*size) for _ in range(rng.randint(1, 3)))) for _, role, size in zip(range(turns), itertools.cycle(("user", "assistant")), itertools.cycle(((5, 60), (100, 900))))]


def _transcript(rng, turns, marked):
    return "\n".join(f"{role.title()}: {text}" if rng.random() < marked else text for role, text in turns)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(c, t, *turn) for c in range(100) for t, turn in enumerate(_conversation(rng))]
    return transcripts.fit_speaker_model(spark.createDataFrame(rows + [(1, 9, None, "odd"), (1, 10, "user", None)], TURNS))


def _paths(text, model):
    """Every path of states through a text with its log-probability."""
    read = [(transcripts.read_marker(line)[0], transcripts.line_form(transcripts.read_marker(line)[1])) for line in text.split("\n")]
    for path in itertools.product(range(6), repeat=len(read)):
        score = model.begin[path[0]] + sum(model.moves[a, b] for a, b in zip(path, path[1:]))
        yield path, score + sum(model.markers[s, m] + model.forms[s, f] for s, (m, f) in zip(path, read)), read


TEXTS = ["User: hi\nthere", "why\n" + "y" * 300 + "\nAI: " + "z" * 200, "bot: one\n\nq: two\nthree?", "System: be kind\n" + "k" * 700 + "\nhm"]


@pytest.mark.parametrize("text", TEXTS)
def test_decoding_finds_the_best_of_all_paths(model, text):
    best, _, _ = max(_paths(text, model), key=lambda p: p[1])
    expected = [transcripts.ROLES[s % 3] for k, s in enumerate(best) if s < 3 or k == 0]
    assert [role for role, _ in transcripts.split_turns(text, model)] == expected


def test_expected_markers_equal_a_sum_over_all_paths(model):
    expected = np.zeros((6, 4))
    for text in TEXTS:
        paths = list(_paths(text, model))
        whole = np.logaddexp.reduce([score for _, score, _ in paths])
        for path, score, read in paths:
            for state, (marker, _) in zip(path, read):
                expected[state, marker] += np.exp(score - whole)
    np.testing.assert_allclose(transcripts.marker_counts(TEXTS, model), expected, atol=1e-6)


def test_marker_rates_are_learned_and_roles_recovered_in_unseen_conversations(spark, model):
    rng = random.Random(2)
    unseen = [_conversation(rng) for _ in range(400)]
    rows = [(c, _transcript(rng, turns, 0.3)) for c, turns in enumerate(unseen)]
    told = spark.createDataFrame([*rows, (-1, None), (-2, " ")], TOLD)
    learned = transcripts.learn_markers(told, model)
    assert abs(np.exp(learned.markers[1, 1]) - 0.3) < 0.05 and abs(np.exp(learned.markers[2, 2]) - 0.3) < 0.05
    assert np.exp(learned.markers[4:, :3]).max() < 0.01
    got = {r.conv_id: r.roles for r in transcripts.format_transcripts(told, learned).collect()}
    right = sum(got[c] == [role for role, _ in turns] for c, turns in enumerate(unseen))
    assert right >= 0.9 * len(unseen) and got[-1] == got[-2] == []


def test_an_empty_table_teaches_nothing(spark, model):
    nothing = spark.createDataFrame([], TOLD)
    assert transcripts.learn_markers(nothing, model) is model
    assert transcripts.format_transcripts(nothing, model).count() == 0


def test_transcripts(spark):
    turns = [(c, t, ("user", "assistant")[t % 2], "Why so?" if t % 2 == 0 else "Because of a long and patient explanation.\n" * 2) for c in range(20) for t in range(4)]
    model = transcripts.fit_speaker_model(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"))
    told = "User: Why so?\nAI: Because of a long and patient explanation.\nWhy so?\nBecause of a long and patient explanation."
    rows = spark.createDataFrame([(1, told), (2, None), (3, "")], "conv_id bigint, text string")
    got = {r.conv_id: r for r in transcripts.format_transcripts(rows, model).collect()}
    assert got[1].roles == ["user", "assistant", "user", "assistant"] and got[1].rendered.startswith("<|user|>\nWhy so?\n<|end|>\n")
    assert got[2].n_turns == got[3].n_turns == 0 and got[2].rendered == ""
