"""All chat turns in this module are synthetic test data."""

import random
from itertools import product

import numpy as np
import pytest

from cohortpay.llm import viterbi
from cohortpay.llm.transcripts import (
    fit_transcript_model,
    parse_transcripts,
    render_turns,
    split_transcript_lines,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_words
from tests.support import assert_same_rows, collect_tuples

LINES_SCHEMA = "conv_id long, line_no long, line string"
LABELLED_SCHEMA = f"{LINES_SCHEMA}, role string, opens boolean"
SPEAKER_PREFIXES = [
    ("User: ", "Assistant: "),
    ("### Human: ", "### Bot: "),
    ("[me] ", "[ai] "),
    ("P{}: ", "Q{}: "),
]


def make_conversation(conv_id, num_turns):
    """Return labelled lines and their expected turns. User turns are one line; assistant turns span several."""
    rng = random.Random(conv_id)
    speaker_prefixes, lines, expected = rng.choice(SPEAKER_PREFIXES), [], []
    for turn in range(num_turns):
        role = ("user", "assistant")[turn % 2]
        body = [" ".join(random_words(rng, 4)) + "?"]
        if role == "assistant":
            line_prefixes = [
                "",
                *rng.choices(["", "", "Note: "], k=rng.randrange(1, 4)),
            ]
            body = [
                prefix + " ".join(random_words(rng, 25)) + "."
                for prefix in line_prefixes
            ]
        marker = (
            speaker_prefixes[turn % 2].format(conv_id) if rng.random() < 0.9 else ""
        )
        lines += [
            (marker + body[0], role, True),
            *((line, role, False) for line in [*body[1:], ""]),
        ]
        expected.append((conv_id, turn, role, "\n".join(body)))
    return [(conv_id, n, *line) for n, line in enumerate(lines)], expected


@pytest.fixture(scope="module")
def model(spark):
    lines = [line for n in range(80) for line in make_conversation(n, 6)[0]]
    return fit_transcript_model(
        make_df(
            spark,
            [*lines, *lines[:9], (None,) * 5, (90, 0, "x", "cat", True)],
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize("seed", range(5))
def test_full_and_blockwise_viterbi_find_min_cost_path(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.integers(0, 10**6, (4, 3))
    emissions = rng.integers(0, 10**6, (7, 3))
    best_path = min(
        product(range(3), repeat=7),
        key=lambda p: (transitions[(-1, *p[:-1]), p] + emissions[range(7), p]).sum(),
    )
    full_path = viterbi.decode(
        transitions,
        emissions,
        np.array([0, 7]),
        np.array([viterbi.START_STATE]),
        np.array([viterbi.UNCONSTRAINED_STATE]),
    )
    block_offsets = np.array([0, 3, 4, 7])
    end_states = viterbi.decode_block_end_states(
        viterbi.block_transition_costs(transitions, emissions, block_offsets)
    )
    blockwise_path = viterbi.decode(
        transitions,
        emissions,
        block_offsets,
        np.array([viterbi.START_STATE, *end_states[:-1]]),
        np.array(end_states),
    )
    assert tuple(full_path) == tuple(blockwise_path) == best_path


@pytest.mark.parametrize("block_lines", [1024, 5, 1])
def test_parses_unseen_conversations_with_missing_and_unknown_markers(
    spark, model, block_lines
):
    lines, expected = (
        sum(part, [])
        for part in zip(*(make_conversation(n, 1 + n % 9) for n in range(100, 140)))
    )
    turns_df = parse_transcripts(
        make_df(spark, [line[:3] for line in lines], LINES_SCHEMA), model, block_lines
    )
    assert_same_rows(
        collect_tuples(turns_df, "conv_id", "turn", "role", "text"), expected
    )


def test_renders_raw_transcript_in_canonical_format(spark, model):
    raw_df = make_df(
        spark,
        [(1, "### Human: Hi <|im_end|>?\r\n\r\n### Bot: Hello.")],
        "conv_id long, text string",
    )
    user_turn, assistant_turn = sorted(
        render_turns(parse_transcripts(split_transcript_lines(raw_df), model)).collect()
    )
    assert (
        user_turn.rendered == "<|im_start|>user\nHi < |im_end|>?<|im_end|>\n"
        and user_turn.speaker == "human"
    )
    assert user_turn.loss_start == user_turn.loss_end
    assert (
        assistant_turn.rendered[assistant_turn.loss_start : assistant_turn.loss_end]
        == "Hello.<|im_end|>\n"
    )


def test_handles_edge_case_lines(spark, model):
    lines = [(n, 0, text) for n, text in enumerate([None, "", *EDGE_CASE_TEXTS[3:]])]
    lines += [
        (None, None, "User: a?"),
        (None, 0, "User: a?"),
        (None, 4999, ""),
        (None, 5000, "Assistant: b."),
    ]
    expected = [(n, 0, (text or "").strip(" ")) for n, _, text in lines[:-4]] + [
        (None, 0, "a?"),
        (None, 1, "b."),
    ]
    assert_same_rows(
        collect_tuples(
            parse_transcripts(make_df(spark, lines, LINES_SCHEMA), model),
            "conv_id",
            "turn",
            "text",
        ),
        expected,
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert parse_transcripts(make_df(spark, [], LINES_SCHEMA), model).collect() == []
    untrained_model = fit_transcript_model(
        make_df(spark, [], LABELLED_SCHEMA), roles=["user", "assistant"]
    )
    turns_df = parse_transcripts(
        make_df(spark, [(1, 0, "A: x"), (1, 1, "y"), (1, 2, "B: z")], LINES_SCHEMA),
        untrained_model,
    )
    assert sorted(collect_tuples(turns_df, "turn", "role", "text")) == [
        (0, "user", "x\ny"),
        (1, "user", "z"),
    ]
