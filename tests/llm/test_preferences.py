"""Tests for preference formatting against a pure-Python reference. All chat turns are synthetic."""

import os
import random
import re

import pytest

from rinkhouse.llm.preferences import ChatTemplate, format_pairs, format_preferences
from rinkhouse.sources.tables import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
PAIR_SCHEMA = dict.fromkeys(
    ("chosen", "rejected"), "array<struct<role: string, text: string>>"
)


def get_conversation_turns(rows, conv_id):
    distinct_turns = {
        (turn or 0, role or "unknown", text or "")
        for cid, turn, role, text in rows
        if cid == conv_id
    }
    return [(role, text) for _, role, text in sorted(distinct_turns)]


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_common_prefix_is_prompt_and_loss_mask_covers_only_assistant_turns(spark):
    prefix = [("user", "Hi"), ("assistant", "Hello"), ("user", "2+2?")]
    pair = (
        [*prefix, ("assistant", "4 \U0001f3d2")],
        [*prefix, ("assistant", "5"), ("user", "No")],
    )
    template = ChatTemplate("[", "] ", "</s>", " ")
    pairs_df = with_conflicting_columns(
        create_local_df(spark, [pair], PAIR_SCHEMA), "prompt", "usable"
    )
    formatted_df = format_pairs(pairs_df, template)
    (row,) = formatted_df.collect()
    assert row.prompt == "[user] Hi</s> [assistant] Hello</s> [user] 2+2?</s> "
    assert (row.chosen_completion, row.chosen_mask) == (
        "[assistant] 4 \U0001f3d2</s> ",
        [(12, 19)],
    )
    assert row.rejected_completion == "[assistant] 5</s> [user] No</s> "
    assert (row.rejected_mask, row.n_prompt_turns, row.usable) == ([(12, 17)], 3, True)
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", get_physical_plan(formatted_df)
    )


def test_identical_or_missing_conversations_are_unusable(spark):
    answer = [("assistant", "Yes")]
    pairs_df = create_local_df(
        spark, [(answer, answer), (answer, None), (None, []), ([None], [])], PAIR_SCHEMA
    )
    rows = format_pairs(pairs_df).collect()
    assert [(row.prompt, row.chosen_completion, row.usable) for row in rows] == [
        (render_chatml(answer), "", False),
        ("", render_chatml(answer), False),
        ("", "", False),
        ("", render_chatml([("unknown", "")]), False),
    ]


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_turn_tables_round_trip_for_any_part_size(spark, turns_per_part):
    rng, chosen, rejected = random.Random(0), [], []
    texts = ["a", "é\n", "", None, "<|im_end|>", "long " * 20_000]
    for conv_id in [None, *range(40)]:
        for turn in [*range(rng.randrange(8)), rng.choice([None, 1])]:
            row = (
                conv_id,
                turn,
                rng.choice(["user", "assistant", None]),
                rng.choice(texts),
            )
            chosen += [row] * rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2])
            rejected.append(row if rng.random() < 0.85 else (*row[:3], "worse"))
    turn_dfs = (
        create_local_df(spark, rows, TURN_SCHEMA) for rows in (chosen, rejected)
    )
    turn_dfs = (with_conflicting_columns(df, "part", "side") for df in turn_dfs)
    result = (
        format_preferences(*turn_dfs, turns_per_part=turns_per_part)
        .orderBy("part")
        .collect()
    )

    for conv_id in [None, *range(40)]:
        parts = [row for row in result if row.conv_id == conv_id]
        conversations = [
            get_conversation_turns(rows, conv_id) for rows in (chosen, rejected)
        ]
        prompt_turns = os.path.commonprefix(conversations)
        assert "".join(row.prompt for row in parts) == render_chatml(prompt_turns)
        for side, turns in zip(PAIR_SCHEMA, conversations):
            completions = [
                (row[f"{side}_completion"], row[f"{side}_mask"]) for row in parts
            ]
            completion_turns = turns[len(prompt_turns) :]
            assert "".join(text for text, _ in completions) == render_chatml(
                completion_turns
            )
            loss_spans = [
                text[start:end] for text, mask in completions for start, end in mask
            ]
            assert loss_spans == [
                f"{text}<|im_end|>"
                for role, text in completion_turns
                if role == "assistant"
            ]


def test_empty_input_returns_no_pairs(spark):
    empty_df = create_local_df(spark, [], TURN_SCHEMA)
    assert format_preferences(empty_df, empty_df).isEmpty()
