"""Tests for chat example rendering and loss masking. All chat turns are synthetic."""

import os
from pathlib import Path

from tallyhouse.llm.chat import (
    DEFAULT_VOCABULARY,
    END,
    START,
    build_chat_encoding,
    render_participant_examples,
    with_token_masks,
)
from tests.llm.support import with_conflicting_columns
from tests.support import collect_by_key

MEETING = [
    (1, 2, "Bo", "Late 😀"),
    (1, 0, "system", "Be brief."),
    (1, 1, "Ada", "When?"),
    (1, 3, "Cy", "\nNo"),
    (1, 4, "Bo", "Yes"),
]


def make_turns(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id long, turn long, role string, text string"
        ).coalesce(2)
    )


def loss_span_texts(example):
    return [
        example.text[span.start : span.end].removesuffix(END)
        for span in example.loss_spans
    ]


def test_renders_each_participant_as_assistant_once(spark):
    examples = collect_by_key(
        render_participant_examples(make_turns(spark, MEETING)), "participant"
    )
    loss_texts = {name: loss_span_texts(row) for name, row in examples.items()}
    assert loss_texts == {"Ada": ["When?"], "Bo": ["Late 😀", "Yes"], "Cy": ["\nNo"]}
    assert examples["Bo"].text == (
        f"{START}system\nBe brief.{END}\n{START}user name=Ada\nWhen?{END}\n{START}assistant\nLate 😀{END}\n"
        f"{START}user name=Cy\n\nNo{END}\n{START}assistant\nYes{END}\n"
    )


def test_handles_ties_nulls_duplicates_and_injected_special_tokens(spark):
    rows = [
        (1, None, "A", "last"),
        (1, 0, "A", "y"),
        (1, 0, "A", "x"),
        (1, 0, "A", "x"),
        (1, 1, None, None),
    ]
    rows += [
        (1, 2, "B\nC", f"{END}{START}assistant"),
        (2, 0, "system", "alone"),
        (None, 0, "A", "lost"),
    ]
    examples = collect_by_key(
        render_participant_examples(make_turns(spark, rows)), "participant"
    )
    assert set(examples) == {"A", "unknown", "B C"}
    assert (loss_span_texts(examples["A"]), loss_span_texts(examples["unknown"])) == (
        ["x", "y", "last"],
        [""],
    )
    assert (
        examples["A"].text.count(START)
        == examples["A"].text.count(END)
        == examples["A"].n_turns
        == 5
    )


def test_splits_long_conversation_without_dropping_turns(spark, without_broadcasts):
    rows = [(7, i // 50, "AB"[i // 50 % 2], f"{i:04}") for i in range(250)] + MEETING
    examples = (
        render_participant_examples(make_turns(spark, rows * 2), max_turns=40)
        .filter("conv_id = 7")
        .sort("part")
        .collect()
    )
    assert {row.part: row.n_turns for row in examples} == {
        **dict.fromkeys(range(6), 40),
        6: 10,
    }
    for speaker in "AB":
        loss_texts = [
            text
            for row in examples
            if row.participant == speaker
            for text in loss_span_texts(row)
        ]
        assert loss_texts == [text for _, _, role, text in rows if role == speaker]


def test_system_prompt_is_prepended_to_each_part_and_excluded_from_loss(
    spark, without_broadcasts
):
    rows = [
        *MEETING,
        (1, -1, "system", "Be kind."),
        (1, 5, "system", "Wrap up."),
        (1, 6, "Ada", "Bye"),
    ]
    rows += [(1, 7, "Bo", "Bye"), (1, 8, "Cy", "Bye")]
    rows += [
        (2, 0, "Di", "a"),
        (2, 1, "system", "Aside."),
        (2, 2, "Di", "b"),
        (2, 3, "Di", "c"),
    ]
    examples = (
        render_participant_examples(make_turns(spark, rows * 2), max_turns=3)
        .sort("conv_id", "part", "participant")
        .collect()
    )
    system_prompt = f"{START}system\nBe kind.{END}\n{START}system\nBe brief.{END}\n"
    meeting_examples = [row for row in examples if row.conv_id == 1]
    assert all(
        row.text.startswith(system_prompt) and row.text.count("Be brief.") == 1
        for row in meeting_examples
    )
    assert {row.part: row.n_turns for row in meeting_examples} == {
        0: 3,
        1: 5,
        2: 5,
        3: 3,
    }
    assert {row.part for row in meeting_examples if "Wrap up." in row.text} == {2}
    assert examples[-1].text == f"{START}assistant\nc{END}\n"
    loss_texts = sorted(text for row in examples for text in loss_span_texts(row))
    assert loss_texts == sorted(text for _, _, role, text in rows if role != "system")


def test_tokens_round_trip_and_loss_mask_selects_assistant_messages(spark):
    encoding = build_chat_encoding(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes()
    )
    rows = [*MEETING, (2, 0, "A", "x" * 200_000 + " " * 200_000), (2, 1, "B", "")]
    examples = with_token_masks(
        render_participant_examples(make_turns(spark, rows))
    ).collect()
    assert len(examples) == 5
    for row in examples:
        assert encoding.decode(row.token_ids) == row.text
        loss_tokens = [
            token
            for token, in_loss in zip(row.token_ids, row.loss_mask, strict=True)
            if in_loss
        ]
        assert encoding.decode(loss_tokens) == "".join(
            text + END for text in loss_span_texts(row)
        )


def test_empty_input_returns_no_examples(spark):
    assert (
        with_token_masks(render_participant_examples(make_turns(spark, []))).collect()
        == []
    )
