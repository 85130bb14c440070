"""Tests for chat formatting and auditing. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit

from crashlens.llm.chat import ChatTemplate, format_conversations
from crashlens.llm.chat_audit import audit_conversations
from crashlens.runtime import materialize
from tests.llm.support import collect_by_id
from tests.support import collect_sorted_rows

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate(
        "<|start|>", "«→»\n", "<|end|>\n", reserved=(), loss_roles=("assistant", "tool")
    ),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_expected_text_and_loss_spans(spark):
    turns = [
        (1, 2, "assistant", "né </s>\\"),
        (1, 1, "user", "[INST]😀"),
        (2, 0, "user", "hi"),
    ]
    assert collect_sorted_rows(
        format_conversations(spark.createDataFrame(turns, SCHEMA))
    ) == [
        (
            1,
            0,
            1,
            r"<s>user<sep>[\INST]😀</s><s>assistant<sep>né <\/s>\\</s>",
            [(41, 51)],
        ),
        (2, 0, 1, "<s>user<sep>hi</s>", []),
    ]


@pytest.mark.parametrize("template", TEMPLATES)
def test_adversarial_content_round_trips_without_injecting_turns(spark, template):
    rng = random.Random(4)
    fragments = [
        *template.controls,
        *"".join(template.controls),
        "\\",
        "\\\\",
        "\n",
        "$1",
        "é😀",
        "",
    ]

    def generate_content() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def generate_turn() -> tuple[str, str]:
        return (
            rng.choice(["user", "assistant", "tool", generate_content()]),
            generate_content(),
        )

    conversations = {
        conv_id: [generate_turn() for _ in range(rng.randint(1, 5))]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(rows[::-1], SCHEMA), template
    )
    parsed_df = formatted_df.select(
        "conv_id",
        "text",
        template.read_turns(col("text")),
        template.read_loss_text(col("text"), col("loss_spans")),
    )
    assert parsed_df.count() == len(conversations)
    for conv_id, text, turns, loss_text in parsed_df.collect():
        assert turns == conversations[conv_id]
        assert loss_text == "".join(
            content
            for role, content in conversations[conv_id]
            if role in template.loss_roles
        )
        expected_counts = [len(turns)] * 3 + [0] * len(template.reserved)
        assert [text.count(control) for control in template.controls] == expected_counts


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_splits_long_conversation_into_parts_losslessly(request, session):
    spark = request.getfixturevalue(session)
    long_conversation = [
        (None, n // 7 * 1000, "assistant", f"turn {n:03}") for n in range(205)
    ]
    turns = spark.createDataFrame(
        [*long_conversation, (5, 10**15, "user", "b"), (5, 0, "user", "a")], SCHEMA
    )
    split_df = format_conversations(turns, part_turns=50)
    unsplit_df = format_conversations(turns)
    expected_parts = [(5, 0, 1), *((None, part, 5) for part in range(5))]
    assert collect_sorted_rows(split_df, "conv_id", "part", "n_parts") == expected_parts
    texts = [
        text
        for _, text in collect_sorted_rows(
            split_df.filter("conv_id IS NULL"), "part", "text"
        )
    ]
    assert "".join(texts) == collect_by_id(unsplit_df)[None].text
    assert collect_by_id(audit_conversations(split_df)) == collect_by_id(
        audit_conversations(unsplit_df)
    )


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "é" * 3_000_000
    turns = [
        (1, None, "assistant", long_text),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 2, "assistant", ""),
    ]
    colliding_columns = dict.fromkeys(
        ["part", "count", "conversation", "position", "learned"], lit("x")
    )
    formatted_df = format_conversations(
        spark.createDataFrame(turns, SCHEMA).withColumns(colliding_columns)
    )
    transcript = f"\n\nuser\na\nuser\na\nuser\nb\nassistant\n\nassistant\n{long_text}\n"
    assert collect_sorted_rows(audit_conversations(formatted_df)) == [
        (
            1,
            6,
            sha256(transcript),
            len(long_text),
            sha256(long_text),
            len(transcript) + 6 * 10,
        )
    ]


def test_empty_input_returns_no_conversations(spark):
    turns = materialize(spark.createDataFrame([], SCHEMA))
    assert audit_conversations(format_conversations(turns)).isEmpty()


@pytest.mark.parametrize("marker", ["#", "##", "<\\s>", "<s>", "s>x", "(<s>)"])
def test_rejects_markers_that_cannot_be_safely_escaped(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)
