"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from coinassay.llm.chat import (
    ChatTemplate,
    format_conversations,
    parse_turns,
    extract_loss_texts,
)
from tests.llm.texts import EDGE_CASE_TEXTS, uses_python_udf, with_conflicting_columns
from tests.support import make_df, records

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ANGLE_BRACKET_TEMPLATE = ChatTemplate(
    "<|bos|>",
    {"user": ("<|user|>", "<|end|>"), "assistant": ("<|assistant|>", "<|end|>")},
    ("<|role|>", "<|end|>"),
    "<|more|>",
)


def round_trip_conversations(spark, rows, template=ChatTemplate()):
    formatted = format_conversations(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows)), template
    ).withColumns(
        {
            "turns": parse_turns(col("formatted"), template),
            "trained": extract_loss_texts(
                col("formatted"), col("loss_spans"), template
            ),
        }
    )
    assert not uses_python_udf(formatted)
    return {
        row["conv_id"]: row | {"turns": [tuple(t.values()) for t in row["turns"]]}
        for row in records(formatted)
    }


def test_turns_are_sorted_merged_and_escaped_with_assistant_only_loss_spans(spark):
    rows = [
        (1, 3, "assistant", "b</s>"),
        (1, 0, "user", "[x] 😀"),
        (1, 2, "assistant", "a"),
        (1, 9, "tool", r"[\SEP]"),
    ]
    actual = round_trip_conversations(spark, rows)[1]
    assert (
        actual["formatted"]
        == r"<s>[INST][x] 😀[/INST][ANS]a[SEP]b<\/s></s>[ROLE]tool[SEP][\\SEP][/ROLE]"
    )
    assert actual["loss_spans"] == [{"start": 26, "end": 27}, {"start": 32, "end": 38}]
    assert (actual["n_messages"], actual["trained"]) == (3, ["a", "b</s>"])


@pytest.mark.parametrize("template", [ChatTemplate(), ANGLE_BRACKET_TEMPLATE])
def test_conversations_round_trip_losslessly(spark, template):
    rng = random.Random(1)
    fragments = [
        part
        for control in template.controls
        for part in (control, control[0], control[1:])
    ] + list("\\\\\n$😀 a")
    roles = ["user", "assistant", "assistant", "system", "", template.separator]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 8))))
            for _ in range(length)
        ]
        for length in [*range(1, 30), 3000]
    ]
    conversations.append([("assistant", text or "") for text in EDGE_CASE_TEXTS])
    rows = [
        (n, turn, *message)
        for n, conversation in enumerate(conversations)
        for turn, message in enumerate(conversation)
    ]
    actual = round_trip_conversations(spark, rng.sample(rows, len(rows)), template)
    for n, conversation in enumerate(conversations):
        assert actual[n]["turns"] == conversation
        assert actual[n]["trained"] == [
            text for role, text in conversation if role == "assistant"
        ]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
    ]
    actual = round_trip_conversations(
        spark, [*rows, (1, 0, None, None), (None, 0, "assistant", None)]
    )
    assert actual[1]["turns"] == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert (actual[1]["trained"], actual[None]["trained"]) == ([], [""])
    assert round_trip_conversations(spark, []) == {}


@pytest.mark.parametrize(
    "separator", ["|", "[[SEP]", "[INST]", "</s>", "[ANS]2", r"[\SEP]"]
)
def test_rejects_ambiguous_template(separator):
    with pytest.raises(ValueError):
        ChatTemplate(separator=separator)
