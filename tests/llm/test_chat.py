"""Tests for chat layouts and the chat template. All conversations are synthetic."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, expr

from cellarmart.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    FixedRoleTurn,
    as_record,
    normalize_turns,
    profile_layouts,
)
from cellarmart.llm.chat_template import format_conversations, read_turns
from cellarmart.llm.queries import conversation_digests, read_table
from tests.support import assert_rows_equal, create_df, load

CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"
RECORDS_SCHEMA = "conv_id long, record string"
TURNS_SCHEMA = "conv_id long, position long, step int, role string, text string"


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, assistant_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        )
        digests.append(
            (
                conv_id,
                len(turns),
                transcript_digest,
                len(assistant_text),
                assistant_digest,
            )
        )
    return digests


def test_stored_conversations_round_trip_without_python_udfs(spark, medium_dir):
    digests = conversation_digests(read_table(spark, medium_dir, "conversations"))
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    rows = [tuple(row.values()) for row in load(medium_dir, "conversations")]
    assert_rows_equal(digests.drop("formatted_chars"), expected_digests(rows))


def test_round_trip_preserves_special_tokens_and_edge_case_rows(spark):
    rng = random.Random(0)
    parts = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        *'<<||>\\\\\n\r$1%+ "😀\x00\ufeff',
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(parts, k=rng.randrange(12)))

    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        *(make_random_text() for _ in range(3)),
    ]
    ids = [None, *range(200)]
    turns = [None, -1, 0, 1, 2, 2**40]
    rows = [
        (
            rng.choice(ids),
            rng.choice(turns),
            rng.choice(roles),
            make_random_text() or None,
        )
        for _ in range(1500)
    ]
    rows += [
        *rows[:50],
        (500, 0, "assistant", "long <|text " * 500_000),
        (501, 0, "user", '{"prompt": "x"}'),
    ]
    conversations = create_df(spark, CONVERSATIONS_SCHEMA, rows).selectExpr(
        "*", "1 AS record", "2 AS part"
    )
    assert_rows_equal(
        conversation_digests(conversations).drop("formatted_chars"),
        expected_digests(rows),
    )
    assert conversation_digests(conversations.limit(0)).collect() == []


def test_preserves_turn_exceeding_spark_json_string_limit(spark):
    turn = spark.range(1).selectExpr(
        "id AS conv_id", "id AS turn", "'assistant' AS role"
    )
    digests = conversation_digests(
        turn.withColumn("text", expr("repeat('word ', int(4200000 + turn))"))
    )
    assert_rows_equal(
        digests.drop("formatted_chars"),
        expected_digests([(0, 0, "assistant", "word " * 4_200_000)]),
    )


def test_template_formats_turns_and_computes_loss_mask(spark):
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, 1, 0, "assistant", "é<|im_end|>"), (1, 0, 0, "user", r"a\b")],
    )
    formatted = "<|im_start|>user\na\\b<|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    assert format_conversations(turns).collect() == [
        (1, 0, formatted, [(formatted.index("é"), 12)])
    ]


def test_splits_long_conversation_into_parts(spark):
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, position, 0, "user", str(position)) for position in range(2500)],
    )
    assert (
        format_conversations(turns)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    parts = (
        format_conversations(turns)
        .sort("part")
        .select(read_turns(col("formatted"))["text"])
        .collect()
    )
    assert [len(texts) for (texts,) in parts] == [1024, 1024, 452]
    assert [int(text) for (texts,) in parts for text in texts] == list(range(2500))


def test_digests_cover_large_conversations_and_duplicate_turn_numbers(spark):
    rows = [
        (conv_id, turn * conv_id, "assistant", f"é {turn} " * 20)
        for conv_id in (0, 1)
        for turn in range(40_000)
    ]
    assert_rows_equal(
        conversation_digests(create_df(spark, CONVERSATIONS_SCHEMA, rows)).drop(
            "formatted_chars"
        ),
        expected_digests(rows),
    )


def test_all_layouts_normalize_to_same_turns(spark):
    user_message = {"role": "user", "content": "Q\n\nC"}
    assistant_message = {"role": "assistant", "content": "A"}
    records = [
        {
            "prompt": "Q\n\nC",
            "completion": "A",
            "id": 7,
            "meta": {"question": "ignored"},
        },
        {"response": "A", "prompt": "Q\n\nC", "system": ""},
        {"instruction": "Q", "input": "C", "output": "A"},
        {"instruction": "Q\n\nC", "input": None, "output": "A"},
        {"instruction": "Q", "context": "C", "response": "A"},
        {"question": "Q\n\nC", "answer": "A"},
        {"messages": [user_message, assistant_message | {"name": "ignored"}]},
        {
            "messages": [
                user_message
                | {"content": [{"type": "text", "text": "Q\n"}, {"text": "\nC"}]},
                assistant_message,
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Q\n\nC"},
                {"from": "gpt", "value": "A"},
            ]
        },
    ]
    turns = normalize_turns(
        create_df(spark, RECORDS_SCHEMA, enumerate(map(json.dumps, records)))
    )
    expected_turns = [(0, 0, "user", "Q\n\nC"), (0, 1, "assistant", "A")]
    assert_rows_equal(
        turns,
        [
            (conv_id, *turn)
            for conv_id in range(len(records))
            for turn in expected_turns
        ],
    )


def test_profiles_unknown_layouts_and_supports_custom_layouts(spark):
    nested = json.dumps(
        {"qa": {"ask": "Q", "reply": {"text": "A"}}, "tags": [{"name": "x"}]}
    )
    records = create_df(
        spark, RECORDS_SCHEMA, enumerate([nested, None, "", "{broken", "[1]"])
    )
    paths = ["qa", "qa.ask", "qa.reply", "qa.reply.text", "tags", "tags[].name"]
    assert_rows_equal(profile_layouts(records), [(paths, None, 1), ([], None, 4)])
    assert normalize_turns(records).collect() == []
    custom_layout = Layout(
        "own",
        [
            FixedRoleTurn("user", ["qa.ask"]),
            FixedRoleTurn("assistant", ["qa.reply.text"]),
        ],
    )
    assert_rows_equal(
        normalize_turns(records, [*LAYOUTS, custom_layout]),
        [(0, 0, 0, "user", "Q"), (0, 0, 1, "assistant", "A")],
    )
    with pytest.raises(ValueError, match="no field tells"):
        normalize_turns(records, [custom_layout, Layout("twin", custom_layout.sources)])


def test_normalizes_typed_columns_with_mixed_layouts(spark):
    schema = "conv_id long, system string, prompt string, completion string, role string, content string"
    df = create_df(
        spark,
        schema,
        [(1, "S", "Q", "A", None, None), (2, None, None, None, "tool", "T")],
    )
    turns = normalize_turns(
        df.withColumn("record", as_record("*", keep_nulls=False))
    ).drop("position", "step")
    assert_rows_equal(
        turns,
        [(1, "system", "S"), (1, "user", "Q"), (1, "assistant", "A"), (2, "tool", "T")],
    )
