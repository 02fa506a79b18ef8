"""Round-trip tests for conversation formatting. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from chalkline.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_trained_texts,
    parse_turns,
)

SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<s>",
    "</s>",
    "<|text|>",
    "<|turn|>",
    "[INST]",
    "[/INST]",
    "&#60;",
    "&#38;",
    "&#91;",
]
TEXT_FRAGMENTS += ["&", "#", "<", "s>", "/", "60;", "\n", " ", "\\", "🎓", "ok"]


def make_edge_case_turns():
    rng = random.Random(7)
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "",
        "tool<|text|>",
        "Assistant",
    ]
    turns = [
        (
            rng.choice([None, 0, 0, 0, *range(12)]),
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            rng.choice(
                [None, *("".join(rng.choices(TEXT_FRAGMENTS, k=n)) for n in range(8))]
            ),
        )
        for _ in range(400)
    ]
    long_turn = (20, 0, "assistant", "long </s> " * 50_000)
    null_turn = (21, None, None, None)
    return [*turns, *turns[:10], long_turn, null_turn]


def test_merges_adjacent_turns_and_escapes_control_strings(spark):
    turns = [
        (1, 2, "assistant", "é</s>"),
        (1, 0, "user", "[INST] Hi"),
        (1, 1, "assistant", "Yes"),
    ]
    [row] = format_conversations(spark.createDataFrame(turns, SCHEMA)).collect()
    assert row.formatted == (
        "<s>user<|text|>&#91;INST] Hi</s><s>assistant<|text|>Yes<|turn|>é&#60;/s></s>"
    )
    loss_texts = [
        row.formatted[span.start : span.start + span.length] for span in row.loss_spans
    ]
    assert loss_texts == ["Yes", "é&#60;/s>"]


@pytest.mark.parametrize("turns_per_part", [512, 5])
def test_edge_case_turns_round_trip(spark, request, turns_per_part):
    if turns_per_part == 5:
        request.getfixturevalue("tiny_limits")
    conflicts = {
        name: lit(0)
        for name in ("part", "number", "turns", "formatted", "conversation")
    }
    turns_df = spark.createDataFrame(make_edge_case_turns(), SCHEMA).withColumns(
        conflicts
    )
    parts_df = format_conversations(turns_df, turns_per_part=turns_per_part)
    loss_texts_col = extract_trained_texts(parts_df.formatted, parts_df.loss_spans)
    parsed_turns_col = parse_turns(parts_df.formatted, open_role=parts_df.open_role)
    parsed_df = parts_df.select("part", "conv_id", parsed_turns_col, loss_texts_col)
    actual = defaultdict(list)
    expected = defaultdict(list)
    for _, conv_id, parsed_turns, loss_texts in parsed_df.orderBy("part").collect():
        assert len(parsed_turns) <= turns_per_part
        assert loss_texts == [
            turn.text for turn in parsed_turns if turn.role == "assistant"
        ]
        actual[conv_id] += map(tuple, parsed_turns)
    normalized_turns = [
        (conv_id, -99 if turn is None else turn, role or "", text or "")
        for conv_id, turn, role, text in make_edge_case_turns()
    ]
    for conv_id, _, role, text in sorted(normalized_turns, key=lambda turn: turn[1:]):
        expected[conv_id].append((role, text))
    assert actual == expected


@pytest.mark.parametrize("turns_per_part", [1, 5])
def test_concatenated_parts_match_unsplit_conversation(spark, request, turns_per_part):
    turns_df = spark.createDataFrame(make_edge_case_turns(), SCHEMA)

    def concat_parts(parts_df):
        texts, spans = defaultdict(str), defaultdict(list)
        for row in sorted(parts_df.collect(), key=lambda row: row.part):
            offset = len(texts[row.conv_id])
            spans[row.conv_id] += [
                (offset + start, length) for start, length in row.loss_spans
            ]
            texts[row.conv_id] += row.formatted
        return texts, spans

    expected = concat_parts(format_conversations(turns_df))
    if turns_per_part == 5:
        request.getfixturevalue("tiny_limits")
    assert (
        concat_parts(format_conversations(turns_df, turns_per_part=turns_per_part))
        == expected
    )


def test_consecutive_same_role_turns_form_one_message_across_parts(spark):
    turns_df = spark.createDataFrame(
        [(1, n, "assistant", "ok") for n in range(1100)], SCHEMA
    )
    parts = [
        row.formatted
        for row in format_conversations(turns_df).orderBy("part").collect()
    ]
    expected = "<s>assistant<|text|>" + "<|turn|>".join(["ok"] * 1100) + "</s>"
    assert (len(parts), sum(map(len, parts))) == (3, len(expected))
    assert "".join(parts) == expected


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    "markers", [{"end": "<s>"}, {"begin": "<<"}, {"reserved": ("&#",)}]
)
def test_rejects_template_vulnerable_to_control_string_injection(markers):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(**markers)
