"""Chat formatting and loss masking for fine-tuning, using only built-in Spark expressions.

Messages have the form `<s>role<|text|>text</s>`. Consecutive turns with the same role are merged
into one message, separated by `<|turn|>`. Control tokens in a role or text are escaped, which
prevents turn injection and lets `parse_turns` recover every turn exactly.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    overlay,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from chalkline.llm.corpus import sanitize_text
from chalkline.operators.ordered import OrderedGroups

# A name in a single pair of brackets. Such tokens cannot overlap each other or an escape sequence.
_CONTROL_TOKEN_PATTERN = re.compile(r"<[^<>\[\]&]+>|\[[^<>\[\]&]+\]")


@dataclass(frozen=True)
class ChatTemplate:
    """The four message markers, plus any other control tokens `reserved` by the tokenizer."""

    begin: str = "<s>"
    body: str = "<|text|>"
    next_turn: str = "<|turn|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")

    def __post_init__(self):
        tokens = self._controls()
        if len(set(tokens)) < len(tokens) or not all(
            map(_CONTROL_TOKEN_PATTERN.fullmatch, tokens)
        ):
            raise ValueError(
                "control strings must be different names in angle or square brackets"
            )

    def escape(self, text: Column) -> Column:
        """Escape each control token's first character as a numeric reference, e.g. `&#60;/s>`."""
        for token in ("&#", *self._controls()):
            text = F.replace(text, lit(token), lit(f"&#{ord(token[0])};{token[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text. Inverse of `escape`."""
        for char in "<[&":
            text = F.replace(text, lit(f"&#{ord(char)};"), lit(char))
        return text

    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.body, self.next_turn, self.end, *self.reserved


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 512,
) -> DataFrame:
    """Apply the chat template to each conversation and compute its loss spans.

    Takes `conv_id`, `turn`, `role` and `text`, and returns `conv_id`, `part`, `formatted`,
    `loss_spans` and `open_role`. Each span gives the `start` and `length`, in code points, of one
    text from a role in `trained_roles`. A conversation produces one row unless it exceeds
    `turns_per_part` turns, in which case it is split into parts, numbered from 0, that concatenate
    to the full text. If a part starts mid-message, `open_role` is that message's role; otherwise
    it is null.

    A null role or text is treated as empty, and all rows with a null id form one conversation.
    Turns are ordered by `turn` (nulls first), then by role and text. Duplicate rows are kept as
    separate turns, other columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    cleaned_df = turns_df.select(
        struct("conv_id").alias("conversation"), "turn", role, sanitize_text()
    )
    ordered = OrderedGroups.of(cleaned_df, ["conversation"], ["turn", "role", "text"])
    # Duplicate rows tie on the sort key, so order by row number for a deterministic lag and lead.
    numbered = replace(ordered.with_row_number("number"), order=["number"])
    with_neighbours = numbered.with_previous("previous", col("role")).with_next(
        "next", col("role")
    )
    turn = struct(
        "number",
        template.escape(col("role")).alias("role"),
        template.escape(col("text")).alias("text"),
        col("role").isin(*trained_roles).alias("trained"),
    )
    starts_mid_message = col("open_role").isNotNull()
    ends_mid_message = col("ends_open")
    parts_df = (
        with_neighbours.rows.withColumn(
            "part", expr(f"(number - 1) div {turns_per_part}")
        )
        .groupBy("conversation", "part")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            expr("min_by(if(previous = role, role, NULL), number) AS open_role"),
            expr("max_by(next <=> role, number) AS ends_open"),
        )
        .withColumn(
            "pieces", _build_segments(_merge_adjacent_turns(col("turns")), template)
        )
        .withColumn(
            "pieces",
            _strip_boundary_markers(
                col("pieces"), starts_mid_message, ends_mid_message, template
            ),
        )
    )
    rendered = transform(
        "pieces", lambda segment: concat(segment.before, segment.text, segment.after)
    )
    return parts_df.select(
        "conversation.conv_id",
        "part",
        array_join(rendered, "").alias("formatted"),
        _loss_spans(col("pieces")).alias("loss_spans"),
        "open_role",
    )


def parse_turns(
    formatted: Column,
    template: ChatTemplate = ChatTemplate(),
    open_role: Column | None = None,
) -> Column:
    """Parse a formatted conversation into the original `role` and `text` of each turn.

    To parse a single part of a conversation, also pass its `open_role`.
    """

    def split_on_marker(text: Column, marker: str) -> Column:
        return split(text, re.escape(marker))

    def parse_message(header_and_body: Column) -> Column:
        role = template.unescape(
            F.replace(header_and_body[0], lit(template.begin))
        ).alias("role")
        texts = transform(
            split_on_marker(header_and_body[1], template.next_turn), template.unescape
        )
        return transform(texts, lambda text: struct(role, text.alias("text")))

    if open_role is not None:
        header = concat(
            lit(template.begin), template.escape(open_role), lit(template.body)
        )
        formatted = coalesce(
            overlay(formatted, header, 1, len(template.next_turn)), formatted
        )
    messages = array_remove(split_on_marker(formatted, template.end), "")
    split_messages = transform(
        messages, lambda message: split_on_marker(message, template.body)
    )
    return flatten(transform(split_messages, parse_message))


def extract_trained_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return transform(
        loss_spans,
        lambda span: template.unescape(formatted.substr(span.start + 1, span.length)),
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, collecting consecutive same-role turns into `texts`."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            fields = (
                turn.role.alias("role"),
                turn.trained.alias("trained"),
                texts.alias("texts"),
            )
            return array(struct(*fields))

        last = try_element_at(messages, lit(-1))
        preceding = F.slice(messages, 1, size(messages) - 1)
        new_texts = array(turn.text)
        merged = concat(preceding, build_message(concat(last.texts, new_texts)))
        return when(last.role == turn.role, merged).otherwise(
            concat(messages, build_message(new_texts))
        )

    empty_messages = array().cast(
        "array<struct<role: string, trained: boolean, texts: array<string>>>"
    )
    return aggregate(turns, empty_messages, append_turn)


def _build_segments(messages: Column, template: ChatTemplate) -> Column:
    """Flatten messages into segments, each holding a `text` and its `before` and `after` markers."""

    def to_segments(message: Column) -> Column:
        header = concat(lit(template.begin), message.role, lit(template.body))
        return transform(
            message.texts,
            lambda text, i: struct(
                when(i == 0, header).otherwise(template.next_turn).alias("before"),
                text.alias("text"),
                when(i == size(message.texts) - 1, template.end)
                .otherwise("")
                .alias("after"),
                message.trained.alias("trained"),
            ),
        )

    return flatten(transform(messages, to_segments))


def _strip_boundary_markers(
    segments: Column,
    starts_mid_message: Column,
    ends_mid_message: Column,
    template: ChatTemplate,
) -> Column:
    """Where a message spans parts, drop the end marker and replace the header with a separator."""

    def adjust_markers(segment: Column, i: Column) -> Column:
        before = when(starts_mid_message & (i == 0), template.next_turn).otherwise(
            segment.before
        )
        after = when(ends_mid_message & (i == size(segments) - 1), "").otherwise(
            segment.after
        )
        return segment.withField("before", before).withField("after", after)

    return transform(segments, adjust_markers)


def _loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.position + F.length(segment.before)
        length = F.length(segment.text)
        span = array(struct(start.alias("start"), length.alias("length")))
        spans = when(segment.trained, concat(acc.spans, span)).otherwise(acc.spans)
        end = start + length + F.length(segment.after)
        return struct(end.alias("position"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(
        segments,
        struct(lit(0).alias("position"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans
