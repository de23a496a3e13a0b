"""Format conversations as training transcripts with a loss mask, using only native Spark expressions.

Transcript format::

    <s><|role|>user<|text|>Hi<|more|>Anyone?<|end|><|role|>assistant<|text|>Hello<|end|></s>

Consecutive turns with the same role are merged into one message, with texts separated by ``<|more|>``.

To prevent control string injection, ``ESCAPE`` is inserted after the first character of any control
string in a role or text, and literal ``ESCAPE`` characters are doubled. This makes parsing lossless.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from viewloom.errors import ParameterError
from viewloom.functions.numeric import integer_divide
from viewloom.llm.conversations import CONVERSATION_ID, select_turns
from viewloom.operators.distributed.joins import among, lookup, anti_join
from viewloom.operators.distributed.ordering import add_global_row_numbers
from viewloom.sources.scratch import materialize

OPEN, CLOSE = "<s>", "</s>"
ROLE = "<|role|>"
BODY = "<|text|>"
MORE = "<|more|>"
END = "<|end|>"
ESCAPE = "\N{SYMBOL FOR ESCAPE}"

# This template's markers, plus markers from other templates that a tokenizer may treat as special tokens.
CONTROL_STRINGS = (
    OPEN,
    CLOSE,
    ROLE,
    BODY,
    MORE,
    END,
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
)

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_SPANS_TYPE = "array<struct<start: int, length: int>>"
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"


def format_chats(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 512,
    max_bytes: int = 2**22,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as transcripts.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Duplicate rows are kept, null
    roles and texts become empty strings, and texts are never truncated. Rows with a null ``conv_id``
    are dropped and other columns are ignored. Empty input produces no rows.

    To avoid collecting a very large conversation in one task, transcripts are split into segments of
    at most ``max_turns`` turns and at most ``max_bytes`` plus one turn. The limits do not affect the
    reassembled transcript (see :func:`assemble_transcripts`).

    Returns one row per segment with ``conv_id``, the zero-based ``first_turn``, ``is_last``, the
    segment's ``transcript`` and ``loss_spans``. Each span holds the zero-based ``start`` and the
    ``length``, in characters, of a text from one of the ``trained_roles`` within the segment.
    """
    if not 1 <= max_turns <= max_bytes:
        raise ParameterError("needs 1 <= max_turns <= max_bytes")
    turns_df = select_turns(turns).withColumn("unnumbered", col("turn").isNull())
    segments = _build_segments(turns_df, max_turns, max_bytes // max_turns)
    parts_df = segments.withColumn(
        "parts",
        _build_transcript_parts(col("messages"), col("previous_role"), trained_roles),
    )
    transcript = array_join(
        transform("parts", lambda part: concat(part["before"], part["text"])), ""
    )
    return parts_df.select(
        CONVERSATION_ID,
        "first_turn",
        "is_last",
        concat(transcript, when(col("is_last"), END + CLOSE).otherwise("")).alias(
            "transcript"
        ),
        _compute_loss_spans(col("parts")).alias("loss_spans"),
    )


def assemble_transcripts(segments: DataFrame) -> DataFrame:
    """Return each conversation's full ``transcript`` and ``loss_spans``, which must fit in one row."""

    def append_spans(acc: Column, segment: Column) -> Column:
        offset = acc["at"]
        shifted_spans = transform(
            segment["loss_spans"],
            lambda span: span.withField("start", span["start"] + offset),
        )
        next_offset = offset + F.length(segment["transcript"])
        return struct(
            next_offset.alias("at"), concat(acc["spans"], shifted_spans).alias("spans")
        )

    transcript = array_join("segments.transcript", "")
    spans = aggregate("segments", _empty_span_accumulator(), append_spans)
    return merge_segments(
        segments, {"transcript": transcript, "loss_spans": spans["spans"]}
    )


def merge_segments(segments: DataFrame, merge_exprs: Mapping[str, Column]) -> DataFrame:
    """Merge segments into one row per conversation.

    ``merge_exprs`` maps each column name to an expression over the sorted array column ``segments``.
    Single-segment conversations keep their values and are not shuffled.
    """
    is_single_segment = (col("first_turn") == 0) & col("is_last")
    sorted_segments = sort_array(
        collect_list(struct("first_turn", *merge_exprs))
    ).alias("segments")
    multi_segment_df = (
        segments.filter(~is_single_segment)
        .groupBy(CONVERSATION_ID)
        .agg(sorted_segments)
    )
    single_segment_df = segments.filter(is_single_segment).select(
        CONVERSATION_ID, *merge_exprs
    )
    return single_segment_df.union(
        multi_segment_df.select(CONVERSATION_ID, *merge_exprs.values())
    )


def parse_turns(transcript: Column) -> Column:
    """Parse a transcript into its original turns, as an array of ``role`` and ``text`` structs."""

    def parse_message(message: Column) -> Column:
        role = unescape(substring_index(message, BODY, 1))
        body = substring_index(substring_index(message, END, 1), BODY, -1)
        return transform(
            split(body, re.escape(MORE)),
            lambda text: struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.filter(split(transcript, re.escape(ROLE)), lambda _, index: index > 0)
    return flatten(transform(messages, parse_message))


def extract_trained_texts(transcript: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by the loss spans."""
    return transform(
        loss_spans,
        lambda span: unescape(transcript.substr(span["start"] + 1, span["length"])),
    )


def escape(text: Column) -> Column:
    prefix_patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return regexp_replace(text, "|".join([ESCAPE, *prefix_patterns]), f"$0{ESCAPE}")


def unescape(text: Column) -> Column:
    return regexp_replace(text, f"{ESCAPE}({ESCAPE}?)", "$1")


def _build_segments(turns: DataFrame, max_turns: int, min_turn_cost: int) -> DataFrame:
    """Group turns into segments of ``messages``. Only oversized conversations need a distributed sort."""
    cost = greatest(
        octet_length("text").cast("long") + octet_length("role"), lit(min_turn_cost)
    )
    budget = max_turns * min_turn_cost
    costs = turns.groupBy(CONVERSATION_ID).agg(F.sum(cost).alias("cost"))
    oversized_df = materialize(costs.filter(col("cost") > budget))
    messages = _merge_consecutive_turns(
        sort_array(collect_list(struct(*_TURN_SORT_COLUMNS)))
    ).alias("messages")
    single_segment_cols = {
        "first_turn": lit(0).cast("long"),
        "is_last": lit(True),
        "previous_role": lit(None),
    }
    if oversized_df.isEmpty():
        return (
            turns.groupBy(CONVERSATION_ID)
            .agg(messages)
            .withColumns(single_segment_cols)
        )

    turns_to_split = among(turns, oversized_df, CONVERSATION_ID).withColumn(
        "cost", cost
    )
    numbered_df = add_global_row_numbers(
        turns_to_split,
        [CONVERSATION_ID, *_TURN_SORT_COLUMNS],
        "position",
        running={"spent": "cost"},
    ).rows
    preceding_cost = col("spent") - col("cost")
    bounds = numbered_df.groupBy(CONVERSATION_ID).agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.min(preceding_cost).alias("start"),
    )
    segment_id = integer_divide(preceding_cost - col("start"), budget)
    multi_segment_df = (
        lookup(numbered_df, bounds, CONVERSATION_ID)
        .groupBy(CONVERSATION_ID, segment_id)
        .agg(
            messages,
            F.min(col("position") - col("first")).alias("first_turn"),
            F.max(col("position") == col("last")).alias("is_last"),
            (F.min("position") - 1).alias("position"),
        )
    )
    previous_roles = numbered_df.select(
        CONVERSATION_ID, "position", col("role").alias("previous_role")
    )
    single_segment_df = (
        anti_join(turns, oversized_df, CONVERSATION_ID)
        .groupBy(CONVERSATION_ID)
        .agg(messages)
        .withColumns(single_segment_cols)
    )
    return single_segment_df.union(
        multi_segment_df.join(
            previous_roles, [CONVERSATION_ID, "position"], "left"
        ).select(*single_segment_df.columns)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into escaped messages, one per run of consecutive turns with the same role."""

    def append_turn(messages: Column, turn: Column) -> Column:
        role = escape(turn["role"])
        text = array(escape(turn["text"]))
        last_message = try_element_at(messages, lit(-1))
        is_same_role = last_message["role"].eqNullSafe(role)
        previous_messages = when(
            is_same_role, F.slice(messages, 1, size(messages) - 1)
        ).otherwise(messages)
        texts = when(is_same_role, concat(last_message["texts"], text)).otherwise(text)
        return concat(
            previous_messages, array(struct(role.alias("role"), texts.alias("texts")))
        )

    return aggregate(turns, array().cast(_MESSAGES_TYPE), append_turn)


def _build_transcript_parts(
    messages: Column, previous_role: Column, trained_roles: Sequence[str]
) -> Column:
    """Return one struct per ``text``, with its prefix markers (``before``) and a ``trained`` flag."""

    def build_message_parts(message: Column, message_index: Column) -> Column:
        role = unescape(message["role"])
        header = concat(lit(ROLE), message["role"], lit(BODY))
        prefix = (
            when(
                (message_index == 0) & previous_role.isNull(), concat(lit(OPEN), header)
            )
            .when((message_index == 0) & (previous_role == role), MORE)
            .otherwise(concat(lit(END), header))
        )
        return transform(
            message["texts"],
            lambda text, text_index: struct(
                when(text_index == 0, prefix).otherwise(MORE).alias("before"),
                text.alias("text"),
                role.isin(*trained_roles).alias("trained"),
            ),
        )

    return flatten(transform(messages, build_message_parts))


def _compute_loss_spans(parts: Column) -> Column:
    def accumulate_spans(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["before"])
        length = F.length(part["text"])
        span = array(struct(start.alias("start"), length.alias("length")))
        spans = when(part["trained"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct((start + length).alias("at"), spans.alias("spans"))

    return aggregate(parts, _empty_span_accumulator(), accumulate_spans)["spans"]


def _empty_span_accumulator() -> Column:
    return struct(lit(0), array()).cast(f"struct<at: int, spans: {_SPANS_TYPE}>")
