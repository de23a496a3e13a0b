"""Tests that chat transcripts round-trip to their source turns. All turns are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_rows
from tests.llm.corpora import collect_by_id, generate_text
from tests.plans import capture_job_plans
from viewloom.llm.chat import (
    CONTROL_STRINGS,
    ESCAPE,
    format_chats,
    assemble_transcripts,
)
from viewloom.llm.chat_digests import digest_transcripts
from viewloom.sources.literals import create_small_df


def turns(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [(1, 2, "assistant", "🙂</s>"), (1, 0, "user", "Hi"), (1, 1, "user", None)]
    rows.append((1, 5, "assistant", "b"))
    formatted = format_chats(turns(spark, rows))
    (row,) = formatted.collect()
    assert row.transcript == (
        "<s><|role|>user<|text|>Hi<|more|><|end|>"
        f"<|role|>assistant<|text|>🙂<{ESCAPE}/s><|more|>b<|end|></s>"
    )
    assert [row.transcript[start:][:length] for start, length in row.loss_spans] == [
        f"🙂<{ESCAPE}/s>",
        "b",
    ]
    plan = digest_transcripts(formatted)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


@pytest.mark.parametrize("max_turns", [512, 7])
def test_random_turns_round_trip(spark, max_turns):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        ESCAPE,
        "<",
        "<|",
        "|>",
        "s>",
        "\n",
        "\\",
        "$1",
        "é🙂",
        "word ",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "",
        "assistant<|text|>",
        "a\nb",
    ]
    rows = [
        (
            rng.choice([0, rng.randrange(40)]),
            rng.choice([None, *range(30)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))) or None,
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (99, 0, "assistant", generate_text(1, 100_000))]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        conv_turns = [row[1:] for row in rows if row[0] == conv_id]
        conv_turns = [
            (99 if turn is None else turn, role or "", text or "")
            for turn, role, text in conv_turns
        ]
        turns_text = "".join(
            f"{role}\n{text}\n" for _, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for _, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
        ]
        expected[conv_id] = (len(conv_turns), len(loss_text), *digests)

    turns_df = turns(spark, [*rows, (None, 0, "user", "of no conversation")])
    turns_df = turns_df.withColumns(
        {name: lit(1) for name in ("segment", "position", "messages", "transcript")}
    )
    formatted = format_chats(turns_df, max_turns=max_turns)
    digests = digest_transcripts(formatted)
    assert (
        collect_by_id(digests, "n_turns", "loss_chars", "turns_sha256", "loss_sha256")
        == expected
    )
    assert formatted.count() == sum(
        -(-stats[0] // max_turns) for stats in expected.values()
    )
    split_by_bytes = format_chats(turns_df, max_turns=30, max_bytes=60)
    assert_same_rows(
        assemble_transcripts(split_by_bytes), assemble_transcripts(formatted)
    )
    assert formatted.filter(col("transcript").contains("[INST]")).isEmpty()


def test_segmented_conversations_reassemble_without_python_udfs(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant"]
    conversations = {
        n: [(rng.choice(roles), f"é{i}") for i in range(n)] for n in (512, 513, 20_000)
    }
    expected = {}
    for conv_id, conv_turns in conversations.items():
        runs = [
            (role, [text for _, text in run])
            for role, run in groupby(conv_turns, key=lambda turn: turn[0])
        ]
        messages = (
            f"<|role|>{role}<|text|>{'<|more|>'.join(texts)}<|end|>"
            for role, texts in runs
        )
        expected[conv_id] = f"<s>{''.join(messages)}</s>"

    turns_df = turns(
        spark,
        [
            (conv_id, i, *turn)
            for conv_id, conv_turns in conversations.items()
            for i, turn in enumerate(conv_turns)
        ],
    )
    formatted = format_chats(turns_df)
    for conv_id, transcript, spans in assemble_transcripts(formatted).collect():
        loss_texts = [
            text for role, text in conversations[conv_id] if role == "assistant"
        ]
        assert transcript == expected[conv_id]
        assert [
            transcript[start : start + length] for start, length in spans
        ] == loss_texts
    stats = collect_by_id(digest_transcripts(formatted), "n_turns", "formatted_chars")
    assert stats == {n: (n, len(transcript)) for n, transcript in expected.items()}
    plans = capture_job_plans(lambda: digest_transcripts(format_chats(turns_df)))
    assert "Python" not in plans and "InArrow" not in plans


def test_empty_input_returns_no_transcripts(spark):
    assert digest_transcripts(format_chats(turns(spark, []))).collect() == []
