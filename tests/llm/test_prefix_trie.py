"""Test the prefix trie against a brute-force reference. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tests.llm.corpora import generate_text
from viewloom.limits import MAX_GROUP_ROWS
from viewloom.llm.kernels.parentheses import BalancedParentheses
from viewloom.llm.prefix_trie import MAX_BAND_TURNS, build_prefix_trie
from viewloom.sources.literals import create_small_df

MANY_SHARDS_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def turns(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def group_ordered_turns(rows) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    sortable_rows = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(sortable_rows):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    node_ids = {}
    member_ids = defaultdict(list)
    ended_ids = defaultdict(list)
    for conv_id, messages in sorted(conversations.items()):
        node = None
        for depth, turn in enumerate([("", ""), *messages]):
            node = node_ids.setdefault((node, depth, turn), len(node_ids))
            member_ids[node].append(conv_id)
        ended_ids[node].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_words = defaultdict(int)
    rows = []
    for (parent, depth, (_, text)), node in reversed(node_ids.items()):
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", text))
        saved_words[node] += (len(member_ids[node]) - 1) * n_words
        child_counts[parent] += 1
        leaf_counts[parent] += leaf_counts[node] or 1
        saved_words[parent] += saved_words[node]
        ids = (
            member_ids[node][0],
            depth,
            None if parent is None else member_ids[parent][0],
        )
        digest = sha256(",".join(map(str, ended_ids[node])).encode()).hexdigest()
        counts = len(member_ids[node]), child_counts[node], leaf_counts[node] or 1
        rows.append((*ids, *counts, saved_words[node], digest, n_words))
    return sorted(rows)


def collect_sorted_rows(summary_df) -> list[tuple]:
    return sorted(map(tuple, summary_df.collect()))


def generate_edge_case_turns() -> list[tuple]:
    rng = random.Random(3)
    messages = [
        ("user", "hi there"),
        ("user", "hi  there\n"),
        ("use", "rhi there"),
        ("assistant", "é 🙂 ok"),
    ]
    messages += [(None, None), ("", ""), ("user", " \t")]
    conversations = [[]]
    for _ in range(150):
        prefix = rng.choice(conversations)[: rng.choice([1, 3, 6, 9, 99, 99])]
        conversations.append(prefix + rng.choices(messages, k=rng.randrange(4)))
    conversations += [conversations[9]] * 60 + [
        [("user", generate_text(1, 50_000))]
    ] * 2
    ids = rng.sample(range(-50, 2000), len(conversations))
    rows = [
        (conv_id, i, *turn)
        for conv_id, conv_turns in zip(ids, conversations)
        for i, turn in enumerate(conv_turns)
    ]
    tied_rows = [
        (ids[20], None, "user", "z"),
        (ids[20], None, "user", "a"),
        (ids[21], 0, "a", "b"),
    ]
    return [*rows, *rows[:15], *tied_rows]


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(-200, 200), min_size=1, max_size=30))
def test_balanced_parentheses_match_stack_reference(runs):
    bits, stack, close_positions, parents = [], [], {}, {}
    for is_open in [
        True,
        *(run > 0 for run in runs for _ in range(abs(run))),
        *[False] * 6001,
    ]:
        if is_open:
            parents |= {len(bits): stack[-1]} if stack else {}
            stack.append(len(bits))
        elif stack:
            close_positions[stack.pop()] = len(bits)
        else:
            continue
        bits.append(is_open)
    tree = BalancedParentheses(np.array(bits))
    text = "".join("(" if is_open else ")" for is_open in bits)
    assert tree.find_close(np.array(list(close_positions))).tolist() == list(
        close_positions.values()
    )
    child_ends = np.array([close_positions[node] for node in parents], int)
    assert tree.find_close(child_ends).tolist() == [
        close_positions[parent] for parent in parents.values()
    ]
    positions = np.arange(0, len(text), 7)
    assert tree.leaf_rank(positions).tolist() == [
        text[: pos + 1].count("()") for pos in positions
    ]


@pytest.mark.parametrize(
    "limits", [{}, MANY_SHARDS_CONF | {MAX_BAND_TURNS.key: 3, MAX_GROUP_ROWS.key: 16}]
)
def test_nodes_match_brute_force(spark, configure, limits):
    configure(limits)
    rows = generate_edge_case_turns()
    turns_df = turns(spark, [*rows, (None, 0, "user", "of no conversation")])
    turns_df = turns_df.withColumns(
        {name: lit(1) for name in ("band", "position", "step", "count", "depth")}
    )
    conv_ids_df = create_small_df(
        spark, [(-70,), (-70,), (None,), (5000,), (rows[0][0],)], "conv_id long"
    )
    expected = reference_trie(group_ordered_turns(rows) | {-70: [], 5000: []})
    assert (
        collect_sorted_rows(build_prefix_trie(turns_df, conv_ids_df).summary())
        == expected
    )


def test_long_conversations_share_prefixes_across_bands(spark):
    lengths = {7: 3000, 3: 1280, 9: 1281, 5: 64, 1: 2}
    rows = [
        (conv_id, i, "user", f"w{i % 5} x")
        for conv_id, length in lengths.items()
        for i in range(length)
    ]
    rows += [
        (2, i, "user", f"w{i % 5} {'x' if i != 700 else 'y'}") for i in range(2000)
    ]
    assert collect_sorted_rows(
        build_prefix_trie(turns(spark, rows)).summary()
    ) == reference_trie(group_ordered_turns(rows))


def test_ids_of_duplicate_conversations_are_split_across_rows(spark, configure):
    configure(MANY_SHARDS_CONF)
    trie = build_prefix_trie(
        turns(spark, [(conv_id, 0, "user", "the same") for conv_id in range(200)])
    )
    id_lists = sorted(row.ended_ids for row in trie.endings.collect())
    assert max(map(len, id_lists)) <= 7 and [
        conv_id for ids in id_lists for conv_id in ids
    ] == list(range(200))


def test_empty_input_returns_no_nodes(spark):
    assert build_prefix_trie(turns(spark, [])).summary().collect() == []
