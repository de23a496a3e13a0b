"""Tests that the multi-pattern search matches a brute-force sliding-window search."""

import pickle
import re

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_edge_case_texts,
)
from viewloom.llm.decontamination import (
    MAX_INDEX_BYTES,
    estimate_index_budget,
    benchmark_overlap,
    drop_contaminated,
)
from viewloom.llm.kernels.wu_manber import BenchmarkIndex
from viewloom.sources.literals import create_small_df


def words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(text: str | None, items: list[tuple], window: int) -> tuple:
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, words(item)) for item_id, item in items if words(item)
    ):
        width = min(window, len(item))
        patterns = {
            item[start : start + width] for start in range(len(item) - width + 1)
        }
        for start in range(len(doc_words)):
            if doc_words[start : start + width] in patterns:
                hit_positions |= set(range(start, start + width))
                matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def overlap(spark, texts, items, window: int) -> dict:
    benchmark = create_small_df(spark, items, "item_id long, text string")
    overlap_df = benchmark_overlap(
        documents(spark, texts).coalesce(1), benchmark, window
    )
    return collect_by_id(overlap_df, "n_words", "hit_words", "item_ids")


def test_matching_ignores_case_and_punctuation(spark):
    items = [(9, "one two three four"), (10, "Three, four!"), (11, "...")]
    texts = {1: "x ONE_two\nthree; y three-four", 2: "one two", 3: "three", 4: "four"}
    assert overlap(spark, texts, items, 3) == {
        1: (7, [1, 2, 3, 5, 6], ["10", "9"]),
        2: (2, [], []),
        3: (1, [], []),
        4: (1, [], []),
    }
    assert overlap(spark, {1: "one two"}, [], 3) == {1: (2, [], [])}


@pytest.mark.parametrize(("window", "index_bytes"), [(10, 2**22), (5, 2**22), (5, 900)])
def test_overlap_matches_brute_force(spark, configure, window, index_bytes):
    items = [(i % 25, generate_text(i, 4 + i, vocabulary=4)) for i in range(30)]
    items += [
        (None, "w7 w8"),
        items[0],
        (77, items[9][1]),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    texts = {i: generate_text(100 + i, 13 * i, vocabulary=4 + i % 6) for i in range(40)}
    texts = with_edge_case_texts(
        texts | {50: f"{generate_text(0, 20_000, 5)} {items[29][1]}"}
    )
    configure({MAX_INDEX_BYTES.key: index_bytes})
    expected = {
        doc_id: reference_overlap(text, items, window) for doc_id, text in texts.items()
    }
    assert overlap(spark, texts, items, window) == expected


@pytest.mark.parametrize("index_bytes", [2**22, 60])
def test_drops_only_contaminated_documents(spark, configure, index_bytes):
    items = [
        (1, generate_text(1, 12)),
        (None, "two WORDS"),
        (2, generate_text(2, 12)),
        (3, None),
    ]
    texts = with_edge_case_texts(
        {
            1: f"{generate_text(3, 500)} {generate_text(1, 10)}",
            2: generate_text(2, 9),
            3: generate_text(2, 40),
        }
    )
    configure({MAX_INDEX_BYTES.key: index_bytes})
    clean_df = drop_contaminated(
        documents(spark, texts),
        create_small_df(spark, items, "item_id long, text string"),
    )
    assert collect_by_id(clean_df, "text") == {
        doc_id: text for doc_id, text in texts.items() if doc_id not in (1, 3, -5)
    }


@pytest.mark.parametrize(
    ("executor", "driver", "megabytes"),
    [
        ({"memory": "480g"}, "64g", 4),
        ({"cores": "2", "memory": "1800m"}, "64g", 4),
        ({"cores": "4", "memory": "30g"}, "64g", 16),
        ({"cores": "4", "memory": "30g", "memoryOverheadFactor": "0.4"}, "64g", 64),
        ({"cores": "4", "memoryOverhead": "6144"}, "64g", 32),
        ({"cores": "4", "memoryOverhead": "1g", "pyspark.memory": "12GB"}, "64g", 64),
        ({"cores": "4", "pyspark.memory": "12g"}, "960m", 20),
        ({"cores": "1", "pyspark.memory": "1t"}, "64g", 128),
    ],
)
def test_index_budget_scales_with_executor_and_driver_memory(
    executor, driver, megabytes
):
    settings = {f"spark.executor.{name}": value for name, value in executor.items()}
    assert (
        estimate_index_budget(settings | {"spark.driver.memory": driver})
        == megabytes * 2**20
    )


@pytest.mark.parametrize("window", [10, 50])
def test_index_does_not_materialize_windows(window):
    texts = [generate_text(seed, 500) for seed in range(200)]
    index = BenchmarkIndex(pa.array(map(str, range(200))), pa.array(texts), window)
    assert len(pickle.dumps(index)) <= 8 * sum(map(len, texts))


def test_shared_prefix_matches_all_benchmark_items():
    ids = [str(i) for i in range(3000)]
    index = BenchmarkIndex(
        pa.array(ids),
        pa.array([f"pick one pick one pick one q{item_id}" for item_id in ids]),
        3,
    )
    matches = index.scan(pa.array(["so pick one pick", "pick one q7", "pick one"]))
    assert matches["item_ids"].to_pylist() == [ids, ["7"], []]
