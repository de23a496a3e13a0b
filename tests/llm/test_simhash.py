"""Test SimHash fingerprints and anchor-based near-duplicate search against brute-force references."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    read_texts,
    with_edge_case_texts,
)
from viewloom.limits import MAX_GROUP_ROWS
from viewloom.llm.components import connected_components
from viewloom.llm.kernels.covering import Route, home_anchors, syndromes
from viewloom.llm.simhash import (
    route_to_shards,
    find_near_duplicate_pairs,
    find_near_duplicate_groups,
)
from viewloom.sources.literals import create_small_df


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if sum(h >> bit & 1 for h in hashes) > len(hashes) / 2
    )


def reference_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def signed(word: int) -> int:
    return (word + 2**63) % 2**64 - 2**63


def test_fingerprints_are_within_one_bit_of_their_anchors():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 10_000, np.uint64)
    assert not syndromes(home_anchors(fingerprints)).any()
    assert np.bitwise_count(fingerprints ^ home_anchors(fingerprints)).max() == 1


@pytest.mark.parametrize(
    ("distance", "shard_rows"), [(0, 10**5), (1, 10**5), (2, 10**5), (2, 4), (3, 60)]
)
def test_near_duplicate_pairs_match_brute_force(spark, configure, distance, shard_rows):
    rng = random.Random(distance)
    hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        flipped_bits = rng.sample(
            [0, 1, 2, 3, 63, *rng.sample(range(4, 63), 4)], rng.randint(1, 4)
        )
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = dict(enumerate(set(hashes)))
    df = create_small_df(
        spark,
        zip(fingerprints, map(signed, fingerprints.values())),
        "node long, fingerprint long",
    )
    configure({MAX_GROUP_ROWS.key: shard_rows})
    assert sorted(find_near_duplicate_pairs(df, distance).collect()) == reference_pairs(
        fingerprints, distance
    )


def test_routes_cover_each_anchor_within_hamming_radius_once():
    first_route, *other_routes = Route().refined(3)
    flip_masks = np.concatenate(
        [route.flips(3) for route in (*first_route.refined(3), *other_routes)]
    )
    assert (
        len(flip_masks)
        == len(set(flip_masks))
        == sum(math.comb(64, weight) for weight in range(4))
    )
    assert np.bitwise_count(flip_masks).max() == 3


@pytest.mark.parametrize("n_prints", [10**4, 10**6])
def test_shard_fanout_is_at_most_five_regardless_of_corpus_size(spark, n_prints):
    unsharded_exprs = "0L AS route", "0L AS mask", "0L AS shard"
    df = spark.range(n_prints).selectExpr(
        "id AS node", "xxhash64(id) AS fingerprint", *unsharded_exprs
    )
    assert (
        4 * n_prints
        < route_to_shards(df, [(0, route) for route in Route().refined(3)]).count()
        <= 5 * n_prints
    )


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_connected_components_handles_path_and_star_graphs(
    spark, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (7, 7),
        (1, 0),
    ]
    edges += [(900, node) for node in range(500, 700)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    roots = collect_by_id(
        connected_components(create_small_df(spark, edges, "a long, b long")), "root"
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_near_duplicate_groups_match_brute_force(spark, small_dir):
    base_text = generate_text(1, 900)
    extra_texts = {
        1000 + i: f"{base_text} {generate_text(i, i)}" for i in range(30)
    } | {2000: generate_text(2, 40_000)}
    texts = (
        with_edge_case_texts(read_texts(small_dir))
        | extra_texts
        | {3000: base_text.upper().replace(" ", "\n\t")}
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_components(fingerprints, reference_pairs(fingerprints, 2))
    assert any(
        fingerprints[doc_id] != fingerprints[root]
        for doc_id, root in components.items()
    )
    groups = collect_by_id(
        find_near_duplicate_groups(documents(spark, texts)),
        "fingerprint",
        "component_id",
    )
    assert groups == {
        doc_id: (signed(fingerprints[doc_id]), components[doc_id]) for doc_id in texts
    }
