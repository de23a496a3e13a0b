"""Tests that LSH achieves at least 90% recall of the true neighbours and returns exact similarities."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.comparison import assert_same_rows, defined_rows
from tests.made_up import read_csv
from viewloom.cli import run_job
from viewloom.operators.recommending.hashed_neighbours import (
    find_lsh_neighbours,
    build_unit_vectors,
)
from viewloom.operators.recommending.minhash import MinHashIndex
from viewloom.plans.items.jobs import approx_content_neighbors, approx_item_neighbors

PAIR_KEY = ["content_id", "neighbor_id"]
FEATURES = ["content_id", "feature_name", "feature_value"]


def content_hit_rate(pairs, data_dir: str) -> float:
    features = (
        defined_rows(data_dir, "item_features")
        .to_pandas()
        .set_index(["content_id", "feature_name"])
    )
    terms = (
        defined_rows(data_dir, "item_tfidf")
        .to_pandas()
        .set_index(["content_id", "term"])
    )
    matrix = features.feature_value.unstack().join(terms.weight.unstack()).fillna(0)
    unit_vectors = matrix.to_numpy() / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
    )
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    pairs = pairs.toPandas().sort_values(["content_id", "neighbor_rank"])
    source, target = (matrix.index.get_indexer(pairs[name]) for name in PAIR_KEY)
    assert (
        pairs.neighbor_rank.tolist() == list(range(1, 20)) * len(matrix)
        and not pairs.duplicated(PAIR_KEY).any()
    )
    assert np.allclose(pairs.similarity, cosines[source, target], atol=1e-12, rtol=0)
    sort_keys = list(
        zip(pairs.content_id, -pairs.similarity.round(9), pairs.neighbor_id)
    )
    assert sort_keys == sorted(sort_keys)
    return np.mean(cosines[source, target] >= np.sort(cosines)[source, -19] - 1e-9)


def test_content_neighbours_meet_recall_target_and_report_accurate_estimate(
    spark, large_dir, tmp_path
):
    recall = content_hit_rate(
        run_job(spark, "approx_content_neighbors", large_dir, str(tmp_path)), large_dir
    )
    (quality,) = read_csv(tmp_path / "reports/quality")
    assert recall >= 0.93 and quality["is_exhaustive"] == "false"
    assert float(quality["estimated_hit_share"]) == pytest.approx(recall, abs=0.02)


def test_handles_edge_case_and_empty_catalogues(spark, awkward_dir, empty_dir):
    assert (
        content_hit_rate(approx_content_neighbors(spark, awkward_dir), awkward_dir) == 1
    )
    assert all(
        job(spark, empty_dir).isEmpty()
        for job in (approx_content_neighbors, approx_item_neighbors)
    )


def test_duplicate_vector_bucket_is_split_and_zero_vectors_get_neighbours(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id < 30 THEN 0 ELSE hash(id % 20, at) + hash(id, at) / 9 END"
    entries_df = spark.range(1500).withColumn("at", explode(sequence(lit(1), lit(12))))
    features = entries_df.selectExpr(
        "string(id)", "string(at)", f"double({value_expr})"
    ).toDF(*FEATURES)
    result = find_lsh_neighbours(build_unit_vectors(features), k=5, block_items=50)
    assert result.quality.first().n_tables <= 8 and result.pairs.count() == 1500 * 5
    assert result.pairs.where(
        "int(source_id) % 3 = 0 AND similarity < 0.999999"
    ).isEmpty()
    repartitioned = find_lsh_neighbours(
        build_unit_vectors(features.repartition(5)).repartition(3), k=5, block_items=50
    )
    assert_same_rows(repartitioned.pairs, result.pairs)


def test_falls_back_to_exhaustive_search_when_recall_target_is_unreachable(spark):
    entries_df = spark.range(200 * 60).selectExpr(
        "string(id % 200)", "string(id DIV 200)", "double(hash(id))"
    )
    vectors = build_unit_vectors(entries_df.toDF(*FEATURES))
    result = find_lsh_neighbours(vectors, k=5, min_hit_share=1.0, block_items=50)
    assert result.quality.first().is_exhaustive
    assert_same_rows(result.pairs, find_lsh_neighbours(vectors, k=5).pairs)


def test_clustered_vectors_need_few_hash_tables(spark):
    entries_df = spark.range(6000).withColumn("at", explode(sequence(lit(1), lit(40))))
    features = entries_df.selectExpr(
        "string(id)", "string(at)", "hash(id % 60, at) + hash(at, id) * 0.7D"
    )
    result = find_lsh_neighbours(
        build_unit_vectors(features.toDF(*FEATURES)), k=5, block_items=50
    )
    quality = result.quality.first()
    assert quality.n_tables <= 3 and quality.estimated_hit_share >= 0.95
    assert result.pairs.count() == 6000 * 5


def test_catalogue_smaller_than_k_returns_all_pairs_except_self_matches(spark):
    for n_items in (1, 3):
        features = (
            spark.range(n_items)
            .selectExpr("string(id)", "'f'", "double(id - 1)")
            .toDF(*FEATURES)
        )
        pairs = find_lsh_neighbours(build_unit_vectors(features), k=5).pairs.collect()
        assert len(pairs) == n_items * (n_items - 1) and all(
            row[0] != row[1] for row in pairs
        )


def test_minhash_meets_recall_target(spark, large_dir, tmp_path):
    approx = run_job(
        spark, "approx_item_neighbors", large_dir, str(tmp_path)
    ).toPandas()
    exact = defined_rows(large_dir, "item_neighbors").to_pandas()
    matched = approx.merge(exact, on=PAIR_KEY)
    assert len(matched) >= 0.95 * len(exact) and len(approx) <= len(exact)
    assert all(
        np.allclose(matched[f"{name}_x"], matched[f"{name}_y"])
        for name in ("common_users", "similarity")
    )
    (quality,) = read_csv(tmp_path / "reports/quality")
    assert float(quality["estimated_hit_share"]) == pytest.approx(
        len(matched) / len(exact), abs=0.02
    )

    n_users = (
        defined_rows(large_dir, "engaged_pairs").to_pandas().content_id.value_counts()
    )
    for threshold in (64, 512):
        popular_ids = n_users.index[n_users > threshold]
        assert (
            matched.content_id.isin(popular_ids).sum()
            >= 0.9 * exact.content_id.isin(popular_ids).sum()
            > 0
        )


def test_shared_account_collisions_scale_linearly_with_item_count(spark):
    users_expr = "explode(array('shared', string(id DIV 4))) AS adventurer_id"
    index = MinHashIndex(
        spark.range(5000).selectExpr(
            "format_string('%04d', id) AS content_id", users_expr
        )
    )
    assert index.collisions(bucket_items=10).count() <= 5000 * 2 * 10
    neighbours = (
        index.nearest(5, bucket_items=10)
        .where("source_id = '4000'")
        .orderBy("neighbor_rank")
    )
    expected = [("4001", 2), ("4002", 2), ("4003", 2), ("0000", 1), ("0001", 1)]
    assert neighbours.select("target_id", "common_users").collect() == expected
