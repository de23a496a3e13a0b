"""Check that very long viewing histories are used in full without materializing most of their pairs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tests.plans import get_max_row_count
from viewloom import limits
from viewloom.operators.recommending.coviews import CoViewSimilarity
from viewloom.operators.recommending.history_knn import ViewingHistory
from viewloom.operators.recommending.interactions import InteractionMatrix
from viewloom.sources.literals import create_small_df


@pytest.fixture
def stored_rows(spark, monkeypatch) -> list[int]:
    """Record the row count of each intermediate Parquet table written during a test."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


def names(numbers) -> list[str]:
    return [f"{number:05d}" for number in numbers]


def test_coview_similarity_avoids_pair_explosion_for_long_histories(spark, stored_rows):
    rng, n_items = np.random.default_rng(8), 3000
    interactions = (
        np.vstack(
            [rng.random((200, n_items)) < 0.25, rng.random((1000, n_items)) < 0.002]
        )
        * 1.0
    )
    user_ids, item_ids = map(names, np.nonzero(interactions))
    pairs = spark.createDataFrame(
        pd.DataFrame({"adventurer_id": user_ids, "content_id": item_ids})
    )
    neighbors_df = CoViewSimilarity(InteractionMatrix(pairs.checkpoint())).nearest(3)
    actual = sorted(
        (row.source_id, row.neighbor_rank, int(row.target_id))
        for row in neighbors_df.collect()
    )
    coviews = interactions.T @ interactions
    cosines = coviews / np.sqrt(
        np.outer(coviews.diagonal(), coviews.diagonal())
    ) - np.eye(n_items)
    assert [row[-1] for row in actual] == np.argsort(-cosines.round(9), kind="stable")[
        :, :3
    ].ravel().tolist()
    assert max(get_max_row_count(neighbors_df), *stored_rows) < n_items**2 / 50


def test_history_knn_prunes_candidates_by_age_for_long_histories(
    spark, configure, stored_rows
):
    configure({limits.MAX_BLOCK_ITEMS.key: 100, limits.MAX_BASKET_ITEMS.key: 20})
    ages = np.sort(np.random.default_rng(3).uniform(0, 4000, 4000))
    items = spark.createDataFrame(
        pd.DataFrame({"content_id": names(range(4000)), "avg_age": ages})
    )
    items = items.selectExpr(
        "content_id", "struct(avg_age) point", "'AA' language_code", "1 minutes"
    )
    histories = {
        f"u{user:02d}": user * 100 + np.arange(0, 150, 5) for user in range(30)
    }
    rows = [
        (user, item, 60)
        for user, history in histories.items()
        for item in names(history)
    ]
    views = create_small_df(
        spark, rows, "adventurer_id string, content_id string, seconds_viewed int"
    )
    items = items.checkpoint()
    views = views.checkpoint()
    users = views.select(
        "adventurer_id", lit("AA").alias("primary_language")
    ).distinct()
    actual = sorted(
        ViewingHistory(views, items, 0.5)
        .recommend(users, items, items, k=3, n=2)
        .collect()
    )
    expected = []
    for history in histories.values():
        distances = np.sort(np.abs(ages[:, None] - ages[history]))[:, :3].mean(axis=1)
        expected += sorted(np.delete(distances, history))[:2]
    assert [row.distance for row in actual] == pytest.approx(expected)
    assert max(stored_rows) < 30 * 4000 / 10
