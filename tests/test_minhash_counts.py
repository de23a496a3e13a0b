"""Check that MinHash counts common users exactly without shuffling a row per user and candidate pair."""

from tests.plans import get_max_row_count
from viewloom import limits
from viewloom.operators.recommending.minhash import MinHashIndex
from viewloom.sources.literals import create_small_df


def test_popular_items_get_exact_common_user_counts_with_bounded_shuffle(
    spark, configure
):
    histories = {
        f"u{i}": {f"i{(i + offset) % 12}" for offset in range(8)} for i in range(300)
    }
    histories["shared"] = {f"i{i}" for i in range(20)}
    pairs = [(user, item) for user, items in histories.items() for item in items]
    configure(
        {limits.MAX_BASKET_ITEMS.key: 12, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    result = MinHashIndex(
        create_small_df(spark, pairs, "adventurer_id string, content_id string")
    ).nearest(8)
    rows = result.collect()
    assert len(rows) == 20 * 8
    for row in rows:
        assert row.common_users == sum(
            {row.source_id, row.target_id} <= items for items in histories.values()
        )
    assert get_max_row_count(result, "Exchange") <= len(pairs)
