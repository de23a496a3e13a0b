"""Tests for column expressions on hand-picked values."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from viewloom.functions import calendar, engagement, numeric, text
from viewloom.functions.randomness import permute_index, random_key
from viewloom.sources.literals import create_small_df


def evaluate(spark, schema, rows, *columns):
    return [
        tuple(row)
        for row in create_small_df(spark, rows, schema).select(*columns).collect()
    ]


def test_day_number_uses_defaults_for_invalid_month_or_day(spark):
    dates = [
        (2, "Lunaris", 5),
        (2, "lunaris", 5),
        (2, None, 24),
        (2, "Eclipsion", None),
    ]
    columns = calendar.day_number(), calendar.date_is_defaulted()
    actual = evaluate(
        spark, "year int, month string, day_of_month int", dates, *columns
    )
    assert actual == [(532, False), (484, True), (503, True), (696, True)]
    assert calendar.to_day_number(2, "Lunaris", 5) == 532


def test_watch_pct_is_clipped_and_null_without_duration(spark):
    views = [(30, 1), (-5, 1), (90, 1), (None, 1), (30, 0), (30, None), (60, 2**31 - 1)]
    columns = engagement.watch_pct(), engagement.watch_ratio()
    actual = evaluate(spark, "seconds_viewed int, minutes int", views, *columns)
    tiny_ratio = 1 / (2**31 - 1)
    assert actual == [
        (0.5, 0.5),
        (0, 0),
        (1, 1.5),
        *[(None, None)] * 3,
        (tiny_ratio, tiny_ratio),
    ]


def test_view_is_engaged_when_either_threshold_is_met(spark):
    views = [(3, 0.05), (30, 0.001), (30, None), (29, 0.049), (None, None)]
    actual = evaluate(
        spark, "seconds_viewed int, watch_pct double", views, engagement.is_engaged()
    )
    assert actual == [(True,), (True,), (True,), (False,), (False,)]


def test_floating_point_error_does_not_break_ties(spark):
    scores = [(0.1 + 0.2,), (0.3,), (0.300000002,)]
    first, second, third = evaluate(
        spark, "score double", scores, numeric.compared("score")
    )
    assert first == second < third


def test_tokenizer_supports_unicode_and_drops_single_characters(spark):
    actual = evaluate(
        spark, "text string", [("Été, THE x r2_d2!\tТуман",)], text.words(col("text"))
    )
    assert actual == [(["été", "the", "r2_d2", "туман"],)]


@pytest.mark.parametrize("size", [1, 2, 37, 1000])
def test_permutation_yields_every_index_once(spark, size):
    permuted = (
        spark.range(size).select(permute_index(col("id"), size, lit(5))).collect()
    )
    assert sorted(row[0] for row in permuted) == list(range(size))


def test_first_two_permuted_indices_are_uniformly_distributed(spark):
    first_two = [permute_index(lit(index), 5, random_key("id")) for index in (0, 1)]
    counts = Counter(map(tuple, spark.range(20_000).select(*first_two).collect()))
    assert len(counts) == 20
    assert all(abs(count - 1000) < 130 for count in counts.values())
