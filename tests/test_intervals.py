"""Check that the interval join and the subscription usage job match brute-force results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.made_up import FIRST_DAY, event, read_csv, view, write_tables
from tests.plans import get_physical_plan
from viewloom.cli import run_job
from viewloom.operators.distributed import intervals
from viewloom.operators.distributed.intervals import interval_join
from viewloom.operators.distributed.joins import lookup
from viewloom.sources.literals import create_small_df


@pytest.mark.parametrize(
    ("how", "bin_width", "stray"),
    [
        ("inner", None, 0),
        ("inner", 1, 0),
        ("left", 7, 0),
        ("semi", None, 10**15),
        ("anti", 1, -(10**15)),
    ],
)
def test_interval_join_matches_brute_force(spark, how, bin_width, stray):
    rng = random.Random(4)

    def sample_point() -> tuple:
        return rng.choice([*["hot"] * 12, *"abcdef", None]), rng.choice(
            [None, *range(-30, 30)]
        )

    points = [(i, *sample_point()) for i in range(300)] + [(300, "hot", stray)] * 2
    ranges = [(*sample_point(), sample_point()[1]) for _ in range(120)] + [
        ("hot", None, None)
    ] * 2
    expected = []
    for point in points:
        _, key, pos = point
        key_ranges = [
            bounds
            for range_key, *bounds in ranges
            if None not in (key, pos) and range_key == key
        ]
        matches = [
            (*point, a, b)
            for a, b in key_ranges
            if (a is None or a <= pos) and (b is None or pos <= b)
        ]
        by_join_type = {
            "inner": matches,
            "left": matches or [(*point, None, None)],
            "semi": [point][: len(matches)],
        }
        expected += by_join_type.get(how, [point][len(matches) :])
    left = create_small_df(spark, points, "number int, key string, at long")
    right = create_small_df(spark, ranges, "key string, first int, last int")
    joined = interval_join(
        left, right, "at", ("first", "last"), ["key"], how, bin_width
    )
    assert Counter(map(tuple, joined.collect())) == Counter(expected)


def test_hot_key_has_bounded_comparisons_per_point(spark, monkeypatch):
    points = spark.range(200_000).select(
        lit("hot").alias("key"), (col("id") % 6000).alias("at")
    )
    ranges = spark.range(0, 6000, 3).selectExpr(
        "'hot' AS key", "id AS first", "id + 2 AS last"
    )
    joined = interval_join(points, ranges, "at", ("first", "last"), ["key"])
    keyless = interval_join(points, ranges.drop("key"), "at", ("first", "last"))
    assert joined.count() == keyless.count() == 200_000
    assert "NestedLoop" not in get_physical_plan(
        keyless
    ) and "Cartesian" not in get_physical_plan(keyless)

    monkeypatch.setattr(intervals, "lookup", lambda *args, where: lookup(*args))
    assert (
        interval_join(points, ranges, "at", ("first", "last"), ["key"]).count()
        <= 2 * 200_000
    )


def test_usage_job_writes_matches_unsubscribed_views_and_idle_shares(spark, tmp_path):
    day = FIRST_DAY
    views = [
        view(1, "a", "i", 10, day - 1),
        view(2, "a", "i", 20, day + 5),
        view(3, "a", "i", None, day + 9),
    ]
    views += [
        view(4, "a", "i", -4, day + 9, publisher="q"),
        view(5, "a", "i", 50, day + 10),
        views[1],
    ]
    subscriptions = [event("a", day=day), event("a", day=day + 6), event("b", day=day)]
    cancellations = [event("a", day=day + 9)]
    tables = {
        "content_views": views,
        "subscriptions": subscriptions,
        "cancellations": cancellations,
    }
    result = run_job(
        spark,
        "subscription_usage",
        write_tables(tmp_path / "in", **tables),
        str(tmp_path),
    )
    assert sorted(result.collect()) == [
        ("a", "p", day, day + 9, 3, 16, 8.0, 2, day + 5, day + 9),
        ("a", "p", day + 6, day + 9, 2, -4, -4.0, 1, day + 9, day + 9),
        ("b", "p", day, None, 0, 0, 0.0, 0, None, None),
    ]
    matches = spark.read.parquet(str(tmp_path / "matches")).select(
        "view_id", col("start_day") - day
    )
    assert sorted(matches.collect()) == [(2, 0), (3, 0), (3, 6), (4, 0), (4, 6)]
    unsubscribed = spark.read.parquet(str(tmp_path / "unsubscribed_views"))
    assert sorted(row.view_id for row in unsubscribed.collect()) == [1, 4, 5]
    (idle_report,) = read_csv(tmp_path / "reports/idle_spells")
    assert float(idle_report["idle_share"]) == pytest.approx(1 / 3)
