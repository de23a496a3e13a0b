"""Test jobs against hand-computed results on small synthetic tables."""

import pytest

from tests.made_up import event, item, view, write_tables
from viewloom.registry import get_all_jobs

JOBS = get_all_jobs()

# Items are 600 seconds long, so 300 seconds counts as a like. a, b and c are subscribers; o is not.
#   a likes x and y.   b likes x and viewed z.   c viewed z.   o likes x and the out-of-scope item w.
VIEWS = [
    ("a", "x", 600),
    ("a", "y", 300),
    ("b", "x", 600),
    ("b", "z", 299),
    ("c", "z", 60),
]
VIEWS += [("o", "x", 600), ("o", "w", 600)]
LISTS = [
    ("twice", "a", "x", "x"),
    ("twice", "a", "x", "x"),
    ("twice", "b", "y", "y"),
    ("gaps", "a", None, "y"),
    ("gaps", "b", None, None),
    ("gaps", "c", "z", "nowhere"),
    ("outside", "o", "w", "x"),
    ("outside", "b", "z", "x"),
    ("empty", "a", None, None),
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        content_views=[view(i, *row) for i, row in enumerate(VIEWS)],
        content_metadata=[item(content_id) for content_id in "wxyz"],
        subscriptions=[event(user) for user in "abc"],
        rec_lists=[
            dict(zip(("method_name", "adventurer_id", "rec1", "rec2"), row))
            for row in LISTS
        ],
    )

    def run_and_collect(name: str, *columns: str, **options) -> list:
        rows = JOBS[name](spark, data_dir, **options).select(*columns or "*").collect()
        return [pytest.approx(tuple(row)) for row in sorted(rows)]

    return run_and_collect


def test_macro_precision_deduplicates_items_and_skips_empty_lists(result):
    assert result("eval_macro_precision_recall") == [
        ("gaps", 1, 1.0, 1 / 2, 1, 4900.0, 1),
        ("outside", 2, 1 / 2, 1.0, 1, 2400.0, 2),
        ("twice", 3, 1 / 3, 1 / 3, 0, 4700 / 3, 3),
    ]


def test_micro_precision_counts_all_slots_for_audience_users(result):
    assert result("eval_micro_precision") == [
        ("empty", 1, 0, 0.0),
        ("gaps", 2, 1, 1 / 4),
        ("outside", 1, 1, 1 / 2),
        ("twice", 3, 4, 2 / 3),
    ]


def test_miss_gets_partial_credit_for_similarity_to_liked_item(result):
    """The item vectors over users (a, b, c) are x = (1, 1, 0), y = (1, 0, 0) and z = (0, 1, 1)."""
    assert result("eval_similarity_credit") == [
        ("empty", 1, 0.0, 0.0, 4),
        ("gaps", 2, 1 / 4, 1 / 4, 3),
        ("outside", 1, 1 / 2, (1 + 1 / 2) / 2, 2),
        ("twice", 3, 2 / 3, (4 + 2 * 0.5**0.5) / 6, 1),
    ]


def test_temporal_split_holds_out_only_last_view_of_short_history(result):
    """Of the held-out views, only user a's view of item y counts as a like."""
    assert result(
        "eval_temporal_split", "method_name", "n_slots", "n_possible", "hits"
    ) == [
        ("empty", 2, 1, 0),
        ("gaps", 6, 1, 1),
        ("outside", 2, 0, 0),
        ("twice", 6, 2, 0),
    ]


def test_coverage_can_count_out_of_scope_items(result):
    assert result("rec_diversity_coverage") == [
        ("empty", 0, 0, 3, 0, 0.0, 0.0, None),
        ("gaps", 3, 3, 3, 1, 100.0, 200 / 3, 1.0),
        ("outside", 4, 3, 3, 1, 100.0, 200 / 3, 3 / 4),
        ("twice", 6, 2, 3, 0, 200 / 3, 200 / 3, 1 / 3),
    ]


def test_methods_are_compared_on_common_users(result):
    assert result("eval_method_significance") == [
        ("gaps", "twice", 1, 1, 0, 1 / 2, None, False),
        ("outside", "twice", 1, 1, 0, 1 / 2, None, False),
    ]


@pytest.mark.parametrize(("n_users", "is_significant"), [(30, True), (28, False)])
def test_significance_requires_at_least_thirty_users(
    spark, tmp_path, n_users, is_significant
):
    users = [f"u{i}" for i in range(n_users)]
    recs = [
        {"method_name": "sure", "adventurer_id": user, "rec1": "x"} for user in users
    ]
    recs += [
        {"method_name": "half", "adventurer_id": u, "rec1": "xy"[i % 2]}
        for i, u in enumerate(users)
    ]
    tables = {
        "content_views": [view(i, user, "x") for i, user in enumerate(users)],
        "rec_lists": recs,
    }
    data_dir = write_tables(
        tmp_path, content_metadata=[item("x")], subscriptions=[event("u0")], **tables
    )
    (row,) = JOBS["eval_method_significance"](spark, data_dir).collect()
    std_err = 0.5 / (n_users - 1) ** 0.5
    assert tuple(row) == pytest.approx(
        ("half", "sure", n_users, 0, n_users / 2, -0.5, std_err, is_significant)
    )


def test_active_subscriptions_are_censored_at_end_of_log(spark, tmp_path):
    starts = [
        ("a", "p", 100),
        ("b", "p", 100),
        ("c", "p", 120),
        ("d", "p", 100),
        ("e", "q", 100),
    ]
    ends = [("a", "p", 100), ("b", "p", 110), ("e", "q", 130), ("f", "r", 105)]
    subscriptions = [event(*row) for row in [*starts, *starts, ("g", "s", 125)]]
    cancellations = [event(*row) for row in ends]
    data_dir = write_tables(
        tmp_path, subscriptions=subscriptions, cancellations=cancellations
    )
    rows = sorted(JOBS["subscription_survival"](spark, data_dir).collect())
    assert [pytest.approx(tuple(row)) for row in rows] == [
        ("p", 0, 4, 1, 0, 3 / 4, 10),
        ("p", 10, 3, 1, 1, 1 / 2, 10),
        ("p", 30, 1, 0, 1, 1 / 2, 10),
        ("q", 30, 1, 1, 0, 0.0, 30),
        ("s", 5, 1, 0, 1, 1.0, None),
    ]
