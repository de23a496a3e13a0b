"""Test sampling and approximation jobs against exact counts and brute-force results."""

import math
from collections import Counter, defaultdict

import pytest

from tests.comparison import (
    assert_same_rows,
    defined_rows,
    pairwise_auc,
    run_duckdb_query,
)
from tests.made_up import generate_edge_case_tables, read_csv, write_tables
from viewloom.operators.evaluating.curves import INNER_TENTHS, ScoredCases
from viewloom.operators.preparing.publishers import estimate_reach
from viewloom.plans.churn.jobs import churn_stratified_split
from viewloom.plans.evaluation.holdout import (
    eval_item_knn_sampled,
    eval_rating_knn,
    negative_samples,
)
from viewloom.plans.publishers.jobs import (
    approx_publisher_reach,
    approx_watch_quantiles,
)
from viewloom.plans.splits.jobs import split_ratings_random
from viewloom.sources.literals import create_small_df


@pytest.mark.parametrize(
    "job", [split_ratings_random, churn_stratified_split, negative_samples]
)
def test_sampling_is_independent_of_row_order_duplicates_and_execution_path(
    spark, awkward_dir, tmp_path, request, job
):
    expected = job(spark, awkward_dir).toArrow()
    tables = generate_edge_case_tables()
    for name in ("content_views", "subscriptions", "cancellations"):
        tables[name] = tables[name][::-1] + tables[name][:50]
    request.getfixturevalue("tight_limits")
    assert_same_rows(job(spark, write_tables(tmp_path, **tables)), expected)


def test_random_split_holds_out_20_percent_of_first_ratings(spark, medium_dir):
    splits = split_ratings_random(spark, medium_dir).toArrow()
    assert_same_rows(
        splits.drop_columns("side"), defined_rows(medium_dir, "first_ratings")
    )
    assert splits["side"].to_pylist().count("test") == math.ceil(len(splits) / 5)
    for _, group in splits.to_pandas().groupby("rating"):
        assert abs((group.side == "test").mean() - 0.2) < 4 * math.sqrt(
            0.16 / len(group)
        )


def test_stratified_split_holds_out_20_percent_of_each_class(spark, medium_dir):
    splits = churn_stratified_split(spark, medium_dir).toArrow()
    labelled = splits.drop_columns("side")
    assert_same_rows(
        labelled,
        defined_rows(medium_dir, "churn_features").select(labelled.column_names),
    )
    for _, group in splits.to_pandas().groupby("churn"):
        assert (group.side == "validation").sum() == round(len(group) / 5)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_negatives_are_sampled_uniformly_from_each_users_candidates(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    candidate_pools = defaultdict(set)
    n_held_out = Counter()
    sampled = defaultdict(list)
    for case in defined_rows(data_dir, "heldout_item_scores").to_pylist():
        n_held_out[case["adventurer_id"]] += case["label"]
        if not case["label"]:
            candidate_pools[case["adventurer_id"]].add(case["content_id"])
    for user, sample_no, item in sorted(negative_samples(spark, data_dir).collect()):
        sampled[user].append(item)
        assert sample_no == len(sampled[user])
    assert sampled.keys() == candidate_pools.keys()

    expected = Counter()
    for user, pool in candidate_pools.items():
        assert (
            len(pool & set(sampled[user]))
            == len(sampled[user])
            == min(4 * n_held_out[user], len(pool))
        )
        expected.update(dict.fromkeys(pool, len(sampled[user]) / len(pool)))
    actual = Counter(item for items in sampled.values() for item in items)
    assert all(
        abs(actual[item] - mean) < 4 * math.sqrt(mean)
        for item, mean in expected.items()
    )


def test_sampled_evaluation_metrics_match_written_cases(spark, medium_dir, tmp_path):
    (summary,) = eval_item_knn_sampled(spark, medium_dir, str(tmp_path)).collect()
    cases = spark.read.parquet(str(tmp_path / "cases")).toArrow()
    all_cases = defined_rows(medium_dir, "heldout_item_scores")
    assert_same_rows(
        cases,
        all_cases.join(cases, ["adventurer_id", "content_id"], join_type="left semi"),
    )
    assert summary.n_positive == sum(all_cases["label"].to_pylist())
    assert summary.n_positive + summary.n_negative == len(cases)
    assert summary.roc_auc == pytest.approx(
        pairwise_auc(cases["label"], cases["score"])
    )
    assert summary.best_f1 == max(
        float(row["f1"]) for row in read_csv(tmp_path / "f1_points")
    )
    assert float(read_csv(tmp_path / "roc_pr_points")[0]["pr_auc"]) == pytest.approx(
        summary.pr_auc
    )


@pytest.mark.parametrize("n_views", [600, 4000])
def test_rating_evaluation_matches_dense_correlations_of_training_set(
    spark, tmp_path, n_views
):
    data_dir = write_tables(
        tmp_path / "in", **generate_edge_case_tables(n_views=n_views)
    )
    (summary,) = eval_rating_knn(spark, data_dir, str(tmp_path / "out")).collect()
    cases = spark.read.parquet(str(tmp_path / "out" / "cases")).toPandas()
    ratings = split_ratings_random(spark, data_dir).toPandas()
    train = ratings.query("side == 'train'")
    positives = ratings.query("side == 'test' and rating >= 4")
    matrix = train.pivot(
        index="adventurer_id", columns="content_id", values="rating"
    ).fillna(0)
    correlations = matrix.corr().round(9)

    assert set(cases.adventurer_id) == set(positives.adventurer_id) & set(
        train.adventurer_id
    )
    for user, group in cases.groupby("adventurer_id"):
        (source_id,) = set(group.source_id)
        assert matrix.loc[user, source_id] > 0
        neighbours = correlations[source_id].drop(source_id).nlargest(9)
        assert dict(zip(group.content_id, group.score)) == pytest.approx(
            dict(neighbours), abs=1e-9
        )
        assert list(group.label) == list(
            group.content_id.isin(positives[positives.adventurer_id == user].content_id)
        )
    assert summary.roc_auc == pytest.approx(pairwise_auc(cases.label, cases.score))


def test_metrics_are_null_for_single_class(spark):
    scored = ScoredCases(
        create_small_df(spark, [(1, 0.4), (1, 0.9)], "label int, score double")
    )
    assert scored.summary(INNER_TENTHS).collect() == [(2, 0, None, None, None, None)]
    assert scored.curves().isEmpty()


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_reach_estimates_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = """
        SELECT publisher_id, count(view_id), count(DISTINCT adventurer_id),
            count(DISTINCT content_id), count(DISTINCT subscriber)
        FROM (
            SELECT * FROM content_views
            UNION ALL BY NAME SELECT publisher_id, adventurer_id AS subscriber FROM subscriptions
        )
        GROUP BY 1 ORDER BY 1
    """
    exact = list(zip(*run_duckdb_query(data_dir, query).to_pydict().values()))
    estimates = sorted(approx_publisher_reach(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for estimate, counts in zip(estimates, exact):
        assert estimate[2:] == pytest.approx(counts[2:], rel=0.05, abs=2)


def test_reach_estimates_are_independent_of_duplicates_order_and_partitioning(spark):
    def collect_estimates(ids_df):
        df = ids_df.selectExpr(
            "'p' AS publisher_id", "id AS adventurer_id", "id % 900 AS content_id"
        )
        return estimate_reach(df, df).drop("n_views").collect()

    assert collect_estimates(spark.range(0, 50_000, 1, 1)) == collect_estimates(
        spark.range(49_999, -1, -1, 7).union(spark.range(9000))
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_quartile_estimates_are_within_one_percent_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    views = (
        defined_rows(data_dir, "watched_views").to_pandas().dropna(subset="watch_pct")
    )
    estimates = approx_watch_quantiles(spark, data_dir).collect()
    assert len(estimates) == views.publisher_id.nunique()
    for publisher, n_views, *quartiles in estimates:
        values = views.watch_pct[views.publisher_id == publisher]
        assert n_views == len(values)
        for fraction, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                (values < quartile).mean() - 0.01
                <= fraction
                <= (values <= quartile).mean() + 0.01
            )
