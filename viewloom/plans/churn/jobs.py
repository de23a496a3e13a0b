"""Churn labels, features and models."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, map_from_arrays

from viewloom.columns import PUBLISHER
from viewloom.concurrency import run_concurrently
from viewloom.errors import ParameterError
from viewloom.functions.calendar import DAYS_PER_MONTH, to_day_number
from viewloom.functions.numeric import SCORE_DECIMALS
from viewloom.functions.randomness import DEFAULT_SEED
from viewloom.operators.distributed.joins import with_scalar_columns
from viewloom.operators.distributed.quantiles import summarize_distribution
from viewloom.operators.evaluating.curves import INNER_TENTHS
from viewloom.operators.modelling.churn_features import (
    CUTOFF,
    LABEL,
    build_all_pairs_history,
    build_labelled_features,
    labels,
    build_spell_history,
)
from viewloom.operators.modelling.churn_models import (
    MAX_TRAINING_ROWS,
    PROBABILITY,
    AlwaysChurn,
    ForestChurn,
    LogisticChurn,
    as_cases,
    compare_models,
    cross_validate,
    fit_model,
    predicts_churn,
)
from viewloom.operators.modelling.stored_churn import StoredForest, with_alerts
from viewloom.operators.modelling.survival import retention_curves
from viewloom.operators.preparing import splits
from viewloom.operators.preparing.subscriptions import (
    PAIR_KEY,
    get_subscription_gaps,
    compute_monthly_churn,
)
from viewloom.plans.common.inputs import get_subscription_events
from viewloom.registry import job
from viewloom.sources.filesystem import Location
from viewloom.sources.literals import create_small_df
from viewloom.sources.output import JobOutput
from viewloom.sources.schemas import EVENT_TABLES
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables

# Churn is defined as a cancellation within one month. Models are trained on subscriptions active two
# months before the scoring day, so their labels are known at scoring time.
HORIZON_DAYS = DAYS_PER_MONTH
SCORING_DAY = to_day_number(10235, "Verdantia", 1)
TRAINING_DAY = SCORING_DAY - 2 * DAYS_PER_MONTH
SCORE_DAYS = (SCORING_DAY - DAYS_PER_MONTH, SCORING_DAY, SCORING_DAY + DAYS_PER_MONTH)


@job
def churn_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active users and churn per publisher at each month start, to sanity-check labels."""
    return compute_monthly_churn(get_subscription_events(Tables(spark, data_dir)))


@job
def resubscription_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resubscription rate and days to resubscribe for each publisher."""
    gaps = get_subscription_gaps(get_subscription_events(Tables(spark, data_dir)))
    return summarize_distribution(
        gaps, [PUBLISHER], "gap_days", {"median_gap_days": 0.5}
    ).select(
        PUBLISHER,
        col("n_rows").alias("n_lapses"),
        col("n_values").alias("n_returns"),
        (col("n_values") / col("n_rows")).alias("return_rate"),
        col("mean").alias("mean_gap_days"),
        "median_gap_days",
    )


@job
def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's retention curve and median subscription lifetime.

    Unlike a mean over ended subscriptions, this accounts for active (right-censored) subscriptions.
    """
    return retention_curves(get_subscription_events(Tables(spark, data_dir)))


@job
def churn_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: int = TRAINING_DAY,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Build point-in-time features for each subscription active at the cutoff.

    Only the label (whether the subscription ends within ``horizon`` days) uses data after the cutoff.
    """
    features = build_features_at_cutoffs(
        Tables(spark, data_dir), [cutoff], horizon
    ).drop(CUTOFF)
    if output_dir:
        features = materialize(features)
        JobOutput(spark, output_dir).report("labels", _summarize_labels(features))
    return features


@job
def churn_features_all_pairings(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = TRAINING_DAY,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Rebuild the legacy churn table for comparison with older results.

    Do not train on it: each subscription is paired with every cancellation, including future ones,
    which causes data leakage.
    """
    tables = Tables(spark, data_dir)
    history = build_all_pairs_history(get_subscription_events(tables), cutoff)
    return build_labelled_features(history, tables.views, tables.users, horizon).drop(
        CUTOFF
    )


@job
def churn_stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = TRAINING_DAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Label active subscriptions and hold out 20% of each class for validation."""
    history = build_spell_history(
        get_subscription_events(Tables(spark, data_dir)), [cutoff]
    )
    return splits.split_stratified(
        materialize(labels(history, HORIZON_DAYS)), PAIR_KEY, LABEL, seed=seed
    )


@job
def churn_logistic_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: int = TRAINING_DAY,
) -> DataFrame:
    """Fit an interpretable logistic regression churn model and score its training set."""
    (features,) = materialize_features(spark, data_dir, cutoff)
    model = LogisticChurn.fit(features)
    if output_dir:
        JobOutput(spark, output_dir).report("coefficients", model.terms(spark))
    return model.score(features)


@job
def churn_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = TRAINING_DAY,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Compare logistic regression, random forest and an always-churn baseline on one validation set."""
    train, validation = stratified_train_test_split(
        *materialize_features(spark, data_dir, cutoff), seed
    )
    logistic, forest = run_concurrently(
        spark,
        lambda: LogisticChurn.fit(train),
        lambda: ForestChurn.fit(train, seed, max_training_rows),
    )
    models = {"always_churn": AlwaysChurn(), "logistic": logistic, "forest": forest}
    return compare_models(models, validation).select(
        "model_name",
        train.agg(count("*")).scalar().alias("n_train"),
        validation.agg(count("*")).scalar().alias("n_validation"),
        "accuracy",
        "f1",
        "roc_auc",
    )


@job
def churn_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = TRAINING_DAY,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Rank the ten churn features by random forest feature importance."""
    train, _ = stratified_train_test_split(
        *materialize_features(spark, data_dir, cutoff), seed
    )
    return ForestChurn.fit(train, seed, max_training_rows).importances(spark)


@job
def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_day: int = TRAINING_DAY,
    scoring_day: int = SCORING_DAY,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Predict whether each subscription active on the scoring day will churn within a month.

    A random forest is trained on the subscriptions active on the training day, or on a stratified
    sample of ``max_training_rows`` of them. All active subscriptions are scored.
    """
    if training_day + HORIZON_DAYS > scoring_day:
        raise ParameterError("the training labels must be known by the scoring day")
    training_features, scoring_features = materialize_features(
        spark, data_dir, training_day, scoring_day
    )
    train, validation = stratified_train_test_split(training_features, seed)
    forest = ForestChurn.fit(train, seed, max_training_rows)
    scored = forest.score(scoring_features).drop(LABEL)
    scored = scored.withColumn("predicted_churn", predicts_churn().cast("int"))
    if output_dir:
        output = JobOutput(spark, output_dir)
        scored = materialize(scored)
        models = {"always_churn": AlwaysChurn(), "forest": forest}
        output.report("validation", compare_models(models, validation))
        output.report(
            "top_features", forest.importances(spark).filter("importance_rank <= 5")
        )
        output.csv(
            "predicted_churners", scored.filter(predicts_churn()).select(*PAIR_KEY)
        )
        output.csv("scored_pairs", scored)
    return scored


@job
def churn_stored_model_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str = "",
    score_days: Sequence[int] = SCORE_DAYS,
    training_day: int = TRAINING_DAY,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score each month's active subscriptions with a saved model and flag those newly at risk.

    If ``model_path`` is empty, the ``churn_prediction`` random forest is first trained and saved as
    ``model`` for reuse in later runs. A pair triggers a new alert if it is predicted to churn but was
    not on the previous score day. ``scores`` and ``alerts`` are written partitioned by ``score_day``.
    """
    output = JobOutput(spark, output_dir)
    horizon = HORIZON_DAYS
    if model_path:
        stored_model = StoredForest.load(Location(spark, model_path))
        training_day = stored_model.training_day
        horizon = stored_model.horizon
    if not score_days or min(score_days) < training_day + horizon:
        raise ParameterError(
            f"needs score days from {training_day + horizon} on, when the labels were known"
        )
    cutoffs = [*score_days] + [training_day] * (not model_path)
    features = materialize(build_features_at_cutoffs(Tables(spark, data_dir), cutoffs))
    if not model_path:
        train, _ = stratified_train_test_split(
            features.filter(col(CUTOFF) == training_day).drop(CUTOFF), seed
        )
        trained_model = StoredForest(
            ForestChurn.fit(train, seed, max_training_rows), training_day, horizon
        )
        stored_model = StoredForest.load(trained_model.save(output, "model"))
    scored = stored_model.forest.with_probability(
        features.filter(col(CUTOFF).isin(*score_days))
    )
    scored = scored.select(
        CUTOFF, *PAIR_KEY, "days_subbed", "days_since_last_view", PROBABILITY
    )
    scores = with_alerts(scored, score_days).withColumnRenamed(CUTOFF, "score_day")
    if output_dir:
        scores = output.parquet("scores", scores, ["score_day"])
        output.csv(
            "alerts", scores.filter("is_new_alert").drop("is_new_alert"), ["score_day"]
        )
    return scores


@job
def churn_forest_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    depths: Sequence[int] = (4, 7, 10),
    n_folds: int = 3,
    cutoff: int = TRAINING_DAY,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Tune the churn random forest's maximum depth with stratified cross-validation.

    Returns each subscription's out-of-fold probability at each depth, for error analysis.
    ``cv_roc_auc`` is the mean ROC AUC across folds for a depth. Ties go to the smaller depth.
    """
    (features,) = materialize_features(spark, data_dir, cutoff)
    scored, fold_aucs = cross_validate(
        features, depths, n_folds, seed, max_training_rows
    )
    mean_aucs = {
        depth: fmean(
            auc for (trial_depth, _), auc in fold_aucs.items() if trial_depth == depth
        )
        for depth in depths
    }
    best_depth = min(
        mean_aucs, key=lambda depth: (-round(mean_aucs[depth], SCORE_DECIMALS), depth)
    )
    if output_dir:
        trials = [(*trial, auc) for trial, auc in fold_aucs.items()]
        report = create_small_df(
            spark, trials, "max_depth int, fold_no int, roc_auc double"
        )
        JobOutput(spark, output_dir).report("roc_auc", report)
    depth = col("max_depth")
    cv_roc_auc = map_from_arrays(lit(list(mean_aucs)), lit(list(mean_aucs.values())))[
        depth
    ]
    return scored.withColumns(
        {"cv_roc_auc": cv_roc_auc, "is_best": depth == best_depth}
    )


@job
def churn_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "logistic",
    cutoff: int = TRAINING_DAY,
) -> DataFrame:
    """Evaluate churn probability thresholds in steps of 0.1 on the validation set."""
    train, validation = stratified_train_test_split(
        *materialize_features(spark, data_dir, cutoff), DEFAULT_SEED
    )
    return as_cases(fit_model(model, train).score(validation)).sweep(INNER_TENTHS)


@job
def churn_walk_forward(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "logistic",
    last_cutoff: int = SCORING_DAY,
    n_months: int = 2,
) -> DataFrame:
    """Run walk-forward validation of a churn model: train on each month and evaluate on the next.

    This can reveal drift, unlike a random split, where training and validation rows share a month.
    """
    cutoffs = range(
        last_cutoff - n_months * HORIZON_DAYS, last_cutoff + 1, HORIZON_DAYS
    )
    features_by_cutoff = dict(
        zip(cutoffs, materialize_features(spark, data_dir, *cutoffs))
    )

    def evaluate_at_cutoff(cutoff: int) -> DataFrame:
        models = {model: fit_model(model, features_by_cutoff[cutoff - HORIZON_DAYS])}
        validation = features_by_cutoff[cutoff]
        summary = _summarize_labels(validation).select(
            lit(cutoff).cast("long").alias("cutoff_day"), "*"
        )
        return with_scalar_columns(summary, compare_models(models, validation))

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(evaluate_at_cutoff, day) for day in cutoffs[1:])
        ),
    )


def _summarize_labels(features: DataFrame) -> DataFrame:
    return features.agg(
        count("*").alias("n_active_pairs"), avg(LABEL).alias("churn_rate")
    )


def build_features_at_cutoffs(
    tables: Tables, cutoffs: Iterable[int], horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Build labelled features for the user-publisher pairs active on each ``cutoff_day``."""
    history = build_spell_history(
        get_subscription_events(tables.require(*EVENT_TABLES, "adventurer_metadata")),
        cutoffs,
    )
    return build_labelled_features(history, tables.views, tables.users, horizon)


def materialize_features(
    spark: SparkSession, data_dir: str, *cutoffs: int
) -> list[DataFrame]:
    """Return one feature DataFrame per cutoff, computed in a single pass over the tables."""
    features = materialize(build_features_at_cutoffs(Tables(spark, data_dir), cutoffs))
    return [features.filter(col(CUTOFF) == cutoff).drop(CUTOFF) for cutoff in cutoffs]


def stratified_train_test_split(
    features: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Split the features into training and holdout sets, stratified by label."""
    features = materialize(
        splits.split_stratified(features, PAIR_KEY, LABEL, seed=seed)
    )
    is_train = col("side") == splits.TRAIN
    return features.filter(is_train), features.filter(~is_train)
