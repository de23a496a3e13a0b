"""Jobs that build user profiles, segments and personas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    substr,
    when,
)

from viewloom.columns import DAY, USER
from viewloom.concurrency import run_concurrently
from viewloom.functions.calendar import DAYS_PER_YEAR, with_day_number
from viewloom.functions.engagement import activity_segment
from viewloom.functions.numeric import compared
from viewloom.functions.randomness import DEFAULT_SEED
from viewloom.operators.distributed.joins import lookup, with_scalar_columns
from viewloom.operators.distributed.ordering import top
from viewloom.operators.evaluating.agreement import agreement
from viewloom.operators.modelling import personas
from viewloom.operators.modelling.autoencoder import EPOCHS, Autoencoder
from viewloom.operators.modelling.churn_models import PROBABILITY
from viewloom.operators.modelling.components import PrincipalComponents
from viewloom.operators.modelling.personas import (
    CLUSTER,
    PersonaSweep,
    standardize_behaviour,
)
from viewloom.operators.modelling.profiles import (
    BEHAVIOUR_FEATURES,
    BEHAVIOUR_AND_AGE_FEATURES,
    GENRES,
    build_profiles,
    build_genre_matrix,
    summarize_groups,
)
from viewloom.operators.modelling.scaling import standardize
from viewloom.operators.modelling.silhouettes import euclidean_silhouettes
from viewloom.operators.preparing import splits
from viewloom.operators.preparing.subscriptions import PAIR_KEY
from viewloom.plans.churn.jobs import churn_prediction
from viewloom.plans.common.inputs import get_subscription_events
from viewloom.registry import job
from viewloom.sources.literals import create_small_df
from viewloom.sources.output import JobOutput
from viewloom.sources.schemas import RAW_TABLES
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables, require_columns

N_CARD_PERSONAS = 7
EMBEDDING_SIZE = 8


@job
def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewing activity, preferences and subscription history into one row per known user."""
    return _load_profiles(spark, data_dir, with_median=True)


@job
def user_profiles_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the ten behavioural features to zero mean and unit variance so none dominates distances."""
    return standardize_behaviour(_materialize_profiles(spark, data_dir))


@job
def user_genre_matrix(
    spark: SparkSession, data_dir: str, *, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Count each known user's engaged items by genre, and compare the top genre with their declared favourite."""
    tables = Tables(spark, data_dir)
    require_columns(tables.users, ["favorite_genre"], "adventurer_metadata")
    return build_genre_matrix(tables.users, tables.views, tables.catalogue, genres)


@job
def segment_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median of each profile feature by activity segment (cold, warm, hot)."""
    profiles = _materialize_profiles(spark, data_dir)
    return summarize_groups(
        profiles.withColumn("segment", activity_segment(col("num_views"))), "segment"
    )


@job
def segmentation_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    label_a: str = "region",
    label_b: str = "primary_language",
) -> DataFrame:
    """Measure the agreement between the segmentations defined by two columns of the user table."""
    users = Tables(spark, data_dir).read("adventurer_metadata", keep_undeclared=True)
    return agreement(users, label_a, label_b)


@job
def profile_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each user's behavioural features onto the first two principal components."""
    return personas.persona_map(user_profiles_scaled(spark, data_dir))


@job
def profile_autoencoder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    passes: int = EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Learn an eight-dimensional embedding of behaviour and age with a non-linear autoencoder.

    Holds out 10% of users for validation. Returns every user's ``embedding``, reconstructed features
    and reconstruction error, which is high for outlier profiles.
    """
    model, features = _fit_autoencoder(
        _materialize_profiles(spark, data_dir), passes, seed
    )
    embeddings = model.transform(features)
    if output_dir:
        output = JobOutput(spark, output_dir)
        pca = PrincipalComponents.fit(features, BEHAVIOUR_AND_AGE_FEATURES)
        embeddings = output.parquet("embeddings", embeddings)
        pca_error_fn = pca.reconstruction_error
        errors = embeddings.agg(avg("squared_error").alias("autoencoder_error"))
        output.parquet("weights", model.weights(spark))
        output.report("passes", model.learning_curve(spark))
        output.report(
            "errors",
            errors.withColumn("components_error", lit(pca_error_fn(EMBEDDING_SIZE))),
        )
    return embeddings


@job
def persona_k_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    euclidean: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute inertia and silhouette score for k = 3 to 8 to help choose the number of personas.

    Silhouettes use squared distances by default. Setting ``euclidean`` uses Euclidean distances,
    at the cost of a few extra passes.
    """
    sweep = PersonaSweep.run(
        user_profiles_scaled(spark, data_dir),
        BEHAVIOUR_FEATURES,
        seed=seed,
        euclidean=euclidean,
    )
    return sweep.scores(spark).drop("has_converged")


@job
def persona_discovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each user to a persona, using the cluster count with the best silhouette score."""
    profiles = _materialize_profiles(spark, data_dir, with_median=bool(output_dir))
    features = standardize_behaviour(profiles)
    sweep = PersonaSweep.run(features, BEHAVIOUR_FEATURES, seed=seed)
    assignments = sweep.assign(features).select(USER, CLUSTER, "n_clusters")
    if output_dir:
        output = JobOutput(spark, output_dir)
        clusters = assignments.select(USER, CLUSTER)
        clustered_profiles = materialize(profiles.join(clusters, USER))
        means = personas.persona_means(clustered_profiles)
        output.report("k_sweep", sweep.scores(spark))
        output.report("cluster_sizes", means.select(CLUSTER, "n_users", "share_pct"))
        output.csv("cluster_summary", summarize_groups(clustered_profiles, CLUSTER))
        output.csv("persona_means", means)
        output.csv("profiles", clustered_profiles)
        output.csv("persona_map", personas.persona_map(features).join(clusters, USER))
    return assignments


@job
def persona_embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster users on an eight-dimensional embedding of behaviour and age to cross-check the personas.

    The embedding uses the top principal components, equivalent to an optimal linear autoencoder.
    """
    profiles = _materialize_profiles(spark, data_dir, with_median=bool(output_dir))
    features = standardize(
        profiles.select(USER, *BEHAVIOUR_AND_AGE_FEATURES), BEHAVIOUR_AND_AGE_FEATURES
    )
    pca = PrincipalComponents.fit(features, BEHAVIOUR_AND_AGE_FEATURES)
    embedding_columns = {
        f"code{i}": compared(coord)
        for i, coord in enumerate(pca.coordinates(EMBEDDING_SIZE))
    }
    embeddings = features.withColumns(embedding_columns)
    sweep = PersonaSweep.run(embeddings, list(embedding_columns), seed=seed)
    assignments = sweep.assign(embeddings)
    if output_dir:
        output = JobOutput(spark, output_dir)
        mse = pca.reconstruction_error(EMBEDDING_SIZE)
        output.report(
            "reconstruction",
            create_small_df(spark, [(mse,)], "mean_squared_error double"),
        )
        output.report("k_sweep", sweep.scores(spark))
        baseline = PersonaSweep.run(features, BEHAVIOUR_FEATURES, seed=seed).assign(
            features
        )
        _write_cluster_comparison(output, profiles, baseline, assignments)
    return assignments.select(
        USER, array(*embedding_columns).alias("embedding"), CLUSTER, "n_clusters"
    )


@job
def persona_autoencoder_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    passes: int = EPOCHS,
    euclidean: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster users on the non-linear embedding from ``profile_autoencoder`` to cross-check the personas.

    Selects k from 3 to 8 by silhouette score. ``reports/agreement`` measures how well the clusters
    match personas selected the same way from the original features.
    """
    profiles = _materialize_profiles(spark, data_dir, with_median=bool(output_dir))
    model, features = _fit_autoencoder(profiles, passes, seed)
    embeddings = materialize(
        model.transform(features).select(USER, "embedding", "squared_error")
    )
    coords = [col("embedding")[i] for i in range(EMBEDDING_SIZE)]
    means = embeddings.agg(*(F.round(avg(coord), 6) for coord in coords)).first()
    embedding_columns = {
        f"code{i}": coord - mean for i, (coord, mean) in enumerate(zip(coords, means))
    }
    centred_embeddings = embeddings.withColumns(embedding_columns)
    sweep = PersonaSweep.run(
        centred_embeddings, list(embedding_columns), seed=seed, euclidean=euclidean
    )
    assignments = sweep.assign(centred_embeddings)
    if output_dir:
        output = JobOutput(spark, output_dir)
        output.report(
            "reconstruction",
            embeddings.agg(avg("squared_error").alias("mean_squared_error")),
        )
        output.report("k_sweep", sweep.scores(spark))
        baseline = PersonaSweep.run(
            features, BEHAVIOUR_FEATURES, seed=seed, euclidean=euclidean
        ).assign(features)
        _write_cluster_comparison(output, profiles, baseline, assignments)
    return assignments.select(USER, "embedding", CLUSTER, "n_clusters")


@job
def persona_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_personas: int = N_CARD_PERSONAS,
    names: Mapping[int, Sequence[str]] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a summary card per persona with its size and typical feature values, also scaled for a heatmap.

    Personas are numbered in ascending order of mean views. ``names`` maps those numbers to a name and
    a description for the exported cards.
    """
    profiles = _materialize_profiles(spark, data_dir, with_median=bool(output_dir))
    clustered_profiles = profiles.join(
        personas.assign_personas(profiles, n_personas, seed), USER
    )
    output = JobOutput(spark, output_dir)
    cards = personas.cards(output.parquet("profiles", clustered_profiles))
    if output_dir:
        output.csv("cards", personas.with_persona_names(cards, names or {}))
    return cards


@job
def persona_silhouettes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_personas: int = N_CARD_PERSONAS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each user's silhouette score and nearest other persona for the ``persona_cards`` clusters.

    The score compares mean Euclidean distances, and is negative when a user is closer to
    the members of another persona than to those of their own.
    """
    clustered_features = personas.cluster_behaviour(
        _materialize_profiles(spark, data_dir), n_personas, seed
    )
    silhouette_result = euclidean_silhouettes(
        clustered_features, USER, CLUSTER, BEHAVIOUR_FEATURES, seed=seed
    )
    scores = silhouette_result.rows.withColumn("silhouette", F.round("silhouette", 6))
    mean_silhouette = compared(avg("silhouette")).alias("mean_silhouette")
    if output_dir:
        negative_share = avg((col("silhouette") < 0).cast("int")).alias(
            "negative_share"
        )
        summary = scores.groupBy(CLUSTER).agg(
            count("*").alias("n_users"), mean_silhouette, negative_share
        )
        summary = summary.withColumn(
            "probed_error", lit(silhouette_result.probed_error)
        )
        JobOutput(spark, output_dir).report("personas", summary)
    return with_scalar_columns(scores, scores.agg(mean_silhouette))


@job
def persona_feature_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    n_personas: int = N_CARD_PERSONAS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the mean and exact median of each feature for the ``persona_cards`` clusters.

    A few shared accounts can heavily skew a mean; comparing it with the median reveals this.
    """
    profiles = _materialize_profiles(spark, data_dir)
    clusters = personas.assign_personas(profiles, n_personas, seed)
    return summarize_groups(profiles.join(clusters, USER), CLUSTER)


@job
def persona_churn_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_personas: int = N_CARD_PERSONAS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each active subscription's churn risk with its persona's mean risk, to target retention offers.

    Personas are built from all dates, so they are joined after scoring to avoid data leakage.
    """
    clusters, predictions = run_concurrently(
        spark,
        lambda: personas.assign_personas(
            _materialize_profiles(spark, data_dir), n_personas, seed
        ),
        lambda: churn_prediction(spark, data_dir, seed=seed),
    )
    scored = materialize(lookup(predictions, clusters, USER, "inner"))
    persona_risks = scored.groupBy(CLUSTER).agg(avg(PROBABILITY).alias("persona_risk"))
    persona_risks = top(
        persona_risks, [-col("persona_risk"), CLUSTER], n_personas, "risk_rank"
    )
    if output_dir:
        cluster_sizes = clusters.groupBy(CLUSTER).agg(count("*").alias("n_users"))
        pair_counts = scored.groupBy(CLUSTER).agg(
            count("*").alias("n_active_pairs"),
            F.sum("predicted_churn").alias("n_predicted_churners"),
        )
        summary = (
            cluster_sizes.join(pair_counts, CLUSTER, "left")
            .fillna(0)
            .join(persona_risks, CLUSTER, "left")
        )
        JobOutput(spark, output_dir).report("personas", summary)
    ranked = scored.join(broadcast(persona_risks), CLUSTER)
    return ranked.select(*PAIR_KEY, CLUSTER, PROBABILITY, "persona_risk", "risk_rank")


@job
def persona_transitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_personas: int = N_CARD_PERSONAS,
    period_days: int = DAYS_PER_YEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each user's persona transition between the last two periods (one year each by default).

    Each user has one profile per period. Both periods are scaled and clustered together so that
    personas are comparable across them. ``transition_share`` is the fraction of users in the earlier
    persona who make the same transition.
    """
    profiles = materialize(
        _build_period_profiles(
            Tables(spark, data_dir).require(*RAW_TABLES), period_days
        )
    )
    is_later = col(USER).startswith("0")
    user_id = substr(USER, lit(2)).alias(USER)
    clusters = personas.assign_personas(profiles, n_personas, seed)
    period_filters = {"earlier_cluster": ~is_later, "later_cluster": is_later}
    pivot_aggs = (
        F.max(when(in_period, col(CLUSTER))).alias(name)
        for name, in_period in period_filters.items()
    )
    transitions = materialize(clusters.groupBy(user_id).agg(*pivot_aggs))
    rate = col("n_users") / F.sum("n_users").over(Window.partitionBy("earlier_cluster"))
    matrix = (
        transitions.groupBy(*period_filters)
        .agg(count("*").alias("n_users"))
        .withColumn("transition_share", rate)
    )
    matrix = materialize(matrix)
    if output_dir:
        output = JobOutput(spark, output_dir)
        period = when(is_later, "later").otherwise("earlier")
        groups = profiles.join(clusters, USER).groupBy(period.alias("period"), CLUSTER)
        means = (
            avg(feature).alias(f"mean_{feature}") for feature in BEHAVIOUR_FEATURES
        )
        output.csv("transitions", matrix)
        output.csv("personas", groups.agg(count("*").alias("n_users"), *means))
    return lookup(transitions, matrix, list(period_filters)).select(
        USER, *period_filters, "transition_share"
    )


def _fit_autoencoder(
    profiles: DataFrame, passes: int, seed: int
) -> tuple[Autoencoder, DataFrame]:
    """Return the fitted autoencoder and the standardized features, with the train/validation split in ``side``."""
    features = standardize(
        profiles.select(USER, *BEHAVIOUR_AND_AGE_FEATURES), BEHAVIOUR_AND_AGE_FEATURES
    )
    features = splits.split_randomly(features, [USER], train_pct=90, seed=seed)
    features = features.replace(splits.TEST, splits.VALIDATION, "side")
    is_held_out = col("side") != splits.TRAIN
    return (
        Autoencoder.fit(
            features, USER, BEHAVIOUR_AND_AGE_FEATURES, is_held_out, passes, seed
        ),
        features,
    )


def _write_cluster_comparison(
    output: JobOutput, profiles: DataFrame, baseline: DataFrame, embedded: DataFrame
) -> None:
    """Write the profiles with their feature-based and embedding-based clusters, plus an agreement report."""
    persona_labels = baseline.select(USER, col(CLUSTER).alias("persona_cluster"))
    clusters = materialize(
        persona_labels.join(
            embedded.select(USER, col(CLUSTER).alias("embedding_cluster")), USER
        )
    )
    output.report(
        "agreement", agreement(clusters, "persona_cluster", "embedding_cluster")
    )
    output.csv("profiles", profiles.join(clusters, USER))


def _build_period_profiles(tables: Tables, period_days: int) -> DataFrame:
    """Build profiles for the last two periods in one pass, prefixing user IDs with 0 (later) or 1 (earlier)."""
    views, events = with_day_number(tables.views), get_subscription_events(tables)
    (last_day,) = views.select(DAY).union(events.select(DAY)).agg(F.max(DAY)).first()
    periods_ago = floor(((last_day or 0) - col(DAY)) / period_days)
    views, events = (
        df.filter(periods_ago < 2).withColumn(USER, concat(periods_ago, USER))
        for df in (views, events)
    )
    users = tables.users.select(
        explode(array(*(concat(lit(prefix), USER) for prefix in "01"))), "age"
    )
    return build_profiles(
        users.toDF(USER, "age"), views, tables.catalogue, events, with_median=False
    )


def _load_profiles(spark: SparkSession, data_dir: str, with_median: bool) -> DataFrame:
    tables = Tables(spark, data_dir).require(*RAW_TABLES)
    return build_profiles(
        tables.users,
        tables.views,
        tables.catalogue,
        get_subscription_events(tables),
        with_median,
    )


def _materialize_profiles(
    spark: SparkSession, data_dir: str, with_median: bool = False
) -> DataFrame:
    """Materialize profiles for jobs that read them repeatedly. The median is used only by exports, not models."""
    return materialize(_load_profiles(spark, data_dir, with_median))
