"""Permutation feature importance for a churn forest on held-out data (Breiman, 2001).

Impurity-based importance favours high-cardinality features, even if the forest only uses them to overfit
the training data. The loss from permuting a feature in held-out rows has no such bias.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    sequence,
    stddev_pop,
    struct,
    when,
)

from viewloom.errors import InsufficientDataError, ParameterError
from viewloom.functions.randomness import DEFAULT_SEED, random_key
from viewloom.operators.distributed.ordering import add_global_row_numbers
from viewloom.operators.evaluating.curves import roc_auc_by
from viewloom.operators.modelling.churn_features import FEATURES, LABEL
from viewloom.operators.modelling.churn_models import PROBABILITY, ForestChurn, as_cases
from viewloom.operators.preparing.subscriptions import PAIR_KEY

_TRIAL_KEY = ["feature_name", "repeat_no"]


def permutation_importances(
    forest: ForestChurn, df: DataFrame, n_repeats: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute each feature's mean ``auc_drop`` from the baseline ``roc_auc``, and its stddev over repeats.

    All features and repeats are scored in one pass, and their AUCs are computed with a single sort.
    """
    baseline_auc = as_cases(forest.score(df)).areas().first()["roc_auc"]
    if baseline_auc is None:
        raise InsufficientDataError("importances need held-out rows of both classes")
    scored = forest.with_probability(permute_features(df, n_repeats, seed))
    trial_aucs = roc_auc_by(
        scored.withColumnsRenamed({LABEL: "label", PROBABILITY: "score"}), _TRIAL_KEY
    )
    return trial_aucs.groupBy("feature_name").agg(
        lit(baseline_auc).alias("roc_auc"),
        (baseline_auc - avg("roc_auc")).alias("auc_drop"),
        stddev_pop("roc_auc").alias("auc_drop_deviation"),
    )


def permute_features(
    df: DataFrame, n_repeats: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replicate the rows per ``feature_name`` and ``repeat_no``, permuting that feature's values.

    Rows are ordered randomly, and the feature's values are circularly shifted by ``repeat_no`` positions.
    """
    if n_repeats < 1:
        raise ParameterError("n_repeats must be positive")
    numbered = add_global_row_numbers(
        df.select(*PAIR_KEY, *FEATURES, LABEL),
        [random_key(*PAIR_KEY, seed=seed), *PAIR_KEY],
        "place",
    )
    if numbered.count <= n_repeats:
        raise InsufficientDataError(
            f"{n_repeats} repeats need more than {numbered.count} rows"
        )
    targets = numbered.rows.withColumn(
        "repeat_no", explode(sequence(lit(1), lit(n_repeats)))
    )
    targets = targets.withColumn(
        "giver", (col("place") - 1 + col("repeat_no")) % numbered.count + 1
    )
    sources = numbered.rows.select(
        col("place").alias("giver"), struct(*FEATURES).alias("given")
    )
    exploded = targets.join(sources, "giver").withColumn(
        "feature_name", explode(lit(list(FEATURES)))
    )
    permuted_columns = (
        when(col("feature_name") == name, col("given")[name])
        .otherwise(col(name))
        .alias(name)
        for name in FEATURES
    )
    return exploded.select(*_TRIAL_KEY, *PAIR_KEY, *permuted_columns, LABEL)
