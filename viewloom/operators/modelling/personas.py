"""Cluster user profiles into personas, select the number of clusters and summarize them."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from viewloom.columns import USER
from viewloom.concurrency import run_concurrently
from viewloom.functions.randomness import DEFAULT_SEED
from viewloom.operators.modelling.components import PrincipalComponents
from viewloom.operators.modelling.kmeans import SILHOUETTE_DISTANCE, Clustering, KMeans
from viewloom.operators.modelling.profiles import BEHAVIOUR_FEATURES, group_means
from viewloom.operators.modelling.scaling import min_max_scale, standardize
from viewloom.operators.modelling.silhouettes import StoredPoints, euclidean_silhouettes
from viewloom.sources.literals import create_small_df

CLUSTER = "cluster_id"
PERSONA_COUNTS = range(3, 9)

# Maps each feature on a persona card to its source profile column.
PERSONA_SUMMARY_FEATURES = {
    "views": "num_views",
    "completion": "avg_completion_rate",
    "churns": "num_churns",
    "subs": "num_subscriptions",
    "age": "age",
}


@dataclass(frozen=True)
class PersonaSweep:
    """Clusterings of the same users in ascending order of k, with their silhouette scores."""

    clusterings: list[Clustering]
    silhouettes: list[float]
    distance_kind: str = SILHOUETTE_DISTANCE

    @classmethod
    def run(
        cls,
        points: DataFrame,
        columns: Sequence[str],
        ks: Iterable[int] = PERSONA_COUNTS,
        seed: int = DEFAULT_SEED,
        euclidean: bool = False,
    ) -> "PersonaSweep":
        """Fit and score each k, using squared distances in one pass or ``euclidean`` distances per k."""
        kmeans = KMeans(points, USER, columns, seed)
        clusterings = kmeans.fit(ks)
        if not euclidean:
            return cls(clusterings, kmeans.silhouettes(clusterings))
        cluster_cols = {f"cluster_of_{fit.k}": fit.cluster_id() for fit in clusterings}
        clustered = points.select(USER, *columns).withColumns(cluster_cols)
        stored = StoredPoints.of(clustered, USER, list(cluster_cols), columns)

        def mean_silhouette(cluster_col: str) -> float:
            result = euclidean_silhouettes(
                clustered, USER, cluster_col, columns, seed=seed, stored=stored
            )
            return result.rows.agg(F.round(avg("silhouette"), 6)).first()[0]

        tasks = (partial(mean_silhouette, cluster_col) for cluster_col in cluster_cols)
        return cls(
            clusterings, run_concurrently(points.sparkSession, *tasks), "euclidean"
        )

    @property
    def best(self) -> Clustering:
        """The clustering with the highest silhouette score, with ties broken by the smallest k."""
        return self.clusterings[self.silhouettes.index(max(self.silhouettes))]

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and ``n_clusters`` from the best clustering."""
        return points.withColumns(
            {CLUSTER: self.best.cluster_id(), "n_clusters": lit(self.best.k)}
        )

    def scores(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                fit.k,
                fit.n_rows,
                fit.inertia,
                score,
                self.distance_kind,
                fit is self.best,
                fit.has_converged,
            )
            for fit, score in zip(self.clusterings, self.silhouettes)
        ]
        metrics_schema = "k int, n_users long, inertia double, silhouette double, distance_kind string"
        return create_small_df(
            spark, rows, f"{metrics_schema}, is_best boolean, has_converged boolean"
        )


def standardize_behaviour(profiles: DataFrame) -> DataFrame:
    """Return the user ID and the ten standardized behavioural features."""
    return standardize(profiles.select(USER, *BEHAVIOUR_FEATURES), BEHAVIOUR_FEATURES)


def assign_personas(profiles: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each user's ``cluster_id`` among ``k`` personas, numbered by ascending mean views."""
    return cluster_behaviour(profiles, k, seed).select(USER, CLUSTER)


def cluster_behaviour(
    profiles: DataFrame, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the :func:`standardize_behaviour` output with ``cluster_id`` as in :func:`assign_personas`."""
    points = standardize_behaviour(profiles)
    (clustering,) = KMeans(points, USER, BEHAVIOUR_FEATURES, seed).fit([k])
    return points.withColumn(CLUSTER, clustering.numbered_by("num_views").cluster_id())


def persona_means(clustered: DataFrame) -> DataFrame:
    """Compute each persona's size, share and feature means from clustered profiles."""
    return group_means(
        clustered,
        CLUSTER,
        {f"avg_{name}": column for name, column in PERSONA_SUMMARY_FEATURES.items()},
    )


def cards(clustered: DataFrame) -> DataFrame:
    """Return :func:`persona_means` with each feature also min-max scaled across personas."""
    return min_max_scale(
        persona_means(clustered),
        {f"scaled_{name}": f"avg_{name}" for name in PERSONA_SUMMARY_FEATURES},
    )


def with_persona_names(
    personas: DataFrame, names: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Add ``name`` and ``description`` from ``{cluster_id: (name, description)}``; null if absent."""
    rows = [(int(cluster_id), *fields) for cluster_id, fields in names.items()]
    labels = create_small_df(
        personas.sparkSession, rows, f"{CLUSTER} int, name string, description string"
    )
    return personas.join(labels, CLUSTER, "left")


def persona_map(points: DataFrame) -> DataFrame:
    """Project users onto the first two principal components and add the explained variance ratios."""
    components = PrincipalComponents.fit(points, BEHAVIOUR_FEATURES)
    pc1, pc2 = components.coordinates(2)
    return points.select(
        USER,
        pc1.alias("pc1"),
        pc2.alias("pc2"),
        lit(components.variance_share(0)).alias("pc1_variance_share"),
        lit(components.variance_share(1)).alias("pc2_variance_share"),
    )
