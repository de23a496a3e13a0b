"""A persisted model that serves recommendations for any users without reading the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, lit, struct

from viewloom.columns import ITEM, SOURCE, TARGET, USER
from viewloom.operators.distributed.ordering import top
from viewloom.operators.recommending.interactions import InteractionMatrix
from viewloom.operators.recommending.scoring import Recommender
from viewloom.operators.recommending.similarity import Blend, ItemSimilarity
from viewloom.sources.filesystem import Location
from viewloom.sources.literals import create_small_df
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize


@dataclass(frozen=True)
class StoredModel:
    """User-item ``weights`` and a ``blend`` of item similarities, stored as Parquet tables.

    The ``blend`` table is the manifest and is written last, so a model without it is incomplete.
    """

    weights: DataFrame
    blend: Blend

    @classmethod
    def save(cls, weights: DataFrame, blend: Blend, path: str) -> "StoredModel":
        spark, manifest = weights.sparkSession, []
        output = JobOutput(spark, path)
        output.parquet("weights", weights)
        for i, (weight, component) in enumerate(blend):
            links_name = component.links and f"links_{i}"
            factors_name = component.factors and f"factors_{i}"
            if links_name:
                output.parquet(
                    links_name, component.links.select(SOURCE, TARGET, "similarity")
                )
            if factors_name:
                output.parquet(factors_name, component.factors)
            manifest.append((i, float(weight), links_name, factors_name))
        schema = "part int, weight double, links string, factors string"
        output.parquet("blend", create_small_df(spark, manifest, schema))
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoredModel":
        def read_table(name: str | None) -> DataFrame | None:
            return name and spark.read.parquet((Location(spark, path) / name).pattern)

        manifest = sorted(read_table("blend").collect())
        blend = [
            (row.weight, ItemSimilarity(read_table(row.links), read_table(row.factors)))
            for row in manifest
        ]
        return cls(read_table("weights"), blend)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return (Location(spark, path) / "blend").holds_data()

    def serve(self, users: DataFrame, n: int) -> DataFrame:
        """Return ``n`` recommendations per user, labelled with their ``basis``. ``users`` must be distinct.

        The basis is 'hybrid' for users with at least ``n`` unseen items. All others, including unknown
        users, fall back to the most popular items, seen or not, with the basis 'popular' and a null score.
        """
        matrix = InteractionMatrix(self.weights, "weight")
        recs = materialize(
            Recommender(matrix).recommend(matrix.of_users(users), self.blend, n)
        )
        full_list_users = recs.filter(col("rec_rank") == n).select(USER)
        popular_items = top(matrix.items, [-col("n_users"), ITEM], n, "rec_rank")
        popular_list = popular_items.agg(
            collect_list(struct("rec_rank", ITEM))
        ).scalar()
        fallback_users = users.join(full_list_users, USER, "anti").withColumn(
            "popular", popular_list
        )
        fallback = fallback_users.select(
            USER, inline("popular"), lit(None), lit("popular")
        )
        return (
            recs.join(full_list_users, USER, "semi")
            .withColumn("basis", lit("hybrid"))
            .union(fallback)
        )
