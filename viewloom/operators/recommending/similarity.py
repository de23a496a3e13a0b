"""Item-item similarities represented without enumerating every pair."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
)

from viewloom.columns import ITEM, SOURCE, TARGET, USER
from viewloom.functions.numeric import sparse_dot
from viewloom.kernels.ranking import greatest_products
from viewloom.operators.distributed.joins import (
    among,
    replicate_rows,
    lookup,
    anti_join,
    spread,
)
from viewloom.operators.distributed.skew import find_heavy_users
from viewloom.operators.distributed.tiles import map_tiles
from viewloom.operators.recommending.unseen import number_items
from viewloom.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class ItemSimilarity:
    """Similarity of two items, defined as their link weight, if any, plus the dot product of their factors.

    ``links`` has ``source_id``, ``target_id`` and a non-negative ``similarity``, and suits sparse
    signals such as co-viewing. ``factors`` has the item, ``feature_name`` and ``feature_value``, with a
    bounded number of features per item, and suits dense signals such as a shared language.
    """

    links: DataFrame | None = None
    factors: DataFrame | None = None

    def stored(self) -> "ItemSimilarity":
        """Return a copy with the links and factors materialized."""
        links = self.links and materialize(
            self.links.select(SOURCE, TARGET, "similarity")
        )
        return ItemSimilarity(links, self.factors and materialize(self.factors))

    def cells(self) -> DataFrame:
        """Union the links and factors into one table of item, ``column``, ``value`` and ``is_link``."""
        tables = []
        if self.links is not None:
            tables.append(self.links.select(SOURCE, TARGET, "similarity", lit(True)))
        if self.factors is not None:
            tables.append(
                self.factors.select(ITEM, "feature_name", "feature_value", lit(False))
            )
        return reduce(
            DataFrame.union,
            (table.toDF(ITEM, "column", "value", "is_link") for table in tables),
        )

    def of_pairs(self, pairs: DataFrame, output_column: str) -> DataFrame:
        """Add each pair's similarity as ``output_column``. Source and target must be different items."""
        joined, similarity = pairs, lit(0.0)
        if self.links is not None:
            links = self.links.select(SOURCE, TARGET, col("similarity").alias("_link"))
            joined = lookup(joined, links, [SOURCE, TARGET])
            similarity = coalesce("_link", similarity)
        if self.factors is not None:
            vectors = self.factors.groupBy(ITEM).agg(
                map_from_entries(collect_feature_entries())
            )
            joined = lookup(joined, vectors.toDF(SOURCE, "_from"), SOURCE)
            joined = lookup(joined, vectors.toDF(TARGET, "_to"), TARGET)
            similarity = similarity + sparse_dot(col("_from"), col("_to"))
        return joined.select(*pairs.columns, similarity.alias(output_column))

    def to_closest(self, candidates: DataFrame, histories: DataFrame) -> DataFrame:
        """Return each (user, item) candidate's maximum ``similarity`` to an item in the user's history.

        For short histories, a candidate is compared with every history item. For long histories, it is
        joined to its links and its factors are multiplied in tiles. Candidates with no related item
        may be omitted.
        """
        sources = spread(candidates, USER, ITEM).select(USER, col(ITEM).alias(SOURCE))
        targets = histories.select(USER, col(ITEM).alias(TARGET))
        heavy_users = find_heavy_users(histories)
        if heavy_users is None:
            scored = self.of_pairs(
                lookup(sources, targets, USER, "inner"), "similarity"
            )
        else:
            pairs = lookup(
                sources, anti_join(targets, heavy_users, USER), USER, "inner"
            )
            sources = among(sources, heavy_users, USER)
            if self.links is not None:
                linked = lookup(
                    sources, self.links.select(SOURCE, TARGET), SOURCE, "inner"
                )
                pairs = pairs.union(among(linked, targets, USER, TARGET))
            scored = self.of_pairs(pairs, "similarity").drop(TARGET)
            if self.factors is not None:
                scored = scored.union(
                    self._by_factors_alone(sources, among(histories, heavy_users, USER))
                )
        return scored.groupBy(USER, col(SOURCE).alias(ITEM)).agg(
            F.max("similarity").alias("similarity")
        )

    def _by_factors_alone(self, sources: DataFrame, histories: DataFrame) -> DataFrame:
        vectors = self.factors.groupBy(ITEM).agg(
            collect_feature_entries().alias("vector")
        )
        return map_tiles(
            materialize(
                lookup(
                    sources, vectors.withColumnRenamed(ITEM, SOURCE), SOURCE, "inner"
                )
            ),
            materialize(lookup(histories.select(USER, ITEM), vectors, ITEM)),
            greatest_products,
            f"{USER} string, {SOURCE} string, similarity double",
            row_key=SOURCE,
            by=[USER],
        )


Blend = Sequence[tuple[float, ItemSimilarity]]


def collect_feature_entries() -> Column:
    """Aggregate an item's or user's features into an array of (name, value) structs."""
    return collect_list(struct("feature_name", "feature_value"))


def get_all_item_pairs(items: DataFrame) -> DataFrame:
    """Return all pairs of distinct items, with the smaller id as source, for reports that list every pair."""
    numbered = number_items(items.select(ITEM)).rows
    replicated = replicate_rows(
        numbered.toDF(TARGET, "target_no"), col("target_no") - 1, "item_no"
    )
    return lookup(
        replicated, numbered.toDF(SOURCE, "item_no"), "item_no", "inner"
    ).select(SOURCE, TARGET)
