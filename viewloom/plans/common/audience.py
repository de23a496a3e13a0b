"""The target audience used by most recommenders and evaluations."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from viewloom.columns import ITEM, USER
from viewloom.functions.calendar import with_day_number
from viewloom.operators.distributed.joins import among
from viewloom.operators.evaluating.heldout import ItemHoldout
from viewloom.operators.preparing import splits
from viewloom.operators.preparing.publishers import most_subscribed_filter
from viewloom.operators.recommending.hybrid import EngagementModel
from viewloom.operators.recommending.item_features import ONE_HOT_PREFIXES
from viewloom.operators.recommending.trending import TrendingLists
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables

# Input tables required by the audience's engagement model.
MODEL_TABLES = ("content_views", "content_metadata", "subscriptions")


def load_model_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Load and validate the engagement model's tables. Catalogue genre and language are optional."""
    return Tables(spark, data_dir, optional=ONE_HOT_PREFIXES).require(*MODEL_TABLES)


class Audience:
    """All users who ever subscribed to the publisher with the most distinct subscribers."""

    def __init__(self, tables: Tables):
        self._tables = tables
        self._is_own = most_subscribed_filter(tables.subscriptions)
        # Materialize so Spark knows the size and can broadcast a small audience instead of shuffling views.
        self.users = materialize(
            tables.subscriptions.filter(self._is_own).select(USER).distinct()
        )

    def at_publisher(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the audience's publisher."""
        return df.filter(self._is_own)

    @cached_property
    def views(self) -> DataFrame:
        """The audience's views across all publishers."""
        return among(self._tables.views, self.users, USER)

    def views_split_by_time(self) -> DataFrame:
        """Split the audience's distinct views, assigning each user's latest 20% to the test set."""
        return splits.per_user(
            self.views, [splits.TIME_SIDE], "seconds_viewed", source=self._tables.views
        )

    @property
    def scope(self) -> DataFrame:
        """The distinct items viewed by the audience."""
        return self.views.select(ITEM).distinct()

    def scope_within(self, items: DataFrame) -> DataFrame:
        """Restrict the scope to a small, materialized set of items, filtering views before any shuffle."""
        return (
            among(among(self._tables.views, items, ITEM), self.users, USER)
            .select(ITEM)
            .distinct()
        )

    @cached_property
    def model(self) -> EngagementModel:
        return EngagementModel(self.views, self._tables.catalogue)

    def trending(self, n: int) -> TrendingLists:
        return TrendingLists(with_day_number(self.views), self._tables.catalogue, n)

    @cached_property
    def holdout(self) -> ItemHoldout:
        """The audience's views at its publisher, with 20% held out per user."""
        return ItemHoldout(
            self.at_publisher(self.views), source=self.at_publisher(self._tables.views)
        )
