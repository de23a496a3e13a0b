"""Streaming aggregation of the longest view per user and item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewloom.columns import ITEM, USER
from viewloom.functions.calendar import day_number
from viewloom.functions.engagement import is_engaged
from viewloom.operators.preparing.views import longest_view_agg, with_watch_pct
from viewloom.sources.filesystem import Location
from viewloom.streaming.sink import UpsertTable, start_update_stream

_SCHEMA = (
    f"{USER} string, {ITEM} string, view_id long, seconds_viewed int,"
    " watch_pct double, is_engaged boolean, last_day long"
)


class BestViewStream:
    """Tracks the longest view per user-item pair in the state store, so a micro-batch updates only its own keys.

    The aggregation takes maxima, so it is idempotent under redelivery.
    """

    def __init__(self, base_dir: Location, catalogue: DataFrame):
        self._folder = base_dir
        self._catalogue = catalogue
        self.table = UpsertTable(
            catalogue.sparkSession, base_dir / "best_views", [USER, ITEM], _SCHEMA
        )

    def start(
        self, views: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        aggs = longest_view_agg().alias("view"), F.max(day_number()).alias("last_day")
        return start_update_stream(
            views.groupBy(USER, ITEM).agg(*aggs),
            self.apply,
            self._folder,
            trigger_interval,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the user-item pairs updated in a micro-batch."""
        updates = with_watch_pct(
            batch_df.select(USER, ITEM, "view.*", "last_day"), self._catalogue
        )
        self.table.upsert(updates.withColumn("is_engaged", is_engaged()), batch_id)
