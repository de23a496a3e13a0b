"""The most viewed items per language in sliding windows, updated incrementally from a stream of views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from viewloom.columns import DAY, ITEM
from viewloom.functions.calendar import DAYS_PER_MONTH, day_number
from viewloom.kernels.arrays import distinct_per_batch
from viewloom.operators.distributed.ordering import top_n_per_group
from viewloom.operators.recommending.trending import WINDOW_DAYS
from viewloom.sources.filesystem import Location
from viewloom.streaming.sink import UpsertTable, start_update_stream

_RANKING_KEY = ["window_end_day", "language_code"]
_SCHEMA = f"window_end_day long, language_code string, trend_rank int, {ITEM} string, n_views long"


class TrendingItemStream:
    """Maintain the top N items per language for the 60-day window ending on each month's last day.

    Views are deduplicated and counted using Spark's state store. Counts never decrease, so the new
    top N can be computed from just the previous top N and the updated counts.
    """

    def __init__(self, folder: Location, catalogue: DataFrame, n: int):
        self._folder, self._n = folder, n
        self._languages = catalogue.select(ITEM, "language_code").dropna()
        key_cols = [*_RANKING_KEY, "trend_rank"]
        self.table = UpsertTable(
            catalogue.sparkSession, folder / "trending", key_cols, _SCHEMA
        )

    def start(self, views_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        day = col(DAY)
        month_end = day - pmod(day, lit(DAYS_PER_MONTH)) + DAYS_PER_MONTH - 1
        window_ends = sequence(month_end, day + WINDOW_DAYS - 1, lit(DAYS_PER_MONTH))
        dated_views_df = views_df.select("view_id", ITEM, day_number().alias(DAY))
        counts_df = (
            # Deduplicate each Arrow batch first to avoid skew: streaming dropDuplicates runs only
            # after the shuffle, which would send every duplicate of a hot view_id to one task.
            dated_views_df.mapInArrow(distinct_per_batch, dated_views_df.schema)
            .dropDuplicates(["view_id"])
            .select(ITEM, explode(window_ends).alias("window_end_day"))
            .groupBy(ITEM, "window_end_day")
            .agg(count("*").alias("n_views"))
            .join(self._languages, ITEM)
        )
        return start_update_stream(counts_df, self.apply, self._folder, interval)

    def apply(self, counts_df: DataFrame, batch_id: int) -> None:
        """Merge updated counts per item and window with the stored rankings, then upsert the new top N."""
        previous_top_df = self.table.read(before=batch_id).drop("trend_rank")
        candidates = counts_df.unionByName(previous_top_df).groupBy(*_RANKING_KEY, ITEM)
        candidates = candidates.agg(F.max("n_views").alias("n_views"))
        order_by = [-col("n_views"), ITEM]
        self.table.upsert(
            top_n_per_group(candidates, _RANKING_KEY, order_by, self._n, "trend_rank"),
            batch_id,
        )
