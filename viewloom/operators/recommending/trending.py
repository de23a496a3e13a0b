"""Trending items per language, ranked by recent view count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from viewloom.columns import DAY, ITEM, USER
from viewloom.functions.numeric import total
from viewloom.functions.reshaping import unpivot_columns
from viewloom.operators.distributed.joins import lookup
from viewloom.operators.distributed.ordering import top_n_per_group
from viewloom.sources.scratch import materialize

WINDOW_DAYS = 60

# Use the wider lookback window if the default one has fewer than MIN_RECENT_VIEWS views.
WIDE_WINDOW_DAYS = 120
MIN_RECENT_VIEWS = 100


class TrendingLists:
    """Precomputed lists of the top ``n`` items by view count for each ranking ``basis``.

    The default basis is 'language' (recent views in the user's language). If there are none, it falls
    back to 'recent' (all recent views). If the selected list has fewer than ``n`` items, it falls back
    to 'overall' (all views).
    """

    def __init__(self, views: DataFrame, catalogue: DataFrame, n: int):
        """Build the lists from ``views``, which must have a ``day_number`` column."""
        daily_counts = materialize(views.groupBy(ITEM, DAY).agg(count("*").alias("n")))
        item_counts = daily_counts.groupBy(ITEM).agg(
            total("n").alias("overall"),
            total("n", _is_recent(daily_counts)).alias("recent"),
        )
        self.viewed_items = item_counts.select(ITEM)
        count_cols = {
            "language": col("recent"),
            "recent": col("recent"),
            "overall": col("overall"),
        }
        language = when(col("basis") == "language", col("language_code"))
        counts_by_basis = (
            item_counts.join(catalogue.select(ITEM, "language_code"), ITEM, "left")
            .select(
                ITEM, "language_code", unpivot_columns(count_cols, "basis", "n_views")
            )
            .filter(col("n_views") > 0)
            .withColumn("primary_language", language)
        )
        group_cols = ["basis", "primary_language"]
        order_by = [-col("n_views"), ITEM]
        items = sort_array(collect_list(struct("rec_rank", ITEM, "n_views", "basis")))
        top_items = top_n_per_group(
            counts_by_basis, group_cols, order_by, n, "rec_rank"
        )
        self._lists = materialize(
            top_items.groupBy(*group_cols).agg(items.alias("items"))
        )
        self._n = n

    @property
    def items(self) -> DataFrame:
        """The items that appear in any trending list."""
        return self._lists.select(explode(f"items.{ITEM}").alias(ITEM))

    def recommend(self, target_users: DataFrame, users: DataFrame) -> DataFrame:
        """Return each target user's list with ``n_views`` and ``basis``, including unknown users."""

        def get_fallback_items(basis: str) -> Column:
            return self._lists.filter(col("basis") == basis).select("items").scalar()

        preferred_items = coalesce("items", get_fallback_items("recent"))
        final_items = when(size("items") >= self._n, col("items")).otherwise(
            get_fallback_items("overall")
        )
        user_languages = target_users.select(USER).join(
            users.select(USER, "primary_language"), USER, "left"
        )
        return (
            lookup(user_languages, self._lists.drop("basis"), "primary_language")
            .withColumn("items", preferred_items)
            .withColumn("items", final_items)
            .select(USER, inline("items"))
        )


def _is_recent(daily_counts: DataFrame) -> Column:
    latest_totals = (
        daily_counts.groupBy(DAY)
        .agg(F.sum("n").alias("n"))
        .orderBy(desc(DAY))
        .take(WINDOW_DAYS)
    )
    if not latest_totals:
        return lit(False)
    last_day = latest_totals[0][DAY]
    n_recent = sum(
        row["n"] for row in latest_totals if row[DAY] > last_day - WINDOW_DAYS
    )
    return col(DAY) > last_day - (
        WINDOW_DAYS if n_recent >= MIN_RECENT_VIEWS else WIDE_WINDOW_DAYS
    )
