"""Content and audience profiles of recommendation lists, independent of their accuracy.

``lists`` is in wide format: ``method_name``, the user and the slot columns ``rec1`` to ``recN``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    min_by,
    sort_array,
)

from viewloom.columns import ITEM, METHOD, USER
from viewloom.functions.engagement import LIKED_WATCH_RATIO
from viewloom.functions.numeric import holds, percent, safe_divide, total
from viewloom.functions.reshaping import unpivot_columns
from viewloom.operators.distributed.joins import among, replicate_rows, lookup
from viewloom.operators.distributed.ordering import (
    add_global_row_numbers,
    top_n_per_group,
)
from viewloom.operators.preparing.views import views_per_item, with_watch_pct
from viewloom.operators.recommending.lists import slots_of, to_long
from viewloom.sources.scratch import materialize

_NUM_TOP_REGIONS = 3


def variety(lists: DataFrame, scope: DataFrame) -> DataFrame:
    """Compute each method's distinct item count, coverage of ``scope`` and diversity ratio."""
    flagged = _count_recommendations(lists).join(
        scope.select(ITEM, lit(1).alias("in_scope")), ITEM, "left"
    )
    counts = flagged.groupBy(METHOD).agg(
        total("n_recs").alias("n_recs"),
        count(ITEM).alias("unique_items"),
        count("in_scope").alias("in_scope"),
    )
    return counts.withColumn("scope_items", scope.agg(count("*")).scalar()).select(
        METHOD,
        "n_recs",
        "unique_items",
        "scope_items",
        (col("unique_items") - col("in_scope")).alias("out_of_scope_items"),
        percent("unique_items", "scope_items").alias("coverage_pct"),
        percent("in_scope", "scope_items").alias("in_scope_coverage_pct"),
        safe_divide("unique_items", "n_recs").alias("diversity_ratio"),
    )


def overlap(lists: DataFrame) -> DataFrame:
    """Count distinct items and shared recommendations for each pair of methods.

    Recommendations are first counted by the set of methods that produce them, so only those few
    counts are exploded into method pairs. The method arrays are much smaller than the result itself.
    """
    method_set = sort_array(collect_set(METHOD)).alias("makers")
    method_set_counts = (
        to_long(lists).groupBy(USER, ITEM).agg(method_set).groupBy("makers").count()
    )
    shared_counts = materialize(
        method_set_counts.withColumn("method_a", explode("makers"))
        .withColumn("method_b", explode("makers"))
        .groupBy("method_a", "method_b")
        .agg(F.sum("count").alias("shared_pairs"))
    )
    totals = shared_counts.filter("method_a = method_b").select(
        "method_a", col("shared_pairs").alias("pairs_a")
    )
    methods = add_global_row_numbers(
        _count_recommendations(lists).groupBy(METHOD).agg(count(ITEM).alias("n_items")),
        [METHOD],
        "no",
    )
    replicated = replicate_rows(
        methods.rows.drop("no").toDF("method_a", "items_a"), lit(methods.count), "no"
    )
    return (
        replicated.join(methods.rows.toDF("method_b", "items_b", "no"), "no")
        .filter("method_a <> method_b")
        .join(totals, "method_a", "left")
        .join(shared_counts, ["method_a", "method_b"], "left")
        .fillna(0)
        .withColumn("item_change", col("items_b") - col("items_a"))
        .select(
            "method_a",
            "method_b",
            "items_a",
            "items_b",
            "item_change",
            "pairs_a",
            "shared_pairs",
        )
        .withColumn("overlap_pct", percent("shared_pairs", "pairs_a"))
    )


def compare_mix_to_catalogue(lists: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compare the genre and language distribution of each method's items with that of the catalogue."""
    dimensions = {name: col(name) for name in ("genre_id", "language_code")}
    categories = catalogue.select(ITEM, unpivot_columns(dimensions))
    rec_categories = (
        to_long(lists).select(METHOD, ITEM).distinct().join(categories, ITEM)
    )

    def compute_shares(
        df: DataFrame, group_cols: list[str], output_col: str
    ) -> DataFrame:
        counts = df.groupBy(*group_cols, "category").agg(count("*").alias("n_items"))
        totals = counts.groupBy(*group_cols).agg(F.sum("n_items").alias("n_all"))
        return (
            counts.join(totals, group_cols)
            .withColumn(output_col, percent("n_items", "n_all"))
            .drop("n_all")
        )

    rec_shares = compute_shares(rec_categories, [METHOD, "dimension"], "rec_pct")
    catalogue_shares = compute_shares(
        categories.dropna(), ["dimension"], "catalog_pct"
    ).drop("n_items")
    return rec_shares.join(catalogue_shares, ["dimension", "category"]).select(
        METHOD, "dimension", "category", "n_items", "rec_pct", "catalog_pct"
    )


def preference_match_rates(
    lists: DataFrame, users: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute each method's match rates for the user's language and favourite genre, ignoring nulls."""
    enriched = lookup(lookup(_slots(lists), users, USER), catalogue, ITEM)
    matches = {
        "language": col("language_code") == col("primary_language"),
        "genre": col("genre_id") == col("favorite_genre"),
    }
    aggregations = [count(ITEM).alias("n_recs")]
    for name, is_match in matches.items():
        aggregations.append(count(is_match).alias(f"n_{name}_known"))
        aggregations.append(
            percent(count_if(is_match), count(is_match)).alias(f"{name}_match_pct")
        )
    return enriched.groupBy(METHOD).agg(*aggregations)


def summarize_audience(lists: DataFrame, users: DataFrame) -> DataFrame:
    """Return the count and age range of each method's known users: overall, by language and by top region."""
    dimensions = {
        "all": lit("all"),
        "language": col("primary_language"),
        "region": col("region"),
    }
    audience = lists.select(METHOD, USER).distinct().join(users, USER)
    segments = materialize(
        audience.select(METHOD, "age", unpivot_columns(dimensions))
        .dropna(subset="category")
        .groupBy(METHOD, "dimension", "category")
        .agg(
            count("*").alias("n_users"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
        )
    )
    is_region = col("dimension") == "region"
    order_by = [-col("n_users"), "category"]
    top_regions = top_n_per_group(
        segments.filter(is_region), [METHOD], order_by, _NUM_TOP_REGIONS, "_rank"
    )
    return segments.filter(~is_region).unionByName(top_regions.drop("_rank"))


def diagnose_recommendations(
    lists: DataFrame, views: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Annotate each distinct recommendation with watched and liked flags and the item's view count."""
    recs = to_long(lists).select(METHOD, USER, ITEM).distinct()
    audience_views = among(views, lists.select(USER).distinct(), USER)
    engagement = with_watch_pct(audience_views, catalogue).groupBy(USER, ITEM)
    engagement = engagement.agg(
        count("*").alias("n_own"),
        F.max("watch_pct").alias("best_pct"),
        min_by("watch_pct", "view_id").alias("first_watch_pct"),
    )
    popularity = materialize(views_per_item(views))
    n_views = coalesce("n_views", lit(0))
    return lookup(recs.join(engagement, [USER, ITEM], "left"), popularity, ITEM).select(
        METHOD,
        USER,
        ITEM,
        col("n_own").isNotNull().alias("watched"),
        holds(col("best_pct") >= LIKED_WATCH_RATIO).alias("liked"),
        "first_watch_pct",
        n_views.alias("item_views"),
        percent(n_views, popularity.agg(F.sum("n_views")).scalar()).alias(
            "view_share_pct"
        ),
    )


def _slots(lists: DataFrame) -> DataFrame:
    """Explode to one row per slot. Empty slots yield a null item so that no method is dropped."""
    return lists.select(METHOD, USER, explode(array(*slots_of(lists))).alias(ITEM))


def _count_recommendations(lists: DataFrame) -> DataFrame:
    return _slots(lists).groupBy(METHOD, ITEM).agg(count(ITEM).alias("n_recs"))
