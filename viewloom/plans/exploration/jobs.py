"""Summary statistics and chart data for exploratory analysis of the viewing data. Rows are not deduplicated."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lit,
    sort_array,
    when,
)

from viewloom.columns import DAY, ITEM, PUBLISHER, USER
from viewloom.functions.calendar import with_day_number
from viewloom.functions.engagement import item_seconds, watched_seconds
from viewloom.functions.numeric import safe_divide
from viewloom.functions.reshaping import unpivot_columns
from viewloom.operators.distributed.joins import lookup
from viewloom.operators.distributed.quantiles import summarize_distribution
from viewloom.operators.distributed.skew import even_lookup
from viewloom.operators.preparing import audit
from viewloom.operators.preparing.frequencies import (
    count_categories,
    count_fractions,
    cumulative_distribution,
    bin_into_deciles,
    histograms,
    top_categories,
)
from viewloom.operators.preparing.views import views_per_item, with_watch_pct
from viewloom.registry import job
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables

# Watch percentage thresholds for low and high engagement. Engagement is flagged as imbalanced when
# one of the two bands outnumbers the other by more than the given factor.
LOW_SHARE = 0.3
HIGH_SHARE = 0.7
LOPSIDED_FACTOR = 1.5

# Maximum number of categories per chart. Genders and ratings have no limit.
CHART_CATEGORY_LIMITS = {
    "user_region": 15,
    "item_genre": 10,
    "view_genre": 15,
    "view_language": 10,
}

SUMMARY_QUANTILES = {
    "min_pct": 0,
    "q1_pct": 0.25,
    "median_pct": 0.5,
    "q3_pct": 0.75,
    "max_pct": 1,
}


@job
def viewing_investigation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a one-row dataset summary: entity counts, ID range, date range and engagement distribution."""
    tables = Tables(spark, data_dir)
    n_low, n_high = col("n_low"), col("n_high")
    row_counts = {
        "n_users": tables.users.agg(count("*")).scalar(),
        "n_items": tables.catalogue.agg(count("*")).scalar(),
    }
    summary = (
        _compute_viewing_stats(tables)
        .withColumns(row_counts)
        .select(
            *row_counts,
            "n_publishers",
            safe_divide("n_items", "n_publishers").alias("items_per_publisher"),
            safe_divide("n_users", "n_publishers").alias("users_per_publisher"),
            _top_item_ids(tables.catalogue, asc(ITEM)).alias("first_item_ids"),
            _top_item_ids(tables.catalogue, desc(ITEM)).alias("last_item_ids"),
            "first_day",
            "last_day",
            (col("last_day") - col("first_day")).alias("span_days"),
            n_low,
            "n_mid",
            n_high,
            (greatest(n_low, n_high) > LOPSIDED_FACTOR * least(n_low, n_high)).alias(
                "is_bimodal"
            ),
        )
    )
    if output_dir:
        output = JobOutput(spark, output_dir)
        summary = materialize(summary)
        violations = audit.find_invalid_views(tables.views, tables.catalogue)
        output.report("summary", summary)
        output.report("watch_by_calendar", watch_by_calendar(spark, data_dir))
        output.report(
            "watch_pct_bins",
            watch_pct_deciles(spark, data_dir).filter("scheme = 'fixed'"),
        )
        output.report(
            "views_before_release", violations.filter("violation = 'before_release'")
        )
        output.report(
            "views_by_category", top_categories(_count_view_categories(tables))
        )
    return summary


@job
def exploration_histograms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute histograms of user activity, item popularity, duration, age and watch percentage.

    Measures that depend on ``minutes``, ``age`` or ``seconds_viewed`` are skipped if the column is missing.
    """
    tables = Tables(spark, data_dir, optional={"minutes", "age", "seconds_viewed"})
    user_item_counts = tables.views.groupBy(USER, ITEM).count()
    user_counts = user_item_counts.groupBy(USER).agg(
        F.sum("count").alias("n_views"), count("*").alias("n_items")
    )
    user_counts = materialize(user_counts.drop(USER))
    measures = {
        ("views_per_user", 50): count_fractions(user_counts, col("n_views")),
        ("items_per_user", 50): count_fractions(user_counts, col("n_items")),
        ("views_per_item", 50): count_fractions(
            views_per_item(tables.views), col("n_views")
        ),
    }
    if "age" in tables.users.columns:
        measures["age", 40] = count_fractions(tables.users, col("age"))
    if "minutes" in tables.catalogue.columns:
        measures["minutes", 50] = count_fractions(tables.catalogue, col("minutes"))
        if "seconds_viewed" in tables.views.columns:
            measures["watch_pct", 50] = measures["watch_pct_fine", 100] = (
                _count_watch_fractions(tables)
            )
    measure_dfs = (
        counts.withColumns({"measure": lit(name), "bins": lit(n_bins)})
        for (name, n_bins), counts in measures.items()
    )
    histogram_df = histograms(reduce(DataFrame.union, measure_dfs))
    if output_dir:
        JobOutput(spark, output_dir).csv(
            "histograms", histogram_df, partition_by=["measure"]
        )
    return histogram_df.drop("mean")


@job
def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most frequent genders, regions, genres, languages and ratings, with their proportions."""
    tables = Tables(spark, data_dir)
    user_counts = count_categories(
        tables.users, user_gender=col("gender"), user_region=col("region")
    )
    item_counts = count_categories(tables.catalogue, item_genre=col("genre_id"))
    return top_categories(
        user_counts.union(item_counts).union(_count_view_categories(tables)),
        CHART_CATEGORY_LIMITS,
    )


@job
def watch_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median watch percentage by month and by day of month to detect seasonality."""
    periods = {
        "month": col("month"),
        "day_of_month": col("day_of_month").cast("string"),
    }
    keys = ["period_kind", "period_name"]
    views = _get_views_with_watch_pct(Tables(spark, data_dir)).select(
        "watch_pct", unpivot_columns(periods, *keys)
    )
    summary = summarize_distribution(
        views.dropna(subset="period_name"), keys, "watch_pct", {"median_pct": 0.5}
    )
    return summary.select(
        *keys, col("n_values").alias("n"), col("mean").alias("mean_pct"), "median_pct"
    )


@job
def watch_pct_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views in ten watch percentage bins, over both [0, 1] and the observed range."""
    return bin_into_deciles(_count_watch_fractions(Tables(spark, data_dir)))


@job
def genre_watch_boxplot(
    spark: SparkSession, data_dir: str, *, n_genres: int = 5
) -> DataFrame:
    """Compute exact box plot statistics of watch percentage for the most viewed genres."""
    views = _get_views_with_watch_pct(Tables(spark, data_dir), "genre_id").dropna(
        subset="genre_id"
    )
    summary = summarize_distribution(
        views, ["genre_id"], "watch_pct", SUMMARY_QUANTILES
    )
    boxplot_stats = summary.select(
        "genre_id", col("n_rows").alias("n_views"), *SUMMARY_QUANTILES
    )
    return boxplot_stats.orderBy(desc("n_views"), "genre_id").limit(n_genres)


@job
def watch_pct_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical cumulative distribution function (ECDF) of watch percentage."""
    return cumulative_distribution(
        _get_views_with_watch_pct(Tables(spark, data_dir)), "watch_pct"
    )


@job
def watch_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view count and mean watch percentage by user age."""
    tables = Tables(spark, data_dir)
    views = lookup(
        _get_views_with_watch_pct(tables),
        tables.users.select(USER, "age"),
        USER,
        "inner",
    )
    views_by_age = views.select("age", "watch_pct").dropna().groupBy("age")
    return views_by_age.agg(
        count("*").alias("n_views"), avg("watch_pct").alias("mean_pct")
    )


def _get_views_with_watch_pct(tables: Tables, *item_columns: str) -> DataFrame:
    return with_watch_pct(tables.views, tables.catalogue, *item_columns)


def _count_watch_fractions(tables: Tables) -> DataFrame:
    return count_fractions(
        _get_views_with_watch_pct(tables), watched_seconds(), item_seconds()
    )


def _count_view_categories(tables: Tables) -> DataFrame:
    views = lookup(
        tables.views, tables.catalogue.select(ITEM, "genre_id", "language_code"), ITEM
    )
    return count_categories(
        views,
        view_genre=col("genre_id"),
        view_language=col("language_code"),
        view_rating=col("rating").cast("long").cast("string"),
    )


def _compute_viewing_stats(tables: Tables) -> DataFrame:
    watch_pct = col("watch_pct")
    bands = {
        "n_low": watch_pct < LOW_SHARE,
        "n_mid": watch_pct.between(LOW_SHARE, HIGH_SHARE),
        "n_high": watch_pct > HIGH_SHARE,
    }
    return with_watch_pct(
        with_day_number(tables.views), tables.catalogue, join=even_lookup
    ).agg(
        count_distinct(PUBLISHER).alias("n_publishers"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
        *(count_if(is_in_band).alias(name) for name, is_in_band in bands.items()),
    )


def _top_item_ids(catalogue: DataFrame, sort_key: Column, n: int = 10) -> Column:
    ids_csv = array_join(sort_array(collect_list(ITEM)), ",")
    return (
        catalogue.orderBy(sort_key).limit(n).agg(when(count("*") > 0, ids_csv)).scalar()
    )
