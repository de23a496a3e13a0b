"""Ranking metrics for recommendation lists, which reward placing liked items near the top."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    greatest,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    sqrt,
    transform,
    when,
)

from viewloom.columns import ITEM, METHOD, USER
from viewloom.functions.numeric import array_sum, safe_divide


def compute_ranking_metrics(recs: DataFrame, likes: DataFrame, n: int) -> DataFrame:
    """Average each method's metrics over all ``n_users`` in the distinct ``likes``; users with no list score 0.

    ``recs`` is in long format with a method column, and ranks beyond ``n`` are ignored. Average precision and
    nDCG are normalised by the ideal list of that length. ``ndcg_error`` is the standard error of the mean nDCG.
    """
    liked = likes.select(USER, ITEM, lit(True).alias("is_liked"))
    labelled_recs = recs.filter(col("rec_rank") <= n).join(liked, [USER, ITEM], "left")
    hit_ranks = sort_array(collect_list(when(col("is_liked"), col("rec_rank"))))
    like_counts = likes.groupBy(USER).agg(count("*").alias("n_likes"))
    user_hits = (
        labelled_recs.groupBy(METHOD, USER)
        .agg(hit_ranks.alias("hits"))
        .join(like_counts, USER)
    )

    n_hits = size("hits")
    max_hits = least("n_likes", lit(n))
    metrics = {
        "hit_rate": (n_hits > 0).cast("double"),
        "precision": n_hits / n,
        "recall": n_hits / col("n_likes"),
        "reciprocal_rank": safe_divide(lit(1.0), get("hits", 0), default=0),
        "average_precision": array_sum(
            transform("hits", lambda rank, i: (i + 1) / rank)
        )
        / max_hits,
        "ndcg": _dcg(col("hits")) / _dcg(sequence(lit(1), max_hits)),
    }
    metrics_to_sum = metrics | {"ndcg_square": metrics["ndcg"] ** 2}
    sums = (F.sum(value).alias(name) for name, value in metrics_to_sum.items())
    totals = user_hits.groupBy(METHOD).agg(count("*").alias("n_served"), *sums)
    means = totals.withColumn("n_users", like_counts.agg(count("*")).scalar())
    means = means.withColumns(
        {name: col(name) / col("n_users") for name in metrics_to_sum}
    )
    variance = greatest(col("ndcg_square") - col("ndcg") ** 2, lit(0.0))
    std_error = sqrt(safe_divide(variance, col("n_users") - 1)).alias("ndcg_error")
    return means.select(METHOD, "n_users", "n_served", *metrics, std_error)


def overlap_with_method(recs: DataFrame, method: str) -> DataFrame:
    """Compute each method's ``overlap``: the fraction of the reference ``method``'s recommendations it shares."""
    reference = recs.filter(col(METHOD) == method).select(
        USER, ITEM, lit(True).alias("is_shared")
    )
    counts = (
        recs.join(reference, [USER, ITEM], "left")
        .groupBy(METHOD)
        .agg(count("is_shared").alias("shared"))
    )
    return counts.select(
        METHOD,
        safe_divide("shared", reference.agg(count("*")).scalar()).alias("overlap"),
    )


def _dcg(ranks: Column) -> Column:
    return array_sum(transform(ranks, lambda rank: 1 / log2(rank + 1)))
