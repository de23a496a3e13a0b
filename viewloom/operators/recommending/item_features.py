"""Item feature vectors in long format: rows of item, ``feature_name`` and ``feature_value``."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    lead,
    length,
    lit,
    log,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from viewloom.columns import ITEM, USER
from viewloom.functions.numeric import total
from viewloom.functions.text import words
from viewloom.limits import MAX_TASK_ROWS
from viewloom.operators.distributed.joins import (
    lookup,
    anti_join,
    spread,
    with_scalar_columns,
)
from viewloom.operators.recommending.similarity import ItemSimilarity
from viewloom.sources.scratch import materialize

# Catalogue columns that are one-hot encoded, with the prefix of their feature names.
ONE_HOT_PREFIXES = {"genre_id": "genre_", "language_code": "lang_"}

TEXT_COLUMNS = ("title", "description")

# Contribution of each gender to an item's gender ratio. All other values contribute 0.
GENDER_SCORES = {"M": 1.0, "NB": 0.5}

# Typical text yields about one unigram and one bigram per six characters.
_CHARS_PER_TERM = 3


def build_attribute_features(items: DataFrame) -> DataFrame:
    """Standardise duration over ``items``, and one-hot encode genre and language where present."""
    duration_stats = items.agg(
        avg("minutes").alias("mean"),
        when(F.min("minutes") < F.max("minutes"), stddev_pop("minutes")).alias(
            "deviation"
        ),
    )
    duration = coalesce((col("minutes") - col("mean")) / col("deviation"), lit(0.0))
    features = [_feature_struct(lit("duration_scaled"), duration)] + [
        _feature_struct(concat(lit(prefix), column), lit(1.0))
        for column, prefix in ONE_HOT_PREFIXES.items()
        if column in items.columns
    ]
    encoded = with_scalar_columns(items, duration_stats).select(
        ITEM, inline(array(*features))
    )
    return encoded.filter(col("feature_name").isNotNull())


def compute_tfidf(
    items: DataFrame,
    stop_words: DataFrame,
    vocabulary_size: int = 100,
    min_items: int = 2,
    max_items_pct: int = 80,
) -> DataFrame:
    """Return ``term``, ``term_count`` and L2-normalized TF-IDF ``weight`` for each item's combined text.

    Terms are the unigrams and bigrams formed after removing every ``word`` in ``stop_words``.
    The vocabulary holds the most frequent terms among those found in at least
    ``min_items`` items and at most ``max_items_pct`` percent of all items.
    """
    text = concat_ws(" ", *TEXT_COLUMNS)
    n_items, n_chars = items.agg(count("*"), total(length(text))).first()
    # Repartition by item before tokenizing: shuffling raw text moves fewer bytes than shuffling its terms.
    items = spread(
        items,
        ITEM,
        at_least=math.ceil(n_chars / _CHARS_PER_TERM / MAX_TASK_ROWS.of(items)),
    )
    tokens = items.select(ITEM, posexplode(words(text)).alias("place", "word"))
    next_word = lead("word").over(Window.partitionBy(ITEM).orderBy("place"))
    ngrams = anti_join(tokens, stop_words, "word").withColumn(
        "pair", concat("word", lit(" "), next_word)
    )
    terms = ngrams.select(ITEM, explode(array("word", "pair")).alias("term")).dropna()
    counts = terms.groupBy(ITEM, "term").agg(count("*").alias("term_count"))
    counts = materialize(counts)
    doc_freq = col("n_holders")
    vocabulary = (
        counts.groupBy("term")
        .agg(count("*").alias("n_holders"), F.sum("term_count").alias("n_uses"))
        .filter((doc_freq >= min_items) & (doc_freq * 100 <= n_items * max_items_pct))
        .orderBy(desc("n_uses"), "term")
        .limit(vocabulary_size)
    )
    weight = col("term_count") * (1 + log((1 + n_items) / (1 + doc_freq)))
    vocabulary_counts = lookup(counts, vocabulary, "term", "inner")
    return vocabulary_counts.select(
        ITEM, "term", "term_count", _l2_normalize(weight).alias("weight")
    )


def build_text_features(items: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return the TF-IDF weights from :func:`compute_tfidf` as feature rows."""
    feature = _feature_struct(concat(lit("term_"), "term"), col("weight"))
    return (
        compute_tfidf(items, stop_words)
        .select(ITEM, feature.alias("feature"))
        .select(ITEM, "feature.*")
    )


def build_cosine_similarity(features: DataFrame) -> ItemSimilarity:
    """Build the cosine similarity between item feature vectors. Zero vectors have similarity 0."""
    value = col("feature_value")
    normalized = features.filter(value != 0).withColumn(
        "feature_value", _l2_normalize(value)
    )
    return ItemSimilarity(factors=normalized)


def compute_item_demographics(
    views: DataFrame, users: DataFrame, with_region: bool = True
) -> DataFrame:
    """Return each viewed item's ``n_views``, ``avg_age``, ``gender_ratio`` and ``common_region``.

    All views are weighted equally. ``with_region=False`` omits the region and makes the shuffle much smaller.
    """
    scores = [
        when(col("gender") == gender, score) for gender, score in GENDER_SCORES.items()
    ]
    viewers = lookup(views.select(USER, ITEM), users, USER)
    partial_aggregates = viewers.groupBy(
        ITEM, *(["region"] if with_region else [])
    ).agg(
        count("*").alias("n"),
        count("age").alias("n_ages"),
        F.sum("age").alias("ages"),
        F.sum(coalesce(*scores, lit(0.0))).alias("genders"),
    )
    aggregations = [
        F.sum("n").alias("n_views"),
        try_divide(F.sum("ages"), F.sum("n_ages")).alias("avg_age"),
        (F.sum("genders") / F.sum("n")).alias("gender_ratio"),
    ]
    if with_region:
        top_region = F.min(when(col("region").isNotNull(), struct(-col("n"), "region")))
        aggregations.append(top_region["region"].alias("common_region"))
    return partial_aggregates.groupBy(ITEM).agg(*aggregations)


def _feature_struct(name: Column, value: Column) -> Column:
    return struct(name.alias("feature_name"), value.alias("feature_value"))


def _l2_normalize(value: Column) -> Column:
    return value / sqrt(F.sum(value * value).over(Window.partitionBy(ITEM)))
