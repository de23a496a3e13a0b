"""Interpolated Kneser-Ney bigram models of toxic and ordinary text, with backoff to pooled counts.

Let n be a bigram's count in the class, m a word's continuation count (distinct preceding words) in
the class, D the discount and ``left`` the backoff mass freed by discounting and pruning rare n-grams::

    P(word | previous) = max(n - D, 0) / total(previous) + left(previous) * P(word)
    P(word)            = max(m - D, 0) / total           + left / (known words + 1)

Most n-grams are too rare for their counts to differ significantly between classes, and their noise
would dominate the few informative ones. Both n and m therefore interpolate between the per-class
count and the pooled count, weighted by the evidence that the classes differ.

Each log probability is the sum of a history term, a word term and a bigram term. The difference
between the two models is therefore a table of additive weights, which is computed and stored in Spark
and can be applied in any number of shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    when,
)

from viewloom.functions.numeric import safe_divide, total
from viewloom.functions.randomness import random_bucket
from viewloom.kernels.arrays import to_numpy_array
from viewloom.limits import Limit
from viewloom.llm.documents import DOC, TEXT
from viewloom.llm.kernels.batches import iter_chunks
from viewloom.llm.kernels.kneser_ney import (
    BIGRAM_COUNTS_SCHEMA,
    WEIGHT_UNIT,
    WORD_BITS,
    WeightTable,
    count_bigrams,
)
from viewloom.llm.runtime import checkpoint_and_clean_shuffle, share
from viewloom.operators.distributed.joins import lookup
from viewloom.sources.scratch import materialize

# Maximum number of weights (12 bytes each) to broadcast per scan of the texts.
MAX_BROADCAST_WEIGHTS = Limit("spark.viewloom.maxBroadcastWeights", 2**22)

CLASSES = ("ordinary", "toxic")

# An n-gram is discriminative if its frequency ratio between the classes exceeds this threshold.
MIN_RATIO = 2.0

# Log-likelihood ratio for such a difference at which per-class and pooled counts get equal weight.
EVIDENCE_MIDPOINT = 8.0


class ClassModels:
    """Score texts by margin: the mean per-word log-likelihood ratio of the toxic to the ordinary model."""

    def __init__(self, labelled_df: DataFrame, min_count: int, discount: float):
        """Fit both models on the ``text`` column and its ``toxic`` label.

        N-grams with fewer than ``min_count`` occurrences are pruned and contribute to the backoff mass.
        All others are retained, with no cap on model size.
        """
        counts = labelled_df.select(TEXT, "toxic").mapInArrow(
            _count_bigrams, BIGRAM_COUNTS_SCHEMA
        )
        bigrams = checkpoint_and_clean_shuffle(
            counts.groupBy("key").agg(*_per_class_columns(_merged_counts))
        )
        words = bigrams.groupBy((col("key") % 2**WORD_BITS).alias("word")).agg(
            *_per_class_columns(_word_counts)
        )
        words = checkpoint_and_clean_shuffle(words)
        totals = words.agg(
            F.count("*").alias("n"),
            *(total(name).alias(name) for name in words.columns[1:]),
        ).first()
        self.has_both_classes = all(totals[f"{of}_tokens"] for of in CLASSES)

        words, floors = _word_probabilities(words, totals, min_count, discount)
        oov_weight = math.log(floors["toxic"] / floors["ordinary"])
        weights = _bigram_weights(
            bigrams, words, floors, totals, min_count, discount
        ).union(
            words.select(
                -col("word"), _class_difference(lambda of: log(f"{of}_p")) - oov_weight
            )
        )
        quantized_df = weights.withColumn(
            "weight", rint(col("weight") / WEIGHT_UNIT).cast("int")
        )
        self.weights = checkpoint_and_clean_shuffle(quantized_df.filter("weight != 0"))
        self._per_word = round(oov_weight / WEIGHT_UNIT)
        self.n_parts = (
            math.ceil(self.weights.count() / MAX_BROADCAST_WEIGHTS.of(labelled_df)) or 1
        )

    def margins(self, texts: DataFrame) -> DataFrame:
        """Return each document's ``n_words`` and ``margin`` (0 if it has no words). Scans once per shard."""
        if self.n_parts == 1:
            sums = _sum_document_weights(texts, self._whole)
        else:
            sums = reduce(
                DataFrame.union,
                (self._scan(texts, shard_id) for shard_id in range(self.n_parts)),
            )
            sums = sums.groupBy(DOC, "n_words").agg(F.sum("weight").alias("weight"))
        margin = safe_divide(
            (col("weight") + col("n_words") * self._per_word) * WEIGHT_UNIT,
            "n_words",
            0,
        )
        return sums.select(DOC, "n_words", margin.alias("margin"))

    def in_tasks(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function mapping texts to word counts and margins. Requires a single-shard model."""
        return partial(_compute_margins, weights=self._whole, per_word=self._per_word)

    @cached_property
    def _whole(self) -> Broadcast:
        return self._part(0)

    def _part(self, shard_id: int) -> Broadcast:
        shard_df = self.weights.filter(
            random_bucket(lit(self.n_parts), "key") == shard_id
        )
        return share(shard_df.sparkSession, WeightTable(shard_df.toArrow()))

    def _scan(self, texts: DataFrame, shard_id: int) -> DataFrame:
        shard = self._part(shard_id)
        sums = materialize(_sum_document_weights(texts, shard))
        shard.destroy()
        return sums


def _merged_counts(of: str) -> dict[str, Column]:
    in_class = col("toxic") == (of == "toxic")
    sums = {name: total(name, in_class) for name in ("count", "texts", "firsts")}
    return sums | {"contexts": bit_or(when(in_class, col("contexts")))}


def _word_counts(of: str) -> dict[str, Column]:
    """Build word aggregates. ``count`` is the continuation count; ``support`` caps it at document frequency."""
    count = count_if(col(f"{of}_count") > 0)
    sums = {
        "tokens": F.sum(f"{of}_count"),
        "bigram_support": F.sum(_bigram_support(of)),
    }
    return {"count": count, "support": least(count, F.sum(f"{of}_firsts"))} | sums


def _bigram_support(of: str) -> Column:
    """Estimate independent occurrences, ignoring duplicated passages and repeats within a text.

    Distinct contexts are estimated by linear counting. If the bitmap saturates, the text count is used.
    """
    unset_bits = 64 - bit_count(f"{of}_contexts")
    return least(
        col(f"{of}_texts"), floor(when(unset_bits > 0, 64 * log(64 / unset_bits)))
    )


def _word_probabilities(
    words: DataFrame, totals: Row, min_count: int, discount: float
) -> tuple[DataFrame, dict[str, float]]:
    """Return frequent words with ``word_trust`` and probabilities, plus floor probabilities for other words."""
    is_frequent = _pooled_count() >= min_count
    words = words.withColumn(
        "word_trust",
        when(is_frequent, _g_test_confidence(totals, "support")).otherwise(0.0),
    )
    blended_counts = _blend_counts(col("word_trust"), totals, "count")
    discounted_counts = {
        of: greatest(blended_counts[of] - discount, lit(0.0)) for of in CLASSES
    }
    sums = _per_class_columns(
        lambda of: {
            "all": total(blended_counts[of]),
            "kept": total(discounted_counts[of], is_frequent),
        }
    )
    masses = words.agg(*sums).first()
    total_mass = {of: max(masses[f"{of}_all"], 1) for of in CLASSES}
    floors = {
        of: (1 - masses[f"{of}_kept"] / total_mass[of]) / (totals["n"] + 1)
        for of in CLASSES
    }
    probabilities = _per_class_columns(
        lambda of: {"p": discounted_counts[of] / total_mass[of] + floors[of]}
    )
    return (
        materialize(
            words.filter(is_frequent).select("word", "word_trust", *probabilities)
        ),
        floors,
    )


def _bigram_weights(
    bigrams: DataFrame,
    words: DataFrame,
    floors: dict,
    totals: Row,
    min_count: int,
    discount: float,
) -> DataFrame:
    """Return the ``key`` and ``weight`` of all frequent bigrams and their histories."""
    word = col("key") % 2**WORD_BITS
    bigrams = bigrams.withColumns({"word": word, "history": col("key") - word})
    frequent_df = bigrams.filter(_pooled_count() >= min_count)
    frequent_df = frequent_df.withColumns(
        {f"{of}_support": _bigram_support(of) for of in CLASSES}
    )
    confidence = greatest(_g_test_confidence(totals, "bigram_support"), "word_trust")
    blended_counts = _blend_counts(col("trust"), totals, "tokens")

    def build_terms(of: str) -> dict[str, Column]:
        discounted_count = greatest(blended_counts[of] - discount, lit(0.0))
        return {
            "added": blended_counts[of] - _pooled_count(),
            "kept": discounted_count,
            "p": coalesce(f"{of}_p", lit(floors[of])),
        }

    def aggregate_masses(of: str) -> dict[str, Column]:
        total_mass = greatest(F.sum("pooled") + F.sum(f"{of}_added"), lit(1.0))
        return {"all": total_mass, "left": total_mass - F.sum(f"{of}_kept")}

    frequent_df = lookup(frequent_df, words, "word").withColumn("trust", confidence)
    frequent_df = checkpoint_and_clean_shuffle(
        frequent_df.select("key", "history", *_per_class_columns(build_terms))
    )
    pooled_df = bigrams.select("history", _pooled_count().alias("pooled"))
    combined_df = frequent_df.unionByName(pooled_df, allowMissingColumns=True)
    histories = checkpoint_and_clean_shuffle(
        combined_df.groupBy("history")
        .agg(*_per_class_columns(aggregate_masses))
        .dropna()
    )
    gain = _class_difference(
        lambda of: log1p(col(f"{of}_kept") / (col(f"{of}_left") * col(f"{of}_p")))
    )
    backoff = _class_difference(lambda of: log(col(f"{of}_left") / col(f"{of}_all")))
    bigram_weights = lookup(frequent_df, histories, "history").select(
        "key", gain.alias("weight")
    )
    return bigram_weights.union(histories.select("history", backoff))


def _g_test_confidence(totals: Row, metric: str) -> Column:
    """Return the confidence (0 to 1) that the classes differ, using a G-test on independent occurrences."""
    proportions = _class_proportions(totals, metric)
    odds = proportions["toxic"] / proportions["ordinary"]
    ordinary, toxic = (col(f"{of}_support") for of in CLASSES)
    lower_bound, upper_bound = (
        lit(odds * factor / (1 + odds * factor))
        for factor in (1 / MIN_RATIO, MIN_RATIO)
    )
    observed = toxic / (ordinary + toxic)
    expected = least(greatest(observed, lower_bound), upper_bound)
    terms = [(toxic, observed / expected), (ordinary, (1 - observed) / (1 - expected))]
    log_likelihood_ratio = sum(
        when(n > 0, n * log(ratio)).otherwise(0.0) for n, ratio in terms
    )
    return 1 / (1 + exp(EVIDENCE_MIDPOINT - log_likelihood_ratio))


def _blend_counts(confidence: Column, totals: Row, metric: str) -> dict[str, Column]:
    """Rescale each class's count to the combined size of both classes and shrink it toward the pooled count."""
    proportions = _class_proportions(totals, metric)
    return {
        of: _pooled_count()
        + confidence * (col(f"{of}_count") / proportions[of] - _pooled_count())
        for of in CLASSES
    }


def _class_proportions(totals: Row, metric: str) -> dict[str, float]:
    sizes = {of: totals[f"{of}_{metric}"] + 1 for of in CLASSES}
    return {of: size / sum(sizes.values()) for of, size in sizes.items()}


def _pooled_count() -> Column:
    return col("ordinary_count") + col("toxic_count")


def _class_difference(build_term: Callable[[str], Column]) -> Column:
    return build_term("toxic") - build_term("ordinary")


def _per_class_columns(
    build_columns: Callable[[str], Mapping[str, Column]],
) -> list[Column]:
    return [
        column.alias(f"{of}_{name}")
        for of in CLASSES
        for name, column in build_columns(of).items()
    ]


def _count_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        for is_toxic in np.unique(labels := to_numpy_array(chunk["toxic"])):
            yield count_bigrams(chunk[TEXT].filter(labels == is_toxic), is_toxic)


def _sum_document_weights(texts: DataFrame, weights: Broadcast) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                [chunk[DOC], *weights.value.sums(chunk[TEXT])],
                [DOC, "n_words", "weight"],
            )

    return texts.select(DOC, TEXT).mapInArrow(
        score_batches, f"{DOC} long, n_words long, weight long"
    )


def _compute_margins(
    texts: pa.Array, weights: Broadcast, per_word: int
) -> tuple[np.ndarray, np.ndarray]:
    n_words, sums = weights.value.sums(texts)
    return n_words, (sums + n_words * per_word) * WEIGHT_UNIT / np.maximum(n_words, 1)
