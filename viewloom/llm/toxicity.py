"""Score toxicity by the log-likelihood ratio between toxic and non-toxic language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, pmod, when, xxhash64

from viewloom.errors import ParameterError
from viewloom.kernels.arrays import to_numpy_array
from viewloom.llm.class_models import ClassModels
from viewloom.llm.documents import (
    DOC,
    TEXT,
    sample_by_hash,
    select_texts,
    filter_by_text,
    exclude_documents,
)
from viewloom.llm.runtime import checkpoint_and_clean_shuffle
from viewloom.sources.tables import require_columns

# One in this many labelled texts is held out from training to calibrate the score.
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Kneser-Ney models of toxic and non-toxic text, with logistic calibration of their log-likelihood ratio."""

    class_models: ClassModels
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of every document from its words alone, without shuffling the text.

        Returns each document's ``n_words``, ``margin`` (mean log-likelihood per word, toxic minus
        non-toxic) and a ``score`` from 0 to 1 that increases with it. Both are 0 for a text with no words.
        """
        probability = 1 / (1 + exp(-(self.slope * col("margin") + self.intercept)))
        margins = self.class_models.margins(select_texts(docs))
        return margins.withColumn(
            "score", when(col("n_words") > 0, probability).otherwise(0.0)
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below the threshold, with all their columns.

        If the model fits in a single broadcast, scoring and filtering happen in the same scan.
        """
        if self.class_models.n_parts > 1:
            return exclude_documents(
                docs, self.score(docs).filter(col("score") >= threshold)
            )
        compute_margins = self.class_models.in_tasks()
        slope = self.slope
        intercept = self.intercept

        def is_below_threshold(texts: pa.Array) -> np.ndarray:
            n_words, margin = compute_margins(texts)
            return (n_words > 0) * _sigmoid(slope * margin + intercept) < threshold

        return filter_by_text(docs, is_below_threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_documents: int = 250_000,
    min_count: int = 2,
    discount: float = 0.75,
) -> ToxicityModel:
    """Fit both language models on the documents that have a ``toxic`` label of 0 or 1.

    At most ``max_training_documents`` labelled documents are sampled by a hash of their id, so that
    their labels can be broadcast. Documents are deduplicated by text and label. Every n-gram that
    occurs at least ``min_count`` times is retained, regardless of the number of labels.

    Null labels and labels of unknown documents are ignored, and conflicting labels resolve to toxic.
    If either class has no words, the models cannot be compared and every score is near 0.
    """
    if not 0 < discount < 1 or min(max_training_documents, min_count) < 1:
        raise ParameterError(
            "discount must lie between 0 and 1, and all counts be positive"
        )
    require_columns(labels, [DOC, "toxic"], "labels")
    texts = select_texts(docs)
    doc_labels = (
        labels.groupBy(DOC)
        .agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
        .dropna()
    )
    sample = checkpoint_and_clean_shuffle(
        sample_by_hash(doc_labels.join(texts, DOC, "semi"), max_training_documents)
    )
    text_groups = texts.join(broadcast(sample), DOC).groupBy(
        xxhash64(TEXT).alias("text_hash"), "toxic"
    )
    deduplicated = checkpoint_and_clean_shuffle(text_groups.agg(F.min(DOC).alias(DOC)))
    is_held_out = pmod("text_hash", lit(_CALIBRATION_FOLDS)) == 0

    models = ClassModels(
        texts.join(broadcast(deduplicated.filter(~is_held_out)), DOC),
        min_count,
        discount,
    )
    if not models.has_both_classes:
        return ToxicityModel(models, slope=0.0, intercept=-20.0)
    held_out = broadcast(deduplicated.filter(is_held_out))
    scored = (
        models.margins(texts.join(held_out, DOC, "semi"))
        .filter(col("n_words") > 0)
        .join(held_out, DOC)
    )
    scored = (
        scored.select("margin", "toxic").toArrow().sort_by("toxic").sort_by("margin")
    )
    return ToxicityModel(
        models,
        *fit_platt_scaling(
            to_numpy_array(scored["margin"]), to_numpy_array(scored["toxic"])
        ),
    )


def fit_platt_scaling(margins: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling, using label smoothing to keep the slope finite.

    Classes are weighted equally, but the intercept is capped so that a margin of 0 (no evidence) never
    scores above the toxic class prior. When the cap applies, the slope is refit with the intercept fixed.
    Margins that give no positive slope are mostly noise. In that case, a text is classified as toxic
    only if its average word is at least twice as likely under the toxic model.
    """
    n_toxic = is_toxic.sum()
    n_non_toxic = (~is_toxic).sum()
    if n_toxic and n_non_toxic and margins[is_toxic].mean() > margins[~is_toxic].mean():
        targets = np.where(
            is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
        )
        weights = np.where(is_toxic, 1 / n_toxic, 1 / n_non_toxic)
        slope, intercept = _fit_logistic_regression(
            np.column_stack([margins, np.ones(len(margins))]), targets, weights
        )
        if intercept > (prior_logit := np.log(n_toxic / n_non_toxic)):
            (slope,), intercept = (
                _fit_logistic_regression(
                    margins[:, None], targets, weights, prior_logit
                ),
                prior_logit,
            )
        if slope > 0:
            return float(slope), float(intercept)
    return 1.0, float(-np.log(2))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, offset: float = 0
) -> np.ndarray:
    """Fit a weighted logistic regression with damped Newton steps and return its coefficients."""

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate + offset
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefficients = np.zeros(features.shape[1])
    while True:
        probabilities = _sigmoid(features @ coefficients + offset)
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities)) @ features
        )
        step = np.linalg.pinv(hessian) @ (
            features.T @ (weights * (targets - probabilities))
        )
        best_candidate = min(
            (coefficients + step / 4**damping for damping in range(12)), key=loss
        )
        if loss(best_candidate) > loss(coefficients) - 1e-9:
            return coefficients
        coefficients = best_candidate


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
