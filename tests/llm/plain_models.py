"""Reference implementation of the two Kneser-Ney class models, computed directly from word counts."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable

from xxhash import xxh32_intdigest

CLASSES = (False, True)


class ReferenceClassModels:
    """Bigram models for lowercase, single-space-separated text. The empty string is the start token."""

    def __init__(
        self,
        labelled_texts: Iterable[tuple[str, bool]],
        min_count: int,
        discount: float,
    ):
        counts = Counter()
        doc_ids = defaultdict(set)
        contexts = defaultdict(set)
        for doc_id, (text, toxic) in enumerate(labelled_texts):
            words = ["", "", *text.split()]
            for left_context, previous, word in zip(words, words[1:], words[2:]):
                counts[(previous, word), toxic] += 1
                contexts[(previous, word), toxic].add(_context_bit(left_context))
                contexts[word, toxic].add(previous)
                for ngram in ((previous, word), word):
                    doc_ids[ngram, toxic].add(doc_id)
        bigrams = {
            bigram: [counts[bigram, label] for label in CLASSES] for bigram, _ in counts
        }
        self.words = {
            word: [len(contexts[word, label]) for label in CLASSES]
            for _, word in bigrams
        }

        def compute_supports(ngrams, estimator) -> dict:
            return {
                key: [
                    min(len(doc_ids[key, label]), estimator(len(contexts[key, label])))
                    for label in CLASSES
                ]
                for key in ngrams
            }

        confidence = _compute_confidence(compute_supports(self.words, int))
        for bigram, score in _compute_confidence(
            compute_supports(bigrams, _linear_count)
        ).items():
            confidence[bigram] = (
                max(score, confidence[bigram[1]])
                if sum(self.words[bigram[1]]) >= min_count
                else score
            )
        self._kept = defaultdict(Counter)
        self._totals = Counter()
        for table in (self.words, bigrams):
            for label, prior in zip(CLASSES, _class_proportions(table)):
                for key, class_counts in table.items():
                    history, word = key if table is bigrams else (None, key)
                    smoothed = sum(class_counts)
                    if sum(class_counts) >= min_count:
                        smoothed = confidence[key] * class_counts[label] / prior + (
                            1 - confidence[key]
                        ) * sum(class_counts)
                        self._kept[history, label][word] = max(smoothed - discount, 0)
                    self._totals[history, label] += smoothed
        self._kept_totals = Counter(
            {key: discounted.total() for key, discounted in self._kept.items()}
        )

    def probabilities(self, previous: str, word: str) -> list[float]:
        """Return P(word | previous) under the non-toxic and toxic models, in that order."""
        class_probs = []
        for label in CLASSES:
            probability = 1 / (len(self.words) + 1)
            for key in ((None, label), (previous, label)):
                total = max(self._totals[key], 1)
                backoff_weight = 1 - self._kept_totals[key] / total
                probability = (
                    self._kept[key][word] / total + backoff_weight * probability
                )
            class_probs.append(probability)
        return class_probs

    def margin(self, text: str) -> float:
        words = text.split()
        word_probs = map(self.probabilities, ["", *words], words)
        return sum(
            math.log(toxic / non_toxic) for non_toxic, toxic in word_probs
        ) / len(words)


def _context_bit(word: str) -> int:
    return (xxh32_intdigest(word.encode()) % (2**28 - 1) + 1) % 64 if word else 0


def _linear_count(n_bits: int) -> float:
    return math.floor(64 * math.log(64 / (64 - n_bits))) if n_bits < 64 else math.inf


def _class_proportions(table: dict) -> list[float]:
    sizes = [1 + sum(column) for column in zip(*table.values())]
    return [size / sum(sizes) for size in sizes]


def _compute_confidence(supports: dict) -> dict:
    non_toxic, toxic = _class_proportions(supports)
    min_rate = toxic / (toxic + 2 * non_toxic)
    max_rate = 2 * toxic / (2 * toxic + non_toxic)
    confidence = {}
    for key, support in supports.items():
        toxic_rate = min(max(support[1] / sum(support), min_rate), max_rate)
        log_ratio = sum(
            n * math.log(n / (sum(support) * p))
            for n, p in zip(support, (1 - toxic_rate, toxic_rate))
            if n
        )
        confidence[key] = 1 / (1 + math.exp(8 - log_ratio))
    return confidence
