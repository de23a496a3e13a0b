"""Linear-chain conditional random field for span tagging (Lafferty, McCallum and Pereira, 2001).

The score of a tag sequence is the sum of each token's feature weights for its tag and the transition
weights between tags. Every sequence is implicitly padded with an ``OUTSIDE`` token at both ends.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

TAGS = OUTSIDE, BEGIN, INSIDE = range(3)

# Features are hashed to this many bits.
SLOT_BITS = 18

_LEARNING_RATE = 0.5
_PENALTY = 0.01


class TaggedSequences(NamedTuple):
    """Concatenated sequences: hashed features (one row per feature type), tags and sequence offsets."""

    features: np.ndarray
    tags: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class ChainModel:
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, batches: Sequence[TaggedSequences], epochs: int) -> "ChainModel":
        """Train a model from scratch on the given batches."""
        model = cls(
            np.zeros((2**SLOT_BITS, len(TAGS)), np.float32),
            np.zeros((len(TAGS), len(TAGS))),
        )
        # Spans are rare and start with BEGIN. Learning this prior would waste the largest AdaGrad steps.
        model.transitions[OUTSIDE] = 0, -4, -20
        return model.taught(list(batches) * epochs)

    def taught(self, batches: Iterable[TaggedSequences]) -> "ChainModel":
        """Return a copy trained with one AdaGrad step per batch on the L2-regularized log-likelihood."""
        parameters = self.weights.copy(), self.transitions.copy()
        model = ChainModel(*parameters)
        accumulators = [np.ones_like(param) for param in parameters]
        for batch in batches:
            slots, *gradients = model.gradient(batch)
            for param, accumulator, rows, gradient in zip(
                parameters, accumulators, (slots, TAGS), gradients
            ):
                gradient -= _PENALTY * param[rows]
                accumulator[rows] += gradient**2
                param[rows] += _LEARNING_RATE * gradient / np.sqrt(accumulator[rows])
        return model

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute the emission score for each token and tag."""
        return sum(self.weights.take(slots, axis=0) for slots in features).astype(float)

    def gradient(
        self, batch: TaggedSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active feature slots and the log-likelihood gradients for their weights and the transitions."""
        features, tags, offsets = batch
        marginals, expected = self._expectations(self.emissions(features), offsets)
        errors = np.eye(len(TAGS))[tags] - marginals
        slots, inverse = np.unique(features, return_inverse=True)
        weight_gradients = [
            np.bincount(inverse.ravel(), np.tile(error, len(features)))
            for error in errors.T
        ]
        padded_tags = np.insert(tags, np.unique(offsets), OUTSIDE)
        observed = np.bincount(
            padded_tags[:-1] * len(TAGS) + padded_tags[1:], minlength=expected.size
        )
        return (
            slots,
            np.column_stack(weight_gradients),
            observed.reshape(expected.shape) - expected,
        )

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for all sequences, running Viterbi only on candidate spans."""
        is_candidate = self._may_be_in_span(emissions)
        continues = np.append(False, is_candidate) & np.append(is_candidate, False)
        continues[offsets] = False
        first_tokens = np.flatnonzero(is_candidate & ~continues[:-1])
        last_tokens = np.flatnonzero(is_candidate & ~continues[1:])
        steps = _time_major_indices(first_tokens, last_tokens + 1)
        best_scores = []
        for tokens in steps:
            incoming_scores = (
                (best_scores[-1][: len(tokens), :, None] + self.transitions).max(axis=1)
                if best_scores
                else None
            )
            best_scores.append(
                emissions[tokens]
                + (
                    self.transitions[OUTSIDE]
                    if incoming_scores is None
                    else incoming_scores
                )
            )
        tags = np.full(len(emissions), OUTSIDE)
        next_tags = np.full(len(first_tokens), OUTSIDE)
        for tokens, scores in zip(reversed(steps), reversed(best_scores)):
            best_tags = (scores + self.transitions.T[next_tags[: len(tokens)]]).argmax(
                axis=1
            )
            tags[tokens] = next_tags[: len(tokens)] = best_tags
        return tags

    def _may_be_in_span(self, emissions: np.ndarray) -> np.ndarray:
        """Return a mask that is False where no run of span tags covering a token can score as high as all-OUTSIDE.

        This prunes almost all tokens, splitting long texts into short sequences without changing any tag.
        """
        transition_gains = (
            self.transitions.max(axis=0) - self.transitions[OUTSIDE, OUTSIDE]
        )
        gains = np.maximum(
            emissions[:, BEGIN] + transition_gains[BEGIN],
            emissions[:, INSIDE] + transition_gains[INSIDE],
        )
        prefix_sums = np.append(0, np.cumsum(gains - emissions[:, OUTSIDE]))
        max_run_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return max_run_gain + transition_gains[OUTSIDE] >= 0

    def _expectations(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to compute per-token tag marginals and expected transition counts."""
        steps = _time_major_indices(offsets[:-1], offsets[1:])
        potentials = np.exp(self.transitions)
        boundary_probs = np.eye(len(TAGS))[np.full(len(steps[0]), OUTSIDE)]
        forward = [boundary_probs]
        for tokens in steps:
            scores = emissions[tokens] - emissions[tokens].max(axis=1, keepdims=True)
            alpha = forward[-1][: len(tokens)] @ potentials * np.exp(scores)
            forward.append(alpha / alpha.sum(axis=1, keepdims=True))

        marginals = np.empty_like(emissions)
        expected = np.zeros_like(potentials)
        next_marginals = boundary_probs.copy()
        for tokens, alpha in zip(reversed([None, *steps]), reversed(forward)):
            smoothing_ratio = next_marginals[: len(alpha)] / (alpha @ potentials)
            expected += potentials * (alpha.T @ smoothing_ratio)
            if tokens is not None:
                marginals[tokens] = next_marginals[: len(tokens)] = alpha * (
                    smoothing_ratio @ potentials.T
                )
        return marginals, expected


def tags_to_spans(
    tags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last token index of each span. An INSIDE tag with no open span starts a new one."""
    continues = np.append(tags == INSIDE, False) & np.append(False, tags != OUTSIDE)
    continues[offsets] = False
    in_span = tags != OUTSIDE
    return np.flatnonzero(in_span & ~continues[:-1]), np.flatnonzero(
        in_span & ~continues[1:]
    )


def _time_major_indices(starts: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
    """Group token indices by time step, with sequences ordered by descending length."""
    order = np.argsort(starts - stops, kind="stable")
    starts, lengths = starts[order], (stops - starts)[order]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:batch_size] + step for step, batch_size in enumerate(batch_sizes)]
