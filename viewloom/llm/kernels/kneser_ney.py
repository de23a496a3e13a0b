"""Kernels for counting bigrams in labelled texts and scoring texts by their n-gram weights."""

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from viewloom.kernels.arrays import ArrowValues, to_numpy_array
from viewloom.llm.kernels.batches import (
    sizes_to_offsets,
    find_run_boundaries,
    tokenize_words,
)

BIGRAM_COUNTS_SCHEMA = (
    "key long, toxic boolean, count long, texts long, firsts long, contexts long"
)

# Words are hashed to this many bits, and a bigram key packs two hashes. Hash 0 marks the start of a text.
WORD_BITS = 28

# Weights are integer multiples of this unit, so their sums do not depend on order or partitioning.
WEIGHT_UNIT = 2.0**-24


def count_bigrams(texts: ArrowValues, toxic: bool) -> pa.RecordBatch:
    """Count the bigrams in texts of one class, returning each bigram's ``key`` and ``count``.

    The ``texts`` column is the document frequency, ``firsts`` counts the texts in which the bigram ends
    at the first occurrence of its second word, and ``contexts`` is a bitmap of hashed preceding words.
    """
    vocabulary, word_ids, previous_ids, offsets = _encode_words(texts)
    text_indices = np.arange(len(texts)).repeat(np.diff(offsets))
    is_first = np.zeros(len(word_ids), bool)
    is_first[np.unique(word_ids * len(texts) + text_indices, return_index=True)[1]] = (
        True
    )
    occurrences = (previous_ids * len(vocabulary) + word_ids) * len(
        texts
    ) + text_indices
    order = np.argsort(occurrences)
    starts = find_run_boundaries(occurrences[order] // len(texts))
    keys = vocabulary[previous_ids] << WORD_BITS | vocabulary[word_ids]
    contexts = 1 << vocabulary[_previous_words(previous_ids, offsets)] % 64
    return pa.record_batch(
        {
            "key": keys[order[starts[:-1]]],
            "toxic": np.full(len(starts) - 1, toxic),
            "count": np.diff(starts),
            "texts": np.diff(
                np.searchsorted(find_run_boundaries(occurrences[order]), starts)
            ),
            "firsts": np.diff(sizes_to_offsets(is_first[order])[starts]),
            "contexts": np.bitwise_or.reduceat(contexts[order], starts[:-1]),
        }
    )


class WeightTable:
    """Lookup table from ``key`` to ``weight``.

    Negative keys identify unigrams, keys whose second word is 0 identify histories, and the rest are bigrams.
    """

    def __init__(self, table: pa.Table):
        order = np.argsort(keys := to_numpy_array(table["key"]))
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._weights = np.append(to_numpy_array(table["weight"])[order], np.int32(0))

    def sums(self, texts: ArrowValues) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and the sum of its unigram, history and bigram weights."""
        vocabulary, word_ids, previous_ids, offsets = _encode_words(texts)
        history_keys = vocabulary << WORD_BITS
        weights = self._of(-vocabulary)[word_ids] + self._of(history_keys)[previous_ids]
        weights += self._of(history_keys[previous_ids] | vocabulary[word_ids])
        return np.diff(offsets), np.diff(sizes_to_offsets(weights)[offsets])

    def _of(self, keys: np.ndarray) -> np.ndarray:
        # Look up keys in sorted order for better CPU cache locality on large tables.
        order = np.argsort(keys)
        positions = np.empty(len(keys), np.int64)
        positions[order] = np.searchsorted(self._keys, keys[order])
        return np.where(
            self._keys[positions] == keys, self._weights[positions], np.int64(0)
        )


def _encode_words(texts: ArrowValues) -> tuple[np.ndarray, ...]:
    """Return the hashed vocabulary, the vocabulary indices of each word and its predecessor, and per-text offsets."""
    words, offsets = tokenize_words(texts)
    encoded = words.dictionary_encode()
    hashes = (
        np.fromiter(map(xxh32_intdigest, to_numpy_array(encoded.dictionary)), np.int64)
        % (2**WORD_BITS - 1)
        + 1
    )
    word_ids = to_numpy_array(encoded.indices).astype(np.int64) + 1
    return np.append(0, hashes), word_ids, _previous_words(word_ids, offsets), offsets


def _previous_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the id of each word's predecessor, or 0 at the start of a text."""
    previous_ids = np.append(0, word_ids)
    previous_ids[offsets] = 0
    return previous_ids[:-1]
