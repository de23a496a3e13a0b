"""Wu-Manber multi-pattern search over word sequences, treating each word as one symbol."""

import numpy as np
import pyarrow as pa

from viewloom.kernels.arrays import (
    ArrowValues,
    to_numpy_array,
    lookup_indices,
    to_contiguous_array,
)
from viewloom.llm.kernels.batches import lists, expand_group_indices, tokenize_words

_BLOCK_WORDS = 2
_LANE_WORDS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A shift table has at least eight slots per pattern, and at least this many index bits.
_MIN_SLOT_BITS = 18


class PatternTable:
    """Shift table and suffix buckets for the n-grams of ``length`` words that begin at ``starts``.

    The n-grams overlap, so each pattern is stored as an offset into ``words``. Identical n-grams are
    deduplicated into one pattern that lists all their ``owners``.
    """

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int
    ):
        self.length = length
        self._words = words
        self._block = min(_BLOCK_WORDS, length)
        self._slot_bits = max(len(starts).bit_length() + 3, _MIN_SLOT_BITS)
        max_shift = length - self._block + 1
        self._shift = np.full(
            2**self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shift[self._slots(words, starts + (length - shift))] = shift
        keys = self._bucket_keys(words, starts)
        bucket_order = np.argsort(keys, kind="stable")
        keys = keys[bucket_order]
        starts = starts[bucket_order]
        owners = owners[bucket_order]
        is_first = np.ones(len(keys), bool)
        same_key_idx = np.flatnonzero(keys[1:] == keys[:-1])
        is_first[same_key_idx + 1] = ~self._equal(
            words, starts[same_key_idx], starts[same_key_idx + 1]
        )
        is_new_owner = is_first | np.append(True, owners[1:] != owners[:-1])
        self._keys = keys[is_first]
        self._starts = starts[is_first]
        self._owners = owners[is_new_owner]
        self._first_owner = np.flatnonzero(
            np.append(is_first[is_new_owner], True)
        ).astype(np.int32)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        starts = self._stops(words) - self.length
        keys = self._bucket_keys(words, starts)
        bucket_start, bucket_end = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        candidate_idx, positions = expand_group_indices(bucket_end - bucket_start)
        starts = starts[candidate_idx]
        pattern_idx = bucket_start[candidate_idx] + positions
        is_match = self._equal(words, starts, self._starts[pattern_idx])
        return starts[is_match], pattern_idx[is_match]

    def owners_of(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode patterns to one entry per owner, returning the indices into ``patterns`` and the owners."""
        match_idx, positions = expand_group_indices(
            self._first_owner[patterns + 1] - self._first_owner[patterns]
        )
        return (
            match_idx,
            self._owners[self._first_owner[patterns[match_idx]] + positions],
        )

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Find candidate match end positions. One cursor per lane of the text skips all other positions."""
        cursors = np.arange(self.length, len(words) + 1, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(words) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shift = self._shift[self._slots(words, cursors)]
            candidate_ends.append(cursors[shift == 0])
            cursors = cursors + np.maximum(shift, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends)

    def _equal(
        self, words: np.ndarray, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        is_match = np.ones(len(starts), bool)
        for offset in range(self.length):
            is_match &= words[starts + offset] == self._words[pattern_starts + offset]
        return is_match

    def _slots(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = _hash_ngrams(words, ends - self._block, self._block)
        return (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build sort keys from the last block's bucket (high bits) and the prefix hash (low bits)."""
        prefix_hash = (
            _hash_ngrams(words, starts, self.length - self._block) >> np.uint64(32)
        ).view(np.int64)
        return self._slots(words, starts + self.length) << 32 | prefix_hash


class BenchmarkIndex:
    """Index of the word windows in benchmark items, with one pattern table per window length.

    A table's maximum shift is limited by its pattern length, so short items get separate tables.
    """

    def __init__(self, item_ids: ArrowValues, texts: ArrowValues, window: int):
        self._item_ids = to_contiguous_array(item_ids)
        words, offsets = tokenize_words(texts)
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        codes = to_numpy_array(encoded.indices)
        word_counts = np.diff(offsets)
        lengths = np.minimum(word_counts, window)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = (lengths == length) * (word_counts - length + 1)
            item_idx, positions = (
                indices.astype(np.int32) for indices in expand_group_indices(n_windows)
            )
            self._tables.append(
                PatternTable(
                    codes,
                    offsets.astype(np.int32)[item_idx] + positions,
                    item_idx,
                    length,
                )
            )

    def scan(self, texts: ArrowValues) -> dict[str, pa.Array]:
        """Return each text's ``n_words``, matched word positions (``hit_words``) and matched ``item_ids``."""
        words, offsets = tokenize_words(texts)
        codes = lookup_indices(words, self._vocabulary)
        is_hit = np.zeros(len(codes), bool)
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for table in self._tables:
            start, pattern_idx = table.search(codes)
            text_idx = np.searchsorted(offsets, start, side="right") - 1
            within_text = start + table.length <= offsets[text_idx + 1]
            is_hit[start[within_text, None] + np.arange(table.length)] = True
            text_idx, pattern_idx = _distinct_pairs(
                text_idx[within_text], pattern_idx[within_text]
            )
            match_idx, item_idx = table.owners_of(pattern_idx)
            text_item_pairs.append(np.stack([text_idx[match_idx], item_idx]))
        text_idx, item_idx = _distinct_pairs(*np.hstack(text_item_pairs))
        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, offsets)
        return {
            "n_words": pa.array(np.diff(offsets)),
            "hit_words": lists(
                hit_offsets,
                (hits - offsets[:-1].repeat(np.diff(hit_offsets))).astype(np.int32),
            ),
            "item_ids": lists(
                np.searchsorted(text_idx, np.arange(len(offsets))),
                self._item_ids.take(item_idx),
            ),
        }


def _hash_ngrams(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes += words[starts + offset].astype(np.uint64)
        hashes *= _HASH_MULTIPLIER
    return hashes


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 2**32)
