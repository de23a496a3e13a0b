"""Tokenization and feature extraction for the secret-detection tagger.

A token is a run of ASCII letters and digits, a run of non-ASCII characters, or one punctuation mark.
A *string* is a run of tokens with no whitespace, quote, bracket or other separator between them,
such as ``ab_12.c``.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits

import numpy as np

from viewloom.kernels.arrays import ArrowValues
from viewloom.llm.kernels.batches import flatten_to_bytes, sizes_to_offsets
from viewloom.llm.kernels.crf import SLOT_BITS

LOWER, UPPER, DIGIT, NOT_HEX, FOREIGN, CONNECTOR, SYMBOL, SEPARATOR = (
    1 << bit for bit in range(8)
)
_ALPHANUMERIC = LOWER | UPPER | DIGIT

_LENGTH_BIN_EDGES = [2, 3, 5, 8, 12, 16, 20, 24, 32, 41, 65]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_char_class_table() -> np.ndarray:
    classes = np.full(256, SEPARATOR, np.uint8)
    classes[: ord(" ") + 1], classes[128:] = 0, FOREIGN
    alphabets = {LOWER: ascii_lowercase, UPPER: ascii_uppercase, DIGIT: digits}
    for char_class, characters in (
        alphabets | {CONNECTOR: "+/_.-", SYMBOL: "!#$%*~^"}
    ).items():
        for character in characters:
            classes[ord(character)] = char_class | NOT_HEX * (
                character.isalpha() and character not in hexdigits
            )
    return classes


_CHAR_CLASSES = _build_char_class_table()
_LENGTH_CLASSES = np.searchsorted(
    _LENGTH_BIN_EDGES, np.arange(_LENGTH_BIN_EDGES[-1] + 1), side="right"
)


class TokenBatch:
    """Flattened tokens of a batch of texts, with byte ``starts`` and ``stops`` and per-text ``offsets``."""

    def __init__(self, texts: ArrowValues):
        self._data, self._bounds = flatten_to_bytes(texts)
        self._kinds = _CHAR_CLASSES[self._data]
        script = (self._kinds & FOREIGN) | (self._kinds & _ALPHANUMERIC > 0)
        self._joined = np.zeros(len(self._data) + 1, bool)
        self._joined[1:-1] = script[1:] & script[:-1]
        self._joined[self._bounds] = False
        self.starts = np.flatnonzero((self._kinds > 0) & ~self._joined[:-1])
        self.stops = np.flatnonzero((self._kinds > 0) & ~self._joined[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self._bounds)

    def located(
        self, first_token: np.ndarray, last_token: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token span's text index and its start and end offsets in code points."""
        text_idx = np.searchsorted(self.offsets, first_token, side="right") - 1
        positions = np.array(
            [self._bounds[text_idx], self.starts[first_token], self.stops[last_token]]
        )
        if len(text_idx):
            positions -= np.searchsorted(
                np.flatnonzero(self._data >> 6 == 0b10), positions
            )
        return text_idx, positions[1] - positions[0], positions[2] - positions[0]

    def features(self) -> Iterator[np.ndarray]:
        """Yield every token's hash slot for each feature template. Features never cross text boundaries."""
        for template_id, components in enumerate(self._templates(), start=1):
            hashes = np.full(len(self.starts), template_id << 40, np.uint64)
            for component in components:
                hashes += component.astype(np.uint64)
                hashes *= _HASH_MULTIPLIER
            yield (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def _templates(self) -> Iterator[tuple[np.ndarray, ...]]:
        lengths = self.stops - self.starts
        classes = np.bitwise_or.reduceat(self._kinds, self.starts)
        is_transition = self._joined[:-1] & (
            np.diff(self._kinds & _ALPHANUMERIC, prepend=np.uint8(0)) != 0
        )
        n_transitions = np.add.reduceat(is_transition, self.starts, dtype=np.int32)
        is_word = classes & (_ALPHANUMERIC | FOREIGN) > 0
        punct = np.where(is_word, 1, self._data[self.starts])
        shape = np.where(
            is_word, _encode_token_shapes(classes, lengths, n_transitions) << 8, punct
        )
        gap = self._gaps()
        gap_after = self._neighbour(gap, 1, beyond=2)

        is_separator = classes == SEPARATOR
        starts_string = (gap > 0) | is_separator | self._neighbour(is_separator, -1)
        first, string_idx = np.flatnonzero(starts_string), np.cumsum(starts_string) - 1
        position_flags = (
            starts_string
            + 2 * self._neighbour(starts_string, 1, beyond=True)
            + 4 * is_word
        )
        string_classes = np.bitwise_or.reduceat(classes, first)
        totals = np.add.reduceat(lengths, first), np.add.reduceat(n_transitions, first)
        string_shape = _encode_token_shapes(string_classes, *totals)[string_idx]
        string_classes = string_classes[string_idx]
        coarse_shape, first = string_shape >> 8, first[string_idx]

        # Shape features: the token, its string and its two neighbours.
        yield position_flags,
        yield shape, starts_string
        yield string_shape, position_flags
        yield string_classes, starts_string
        yield coarse_shape, starts_string
        yield self._neighbour(shape, -1), gap, is_word
        yield self._neighbour(punct, 1), gap_after, punct
        yield self._neighbour(coarse_shape, -1), gap, punct
        yield self._neighbour(punct, -1)[first], self._neighbour(punct, -2)[first], gap[
            first
        ], starts_string, is_word

        # Lexical features: the token, its string's first token, the two words before the string and the next word.
        prefix = self._letters(self.starts, lengths, 4)
        suffix = self._letters(self.stops, lengths, -3)
        word_tokens = np.flatnonzero(is_word)
        words_before = np.cumsum(is_word) - is_word
        yield prefix, suffix, np.minimum(lengths, 16)
        yield prefix[first], position_flags
        for affix in (prefix, suffix):
            prev_word, second_prev_word = (
                self._word(affix, word_tokens, words_before[first] - lag)
                for lag in (1, 2)
            )
            yield prev_word, starts_string, is_separator
            yield prev_word, second_prev_word, starts_string, is_separator
        yield self._word(prefix, word_tokens, words_before + is_word), gap_after

        yield self._file_kinds(punct, gap), coarse_shape, starts_string

    def _gaps(self) -> np.ndarray:
        """Classify the gap before each token: 0 for none, 1 for whitespace, 2 for a new line or text."""
        gap = np.append(self.starts > self._neighbour(self.stops, -1), False).astype(
            np.uint8
        )
        gap[np.searchsorted(self.starts, np.flatnonzero(self._data == ord("\n")))] = (
            gap[self.offsets]
        ) = 2
        return gap[:-1]

    def _file_kinds(self, punct: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """Flag whether each token's text resembles code (punctuation) or config (assignments, short lines)."""
        n_tokens = np.diff(self.offsets)
        masks = punct > 1, (punct == ord("=")) | (punct == ord(":")), gap == 2
        n_punct, n_assignments, n_lines = (
            np.diff(sizes_to_offsets(mask)[self.offsets]) for mask in masks
        )
        file_type = (
            (3 * n_punct > n_tokens)
            + 2 * (20 * n_assignments > n_tokens)
            + 4 * (15 * n_lines > n_tokens)
        )
        return file_type.repeat(n_tokens)

    def _letters(
        self, boundaries: np.ndarray, lengths: np.ndarray, n: int
    ) -> np.ndarray:
        """Pack up to ``abs(n)`` case-folded token bytes after each boundary, or before it if ``n`` is negative."""
        padded = np.append(self._data | np.uint8(0x20), np.zeros(8, np.uint8))
        uint64_windows = np.ndarray(len(self._data) + 1, "<u8", padded, strides=(1,))
        n_bytes = np.minimum(lengths, abs(n))
        return uint64_windows[boundaries - n_bytes * (n < 0)] & (
            (1 << 8 * n_bytes) - 1
        ).astype(np.uint64)

    def _word(
        self, values: np.ndarray, word_tokens: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Look up the value of word ``word_idx`` for each token, or 0 if it is outside the token's text."""
        token = np.append(word_tokens, [-1, -1])[word_idx]
        n_tokens = np.diff(self.offsets)
        within_text = (token >= self.offsets[:-1].repeat(n_tokens)) & (
            token < self.offsets[1:].repeat(n_tokens)
        )
        return values[token] * within_text

    def _neighbour(self, values: np.ndarray, step: int, beyond: int = 0) -> np.ndarray:
        """Return the value ``step`` tokens ahead, or ``beyond`` if that falls outside the text."""
        shifted = np.roll(values, -step)
        boundary_idx = (
            self.offsets[:, None] + np.arange(min(-step, 0), max(-step, 0))
        ).ravel()
        shifted[boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(values))]] = (
            beyond
        )
        return shifted


def _encode_token_shapes(
    classes: np.ndarray, lengths: np.ndarray, n_transitions: np.ndarray
) -> np.ndarray:
    """Pack the character classes into the low byte, with the binned length and class transition rate above."""
    length_class = _LENGTH_CLASSES[np.minimum(lengths, _LENGTH_BIN_EDGES[-1])]
    return (
        length_class * 4 + np.minimum(7 * n_transitions // lengths, 3)
    ) << 8 | classes
