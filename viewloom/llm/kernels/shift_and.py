"""Multi-pattern glob matching with a Shift-And automaton that spans several machine words."""

import re
from collections.abc import Sequence

import numpy as np

from viewloom.kernels.arrays import ArrowValues, iter_row_slices
from viewloom.llm.kernels.batches import flatten_to_bytes

_BYTE_VALUES = np.arange(256)
_NOT_SLASH = _BYTE_VALUES != ord("/")
_IS_UTF8_CONTINUATION = _BYTE_VALUES >> 6 == 2
_ONE, _TOP_BIT = np.uint64(1), np.uint64(63)


class GlobAutomaton:
    """Finds the first glob in a list that matches an entire text.

    ``?`` matches one character and ``*`` any sequence of characters, both excluding ``/``. ``**``
    matches any sequence, and a backslash escapes the next character.

    Each glob has one start bit and one bit for each byte it must consume. For each input byte, an
    active bit advances if the ``_enter`` mask allows it, and stays active if a wildcard gave it a
    self-loop in ``_stay``. No transition leads into a start bit, so the globs can share one bit
    vector without interfering with each other.
    """

    def __init__(self, globs: Sequence[str]):
        tokenized_globs = [
            re.findall(rb"\*+|\\.|.", glob.encode(), re.DOTALL) for glob in globs
        ]
        n_words = sum(len(symbols) + 1 for symbols in tokenized_globs) // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, n_words), np.uint64)
        self._start, self._accept = np.zeros((2, n_words), np.uint64)
        last_bits, bit = [], 0
        for symbols in tokenized_globs:
            _set_mask_bit(self._start, bit)
            for symbol in symbols:
                bit = self._add(symbol, bit)
            _set_mask_bit(self._accept, bit)
            last_bits.append(bit)
            bit += 1
        self._last_bits = np.array(last_bits)

    def first_match(self, texts: ArrowValues) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        data, offsets = flatten_to_bytes(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.full(len(lengths), -1)
        for chunk in iter_row_slices(len(lengths), len(self._start)):
            rows = longest_first[chunk]
            accepted = self._run(data, offsets[rows], lengths[rows]) & self._accept
            word_idx = (accepted > 0).argmax(axis=1)
            bits = accepted[np.arange(len(rows)), word_idx]
            lowest_set_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - _ONE))
            matches[rows] = np.where(
                bits > 0, np.searchsorted(self._last_bits, lowest_set_bit), -1
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Advance all texts one byte per step and return their final states.

        The texts must be sorted by descending length.
        """
        states = np.tile(self._start, (len(starts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for position, n_active in enumerate(active_counts):
            state = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = state << _ONE
            shifted[:, 1:] |= state[:, :-1] >> _TOP_BIT
            states[:n_active] = shifted & self._enter[byte] | state & self._stay[byte]
        return states

    def _add(self, symbol: bytes, bit: int) -> int:
        """Append a symbol to the glob that currently ends at ``bit`` and return its new last bit."""
        if symbol.startswith(b"*"):
            _set_mask_bit(
                self._stay, bit, _NOT_SLASH if symbol == b"*" else _BYTE_VALUES
            )
            return bit
        if symbol == b"?":
            _set_mask_bit(self._enter, bit + 1, _NOT_SLASH & ~_IS_UTF8_CONTINUATION)
            _set_mask_bit(self._stay, bit + 1, _IS_UTF8_CONTINUATION)
        else:
            _set_mask_bit(self._enter, bit + 1, symbol[-1])
        return bit + 1


def _set_mask_bit(masks: np.ndarray, bit: int, byte_selector=...) -> None:
    masks[byte_selector, bit // 64] |= np.uint64(1 << bit % 64)
