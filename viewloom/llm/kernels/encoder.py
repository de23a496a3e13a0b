"""Tokenizer wrapper that caches token ids for each distinct word."""

import json
import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from viewloom.kernels.arrays import ArrowValues, to_numpy_array, lookup_indices
from viewloom.llm.kernels.batches import (
    unflatten_bytes,
    flatten_to_bytes,
    iter_chunks,
    lists,
    sizes_to_offsets,
)

_MEMO_BYTES = 2**26
_MAX_BYTES_PER_CALL = 2**15

# Character class flags for each byte. Non-ASCII UTF-8 whitespace starts with C2, E1, E2 or E3.
_LETTER, _SEPARATOR, _VISIBLE = 1, 2, 4
_BYTE_CLASSES = bytes(
    _LETTER * (byte < 128 and chr(byte).isalpha())
    + _SEPARATOR * (byte < 128 and not chr(byte).isalnum())
    + _VISIBLE * (byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3))
    for byte in range(256)
)

# Latin and Cyrillic words, which the byte-level pre-tokenizer does not split in any Unicode version.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ȟЀ-ҁ]+$"


class Encoder:
    """Caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the end of a run of letters or the boundary before a
    word's leading space. Texts are split at these boundaries, and the token ids of each piece are
    stored in a size-bounded cache. Splitting is skipped for other tokenizer types and for texts that
    contain an added token. Pieces known to be a single word go directly to the tokenizer's model.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._cuts_at_words = _is_plain_byte_level(config)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._symbols = _byte_symbols()
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: ArrowValues, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        ids, piece_indices, piece_offsets = self._look_up(texts)
        token_ids = ids.take(piece_indices)
        offsets = to_numpy_array(token_ids.offsets).astype(np.int64)[piece_offsets]
        return np.insert(
            to_numpy_array(token_ids.values), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def count(self, texts: ArrowValues) -> np.ndarray:
        """Count the tokens in each text."""
        ids, piece_indices, piece_offsets = self._look_up(texts)
        return np.diff(
            sizes_to_offsets(
                to_numpy_array(pc.list_value_length(ids))[to_numpy_array(piece_indices)]
            )[piece_offsets]
        )

    def _look_up(self, texts: ArrowValues) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return token ids per distinct piece, each piece's dictionary index, and per-text piece offsets."""
        data, offsets = flatten_to_bytes(texts)
        split_points = self._cuts(texts, data, offsets)
        pieces = unflatten_bytes(data, split_points).dictionary_encode()
        return (
            self._recall(pieces.dictionary),
            pieces.indices,
            np.searchsorted(split_points, offsets),
        )

    def _cuts(
        self, texts: ArrowValues, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_at_words:
            byte_classes = np.frombuffer(
                data.tobytes().translate(_BYTE_CLASSES), np.uint8
            )
            is_boundary[1:-1] = (byte_classes[:-1] & _LETTER > 0) & (
                byte_classes[1:] & _SEPARATOR > 0
            )
            is_boundary[:-2] |= (data[:-1] == ord(" ")) & (
                byte_classes[1:] & _VISIBLE > 0
            )
            for text_index in np.flatnonzero(self._spell_added_tokens(texts)):
                is_boundary[offsets[text_index] : offsets[text_index + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, distinct: pa.Array) -> pa.Array:
        input_indices = lookup_indices(self._pieces, distinct)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        uncached_pieces = distinct.take(misses)
        chunks = iter_chunks(
            [pa.record_batch({"text": uncached_pieces})], _MAX_BYTES_PER_CALL
        )
        ids = pa.concat_arrays(
            [self._ids, *(self._tokenize(chunk["text"]) for chunk in chunks)]
        )
        self._pieces, self._ids = pa.concat_arrays([self._pieces, uncached_pieces]), ids
        requested_ids = ids.take(cache_indices)
        if self._pieces.nbytes + ids.nbytes > _MEMO_BYTES:
            self._pieces, self._ids = distinct, requested_ids
        return requested_ids

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        texts = pieces.cast(pa.large_string())
        tokenize_word = self._tokenizer.model.tokenize
        is_word = to_numpy_array(
            pc.match_substring_regex(texts, _SINGLE_WORD_PATTERN)
        ) & ~self._spell_added_tokens(texts)
        is_word &= self._cuts_at_words
        fallback_texts = texts.filter(~is_word).to_pylist()
        encoded = iter(
            self._tokenizer.encode_batch_fast(fallback_texts, add_special_tokens=False)
        )
        ids = [
            (
                [
                    token.id
                    for token in tokenize_word(
                        piece.decode("latin-1").translate(self._symbols)
                    )
                ]
                if is_single_word
                else next(encoded).ids
            )
            for piece, is_single_word in zip(to_numpy_array(pieces), is_word.tolist())
        ]
        return lists(
            sizes_to_offsets(list(map(len, ids))),
            np.fromiter(chain.from_iterable(ids), np.int32),
        )

    def _spell_added_tokens(self, texts: ArrowValues) -> np.ndarray:
        has_added_token = np.zeros(len(texts), bool)
        for token in self._added_tokens:
            has_added_token |= to_numpy_array(pc.match_substring(texts, token))
        return has_added_token

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _byte_symbols() -> list[str]:
    """Build the byte-to-Unicode table: printable bytes map to themselves, others to the next unused symbol."""
    alphabet = sorted(ByteLevel.alphabet())
    unused_symbols = (symbol for symbol in alphabet if ord(symbol) > 255)
    return [
        chr(byte) if chr(byte) in alphabet else next(unused_symbols)
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
    )
