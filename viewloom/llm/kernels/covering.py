"""SimHash fingerprints, and a covering code over 64-bit words whose codewords serve as anchors.

The code is the Hamming code on bits 1 to 63, with bit 0 unconstrained: a word is an anchor if the
positions of its set bits XOR to zero. Otherwise that XOR, the syndrome, identifies the bit to flip to
get the word's nearest (home) anchor. The covering radius is therefore 1, and 64 words map to each anchor.

If the bits are split into r + 1 groups, any anchor within Hamming distance r of a word matches it in
at least one group. A word's hundreds of nearby anchors therefore fall into r + 1 *shards*, each
containing all anchors that share a value in one group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

from viewloom.kernels.arrays import iter_row_slices
from viewloom.llm.kernels.batches import expand_group_indices

COVERING_RADIUS = 1
PARITY_CHECKS = [
    sum(1 << bit for bit in range(64) if bit >> check & 1) for check in range(6)
]

_SEED = 42
_SHINGLES_PER_CHUNK = 2**15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the text's SimHash: a bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes(), "little"
    )


def syndromes(words: np.ndarray) -> np.ndarray:
    parities = [np.bitwise_count(words & np.uint64(mask)) & 1 for mask in PARITY_CHECKS]
    return sum(parity << check for check, parity in enumerate(parities))


def home_anchors(words: np.ndarray) -> np.ndarray:
    syndrome = syndromes(words)
    return words ^ ((syndrome > 0).astype(np.uint64) << syndrome)


@dataclass(frozen=True)
class Route:
    """A sharding scheme that partitions anchors by the bits selected by ``mask``.

    A word probes the anchors that match it on the masked bits and differ from it in each of the
    earlier bit groups in ``passed``. Each (word, anchor) pair therefore belongs to exactly one route.
    """

    mask: int = 0
    passed: tuple[int, ...] = ()

    def refined(self, radius: int) -> list["Route"]:
        """Split into routes with smaller shards that together cover the same anchors within ``radius`` bits."""
        free_bits = [1 << bit for bit in range(64) if not self.mask >> bit & 1]
        groups = [sum(free_bits[i :: radius + 1]) for i in range(radius + 1)]
        return [
            Route(self.mask | group, (*self.passed, *groups[:i]))
            for i, group in enumerate(groups)
        ]

    def flips(self, radius: int) -> np.ndarray:
        """Return all XOR masks of up to ``radius`` bits that can map a word to an anchor on this route."""
        free_bits = np.array(
            [1 << bit for bit in range(64) if not self.mask >> bit & 1], np.uint64
        )
        by_weight = [np.zeros(1, np.uint64)]
        for _ in range(radius):
            by_weight.append(
                (by_weight[-1][:, None] | free_bits)[by_weight[-1][:, None] < free_bits]
            )
        flip_masks = np.concatenate(by_weight)
        return flip_masks[
            (flip_masks[:, None] & np.array(self.passed, np.uint64)).all(axis=1)
        ]


def probe_anchors(
    words: np.ndarray, flip_masks: np.ndarray, target_anchors: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Probe ``target_anchors`` by applying the flip masks to each word. Yield matching word and target indices."""
    order = np.argsort(target_anchors)
    slot_bits = len(target_anchors).bit_length() + 6
    target_anchors, occupied = target_anchors[order], np.zeros(2**slot_bits, bool)
    occupied[_slots(target_anchors, slot_bits)] = True
    # XORing a word with a mask gives an anchor when both have the same syndrome.
    word_syndromes = syndromes(words)
    mask_syndromes = syndromes(flip_masks)
    for syndrome in np.unique(word_syndromes):
        word_indices = np.flatnonzero(word_syndromes == syndrome)
        matching_masks = flip_masks[mask_syndromes == syndrome]
        for row_slice in iter_row_slices(len(word_indices), 16 * len(matching_masks)):
            anchors = words[word_indices[row_slice], None] ^ matching_masks
            row, column = np.nonzero(occupied[_slots(anchors, slot_bits)])
            starts, stops = (
                np.searchsorted(target_anchors, anchors[row, column], side)
                for side in ("left", "right")
            )
            probe_indices, match_offsets = expand_group_indices(stops - starts)
            yield word_indices[row_slice][row[probe_indices]], order[
                starts[probe_indices] + match_offsets
            ]


def _slots(anchors: np.ndarray, slot_bits: int) -> np.ndarray:
    hashes = (anchors ^ anchors >> np.uint64(32)) * _ODD_MULTIPLIER
    return (hashes >> np.uint64(64 - slot_bits)).view(np.int64)
