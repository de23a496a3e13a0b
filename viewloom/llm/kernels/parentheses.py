"""Balanced-parentheses encoding of a forest, indexed by a range min-max tree (Navarro and Sadakane, 2014).

A depth-first traversal emits an opening parenthesis on entering a node and a closing one on leaving it.
The *excess* at a position is the number of nodes still open after it. All operations are vectorized
over arrays of positions.
"""

import numpy as np

from viewloom.llm.kernels.batches import sizes_to_offsets

BLOCK_BITS = 64


class BalancedParentheses:
    def __init__(self, is_open: np.ndarray):
        """``is_open`` is true for each opening parenthesis and false for each closing one."""
        padded = np.append(
            is_open, np.ones(BLOCK_BITS - len(is_open) % BLOCK_BITS, bool)
        )
        self._opens = _RankBitVector(padded)
        self._leaves = _RankBitVector(padded & ~np.roll(padded, -1))
        excess = np.cumsum(np.where(padded, 1, -1)).reshape(-1, BLOCK_BITS)
        self._height = (len(excess) - 1).bit_length()
        self._lowest = _build_segment_tree(excess.min(axis=1), np.minimum, self._height)
        self._highest = _build_segment_tree(
            excess.max(axis=1), np.maximum, self._height
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening parentheses before each position. At a node's start, this is its preorder index."""
        return self._opens.rank(positions)

    def leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves (``()`` pairs) that start before each position."""
        return self._leaves.rank(positions)

    def excess(self, positions: np.ndarray) -> np.ndarray:
        return 2 * self.rank(positions + 1) - (positions + 1)

    def find_close(self, positions: np.ndarray) -> np.ndarray:
        """Find the closing parenthesis of the innermost node still open after each position.

        A node's opening position maps to its own close, and its closing position maps to its parent's.
        """
        target = self.excess(positions) - 1
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        close_positions = self._scan(blocks, bit_offsets + 1, target)
        unresolved = np.flatnonzero(close_positions < 0)
        close_positions[unresolved] = self._scan(
            self._next_block(blocks[unresolved], target[unresolved]),
            np.zeros_like(unresolved),
            target[unresolved],
        )
        return close_positions

    def _scan(
        self, blocks: np.ndarray, start_offsets: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Scan each block from its start offset and return the first position with the target excess, or -1."""
        deltas = 2 * self._opens.unpacked(blocks).view(np.int8) - 1
        relative_target = target - self.excess(blocks * BLOCK_BITS - 1)
        matches = (deltas.cumsum(axis=1, dtype=np.int8) == relative_target[:, None]) & (
            np.arange(BLOCK_BITS) >= start_offsets[:, None]
        )
        return np.where(
            matches.any(axis=1), blocks * BLOCK_BITS + matches.argmax(axis=1), -1
        )

    def _next_block(self, blocks: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Find the next block whose excess range contains the target by ascending, then descending, the tree."""

        def contains_target(nodes: np.ndarray) -> np.ndarray:
            return (self._lowest[nodes] <= target) & (target <= self._highest[nodes])

        node = blocks + 2**self._height
        ascending = np.ones(len(blocks), bool)
        for _ in range(self._height):
            sibling_matches = ascending & (node % 2 == 0) & contains_target(node | 1)
            ascending &= ~sibling_matches
            node = np.where(ascending, node // 2, node + sibling_matches)
        for _ in range(self._height):
            is_internal = node < 2**self._height
            node = np.where(is_internal, 2 * node, node)
            node += is_internal & ~contains_target(node)
        return node - 2**self._height


class _RankBitVector:
    """Bit vector packed into one word per block, with prefix popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(bits, bitorder="little").view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        prefix_mask = (np.uint64(1) << bit_offsets.astype(np.uint64)) - np.uint64(1)
        return self._before[blocks] + np.bitwise_count(
            self._words[blocks] & prefix_mask
        )

    def unpacked(self, blocks: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            self._words[blocks].view(np.uint8), bitorder="little"
        ).reshape(-1, BLOCK_BITS)


def _build_segment_tree(
    values: np.ndarray, combine: np.ufunc, height: int
) -> np.ndarray:
    """Build an array-backed segment tree with the root at index 1 and the children of n at 2n and 2n + 1."""
    levels = [np.pad(values, (0, 2**height - len(values)), "edge")]
    while len(levels[0]) > 1:
        levels.insert(0, combine(levels[0][::2], levels[0][1::2]))
    return np.concatenate([[0], *levels])
