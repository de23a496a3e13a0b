"""Node statistics for the trie shard spanned by a range of sorted paths, using balanced parentheses.

A path is the concatenated digests of its steps, and its first step is the root of its tree. Only the
nodes on a shard's first and last path, its *spine*, can also occur in other shards.
"""

import numpy as np
import pyarrow as pa

from viewloom.kernels.arrays import to_numpy_array
from viewloom.llm.kernels.batches import (
    flatten_to_bytes,
    lists,
    expand_group_indices,
    sizes_to_offsets,
)
from viewloom.llm.kernels.parentheses import BalancedParentheses

DIGEST_BYTES = 16

SHARD_NODE_SCHEMA = (
    "conv_id long, parent_conv_id long, band long, level long, n_convs long, n_children long, "
    "n_leaves long, n_tokens long, saved_tokens long, is_leaf boolean, spine binary, "
    "parent_spine binary, ended_ids array<long>"
)


def shard_nodes(paths: pa.RecordBatch) -> pa.RecordBatch:
    """Build the trie nodes for rows sorted by ``path`` and ``conv_id``.

    Each row has per-step ``n_tokens``, a flag for whether its conversation ``ends`` with the path, and
    the ``children``, additional ``branches`` and ``savings`` of the subtree below its last step.

    Spine nodes are keyed by their path. To avoid double counting across shards, they are not yet
    counted as children or leaves, and their one stored copy is not yet subtracted from the savings.
    """
    data, offsets = flatten_to_bytes(paths["path"])
    lengths = np.diff(offsets) // DIGEST_BYTES
    row, level = expand_group_indices(lengths)
    lcp = _common_prefix_lengths(data.view(f"V{DIGEST_BYTES}"), lengths, row, level)
    is_new = level >= lcp[row]
    row, level, n_tokens = (
        row[is_new],
        level[is_new],
        to_numpy_array(paths["n_tokens"].flatten())[is_new],
    )

    is_open = _encode_balanced_parentheses(lengths, lcp)
    tree = BalancedParentheses(is_open)
    open_pos = np.flatnonzero(is_open)
    close_pos = tree.find_close(open_pos)
    node = tree.rank(open_pos)
    subtree_end = tree.rank(close_pos)
    node_by_close_pos = np.zeros(len(is_open), np.int64)
    node_by_close_pos[close_pos] = node
    parent, is_root = node.copy(), level == 0
    parent[~is_root] = node_by_close_pos[tree.find_close(close_pos[~is_root])]

    # Each path ends at the most recently opened node, so a subtree covers a contiguous range of rows.
    last_node = np.cumsum(lengths - lcp) - 1
    rows_end = np.searchsorted(last_node, subtree_end)
    on_spine = (row == 0) | (rows_end == len(paths))

    def sum_subtree_nodes(values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[subtree_end] - prefix_sums[node]

    def sum_subtree_rows(column: str) -> np.ndarray:
        prefix_sums = sizes_to_offsets(to_numpy_array(paths[column]))
        return prefix_sums[rows_end] - prefix_sums[row]

    conv_ids = to_numpy_array(paths["conv_id"])
    ends = to_numpy_array(paths["ends"])
    min_conv_id = np.minimum.reduceat(
        np.append(conv_ids, 0), np.column_stack([row, rows_end]).ravel()
    )[::2]
    n_convs = rows_end - row
    is_leaf = close_pos == open_pos + 1
    n_children = np.bincount(parent[~is_root & ~on_spine], minlength=len(node))
    n_leaves = (
        tree.leaf_rank(close_pos)
        - tree.leaf_rank(open_pos)
        - sum_subtree_nodes(is_leaf & on_spine)
    )
    spine = _build_node_paths(data, offsets[row], level, on_spine)
    return pa.record_batch(
        {
            "conv_id": min_conv_id,
            "parent_conv_id": pa.array(min_conv_id[parent], mask=is_root),
            "band": paths["band"].take(row),
            "level": level,
            "n_convs": n_convs,
            "n_children": n_children + is_leaf * sum_subtree_rows("children"),
            "n_leaves": n_leaves + sum_subtree_rows("branches"),
            "n_tokens": n_tokens,
            "saved_tokens": sum_subtree_nodes((n_convs - ~on_spine) * n_tokens)
            + sum_subtree_rows("savings"),
            "is_leaf": is_leaf,
            "spine": spine,
            "parent_spine": spine.take(pa.array(parent, mask=is_root)),
            "ended_ids": lists(
                sizes_to_offsets(np.bincount(last_node[ends], minlength=len(node))),
                conv_ids[ends],
            ),
        }
    )


def _common_prefix_lengths(
    steps: np.ndarray, lengths: np.ndarray, row: np.ndarray, level: np.ndarray
) -> np.ndarray:
    """Return the length, in steps, of each path's longest common prefix (LCP) with the previous path."""
    prev_lengths = np.append(0, lengths[:-1])[row]
    is_match = (level < prev_lengths) & (
        steps == steps[np.arange(len(steps)) - prev_lengths]
    )
    return np.minimum.reduceat(
        np.where(is_match, lengths[row], level), sizes_to_offsets(lengths)[:-1]
    )


def _encode_balanced_parentheses(lengths: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Encode the trie: each path opens its new nodes and closes those not shared with the next path."""
    run_lengths = np.column_stack([lengths - lcp, lengths - np.append(lcp[1:], 0)])
    return np.tile([True, False], len(lengths)).repeat(run_lengths.ravel())


def _build_node_paths(
    data: np.ndarray, starts: np.ndarray, level: np.ndarray, is_selected: np.ndarray
) -> pa.Array:
    """Return the path of each selected node, and null for the others."""
    stops = starts + (level + 1) * DIGEST_BYTES
    node_paths = [
        data[start:stop].tobytes()
        for start, stop in zip(starts[is_selected], stops[is_selected])
    ]
    return pa.array(node_paths, pa.binary()).take(
        pa.array(np.cumsum(is_selected) - 1, mask=~is_selected)
    )
