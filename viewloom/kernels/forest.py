"""Batch inference for a binary random forest classifier, one tree at a time."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from viewloom.kernels.arrays import as_matrix, to_numpy_array


def flatten_forest(nodes: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the root indices and each node's feature, threshold, child indices and class probabilities.

    Input node ids are zero-based within each tree. In the output, a leaf's children point to itself.
    """
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    local_ids = to_numpy_array(nodes["node"])[:, None]
    global_ids = np.arange(len(nodes))[:, None]
    children = np.column_stack(
        [to_numpy_array(nodes["left"]), to_numpy_array(nodes["right"])]
    )
    weights = as_matrix(nodes["weights"])
    totals = weights.sum(axis=1, keepdims=True)
    return (
        np.flatnonzero(local_ids == 0),
        np.maximum(to_numpy_array(nodes["feature"]), 0).astype(np.intp),
        to_numpy_array(nodes["threshold"]),
        np.where(children < 0, global_ids, global_ids - local_ids + children).ravel(),
        weights / np.where(totals > 0, totals, 1),
    )


def class_probabilities_at_depth(
    forest: tuple[np.ndarray, ...], depth: int
) -> np.ndarray:
    """Return each node's class probabilities with the trees truncated at ``depth``.

    As in Spark ML, a subtree whose leaves all predict the same class is pruned to a single leaf.
    """
    nodes, _, _, children, class_probs = forest
    children = children.reshape(-1, 2)
    class_probs = class_probs.copy()
    levels = []
    for _ in range(depth):
        levels.append(nodes[children[nodes, 0] != nodes])
        nodes = children[levels[-1]].ravel()
    predictions = class_probs.argmax(axis=1)
    for parents in reversed(levels):
        left, right = predictions[children[parents]].T
        predictions[parents] = np.where(left == right, left, -1)
    for parents in levels:
        pruned = parents[predictions[parents] >= 0]
        class_probs[children[pruned]] = class_probs[pruned, None]
    return class_probs


def probabilities(
    points: np.ndarray, forest: tuple[np.ndarray, ...], depth: int
) -> np.ndarray:
    """Return the positive-class probability for each point."""
    return probabilities_by_depth(points, forest, {depth: forest[-1]})[0]


def probabilities_by_depth(
    points: np.ndarray,
    forest: tuple[np.ndarray, ...],
    class_probs: Mapping[int, np.ndarray],
) -> list[np.ndarray]:
    """Compute :func:`probabilities` at several depths, traversing each tree only once.

    ``class_probs`` maps each depth to its per-node class probabilities.
    """
    roots, features, thresholds, children, _ = forest
    values = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    votes = {depth: np.zeros((len(points), 2)) for depth in class_probs}
    for root in roots:
        node = np.full(len(points), root)
        for depth in range(max(class_probs) + 1):
            if depth:
                goes_right = values.take(
                    row_offsets + features.take(node)
                ) > thresholds.take(node)
                node = children.take(2 * node + goes_right)
            if depth in class_probs:
                votes[depth] += class_probs[depth].take(node, axis=0)
    return [
        class_votes[:, 1] / class_votes.sum(axis=1) for class_votes in votes.values()
    ]
