"""Cover tree for finding vectors whose inner product with an anchor falls in a score window.

Each vector is augmented with one component that raises its norm to the maximum norm, and anchors are
augmented with 0. This preserves inner products but places all points on a sphere, where the product
depends only on the angle. The angle to a node's centre, plus or minus its angular covering radius,
then gives lower and upper bounds on the product.

A node at level i covers its points within radius ``BASE ** i``. Its children form a greedy net at the
next level, seeded with the node's own centre (Beygelzimer, Kakade and Langford, 2006).
"""

import io
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from viewloom.kernels.arrays import iter_row_slices
from viewloom.llm.kernels.batches import (
    expand_group_indices,
    sizes_to_offsets,
    find_run_boundaries,
)
from viewloom.llm.kernels.shortlists import WindowedTopK

BASE = 1.3

# Smaller children cost more to bound than to score directly, so their points become leaves of the parent.
_MIN_NODE_SIZE = 16

# Well above the rounding error of any angle or distance on the unit sphere.
_TOLERANCE = 1e-6

_FRONTIER_DTYPE = np.dtype(
    [
        ("anchor", int),
        ("gap", float),
        ("node", int),
        ("floor", float),
        ("ceiling", float),
    ]
)


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree with nodes in breadth-first order and leaf points ordered by parent node."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    sphere: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    label_ranges: np.ndarray
    first_child: np.ndarray
    first_leaf: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
    ) -> "CoverTree":
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        max_squared_norm = max(squared_norms.max(), 1.0)
        points = np.column_stack(
            [vectors, np.sqrt(max_squared_norm - squared_norms)]
        ) / np.sqrt(max_squared_norm)
        nodes, radii, n_children, leaves = [(0, np.arange(len(ids)))], [], [], []
        for centre, covered in nodes:
            radius, children, node_leaves = _split_node(points, centre, covered)
            nodes += children
            radii.append(radius)
            n_children.append(len(children))
            leaves.append(node_leaves)
        order = np.concatenate(leaves)
        vectors = vectors.astype(
            np.min_scalar_type(-1 - np.abs(vectors).max(initial=0))
        )
        return cls(
            ids[order],
            labels[order],
            vectors[order],
            np.sqrt(max_squared_norm),
            vectors[[centre for centre, _ in nodes]],
            np.array(radii),
            np.array(
                [(labels[covered].min(), labels[covered].max()) for _, covered in nodes]
            ),
            1 + sizes_to_offsets(n_children),
            sizes_to_offsets([len(node_leaves) for node_leaves in leaves]),
        )

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "CoverTree":
        return cls(**np.load(io.BytesIO(serialized)))

    def search(self, top_k: WindowedTopK) -> None:
        """Update ``top_k`` with every point that could qualify.

        Runs a batched best-first search. Each anchor expands its most promising nodes, more of them
        on each iteration, and prunes nodes whose score bounds fall outside its windows. The windows
        narrow as the anchor's top-k lists fill.
        """
        for row_slice in iter_row_slices(len(top_k), len(self.radii)):
            frontier = self._reached(
                top_k, np.arange(len(top_k))[row_slice], np.arange(1)
            )
            expansion_width = 1.0
            while len(frontier):
                candidates = frontier[
                    top_k.have_room(
                        frontier["anchor"], frontier["floor"], frontier["ceiling"]
                    )
                ]
                frontier = candidates[
                    np.lexsort((candidates["gap"], candidates["anchor"]))
                ]
                should_expand = (
                    expand_group_indices(
                        np.diff(find_run_boundaries(frontier["anchor"]))
                    )[1]
                    < expansion_width
                )
                frontier = np.concatenate(
                    [
                        frontier[~should_expand],
                        *self._opened(top_k, frontier[should_expand]),
                    ]
                )
                expansion_width *= 1.5

    def _opened(self, top_k: WindowedTopK, entries: np.ndarray) -> list[np.ndarray]:
        """Score each node's leaves against all its anchors at once, and return its children's frontier entries."""
        entries = entries[np.argsort(entries["node"])]
        child_entries = []
        for start, end in pairwise(find_run_boundaries(entries["node"])):
            node = entries["node"][start]
            anchors = entries["anchor"][start:end]
            leaves = slice(*self.first_leaf[node : node + 2])
            top_k.offer(
                anchors, self.ids[leaves], self.labels[leaves], self.vectors[leaves]
            )
            if len(children := np.arange(*self.first_child[node : node + 2])):
                child_entries.append(self._reached(top_k, anchors, children))
        return child_entries

    def _reached(
        self, top_k: WindowedTopK, anchors: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Build frontier entries with inner product bounds for the (anchor, node) pairs that pass the label filter."""
        row, column = np.nonzero(
            top_k.want_labels(anchors, *self.label_ranges[nodes].T)
        )
        scale = top_k.lengths[anchors[row]] * self.sphere
        cosine = top_k.products(anchors, self.centres[nodes])[row, column] / np.maximum(
            scale, 1
        )
        angle = np.arccos(np.clip(cosine, -1, 1))
        angular_radius = (
            2 * np.arcsin(np.minimum(self.radii[nodes] / 2, 1))[column] + _TOLERANCE
        )
        entries = np.empty(len(row), _FRONTIER_DTYPE)
        entries["anchor"], entries["node"], entries["gap"] = (
            anchors[row],
            nodes[column],
            angle - angular_radius,
        )
        entries["floor"] = scale * (
            np.cos(np.minimum(angle + angular_radius, np.pi)) - _TOLERANCE
        )
        entries["ceiling"] = scale * (
            np.cos(np.maximum(angle - angular_radius, 0)) + _TOLERANCE
        )
        return entries


def _split_node(
    points: np.ndarray, centre: int, covered: np.ndarray
) -> tuple[float, list, np.ndarray]:
    """Return a node's covering radius, its children as (centre, point indices) pairs, and its direct leaves."""
    points, distances = points[covered], _distances(points[covered], points[centre])
    radius = distances.max()
    if len(covered) < 2 * _MIN_NODE_SIZE or radius < _TOLERANCE:
        return radius, [], covered
    child_radius = BASE ** (math.ceil(math.log(radius, BASE) - _TOLERANCE) - 1)
    centres, assignments, in_child = (
        [centre],
        np.zeros(len(covered), int),
        np.ones(len(covered), bool),
    )
    while (active_distances := distances * in_child).max() > child_radius:
        farthest = active_distances.argmax()
        new_distances = _distances(points, points[farthest])
        assignments[new_distances < distances] = len(centres)
        centres.append(covered[farthest])
        distances, in_child = (
            np.minimum(distances, new_distances),
            np.bincount(assignments)[assignments] >= _MIN_NODE_SIZE,
        )
    return (
        radius,
        [
            (centres[i], covered[assignments == i])
            for i in np.unique(assignments[in_child])
        ],
        covered[~in_child],
    )


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (points @ centre), 0))
