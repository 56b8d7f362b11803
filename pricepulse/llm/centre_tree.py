"""A tree of k-means centres over vectors, and its best-bin-first traversal.

The nearest vector is the one with the largest inner product.  Vectors of any
length are therefore scaled and given one more component that makes them unit
vectors; among those, the largest inner product is the smallest distance.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

BRANCHES = 8
STEPS = 10


@dataclass(frozen=True)
class Tree:
    """Nodes in the order of their levels; the children of a node are neighbours."""

    centres: np.ndarray  # (nodes, components + 1)
    first: np.ndarray  # first child of each node
    count: np.ndarray  # number of children, 0 for a leaf
    leaf: np.ndarray  # number of each leaf, -1 for other nodes
    longest: float  # length of the longest vector

    @property
    def leaves(self) -> int:
        return int(self.leaf.max()) + 1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to, found by the nearest centre on each level."""
        lifted, node = _lifted(vectors, self.longest), np.zeros(len(vectors), np.int64)
        while (inner := np.flatnonzero(self.count[node])).size:
            for parent in np.unique(node[inner]):
                mine = inner[node[inner] == parent]
                below = slice(self.first[parent], self.first[parent] + self.count[parent])
                node[mine] = self.first[parent] + _nearest(lifted[mine], self.centres[below])
        return self.leaf[node]

    def visits(self, queries: np.ndarray, leaves: int) -> np.ndarray:
        """The first leaves that each query visits, shape (queries, leaves).

        All children seen so far wait in a queue, and the nearest one is opened next.
        """
        lifted = np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))])
        out = np.zeros((len(queries), min(leaves, self.leaves)), np.int32)
        for i, far in enumerate(_distances(lifted, self.centres).tolist()):
            queue, found = [(0.0, 0)], 0
            while found < out.shape[1]:
                node = heapq.heappop(queue)[1]
                if self.leaf[node] >= 0:
                    out[i, found] = self.leaf[node]
                    found += 1
                for child in range(self.first[node], self.first[node] + self.count[node]):
                    heapq.heappush(queue, (far[child], child))
        return out


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors as unit vectors with one more component."""
    scaled = vectors / longest
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))])


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances up to a number that is the same for all centres."""
    return np.square(centres).sum(axis=1) - 2 * vectors @ centres.T


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _distances(vectors, centres).argmin(axis=1)


def _split(vectors: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """k-means: the centres, none of them empty, and the one of each vector."""
    centres = vectors[rng.choice(len(vectors), min(BRANCHES, len(vectors)), replace=False)]
    for _ in range(STEPS):
        used, of = np.unique(_nearest(vectors, centres), return_inverse=True)
        centres = np.stack([vectors[of == k].mean(axis=0) for k in range(len(used))])
    used, of = np.unique(_nearest(vectors, centres), return_inverse=True)
    return centres[used], of


def grow(sample: np.ndarray, longest: float, leaf_size: int, seed: int = 1) -> Tree:
    """The tree of some vectors, whose leaves have at most ``leaf_size`` of them unless these can't be told apart."""
    rng = np.random.default_rng(seed)
    vectors = _lifted(sample, longest)
    centres, first, count = [vectors.mean(axis=0)], [], []
    waiting = [np.arange(len(vectors))]
    for members in waiting:  # grows while it is read
        parts, of = _split(vectors[members], rng) if len(members) > leaf_size else ([], members)
        if len(parts) < 2:
            parts = []
        first.append(len(waiting))
        count.append(len(parts))
        centres.extend(parts)
        waiting.extend(members[of == k] for k in range(len(parts)))
    count = np.array(count)
    return Tree(np.stack(centres), np.array(first), count, np.where(count == 0, np.cumsum(count == 0) - 1, -1), longest)
