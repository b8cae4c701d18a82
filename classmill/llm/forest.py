"""A forest of balanced random-projection trees, searched with a shared priority queue."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of 2-means-style iterations that refine a split direction, starting from two random points.
MEAN_ITERATIONS = 3


class Forest(NamedTuple):
    """Split hyperplanes, stored as unit ``normals`` and ``offsets`` indexed by tree and node.

    Node i has children 2i + 1 and 2i + 2. Below the depth that the sample can fit, all hyperplanes at one level of a
    tree share one of the ``deep_normals``. They pass through the median of their fitted ancestor cell, with
    ``deep_offsets`` indexed by tree, cell and level. Each deep level doubles the leaf count at the cost of one offset
    per cell, so the forest stays small however many vectors it indexes.
    """

    normals: np.ndarray
    offsets: np.ndarray
    deep_normals: np.ndarray
    deep_offsets: np.ndarray

    @property
    def leaves_per_tree(self) -> int:
        _, n_cells, deep_levels = self.deep_offsets.shape
        return n_cells << deep_levels

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_trees: int,
        depth: int,
        seed: int,
        deep_levels: int = 0,
    ) -> "Forest":
        """Fit ``depth`` levels of median splits per tree, then add ``deep_levels`` levels with shared normals.

        The sample must contain at least ``2 ** depth`` points.
        """
        rng = np.random.default_rng(seed)
        n_internal = (1 << depth) - 1
        n_dims = sample.shape[1]
        forest = cls(
            np.zeros((n_trees, n_internal, n_dims), np.float32),
            np.zeros((n_trees, n_internal)),
            rng.standard_normal((n_trees, deep_levels, n_dims)),
            np.zeros((n_trees, n_internal + 1, deep_levels)),
        )
        for normals, offsets, deep_normals, deep_offsets in zip(*forest, strict=True):
            node_members = [np.arange(len(sample))]
            for node in range(n_internal):
                points = sample[node_members[node]]
                normals[node] = _sample_split_direction(points, rng)
                projections = points @ normals[node]
                lower, upper = np.array_split(np.argsort(projections, kind="stable"), 2)
                offsets[node] = projections[lower[-1]] / 2 + projections[upper[0]] / 2
                node_members += [node_members[node][lower], node_members[node][upper]]
            if deep_levels:
                deep_normals /= np.linalg.norm(deep_normals, axis=1, keepdims=True)
                deep_offsets[:] = [
                    np.median(sample[cell] @ deep_normals.T, axis=0)
                    for cell in node_members[n_internal:]
                ]
        return forest

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf ID in every tree. Leaf IDs are unique across the forest."""
        n_trees, n_fitted = self.offsets.shape
        leaves = np.zeros((n_trees, len(points)), np.int64)
        for tree, nodes in enumerate(leaves):
            for _ in range(n_fitted.bit_length()):
                is_above = (
                    np.einsum("ij,ij->i", points, self.normals[tree, nodes])
                    > self.offsets[tree, nodes]
                )
                nodes[:] = 2 * nodes + 1 + is_above
            for is_above in (
                points @ self.deep_normals[tree].T
                > self.deep_offsets[tree, nodes - n_fitted]
            ).T:
                nodes[:] = 2 * nodes + 1 + is_above
            nodes += (tree - 1) * self.leaves_per_tree + 1
        return leaves.T

    def _margin(self, point: np.ndarray, tree: int, node: int) -> float:
        """Return the signed distance from a node's hyperplane to the point."""
        n_cells = self.deep_offsets.shape[1]
        if node + 1 < n_cells:
            return float(self.normals[tree, node] @ point - self.offsets[tree, node])
        level = (node + 1).bit_length() - n_cells.bit_length()
        cell = ((node + 1) >> level) - n_cells
        return float(
            self.deep_normals[tree, level] @ point
            - self.deep_offsets[tree, cell, level]
        )

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves best-first, by the query's summed squared distance to the hyperplanes crossed."""
        n_internal = self.leaves_per_tree - 1
        queue = [(0.0, 0, tree, 0) for tree in range(len(self.offsets))]
        while queue:
            cost, n_crossings, tree, node = heapq.heappop(queue)
            while node < n_internal:
                margin = self._margin(query, tree, node)
                node, sibling = (
                    (2 * node + 2, 2 * node + 1)
                    if margin > 0
                    else (2 * node + 1, 2 * node + 2)
                )
                heapq.heappush(
                    queue, (cost + margin * margin, n_crossings + 1, tree, sibling)
                )
            yield tree * self.leaves_per_tree + node - n_internal

    def turns_to_reach(self, query: np.ndarray, target_leaves: np.ndarray) -> list[int]:
        """Return how many leaves a search probes to reach each target, given the targets' :meth:`leaves_of` output."""
        probe_counts = np.zeros(len(target_leaves), int)
        pending_leaves = set(target_leaves.ravel().tolist())
        for n_probes, leaf in enumerate(self.search(query), 1):
            if leaf in pending_leaves:
                probe_counts[
                    (probe_counts == 0) & (target_leaves == leaf).any(axis=1)
                ] = n_probes
                pending_leaves = set(target_leaves[probe_counts == 0].ravel().tolist())
            if not pending_leaves:
                break
        return probe_counts.tolist()


def _sample_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the unit direction between two randomly initialized clusters of the points."""
    points = points / np.abs(points).max()
    first, second = rng.choice(len(points), 2, replace=False)
    direction = points[first] - points[second]
    for _ in range(MEAN_ITERATIONS):
        projections = points @ direction
        is_above = projections > projections.mean()
        if 0 < is_above.sum() < len(points):
            direction = (
                is_above / is_above.sum() - ~is_above / (~is_above).sum()
            ) @ points
    if not np.linalg.norm(direction):
        direction = rng.standard_normal(points.shape[1])
    return direction / np.linalg.norm(direction)
