"""Cone tree for maximum inner product search, where pruning a cone prunes its whole subtree."""

import math
from collections.abc import Iterator

import numpy as np

from factorloom.functions.cones import Cones

FAN_OUT = 63
SAMPLES_PER_CONE = 32
ROOT = 0


class ConeTree:
    """Tree of numbered nodes, split into cones until each leaf has about ``leaf_size`` samples.

    ``lengths`` and ``angles`` hold the maximum norm and angle of each node's members, measured in
    the parent's cones. They are set by ``widen``; a node it never updated is treated as empty.
    """

    def __init__(self, sample: np.ndarray, leaf_size: float, unit_length: bool):
        self._splits: dict[int, tuple[Cones, np.ndarray]] = {}
        self.n_nodes, stack = 1, [(ROOT, sample)]
        while stack:
            node, points = stack.pop()
            n_leaves = math.ceil(len(points) / leaf_size)
            n_cones = math.ceil(
                n_leaves ** (1 / max(math.ceil(math.log(n_leaves, FAN_OUT)), 1))
            )
            stride = max(len(points) // (2 * SAMPLES_PER_CONE * n_cones), 1)
            cones = Cones.fit(points[::stride], n_cones, unit_length)
            cone_ids = cones.place(points)[0]
            # Identical vectors cannot be split.
            if node == ROOT or (cone_ids != cone_ids[0]).any():
                children = self.n_nodes + np.arange(n_cones)
                self._splits[node], self.n_nodes = (
                    cones,
                    children,
                ), self.n_nodes + n_cones
                oversized = np.flatnonzero(np.bincount(cone_ids) > 2 * leaf_size)
                stack += [
                    (children[cone], points[cone_ids == cone]) for cone in oversized
                ]
        self.lengths, self.angles = np.full((2, self.n_nodes), -1.0)

    def paths(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return row, node, norm and angle for each root-to-leaf step, sorted by row and depth."""
        steps = []
        stack = [(ROOT, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            cones, children = self._splits[node]
            cone_ids, norms, angles = cones.place(vectors[rows])
            steps.append((rows, children[cone_ids], norms, angles))
            stack += self._inner_nodes(children[cone_ids], rows)
        columns = [np.concatenate(column) for column in zip(*steps)]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]

    @staticmethod
    def leaves(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the leaf node of each row's path."""
        return nodes[np.diff(rows, append=-1) != 0]

    def widen(self, nodes: np.ndarray, norms: np.ndarray, angles: np.ndarray) -> None:
        np.maximum.at(self.lengths, nodes, norms)
        np.maximum.at(self.angles, nodes, angles)

    def most_promising(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's leaf from a greedy descent on the highest estimated score."""
        leaves = np.empty(len(queries), int)
        stack = [(ROOT, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            children, bounds = self._hopes(node, queries[rows], np.full(len(rows), 0.5))
            leaves[rows] = children[bounds.argmax(1)]
            stack += self._inner_nodes(leaves[rows], rows)
        return leaves

    def open_leaves(
        self, queries: np.ndarray, thresholds: np.ndarray, optimism: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each unpruned leaf, the queries whose bound meets their threshold, and the bounds.

        An ``optimism`` of 1 uses the cone's true upper bound, while 0 uses only the score along its
        axis. The caller may raise ``thresholds`` in place between leaves.
        """
        stack = [(ROOT, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while stack:
            node, rows, bounds = stack.pop()
            is_active = ~(bounds < thresholds[rows])
            rows, bounds = rows[is_active], bounds[is_active]
            if len(rows) and node in self._splits:
                children, child_bounds = self._hopes(
                    node, queries[rows], optimism[rows]
                )
                child_bounds = np.minimum(child_bounds.T, bounds)
                # Visit the cones with the largest norms first, as they raise the thresholds most.
                stack += [
                    (child, rows, bound) for child, bound in zip(children, child_bounds)
                ][::-1]
            elif len(rows):
                yield node, rows, bounds

    def _hopes(self, node: int, queries: np.ndarray, optimism: np.ndarray) -> tuple:
        cones, children = self._splits[node]
        non_empty = np.flatnonzero(~(self.lengths[children] < 0))
        children = children[non_empty]
        extents = self.lengths[children], self.angles[children]
        return children, cones.ceilings(queries, non_empty, *extents, optimism[:, None])

    def _inner_nodes(
        self, nodes: np.ndarray, rows: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        return [
            (node, rows[nodes == node])
            for node in np.unique(nodes)
            if node in self._splits
        ]
