"""Cover trees for assigning entire subtrees of points to their nearest centroids.

Pruning follows Lang and Schubert, "Accelerating k-means clustering with cover trees". Trees are built and
traversed level by level, vectorized over all nodes in a level.
"""

from typing import NamedTuple

import numpy as np

from doseledger.llm.arrays import (
    find_runs,
    lengths_to_offsets,
    segment_ids,
    expand_ranges,
)

# A node with at most this many points gets one child per point. Larger nodes are covered by balls of half their radius.
LEAF_SIZE = 8

# In high dimensions few points share a ball. Points still uncovered after this many balls form a single leaf.
MAX_CHILDREN = 64

# Relative tolerance added to bounds so that rounding errors never prune a nearest centroid or one tied with it.
ROUNDING_TOLERANCE = 1e-9


class Assignment(NamedTuple):
    """Contiguous ranges of a tree's points, the centroid assigned to each, and the number of distances computed."""

    starts: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    distances: int


class CoverTree(NamedTuple):
    """A cover tree with nodes in breadth-first order and ``points`` sorted so each node spans a contiguous range.

    All points in a node lie within its radius of its first point. A node with radius zero has no children.
    """

    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    def assign(self, centroids: np.ndarray) -> Assignment:
        """Assign each point to its nearest centroid, breaking ties by lowest index.

        By the triangle inequality, a centroid can be pruned for a node if it is more than two radii further from
        the node's first point than the nearest centroid. A node with one remaining candidate is assigned in bulk.
        Other nodes pass their candidates to their children, down to single points, which are compared exactly.
        """
        first_child = 1 + lengths_to_offsets(self.children)
        nodes, counts, candidates = (
            np.zeros(1, np.int64),
            np.array([len(centroids)]),
            np.arange(len(centroids)),
        )
        assigned_nodes, labels, num_distances = [], [], 0
        while len(nodes):
            node_idx = segment_ids(counts)
            radii = self.radii[nodes]
            sq_dists = squared_distances(
                self.points[self.starts[nodes]][node_idx], centroids[candidates]
            )
            min_sq_dists = np.minimum.reduceat(
                sq_dists, lengths_to_offsets(counts)[:-1]
            )
            sq_bounds = np.where(
                radii > 0,
                (np.sqrt(min_sq_dists) + 2 * radii) ** 2 * (1 + ROUNDING_TOLERANCE),
                -1,
            )
            is_candidate = (sq_dists == min_sq_dists[node_idx]) | (
                sq_dists <= sq_bounds[node_idx]
            )
            candidates, counts = candidates[is_candidate], np.bincount(
                node_idx[is_candidate]
            )
            offsets, is_unresolved = lengths_to_offsets(counts)[:-1], (counts > 1) & (
                radii > 0
            )
            assigned_nodes.append(nodes[~is_unresolved])
            labels.append(candidates[offsets[~is_unresolved]])
            num_distances += len(sq_dists)

            child_counts = self.children[nodes[is_unresolved]]
            offsets, counts = (
                np.repeat(column[is_unresolved], child_counts)
                for column in (offsets, counts)
            )
            nodes = expand_ranges(first_child[nodes[is_unresolved]], child_counts)
            candidates = candidates[expand_ranges(offsets, counts)]
        nodes = np.concatenate(assigned_nodes)
        return Assignment(
            self.starts[nodes], self.sizes[nodes], np.concatenate(labels), num_distances
        )

    def cluster_sums(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum and count of the points assigned to each centroid, using prefix sums for subtree totals."""
        starts, sizes, labels, _ = self.assign(centroids)
        prefix_sums = np.pad(self.points.cumsum(axis=0), ((1, 0), (0, 0)))
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, prefix_sums[starts + sizes] - prefix_sums[starts])
        return sums, np.bincount(labels, sizes, len(centroids)).astype(np.int64)


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree from a non-empty, integer-valued matrix. Also return each point's original row index."""
    order, levels = np.arange(len(points)), []
    starts = np.zeros(1, np.int64)
    sizes = np.array([len(points)])
    is_remainder = np.zeros(1, bool)
    while len(starts):
        positions = expand_ranges(starts, sizes)
        node_idx = segment_ids(sizes)
        level_points = points[order[positions]]
        sq_dists = squared_distances(level_points, points[order[starts]][node_idx])
        sq_radii = np.maximum.reduceat(sq_dists, lengths_to_offsets(sizes)[:-1])
        is_leaf = ((sizes <= LEAF_SIZE) | is_remainder)[node_idx]
        sq_ball_radii = sq_radii[node_idx] // 4
        ball_ids = _assign_to_balls(
            level_points,
            node_idx,
            sq_ball_radii,
            np.flatnonzero(~is_leaf & (sq_dists > sq_ball_radii)),
        )
        child_ids = np.where(is_leaf, MAX_CHILDREN + 1 + positions, ball_ids)

        split_idx = np.flatnonzero(sq_radii[node_idx] > 0)
        sorted_idx = split_idx[np.lexsort((child_ids[split_idx], node_idx[split_idx]))]
        order[positions[split_idx]] = order[positions[sorted_idx]]
        run_starts, child_sizes = find_runs(node_idx[sorted_idx], child_ids[sorted_idx])
        levels.append(
            (
                starts,
                sizes,
                np.sqrt(sq_radii),
                np.bincount(node_idx[sorted_idx[run_starts]], minlength=len(starts)),
            )
        )
        starts = positions[split_idx[run_starts]]
        sizes = child_sizes
        is_remainder = child_ids[sorted_idx[run_starts]] == MAX_CHILDREN
    return CoverTree(points[order], *map(np.concatenate, zip(*levels))), order


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)


def _assign_to_balls(
    points: np.ndarray,
    node_idx: np.ndarray,
    sq_ball_radii: np.ndarray,
    uncovered: np.ndarray,
) -> np.ndarray:
    """Return each point's ball id within its node. Each new ball is centred on the node's first ``uncovered`` point."""
    ball_ids = np.zeros(len(points), np.int64)
    for ball_id in range(1, MAX_CHILDREN + 1):
        if not len(uncovered):
            break
        ball_ids[uncovered] = ball_id
        run_starts, sizes = find_runs(node_idx[uncovered])
        ball_centres = np.repeat(points[uncovered[run_starts]], sizes, axis=0)
        uncovered = uncovered[
            squared_distances(points.take(uncovered, axis=0), ball_centres)
            > sq_ball_radii[uncovered]
        ]
    return ball_ids
