"""Cover trees (Beygelzimer, Kakade and Langford, 2006) and dual-tree traversal (Curtin et al., 2013).

Points lie on the unit sphere. A node is a ball centred on one of its points. Its children cover it with balls of at
most half its radius, their centres are further apart than that, and the first child shares the parent's centre.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.columns import concat_ranges

# Distances computed from inner products have an error of up to 1e-8 each, so bound checks allow this tolerance.
MARGIN = 1e-6
_TILE_CELLS = 1 << 19


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree rooted at node 0. A node covers ``points[start:start + size]``, centred on the first.

    Its children are the ``child_ct`` nodes starting at ``first_child``. A leaf holds one point and is its own child.
    """

    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_ct: np.ndarray

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.child_ct[nodes])


def build_tree(points: np.ndarray, radii: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a tree over balls with the given radii (0 for plain points). Return it with its point permutation."""
    order = np.arange(len(points))
    spans = [(0, len(points))]
    nodes = []
    for node, (start, size) in enumerate(spans):
        if size == 1:
            nodes.append((start, 1, radii[order[start]], node, 1))
            continue
        members = order[start : start + size]
        distances = np.linalg.norm(points[members] - points[members[0]], axis=1)
        centre_ids = (
            _assign_centres(points[members], distances.max() / 2)
            if distances.max() > MARGIN
            else np.arange(size)
        )
        child_sizes = np.unique(centre_ids, return_counts=True)[1]
        nodes.append(
            (
                start,
                size,
                (distances + radii[members]).max(),
                len(spans),
                len(child_sizes),
            )
        )
        spans.extend(
            zip(
                (start + np.cumsum(child_sizes) - child_sizes).tolist(),
                child_sizes.tolist(),
            )
        )
        order[start : start + size] = members[np.argsort(centre_ids, kind="stable")]
    return CoverTree(points[order], *map(np.array, zip(*nodes))), order


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily assign each point to a centre. A point becomes a centre if no earlier centre is within ``radius``."""
    centre_ids = np.arange(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        remaining = points[uncovered]
        in_radius = (
            remaining[: max(_TILE_CELLS // len(remaining), 128)] @ remaining.T
            >= 1 - radius**2 / 2
        )
        unassigned = np.ones(len(remaining), bool)
        for idx in np.flatnonzero(np.count_nonzero(in_radius, axis=1) > 1):
            if unassigned[idx]:
                members = idx + np.flatnonzero(in_radius[idx, idx:] & unassigned[idx:])
                centre_ids[uncovered[members]], unassigned[members] = (
                    uncovered[idx],
                    False,
                )
        unassigned[: len(in_radius)] = False
        uncovered = uncovered[unassigned]
    return centre_ids


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run a dual-tree range search, yielding arrays of left nodes, right nodes and whether each pair is *confirmed*.

    Every pair of points within ``max_distance`` falls under exactly one yielded node pair. A node pair is pruned as
    soon as its radii show that none of its points are in range, and confirmed as soon as they show that all are.
    An unconfirmed pair always consists of two leaves.
    """
    stack = [(np.zeros(1, int), np.zeros(1, int))]
    while stack:
        for a, b, distance in _within_bounds(left, right, *stack.pop(), max_distance):
            confirmed = (
                distance + left.radius[a] + right.radius[b] <= max_distance - MARGIN
            )
            split_left = ~confirmed & (left.size[a] > 1)
            split_right = ~confirmed & ~split_left & (right.size[b] > 1)
            if (done := ~split_left & ~split_right).any():
                yield a[done], b[done], confirmed[done]
            for node, candidates in _group_by_node(a[split_left], b[split_left]):
                stack.append((left.children(node), right.children(candidates)))
            for node, candidates in _group_by_node(b[split_right], a[split_right]):
                stack.append((candidates, right.children(node)))


def _within_bounds(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield node pairs whose balls are within ``max_distance``, with their centre distances, one tile at a time."""
    centres = right.points[right.start[right_nodes]]
    column_bounds = right.radius[right_nodes] + max_distance + MARGIN
    left_nodes = left_nodes[np.argsort(left.radius[left_nodes], kind="stable")]
    rows_per_tile = max(_TILE_CELLS // len(right_nodes), 1)
    for offset in range(0, len(left_nodes), rows_per_tile):
        tile = left_nodes[offset : offset + rows_per_tile]
        dot_products = left.points[left.start[tile]] @ centres.T
        # Prefilter with one bound per column, based on the tile's largest radius, to skip most square roots.
        cells = np.flatnonzero(
            dot_products >= 1 - (column_bounds + left.radius[tile[-1]]) ** 2 / 2
        )
        row, column = np.divmod(cells, len(right_nodes))
        distance = np.sqrt((2 - 2 * dot_products.take(cells)).clip(0))
        in_range = distance <= column_bounds[column] + left.radius[tile[row]]
        if in_range.any():
            yield tile[row[in_range]], right_nodes[column[in_range]], distance[in_range]


def _group_by_node(
    nodes: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(nodes, kind="stable")
    unique_nodes, group_starts = np.unique(nodes[order], return_index=True)
    return zip(unique_nodes[:, None], np.split(candidates[order], group_starts[1:]))
