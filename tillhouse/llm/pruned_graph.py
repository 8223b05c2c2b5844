"""Per-shard nearest-neighbour graph, built with greedy search and robust pruning (Subramanya et al., 2019).

Searches are vectorized, with one matrix row per query. Node ids start at 0, and the id after the last node is a
sentinel that pads adjacency lists and beams and has infinite cost for every query.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.vectors import normalize_rows

BATCH_SIZE = 256

# Use multiple entry nodes so a search cannot get stuck in a cluster of near duplicates around one of them.
_ENTRY_NODE_COUNT = 32


@dataclass(frozen=True)
class Space:
    """Float32 vectors with a trailing sentinel row. Cost is the negative inner product with the query."""

    points: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Space":
        return cls(
            np.pad(vectors / np.abs(vectors).max(), ((0, 1), (0, 0))).astype(np.float32)
        )

    @property
    def none(self) -> int:
        return len(self.points) - 1

    def costs(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        products = (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == self.none, np.float32(np.inf), -products)


def beam_search(
    space: Space, edges: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's lowest-cost open node until its best ``width`` nodes have all been expanded.

    Returns the final beams and all expanded nodes.
    """
    row_idx = np.arange(len(queries))[:, None]
    sentinel = space.none
    seen = np.zeros((len(queries), sentinel + 1), bool)
    beam = np.full((len(queries), width), sentinel, np.int32)
    cost = open_cost = np.full(beam.shape, np.inf, np.float32)
    candidates = np.tile(
        np.arange(min(_ENTRY_NODE_COUNT, sentinel), dtype=np.int32), (len(queries), 1)
    )
    expanded = []
    while True:
        candidates = np.where(seen[row_idx, candidates], sentinel, candidates)
        seen[row_idx, candidates] = True
        candidate_cost = space.costs(candidates, queries)
        cost = np.hstack([cost, candidate_cost])
        best_idx = (
            np.argpartition(cost, width - 1, axis=1)[:, :width]
            + row_idx * cost.shape[1]
        )
        beam = np.hstack([beam, candidates]).take(best_idx)
        cost = cost.take(best_idx)
        open_cost = np.hstack([open_cost, candidate_cost]).take(best_idx)

        beam_idx = open_cost.argmin(axis=1)[:, None]
        current = np.where(
            open_cost[row_idx, beam_idx] < np.inf, beam[row_idx, beam_idx], sentinel
        )
        if (current == sentinel).all():
            return beam, np.hstack(expanded)
        open_cost[row_idx, beam_idx] = np.inf
        expanded.append(current)
        candidates = edges[current[:, 0]]


def robust_prune(
    space: Space, nodes: np.ndarray, candidates: np.ndarray, alpha: float, degree: int
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node from its candidates, nearest first.

    Each selected neighbour prunes the candidates that are at least ``alpha`` times closer to it than to the node. An
    ``alpha`` above 1 prunes less aggressively, which keeps some long-range edges and shortens searches.
    """
    row_idx = np.arange(len(nodes))
    candidates = _distinct_per_row(
        np.where(candidates == nodes[:, None], space.none, candidates), space.none
    )
    offsets = space.points[candidates] - space.points[nodes][:, None]
    gram = offsets @ offsets.transpose(0, 2, 1)
    sq_dist_to_node = np.einsum("nii->ni", gram)
    remaining = np.where(candidates == space.none, np.inf, sq_dist_to_node)
    neighbours = np.full((len(nodes), degree), space.none, np.int32)
    for rank in range(degree):
        nearest = remaining.argmin(axis=1)
        neighbours[:, rank] = np.where(
            remaining[row_idx, nearest] < np.inf,
            candidates[row_idx, nearest],
            space.none,
        )
        sq_dist_to_nearest = (
            sq_dist_to_node
            + sq_dist_to_node[row_idx, nearest][:, None]
            - 2 * gram[row_idx, nearest]
        )
        remaining[alpha**2 * sq_dist_to_nearest <= sq_dist_to_node] = np.inf
    return neighbours


@dataclass(frozen=True)
class GraphBuilder:
    """Search graph builder.

    Pruning keeps up to ``degree`` edges per node. Reverse edges may add ``slack`` more before it is pruned again.
    """

    degree: int = 32
    slack: int = 12
    beam: int = 48
    alpha: float = 1.2
    seed: int = 42

    def build(self, vectors: np.ndarray) -> np.ndarray:
        """Build padded adjacency lists for ``vectors``, which should be distinct and in random order.

        Each node is inserted by searching the current graph and pruning the visited nodes. A final edge from each
        node to the next makes the graph strongly connected. Vectors are normalized first: otherwise low-norm
        vectors, which are close to everything, would prune the edges to the high-norm ones that searches target.
        """
        space = Space.of(normalize_rows(vectors))
        size = len(vectors)
        edges = np.full((size + 1, self.degree + self.slack), size, np.int32)
        for nodes in _growing_batches(size):
            _, visited = beam_search(space, edges, space.points[nodes], self.beam)
            selected = robust_prune(space, nodes, visited, self.alpha, self.degree)
            _store(edges, nodes, selected)
            self._link_back(space, edges, nodes, selected)
        return _distinct_per_row(
            np.column_stack([edges[:-1], (np.arange(size, dtype=np.int32) + 1) % size]),
            size,
        )

    def _link_back(
        self, space: Space, edges: np.ndarray, nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        src = np.repeat(nodes, self.degree)[selected.ravel() != space.none]
        dst = selected[selected != space.none]
        order = np.argsort(dst, kind="stable")
        targets, first_idx, row_idx = np.unique(
            dst[order], return_index=True, return_inverse=True
        )
        col_idx = np.arange(len(order)) - first_idx[row_idx]
        incoming = np.full(
            (len(targets), col_idx.max(initial=0) + 1), space.none, np.int32
        )
        incoming[row_idx, col_idx] = src[order]

        merged = _distinct_per_row(np.hstack([edges[targets], incoming]), space.none)
        degrees = (merged != space.none).sum(axis=1)
        _store(edges, targets, merged[:, : edges.shape[1]])
        overflow_rows = np.argsort(degrees, kind="stable")[
            (degrees <= edges.shape[1]).sum() :
        ]
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            rows = overflow_rows[start : start + BATCH_SIZE]
            _store(
                edges,
                targets[rows],
                robust_prune(
                    space, targets[rows], merged[rows], self.alpha, self.degree
                ),
            )


def _growing_batches(size: int) -> Iterator[np.ndarray]:
    """Yield node ids in growing batches, starting with the entry nodes.

    Nodes in the same batch cannot find each other, so batches stay small relative to the graph built so far.
    """
    start = 0
    while start < size:
        stop = min(start + min(max(start // 2, _ENTRY_NODE_COUNT), BATCH_SIZE), size)
        yield np.arange(start, stop)
        start = stop


def _distinct_per_row(nodes: np.ndarray, sentinel: int) -> np.ndarray:
    """Sort and deduplicate each row, padding with ``sentinel`` to the length of the longest row."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = sentinel
    nodes.sort(axis=1)
    return nodes[:, : (nodes != sentinel).sum(axis=1).max(initial=1)]


def _store(edges: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray) -> None:
    edges[nodes] = len(edges) - 1
    edges[nodes, : neighbours.shape[1]] = neighbours
