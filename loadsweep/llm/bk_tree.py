"""BK-trees over 64-bit fingerprints, with vectorized level-by-level construction and search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loadsweep.llm.arrays import concat_ranges, run_start_mask

_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 1 << 16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits in each pair of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BkForest(NamedTuple):
    """One BK-tree per cell, stored in flat arrays.

    Nodes are numbered in level order, starting with the roots of the sorted `cells`. The edge into each non-root
    node is encoded as `parent * 65 + distance`, so `edges` is sorted and a node's children within a distance range
    are contiguous.
    """

    cells: np.ndarray
    edges: np.ndarray
    fingerprints: np.ndarray
    ids: np.ndarray

    @classmethod
    def build(
        cls, cells: np.ndarray, fingerprints: np.ndarray, ids: np.ndarray
    ) -> BkForest:
        """Index one or more fingerprints. The first in each slot becomes the node, and the rest form its subtree."""
        pending = np.argsort(fingerprints)
        slots = cells[pending]
        level_slots = []
        level_nodes = []
        node_offset = 0
        while len(pending):
            order = np.argsort(slots, kind="stable")
            pending, slots = pending[order], slots[order]
            is_first = run_start_mask(slots)
            level_slots.append(slots[is_first])
            level_nodes.append(pending[is_first])
            parents = np.cumsum(is_first)[~is_first] - 1
            pending = pending[~is_first]
            distances = hamming_distance(
                fingerprints[pending], fingerprints[level_nodes[-1][parents]]
            )
            slots = (node_offset + parents) * _NUM_DISTANCES + distances
            node_offset += len(level_nodes[-1])
        nodes = np.concatenate(level_nodes)
        return cls(
            level_slots[0],
            np.concatenate(level_slots)[len(level_slots[0]) :],
            fingerprints[nodes],
            ids[nodes],
        )

    def search(
        self, cells: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, ids) for matches within `radius` in each query's cell.

        By the triangle inequality, a query at distance d from a node only needs to follow edges from d - radius to
        d + radius.
        """
        queries = np.flatnonzero(np.isin(cells, self.cells))
        stack = [(queries, np.searchsorted(self.cells, cells[queries]))]
        while stack:
            queries, nodes = stack.pop()
            if len(queries) > _VISIT_BATCH_SIZE:
                stack += zip(np.array_split(queries, 2), np.array_split(nodes, 2))
                continue
            distances = hamming_distance(
                fingerprints[queries], self.fingerprints[nodes]
            )
            is_match = distances <= radius
            yield queries[is_match], self.ids[nodes[is_match]]
            start = np.searchsorted(
                self.edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            stop = np.searchsorted(
                self.edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES),
            )
            if (child_counts := stop - start).any():
                stack.append(
                    (
                        np.repeat(queries, child_counts),
                        len(self.cells) + concat_ranges(start, child_counts),
                    )
                )
