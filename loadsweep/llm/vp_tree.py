"""A vantage-point tree for batched maximum inner product search (MIPS).

An extra coordinate maps all vectors onto a sphere, where a larger inner product with a query corresponds to a smaller
distance (Bachrach et al., 2014). Distances satisfy the triangle inequality, which allows pruning whole subtrees.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Well above the floating-point error of unit-sphere distances (absolute) and dot products (relative).
_DISTANCE_TOLERANCE = 1e-6
_DOT_PRODUCT_TOLERANCE = 1e-11
_COMPONENTS_PER_BATCH = 1 << 19
_NO_ID = np.iinfo(np.int64).max


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length."""
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_farthest_points(vectors: np.ndarray, count: int) -> np.ndarray:
    """Select `count` normalized vectors by greedy farthest-point sampling (Gonzalez, 1985)."""
    candidates = normalize_vectors(vectors)
    selected = []
    max_similarity = np.full(len(vectors), -np.inf)
    for _ in range(count):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, candidates @ candidates[selected[-1]]
        )
    return candidates[selected]


class BoundingCone(NamedTuple):
    """Bounds vectors by direction (within `radius` of `axis`) and norm (`longest`). May hold one cone per row."""

    axis: np.ndarray
    radius: np.ndarray
    longest: np.ndarray

    @classmethod
    def around(cls, vectors: np.ndarray) -> BoundingCone:
        """Build the bounding cone centered on the vectors' mean direction."""
        unit = normalize_vectors(vectors)
        mean = unit.mean(axis=0, keepdims=True)
        axis = (
            normalize_vectors(mean)[0]
            if np.linalg.norm(mean) > _DISTANCE_TOLERANCE
            else unit[0]
        )
        return cls(
            axis,
            _cosine_to_distance(unit @ axis).max(),
            np.linalg.norm(vectors.astype(np.float64), axis=1).max(),
        )

    def highest_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each query and cone."""
        min_distance = np.maximum(
            _cosine_to_distance(normalize_vectors(queries) @ self.axis.T)
            - self.radius
            - _DISTANCE_TOLERANCE,
            0,
        )
        query_norms = np.linalg.norm(queries.astype(np.float64), axis=1, keepdims=True)
        return (
            query_norms
            * self.longest
            * (np.maximum(1 - min_distance**2 / 2, 0) + _DOT_PRODUCT_TOLERANCE)
        )


class _TopKCandidates:
    """The running top-k candidates per query, ordered by descending score, then ascending id."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        longest: float,
        min_scores: np.ndarray,
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self.scale = np.linalg.norm(queries, axis=1) * longest
        # Initialize just below the minimum score so that a candidate equal to it still qualifies.
        self.scores = np.repeat(np.nextafter(min_scores, -np.inf)[:, None], k, axis=1)
        self.ids = np.full((len(queries), k), _NO_ID)

    def radius(self, query_indices: np.ndarray) -> np.ndarray:
        """Return the search radius within which a candidate can still enter each query's top k."""
        return _cosine_to_distance(
            self.scores[query_indices, -1] / self.scale[query_indices]
        )

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score a leaf's vectors against the given queries and update their top k.

        Rounding in a matrix product depends on position, so it is only used as a prefilter. The remaining candidates
        are rescored pairwise, which gives identical vectors identical scores regardless of position.
        """
        k = self.scores.shape[1]
        approx_scores = self._queries[query_indices] @ vectors.T
        thresholds = self.scores[query_indices, -1]
        if len(ids) > k and (unfilled := np.isinf(thresholds)).any():
            thresholds[unfilled] = np.partition(
                approx_scores[unfilled], -k - 1, axis=1
            )[:, -k - 1]
        rows, columns = np.nonzero(
            approx_scores
            >= (thresholds - _DOT_PRODUCT_TOLERANCE * self.scale[query_indices])[
                :, None
            ]
        )
        not_self = self._query_ids[query_indices[rows]] != ids[columns]
        rows = query_indices[rows[not_self]]
        columns = columns[not_self]
        batch_size = max(1, _COMPONENTS_PER_BATCH // vectors.shape[1])
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            batch_columns = columns[start : start + batch_size]
            self._insert(
                batch_rows,
                ids[batch_columns],
                (self._queries[batch_rows] * vectors[batch_columns]).sum(axis=1),
            )

    def _insert(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.scores.shape[1]
        affected_rows = np.unique(rows)
        rows = np.concatenate([np.repeat(affected_rows, k), rows])
        ids = np.concatenate([self.ids[affected_rows].ravel(), ids])
        scores = np.concatenate([self.scores[affected_rows].ravel(), scores])
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(k)
        ]
        self.ids[affected_rows], self.scores[affected_rows] = ids[top_k], scores[top_k]


class VpTree(NamedTuple):
    """A complete binary tree in heap order, where every node covers a contiguous range of `vectors`.

    Node i has two children: 2i + 1 holds the half of its vectors closer to its vantage point, and 2i + 2 the rest.
    `shells[i]` holds the minimum and maximum distance from the parent's vantage point to the vectors of node i.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantage_points: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VpTree:
        """Index non-zero vectors with distinct ids. The tree is independent of input order."""
        augmented = vectors.astype(np.float64)
        augmented /= np.linalg.norm(augmented, axis=1).max()
        augmented = np.column_stack(
            [augmented, np.sqrt(np.maximum(1 - (augmented**2).sum(axis=1), 0))]
        )
        num_internal_nodes = 2 ** ((len(ids) - 1) // max(leaf_size, 2)).bit_length() - 1
        vantage_points = np.zeros((num_internal_nodes, vectors.shape[1]))
        shells = np.zeros((2 * num_internal_nodes + 1, 2))
        order = np.argsort(ids)
        spans = [(0, len(ids))]
        rng = np.random.default_rng(0)
        for node in range(num_internal_nodes):
            start, stop = spans[node]
            members = order[start:stop]
            half = (stop - start) // 2
            vantage_point = augmented[rng.choice(members)]
            distances = _cosine_to_distance(augmented[members] @ vantage_point)
            ranking = np.argsort(distances, kind="stable")
            order[start:stop], vantage_points[node] = (
                members[ranking],
                vantage_point[:-1],
            )
            shells[2 * node + 1 : 2 * node + 3] = distances[
                ranking[[[0, half - 1], [half, -1]]]
            ]
            spans += [(start, start + half), (start + half, stop)]
        return cls(ids[order], vectors[order], vantage_points, shells)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
        min_scores: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, neighbor ids and scores for each query's top k, excluding self-matches by id.

        A subtree is pruned if its distance lower bound, times `relaxation`, exceeds the current k-th best distance.
        Every query first descends greedily to one leaf, so that this threshold is tight from the start. If given,
        `min_scores` sets an inclusive minimum score for each query.
        """
        queries = queries.astype(np.float64)
        vectors = self.vectors.astype(np.float64)
        min_scores = (
            np.full(len(queries), -np.inf) if min_scores is None else min_scores
        )
        top_k = _TopKCandidates(
            query_ids, queries, k, np.linalg.norm(vectors, axis=1).max(), min_scores
        )
        unit_queries = normalize_vectors(queries)
        initial_leaf = np.full(len(queries), -1)

        def visit(
            node: int,
            start: int,
            stop: int,
            query_indices: np.ndarray,
            is_first_pass: bool,
        ) -> None:
            if node >= len(self.vantage_points):
                top_k.offer(
                    query_indices[initial_leaf[query_indices] != node],
                    self.ids[start:stop],
                    vectors[start:stop],
                )
                if is_first_pass:
                    initial_leaf[query_indices] = node
                return
            distances = _cosine_to_distance(
                unit_queries[query_indices] @ self.vantage_points[node]
            )
            middle = (start + stop) // 2
            inside = distances <= self.shells[2 * node + 1, 1]
            for child, span, in_child in (
                (2 * node + 1, (start, middle), inside),
                (2 * node + 2, (middle, stop), ~inside),
            ):
                inner_radius, outer_radius = self.shells[child]
                lower_bound = (
                    np.maximum(inner_radius - distances, distances - outer_radius)
                    - _DISTANCE_TOLERANCE
                )
                should_visit = (
                    in_child
                    if is_first_pass
                    else lower_bound * relaxation <= top_k.radius(query_indices)
                )
                if should_visit.any():
                    visit(child, *span, query_indices[should_visit], is_first_pass)

        for is_first_pass in (True, False):
            visit(0, 0, len(self.ids), np.arange(len(queries)), is_first_pass)
        rows, ranks = np.nonzero(
            (top_k.scores > -np.inf) & (top_k.scores >= min_scores[:, None])
        )
        return query_ids[rows], top_k.ids[rows, ranks], top_k.scores[rows, ranks]
