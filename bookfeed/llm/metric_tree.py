"""An M-tree index over one shard of integer vectors, with best-first maximum inner product search (MIPS).

The tree follows Ciaccia, Patella and Zezula (1997). The inner product is not a metric, so each vector is augmented with
one component that places it on a sphere whose radius is the shard's largest norm, and queries are padded with a zero.
Then ``distance^2 = |query|^2 + radius^2 - 2 * score``, so the nearest neighbors have the highest scores. Distances are
floating point and are used only for pruning, with a safety margin. Scores are exact integers.
"""

import heapq
from collections import deque
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

_INT64_INFO = np.iinfo(np.int64)
# Pruning tolerance, relative to the vector norms. Well above the rounding error of any distance, even one near zero.
MARGIN = 1e-5


class Page(NamedTuple):
    """A node of the tree. Page 0 is the root.

    A leaf entry holds an indexed vector, and its target is the vector's id. An internal entry holds a routing vector,
    and its target is a child page whose whole subtree lies within the entry's covering radius. Every entry stores its
    distance to the routing vector of its own page.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row, in double precision."""
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def bulk_load(
    ids: np.ndarray, vectors: np.ndarray, capacity: int
) -> tuple[list[Page], float]:
    """Build a tree with at most ``capacity`` entries per page. Returns the pages and the squared sphere radius."""
    sq_norms = squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    pages: list[Page] = []
    queue = deque([(np.arange(len(ids)), np.zeros(len(ids)))])
    while queue:
        members, parent_distances = queue.popleft()
        if len(members) <= capacity:
            pages.append(
                Page(
                    True,
                    ids[members],
                    vectors[members],
                    np.zeros(len(members)),
                    parent_distances,
                )
            )
            continue
        clusters = _split(
            points[members], min(capacity, -(-2 * len(members) // capacity))
        )
        children = len(pages) + 1 + len(queue) + np.arange(len(clusters))
        radii = []
        for pivot, cluster in clusters:
            distances = np.linalg.norm(
                points[members[cluster]] - points[members[pivot]], axis=1
            )
            queue.append((members[cluster], distances))
            radii.append(distances.max())
        pivots = [pivot for pivot, _ in clusters]
        pages.append(
            Page(
                False,
                children,
                vectors[members[pivots]],
                np.array(radii),
                parent_distances[pivots],
            )
        )
    return pages, float(sq_norms.max())


def _split(points: np.ndarray, n_clusters: int) -> list[tuple[int, np.ndarray]]:
    """Select pivots by farthest-first traversal and assign each point to its nearest pivot."""
    sq_norms = squared_norms(points)
    min_sq_distances = np.full(len(points), np.inf)
    assignments = np.zeros(len(points), np.int64)
    for _ in range(n_clusters):
        pivot = min_sq_distances.argmax()
        sq_distances = sq_norms + sq_norms[pivot] - 2 * (points @ points[pivot])
        assignments[sq_distances < min_sq_distances] = pivot
        min_sq_distances = np.minimum(min_sq_distances, sq_distances)
    pivots, sizes = np.unique(assignments, return_counts=True)
    if sizes.max() > 0.9 * len(points):
        # Fall back to an even split when the pivots cannot separate the points, to keep the tree shallow.
        by_distance = np.argsort(sq_norms - 2 * (points @ points[0]), kind="stable")
        return [
            (cluster[0], cluster) for cluster in np.array_split(by_distance, n_clusters)
        ]
    return [(pivot, np.flatnonzero(assignments == pivot)) for pivot in pivots]


class KnnSearch:
    """Top-``k`` inner product search for a batch of queries that share one tree traversal.

    ``ids``, ``scores`` and ``found`` have one row per query, sorted by descending score with ties broken by the smaller
    id. ``n_computed`` counts the inner products evaluated after pruning. Scores below ``min_scores`` are excluded.
    """

    def __init__(
        self,
        pages: Sequence[Page],
        sphere: float,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | float = -np.inf,
    ):
        self._pages = pages
        self._query_ids = query_ids
        self._queries = queries
        sq_norms = squared_norms(queries)
        self._both_squares = sq_norms + sphere
        self._margin = MARGIN * np.sqrt(self._both_squares)
        self._fits_double = sq_norms.max() * sphere < 2.0**104
        self._floors = np.broadcast_to(min_scores, len(queries))[:, None]
        self._reach = (
            self._distances(np.arange(len(queries)), self._floors)[:, 0] + self._margin
        )
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.zeros((len(queries), k), np.int64)
        self.found = np.zeros((len(queries), k), bool)
        self.n_computed = 0
        self._walk()

    def _walk(self) -> None:
        all_queries = np.arange(len(self._queries))
        root_distances = np.zeros(len(self._queries))
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), 0, np.inf, all_queries, root_distances)]
        while queue:
            _, _, page_idx, radius, query_idx, pivot_distances = heapq.heappop(queue)
            page = self._pages[page_idx]
            # Use the triangle inequality on known distances to get a lower bound on the distance to each entry.
            lower_bounds = (
                np.abs(pivot_distances[:, None] - page.parent_distances) - page.radii
            )
            in_range = (
                np.maximum(lower_bounds, (pivot_distances - radius)[:, None])
                <= self._reach[query_idx, None]
            )
            query_idx = query_idx[in_range.any(axis=1)]
            entries = np.flatnonzero(in_range.any(axis=0))
            if not len(query_idx):
                continue
            scores = self._inner_products(query_idx, page.vectors[entries])
            if page.is_leaf:
                self._offer(query_idx, page.targets[entries], scores)
                continue
            distances = self._distances(query_idx, scores)
            nearest = distances.argmin(axis=1)
            for column, entry in enumerate(entries):
                entry_distances = distances[:, column]
                ball_distances = entry_distances - page.radii[entry]
                # Enqueue queries for which this is the nearest ball separately, so that the others visit it later,
                # once their search radius has shrunk.
                for is_nearest in (True, False):
                    should_visit = (ball_distances <= self._reach[query_idx]) & (
                        (nearest == column) == is_nearest
                    )
                    if should_visit.any():
                        priority = (
                            ball_distances[should_visit].min()
                            if is_nearest
                            else max(ball_distances[should_visit].min(), 0.0)
                        )
                        visit = (
                            page.targets[entry],
                            page.radii[entry],
                            query_idx[should_visit],
                            entry_distances[should_visit],
                        )
                        heapq.heappush(queue, (priority, next(tiebreaker), *visit))

    def _inner_products(self, query_idx: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        self.n_computed += len(query_idx) * len(vectors)
        n_dims = min(self._queries.shape[1], vectors.shape[1])
        dtype = np.float64 if self._fits_double else object
        scores = (
            self._queries[query_idx, :n_dims].astype(dtype)
            @ vectors[:, :n_dims].astype(dtype).T
        )
        return (
            scores
            if self._fits_double
            else np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
        ).astype(np.int64)

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(self._both_squares[query_idx, None] - 2.0 * scores, 0)
        )

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_candidate = (ids != self._query_ids[query_idx, None]) & (
            ~self.found[query_idx, -1:] | (scores >= self.scores[query_idx, -1:])
        )
        is_candidate &= scores >= self._floors[query_idx]
        has_candidates = is_candidate.any(axis=1)
        if not has_candidates.any():
            return
        query_idx = query_idx[has_candidates]
        ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(ids, (len(query_idx), len(ids)))]
        )
        scores = np.hstack([self.scores[query_idx], scores[has_candidates]])
        found = np.hstack([self.found[query_idx], is_candidate[has_candidates]])
        top_k = np.lexsort((ids, ~scores, ~found))[:, : self.ids.shape[1]]
        for current, merged in (
            (self.ids, ids),
            (self.scores, scores),
            (self.found, found),
        ):
            current[query_idx] = np.take_along_axis(merged, top_k, axis=1)
        filled_idx = query_idx[self.found[query_idx, -1]]
        self._reach[filled_idx] = (
            self._distances(filled_idx, self.scores[filled_idx, -1:])[:, 0]
            + self._margin[filled_idx]
        )
