"""Top-level routing index for a forest of metric trees: balls centred on pivots, each mapped to its shards.

The score of any vector in a ball is at most the pivot's score plus the query norm times the covering radius. A query
can therefore skip a shard if the upper bounds of all its balls are below a score the query has already reached.
"""

from typing import NamedTuple

import numpy as np

from bookfeed.llm.metric_tree import MARGIN, squared_norms

# A ball too large for one shard is hash-partitioned across several, so leave headroom for uneven distribution.
_SHARD_FILL_FACTOR = 0.75


def select_farthest_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots from the sample by farthest-first traversal, so that every cluster is covered early."""
    sq_norms = squared_norms(sample)
    min_sq_dists = np.full(len(sample), np.inf)
    pivot_ids = []
    while len(pivot_ids) < max_pivots and min_sq_dists.max(initial=0) > 0:
        pivot_ids.append(pivot := min_sq_dists.argmax())
        min_sq_dists = np.minimum(
            min_sq_dists, sq_norms + sq_norms[pivot] - 2 * (sample @ sample[pivot])
        )
        min_sq_dists[pivot] = 0
    return sample[pivot_ids]


def find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of the nearest pivot for each point."""
    return (points @ pivots.T - squared_norms(pivots) / 2).argmax(axis=1)


def assign_balls_to_shards(
    pivots: np.ndarray, sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ball's first shard and shard count. Small balls share a shard, preferably with nearby balls."""
    first_shards = np.zeros(len(sizes), np.int64)
    n_shards = np.ones(len(sizes), np.int64)
    regions = (
        find_nearest_pivots(pivots, pivots[: sizes.sum() // capacity + 1])
        if len(pivots)
        else sizes
    )
    n_allocated, free_capacity = 0, 0
    for ball in np.argsort(regions, kind="stable"):
        if sizes[ball] > capacity:
            n_shards[ball] = np.ceil(sizes[ball] / (capacity * _SHARD_FILL_FACTOR))
        if sizes[ball] > free_capacity:
            n_allocated = n_allocated + n_shards[ball]
            free_capacity = capacity
        first_shards[ball], free_capacity = (
            n_allocated - n_shards[ball],
            free_capacity - sizes[ball],
        )
    return first_shards, n_shards


class BallIndex(NamedTuple):
    """Each ball's pivot, covering radius and the contiguous range of shards that store its vectors."""

    pivots: np.ndarray
    radii: np.ndarray
    first_shards: np.ndarray
    n_shards: np.ndarray

    def most_promising(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the ball with the highest-scoring pivot for each query."""
        return (queries @ self.pivots.T).argmax(axis=1)

    def in_reach(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, ball) index pairs for the shard ranges whose upper bound reaches the query's minimum score.

        Balls stored in the same shards are represented by a single ball.
        """
        padded_radii = self.radii + MARGIN * (
            np.sqrt(squared_norms(self.pivots)) + self.radii
        )
        upper_bounds = (
            queries @ self.pivots.T
            + np.sqrt(squared_norms(queries))[:, None] * padded_radii
        )
        by_shard = np.argsort(self.first_shards)
        _, starts = np.unique(self.first_shards[by_shard], return_index=True)
        query_indices, shard_ranges = np.nonzero(
            np.maximum.reduceat(upper_bounds[:, by_shard], starts, axis=1)
            >= min_scores[:, None]
        )
        return query_indices, by_shard[starts[shard_ranges]]
