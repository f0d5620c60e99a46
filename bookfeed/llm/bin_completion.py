"""Sequence packing by bin completion, a branch-and-bound search for bin packing (Korf, 2002).

Each search node completes one sequence (a bin) with the longest remaining item and a *filling*, a set of items that
fits the residual capacity. Only undominated fillings are tried, tightest first. A node is pruned once its unavoidable
waste shows that it can't beat the incumbent. Incumbents come from completing nodes with best-fit decreasing.

The search operates on a length histogram, where ``histogram[n]`` counts the items of length ``n`` up to the window size.
A filling is first repeated as often as its items allow, so the cost depends on the window size, not the corpus size.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

from bookfeed.llm.packing_plan import PackingPattern

MAX_FILLINGS = 10_000
# One best-fit run costs as much as expanding many nodes, so it only runs at this interval.
_NODES_PER_INCUMBENT = 64

Filling = tuple[int, ...]


class PackingPlan(NamedTuple):
    """Patterns that use every item exactly once, and a lower bound on the number of sequences in any plan."""

    patterns: list[PackingPattern]
    lower_bound: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences in the plan. The plan is provably optimal if this equals the lower bound."""
        return _count_sequences(self.patterns)


def _count_sequences(patterns: list[PackingPattern]) -> int:
    return sum(pattern.repeats for pattern in patterns)


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Place each item, longest first, where it leaves the least capacity. Identical sequences are filled in bulk."""
    window = len(histogram) - 1
    by_capacity = defaultdict(
        list, {window: [PackingPattern((), int(histogram.sum()))]}
    )
    capacity_mask = 1 << window

    def add_pattern(pattern: PackingPattern, capacity: int) -> int:
        if pattern.repeats:
            by_capacity[capacity].append(pattern)
        return bool(by_capacity[capacity]) << capacity

    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_unplaced = int(histogram[length])
        while n_unplaced:
            feasible_mask = capacity_mask >> length
            capacity = length + (feasible_mask & -feasible_mask).bit_length() - 1
            lengths, repeats = by_capacity[capacity].pop()
            copies = min(capacity // length, n_unplaced)
            n_filled = min(repeats, n_unplaced // copies)
            n_unplaced -= n_filled * copies
            capacity_mask = capacity_mask & ~(1 << capacity) | add_pattern(
                PackingPattern(lengths, repeats - n_filled), capacity
            )
            capacity_mask |= add_pattern(
                PackingPattern(lengths + (length,) * copies, n_filled),
                capacity - copies * length,
            )
    return [
        pattern
        for pattern in chain.from_iterable(by_capacity.values())
        if pattern.lengths
    ]


def sequence_lower_bound(histogram: np.ndarray) -> int:
    """Return a lower bound on the number of sequences, from the total token count and the unavoidable waste.

    An item longer than half a window leaves a gap that only shorter items can use. Wherever the total capacity of the
    gaps up to some size exceeds the total length of the items up to that size, the difference is wasted.
    """
    window = len(histogram) - 1
    lengths = np.arange(len(histogram))
    gaps = np.where(2 * lengths < window, histogram[::-1], 0)
    waste = int(np.cumsum((gaps - histogram) * lengths).max())
    return -(-(int(histogram @ lengths) + waste) // window)


def generate_fillings(histogram: np.ndarray, capacity: int) -> Iterator[Filling]:
    """Yield every combination of items that fits the capacity, tightest first.

    Ties are ordered by descending length of the shortest item, which saves short items for gaps that nothing else
    fills. Subset sums are stored as integer bitsets. Precomputing the sums reachable with longer items lets the
    enumeration skip infeasible branches.
    """
    counts = {
        length: int(histogram[length])
        for length in np.flatnonzero(histogram[: capacity + 1])[::-1].tolist()
    }
    subset_sums = 1
    longer_item_sums = {}
    capacity_mask = (2 << capacity) - 1
    for length, count in counts.items():
        longer_item_sums[length] = subset_sums
        n_usable, copies = min(count, capacity // length), 1
        while n_usable:
            subset_sums |= (subset_sums << copies * length) & capacity_mask
            n_usable -= copies
            copies = min(2 * copies, n_usable)

    def generate_with_sum(total: int, longer_than: int) -> Iterator[Filling]:
        if total == 0:
            yield ()
        for length in range(total, longer_than, -1):
            for copies in range(1, min(counts.get(length, 0), total // length) + 1):
                if longer_item_sums[length] >> (total - copies * length) & 1:
                    yield from (
                        prefix + (length,) * copies
                        for prefix in generate_with_sum(total - copies * length, length)
                    )

    for total in range(capacity, -1, -1):
        if subset_sums >> total & 1:
            yield from generate_with_sum(total, 0)


def is_dominated(filling: Filling, histogram: np.ndarray, capacity: int) -> bool:
    """Return whether an unused item could be added, or replace a shorter item or several that are no longer in total.

    The replaced items fit wherever the unused item would have gone, so the modified filling is never worse.
    """
    has_unused = histogram[: capacity + 1] > np.bincount(
        np.array(filling, np.int64), minlength=capacity + 1
    )
    unused_mask = int.from_bytes(
        np.packbits(has_unused, bitorder="little").tobytes(), "little"
    )
    single_item_sums = multi_item_sums = 0
    for length in filling:
        multi_item_sums |= (single_item_sums | multi_item_sums) << length
        single_item_sums |= 1 << length
    longer_replacements = (
        (1 | single_item_sums | multi_item_sums) << delta & unused_mask
        for delta in range(1, capacity - sum(filling) + 1)
    )
    return bool(multi_item_sums & unused_mask) or any(longer_replacements)


class _BinCompletionSearch:
    """Depth-first search with an explicit stack, since the depth can reach the number of sequences."""

    def __init__(self, histogram: np.ndarray, max_fillings: int):
        self._window = len(histogram) - 1
        self._fillings_left = max_fillings
        self._incumbent = best_fit_decreasing(histogram)
        self._best = _count_sequences(self._incumbent)
        self._lower_bound = sequence_lower_bound(histogram)
        self._nodes = [self._branches(histogram, closed=0)]

    def run(self) -> PackingPlan:
        path: list[PackingPattern] = []
        n_nodes = 0
        while self._nodes and self._best > self._lower_bound and self._fillings_left:
            branch = next(self._nodes[-1], None)
            if branch is None:
                del self._nodes[-1], path[-1:]
                continue
            pattern, remaining, closed = branch
            path.append(pattern)
            self._nodes.append(self._branches(remaining, closed))
            n_nodes += 1
            if n_nodes % _NODES_PER_INCUMBENT == 0 or not remaining.any():
                self._incumbent = min(
                    self._incumbent,
                    path + best_fit_decreasing(remaining),
                    key=_count_sequences,
                )
                self._best = _count_sequences(self._incumbent)
        return PackingPlan(
            self._incumbent, self._best if self._fillings_left else self._lower_bound
        )

    def _branches(
        self, histogram: np.ndarray, closed: int
    ) -> Iterator[tuple[PackingPattern, np.ndarray, int]]:
        """Yield the branches that pack the longest remaining item and may still beat the incumbent."""
        if not histogram.any():
            return
        longest = int(np.flatnonzero(histogram)[-1])
        n_tokens = int(histogram @ np.arange(len(histogram)))
        available = histogram.copy()
        capacity = self._window - longest
        available[longest] -= 1
        for filling in generate_fillings(available, capacity):
            max_waste = (self._best - 1 - closed) * self._window - n_tokens
            if capacity - sum(filling) > max_waste or not self._fillings_left:
                return
            self._fillings_left -= 1
            if is_dominated(filling, available, capacity):
                continue
            used = np.bincount((longest, *filling), minlength=len(histogram))
            max_repeats = int((histogram[used > 0] // used[used > 0]).min())
            # Also branching on a single repeat is what makes the search complete.
            for repeats in dict.fromkeys([max_repeats, 1]):
                if (
                    closed
                    + repeats
                    + sequence_lower_bound(remaining := histogram - repeats * used)
                    < self._best
                ):
                    yield PackingPattern(
                        (longest, *filling), repeats
                    ), remaining, closed + repeats


def solve_bin_completion(
    histogram: np.ndarray, max_fillings: int = MAX_FILLINGS
) -> PackingPlan:
    """Search until the incumbent is proven optimal or ``max_fillings`` fillings have been evaluated.

    In both cases the plan covers every item and never uses more sequences than best-fit decreasing.
    """
    return _BinCompletionSearch(histogram.astype(np.int64), max_fillings).run()
