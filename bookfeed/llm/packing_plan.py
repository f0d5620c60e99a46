"""Plan sequence packing with non-negative least squares (Krell et al., 2021).

Planning uses only the length histogram, so its cost depends on the window size rather than the corpus size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many classes for the least squares fit. The greedy pass uses exact lengths.
LENGTH_CLASSES = 256
MAX_DEPTH = 3


class PackingPattern(NamedTuple):
    """A combination of piece lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(
    histogram: np.ndarray, max_depth: int = MAX_DEPTH
) -> list[PackingPattern]:
    """Return packing patterns that use every piece exactly once.

    ``histogram[n]`` is the number of pieces of length ``n``, for ``n`` up to the window size.
    """
    remaining = histogram.astype(np.int64)
    return [*fit_patterns(remaining, max_depth), *build_greedy_patterns(remaining)]


def integer_partitions(
    total: int, max_depth: int, max_term: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of ``total`` into at most ``max_depth`` terms, with the terms in descending order."""
    if total == 0:
        yield ()
    elif max_depth:
        for first in range(
            min(total, max_term or total), math.ceil(total / max_depth) - 1, -1
        ):
            yield from (
                (first, *rest)
                for rest in integer_partitions(total - first, max_depth - 1, first)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve NNLS with the Lawson-Hanson active set method. The solution has no more non-zeros than the matrix has rows."""
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, np.int64)
    tolerance = 1e-9 * np.abs(target).max(initial=0)
    for _ in range(10 * len(target)):
        gradient = (target - matrix[:, passive_set] @ solution[passive_set]) @ matrix
        gradient[passive_set] = 0
        if gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, gradient.argmax())
        while len(passive_set):
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(
                columns.T @ columns + 1e-12 * np.eye(len(passive_set)),
                columns.T @ target,
            )
            if unconstrained.min() > 0:
                solution[passive_set] = unconstrained
                break
            step_sizes = np.where(
                unconstrained > 0,
                np.inf,
                current / np.maximum(np.abs(current - unconstrained), 1e-30),
            )
            solution[passive_set] = np.where(
                step_sizes == step_sizes.min(),
                0,
                np.maximum(current + step_sizes.min() * (unconstrained - current), 0),
            )
            passive_set = passive_set[solution[passive_set] > 0]
    return solution


def fit_patterns(remaining: np.ndarray, max_depth: int) -> Iterator[PackingPattern]:
    """Yield patterns from the rounded NNLS repeat counts, subtracting their pieces from ``remaining`` in place."""
    window = len(remaining) - 1
    n_classes = min(window, LENGTH_CLASSES)
    length_classes = -(-np.arange(window + 1) * n_classes // window)
    combinations = list(integer_partitions(n_classes, max_depth))
    matrix = np.array(
        [np.bincount(terms, minlength=n_classes + 1) for terms in combinations], float
    )
    # Weight squared errors by piece length, since leftover short pieces are easy to pack in the greedy pass.
    weights = np.sqrt(np.arange(n_classes + 1) / n_classes)
    repeats = non_negative_least_squares(
        (matrix * weights).T, np.bincount(length_classes, remaining) * weights
    )
    for index in np.argsort(-repeats, kind="stable"):
        pending_repeats = round(repeats[index])
        while pending_repeats and (
            lengths := _select_longest_pieces(
                remaining, length_classes, combinations[index]
            )
        ):
            pattern = _allocate_pattern(remaining, lengths, pending_repeats)
            pending_repeats -= pattern.repeats
            yield pattern


def _select_longest_pieces(
    remaining: np.ndarray, length_classes: np.ndarray, combination: tuple[int, ...]
) -> list[int]:
    """Return the longest available length for each class in ``combination``, or an empty list if one is exhausted."""
    available, lengths = remaining.copy(), []
    for length_class in combination:
        candidates = np.flatnonzero((length_classes == length_class) & (available > 0))
        if not len(candidates):
            return []
        lengths.append(int(candidates[-1]))
        available[candidates[-1]] -= 1
    return lengths


def build_greedy_patterns(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Fill sequences greedily with the longest piece that fits, consuming ``remaining`` in place until it is empty."""
    while remaining.any():
        available = remaining.copy()
        capacity = len(remaining) - 1
        lengths = []
        while len(candidates := np.flatnonzero(available[: capacity + 1])):
            length = int(candidates[-1])
            count = int(min(available[length], capacity // length))
            lengths += [length] * count
            available[length] -= count
            capacity -= count * length
        yield _allocate_pattern(remaining, lengths, math.inf)


def _allocate_pattern(
    remaining: np.ndarray, lengths: list[int], max_repeats: float
) -> PackingPattern:
    unique_lengths, counts = np.unique(lengths, return_counts=True)
    repeats = int(min(max_repeats, (remaining[unique_lengths] // counts).min()))
    remaining[unique_lengths] -= repeats * counts
    return PackingPattern(tuple(lengths), repeats)
