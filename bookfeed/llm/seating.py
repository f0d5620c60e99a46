"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Prediction only needs the number of tables per dish, so those counts are the sampler state. With discount ``d`` and
strength ``theta``, the probability of a restaurant's table counts is proportional to::

    d^T * Gamma(theta/d + T) * product over dishes of S_d(customers, tables) * parent(dish)^tables

where ``T`` is the total number of tables and the generalised Stirling number ``S_d`` sums over the seating arrangements
of a dish's customers (Teh, 2006). Dishes are conditionally independent given an auxiliary variable drawn from
``Gamma(theta/d + T)``. Each dish can therefore be resampled in one block update, and the dishes of a restaurant can be
processed on different executors.
"""

from collections.abc import Callable

import numpy as np

from bookfeed.llm.stirling import log_gamma, log_stirling

# Log of the factor by which the rejection sampler's envelope decreases at each step.
_ENVELOPE_LOG_DROP = 1.5


def sample_new_table_weights(
    rng: np.random.Generator, tables: np.ndarray | int, discount: float, strength: float
) -> np.ndarray:
    """Sample each restaurant's auxiliary variable (its new-table weight) given its total number of tables."""
    return discount * rng.standard_gamma(strength / discount + tables)


def sample_table_counts(
    rng: np.random.Generator,
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
) -> np.ndarray:
    """Sample each dish's table count from its exact distribution, for any number of customers.

    A dish's weight is its restaurant's new-table weight times its parent probability.
    """
    tables = np.minimum(customers, 1)
    has_multiple = customers > 1
    n_customers = customers[has_multiple].astype(np.int64)
    log_weights = np.log(
        np.maximum(weights[has_multiple], np.finfo(np.float64).tiny, dtype=np.float64)
    )

    def log_pmf(dishes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (
            log_stirling(n_customers[dishes], counts, discount)
            + counts * log_weights[dishes]
        )

    tables[has_multiple] = _sample_log_concave(rng, log_pmf, n_customers)
    return tables


def _sample_log_concave(
    rng: np.random.Generator, log_pmf: Callable[..., np.ndarray], max_counts: np.ndarray
) -> np.ndarray:
    """Sample a count from 1 to ``max_counts`` for each distribution, given a concave ``log_pmf(indices, counts)``.

    By log-concavity, if the probability drops by some factor at a given distance from the mode, it drops by at least
    that factor over each further interval of that length. This step function is the rejection sampling envelope.
    """

    def log_pmf_pair(indices: np.ndarray, *counts: np.ndarray) -> np.ndarray:
        return log_pmf(np.tile(indices, 2), np.concatenate(counts)).reshape(2, -1)

    searching = widening = pending = np.arange(len(max_counts))
    mode = np.ones_like(max_counts)
    upper = max_counts.copy()
    while len(searching := searching[mode[searching] < upper[searching]]):
        mid = (mode[searching] + upper[searching]) // 2
        is_increasing = np.less(*log_pmf_pair(searching, mid, mid + 1))
        mode[searching[is_increasing]], upper[searching[~is_increasing]] = (
            mid[is_increasing] + 1,
            mid[~is_increasing],
        )

    log_peak = log_pmf(pending, mode)
    step_width = np.ones_like(max_counts)
    while len(widening):
        widening = widening[
            np.maximum(
                *log_pmf_pair(
                    widening,
                    mode[widening] - step_width[widening],
                    mode[widening] + step_width[widening],
                )
            )
            > log_peak[widening] - _ENVELOPE_LOG_DROP
        ]
        step_width[widening] *= 2

    samples = mode.copy()
    while n_pending := len(pending):
        step = rng.standard_exponential(n_pending) // _ENVELOPE_LOG_DROP
        distance = ((step + rng.random(n_pending)) * step_width[pending]).astype(
            np.int64
        )
        samples[pending] = proposals = mode[pending] + np.where(
            rng.random(n_pending) < 0.5, distance, -1 - distance
        )
        log_envelope_gap = (
            log_peak[pending] - _ENVELOPE_LOG_DROP * step - log_pmf(pending, proposals)
        )
        pending = pending[log_envelope_gap > rng.standard_exponential(n_pending)]
    return samples


def strength_log_likelihood(
    customers: np.ndarray, tables: np.ndarray, discount: float, strengths: np.ndarray
) -> np.ndarray:
    """Return each strength's log-likelihood, up to a constant, given per-restaurant customer and table totals."""

    def sum_log_rising_factorials(
        bases: np.ndarray, n_factors: np.ndarray
    ) -> np.ndarray:
        values, counts = np.unique(n_factors, return_counts=True)
        return (log_gamma(bases[:, None] + values) - log_gamma(bases)[:, None]) @ counts

    return sum_log_rising_factorials(
        strengths / discount, tables
    ) - sum_log_rising_factorials(strengths, customers)
