"""Generalised Stirling numbers, accurate to floating-point rounding for any number of customers.

In Chinese restaurant process terms, ``S_d(n, t)`` is the total weight of all seatings of ``n`` customers at ``t``
tables. It equals ``n! / (t! d^t)`` times the coefficient of ``z^n`` in ``(1 - (1 - z)^d)^t``. Results are returned as
the logarithm of ``S_d(n, t) / n!``.
"""

import math
from functools import cache

import numpy as np

# Values for up to this many customers are used frequently, so they are cached.
MAX_CACHED_CUSTOMERS = 1024

_QUADRATURE_NODES = 40
# Length of the integration interval, in multiples of the integrand's peak width.
_INTEGRATION_WIDTHS = 10

log_gamma = np.vectorize(math.lgamma, otypes=[float])


def log_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute log Stirling numbers element-wise, returning ``-inf`` unless ``1 <= tables <= customers``."""
    is_valid = (tables >= 1) & (tables <= customers)
    is_cached = is_valid & (customers <= MAX_CACHED_CUSTOMERS)
    log_values = by_recurrence(discount).ravel()[
        (customers * (MAX_CACHED_CUSTOMERS + 1) + tables) * is_cached
    ]
    if len(uncached := np.flatnonzero(is_valid != is_cached)):
        log_values[uncached] = log_stirling_by_integral(
            customers[uncached], tables[uncached], discount
        )
    return log_values


@cache
def by_recurrence(discount: float, most: int = MAX_CACHED_CUSTOMERS) -> np.ndarray:
    """Build a lookup table indexed by ``[customers, tables]``, for 1 to ``most`` customers.

    Uses the recurrence in which each new customer either opens a new table or joins an existing one.
    """
    lookup = np.full((most + 1, most + 1), -np.inf)
    lookup[1, 1] = 0
    for n in range(1, most):
        previous = lookup[n, 1 : n + 1] - math.log(n + 1)
        lookup[n + 1, 2 : n + 2] = previous
        join_term = previous + np.log(n - discount * np.arange(1, n + 1))
        lookup[n + 1, 1 : n + 1] = np.logaddexp(lookup[n + 1, 1 : n + 1], join_term)
    return lookup


def log_stirling_by_integral(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute individual values with Cauchy's integral formula, at a cost independent of their magnitude.

    With ``1 - z = tanh(x + iy)^2``, every line of constant ``x`` is a contour around zero that avoids the branch cut.
    On the contour through the saddle point the integrand is a single smooth peak, for which the midpoint rule is exact.
    """
    x, curvature = _saddle_point(customers, tables, discount)
    y_max = np.minimum(
        math.pi / 2, _INTEGRATION_WIDTHS / np.sqrt(np.maximum(curvature, 1))
    )
    sinh_squared = (
        np.sinh(
            x
            + 1j
            * y_max
            * (np.arange(_QUADRATURE_NODES)[:, None] + 0.5)
            / _QUADRATURE_NODES
        )
        ** 2
    )
    log_one_minus_z = -_log1p(1 / sinh_squared)
    exponents = (
        customers * _log1p(sinh_squared)
        + tables * _log_one_minus_exp(discount * log_one_minus_z)
        + log_one_minus_z / 2
    )
    log_peak = exponents[0].real
    integral = np.exp(exponents - log_peak).real.mean(axis=0) * y_max * 2 / math.pi
    return (
        log_peak
        + np.log(integral)
        - log_gamma(tables + 1)
        - tables * math.log(discount)
    )


def _saddle_point(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the location of the integrand's minimum on the real axis and the curvature there.

    The location is kept at least one peak width away from the branch point.
    """

    def slope(x: np.ndarray) -> np.ndarray:
        sinh_squared = np.sinh(x) ** 2
        mean_table_size = discount / (
            sinh_squared * np.expm1(discount * np.log1p(1 / sinh_squared))
        )
        return 2 * np.tanh(x) * (customers - tables * mean_table_size)

    x = 1.5 / np.sqrt(customers)
    step_factor = 20 / x
    for _ in range(6 + int(customers.max()).bit_length() // 2):
        step_factor = np.sqrt(step_factor)
        x = np.where(slope(next_x := x * step_factor) < 0, next_x, x)
    return x, (slope(1.001 * x) - slope(x)) / (0.001 * x)


def _log1p(values: np.ndarray) -> np.ndarray:
    # np.log1p loses precision for small complex inputs.
    x, y = values.real, values.imag
    return np.log1p(x * (2 + x) + y * y) / 2 + 1j * np.arctan2(y, 1 + x)


def _log_one_minus_exp(values: np.ndarray) -> np.ndarray:
    return np.piecewise(
        values,
        [values.real < -1],
        [lambda v: _log1p(-np.exp(v)), lambda v: np.log(-np.expm1(v))],
    )
