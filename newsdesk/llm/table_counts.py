"""Sample Chinese restaurant table counts for dishes too large for precomputed Stirling numbers.

The weight of t tables is log-concave in t, so the secant through any two adjacent log weights is
an upper bound on all the others. Two such secants, one on each side of the mode, form the envelope
of a rejection sampler. Each sample therefore needs about five Stirling numbers, regardless of the
customer count.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

_NODES, _NODE_WEIGHTS = np.polynomial.legendre.leggauss(96)

# Direction of the contour from the saddle point, in log z. The angle must be above 45 degrees for
# the integrand to decay near the saddle point, and below 90 for it to decay far from it.
_CONTOUR_DIRECTION = np.exp(3j * np.pi / 8)


def log_stirling_at(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute log generalised Stirling numbers elementwise, for c customers at t tables.

    Each Stirling number is the total weight of all such seatings. With
    ``f = (1 - (1 - z) ** discount) / discount``, it is ``(c - 1)! / (t - 1)!`` times the
    coefficient of ``z ** (c - 1)`` in ``f ** (t - 1) * f'``. The coefficient is evaluated with
    Cauchy's integral formula, along a spiral from the saddle point to the negative real axis and
    its complex conjugate.
    """

    def log_integrand(log_z: np.ndarray) -> np.ndarray:
        log_one_minus_z = np.log(-np.expm1(log_z))
        log_f = np.log(-np.expm1(discount * log_one_minus_z) / discount)
        return (
            (tables - 1) * log_f
            + (discount - 1) * log_one_minus_z
            - (customers - 1) * log_z
        )

    def mean_exponent(odds: np.ndarray) -> np.ndarray:
        per_table = discount * odds / np.expm1(discount * np.log1p(odds))
        return (tables - 1) * per_table + (1 - discount) * odds

    # The 0.5 offset keeps the saddle point away from z = 0 when customers == tables.
    saddle = -np.log1p(1 / _bisect_odds(mean_exponent, customers - 0.5))
    log_peak = log_integrand(saddle)
    # Quadrature nodes are densest within the peak's width, and stop once the integrand is negligible.
    peak_width = -np.expm1(saddle) / np.sqrt(
        1 - (customers - tables) * np.expm1(saddle)
    )
    cutoff = 100 / (customers - tables + 1) + 15 * peak_width / math.sqrt(1 - discount)
    span = np.log1p(np.minimum(cutoff, np.pi / _CONTOUR_DIRECTION.imag) / peak_width)
    distances = peak_width * np.expm1(np.outer((_NODES + 1) / 2, span))
    integrand = (
        np.exp(log_integrand(saddle + distances * _CONTOUR_DIRECTION) - log_peak)
        * _CONTOUR_DIRECTION
    ).imag
    integral = (_NODE_WEIGHTS[:, None] * integrand * (distances + peak_width)).sum(
        axis=0
    ) * span
    return (
        log_peak
        + np.log(integral / (2 * np.pi))
        + _log_gamma(customers)
        - _log_gamma(tables)
    )


def rejection_sample_table_counts(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count t, weighted by Stirling number times ``new_table_weight ** t``."""

    def log_weight(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
        log_stirling = log_stirling_at(customers[dishes], tables, discount)
        return log_stirling + tables * np.log(new_table_weight[dishes])

    pending = np.arange(len(customers))
    mean, stddev = _approximate_moments(customers, new_table_weight, discount)
    split = np.clip(np.floor(mean), 1, customers - 1)
    # In the envelope arrays, row 0 covers counts up to the split point and row 1 those above it.
    anchors = np.clip(
        np.floor([mean - stddev - 0.5, mean + stddev + 0.5]), 1, customers - 1
    )
    anchor_log_weights = np.array([log_weight(pending, anchor) for anchor in anchors])
    slopes = (
        np.array([log_weight(pending, anchor + 1) for anchor in anchors])
        - anchor_log_weights
    )
    lower = np.array([np.ones_like(split), split + 1])
    upper = np.array([split, customers])
    modes = np.where(slopes > 0, upper, lower)
    log_decay = -np.maximum(np.abs(slopes), 1e-30)
    truncation = np.expm1(log_decay * (upper - lower + 1))
    log_masses = (
        anchor_log_weights
        + slopes * (modes - anchors)
        + np.log(truncation / np.expm1(log_decay))
    )
    right_prob = np.exp(log_masses[1] - np.logaddexp(*log_masses))

    tables = np.empty(len(customers), np.int64)
    while len(pending):
        idx = (rng.random(len(pending)) < right_prob[pending]).astype(np.int64), pending
        offsets = np.floor(
            np.log1p(rng.random(len(pending)) * truncation[idx]) / log_decay[idx]
        )
        proposals = np.clip(
            modes[idx] + np.where(slopes[idx] > 0, -offsets, offsets),
            lower[idx],
            upper[idx],
        )
        envelope_gap = (
            anchor_log_weights[idx]
            + slopes[idx] * (proposals - anchors[idx])
            - log_weight(pending, proposals)
        )
        tables[pending] = proposals
        pending = pending[rng.exponential(size=len(pending)) < envelope_gap]
    return tables


def _approximate_moments(
    customers: np.ndarray, new_table_weight: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the table count's mean and standard deviation.

    Their accuracy affects only the rejection rate.
    """

    def customers_at_other_tables(odds: np.ndarray) -> np.ndarray:
        return new_table_weight * odds / (1 + odds) ** discount

    odds = _bisect_odds(
        lambda odds: customers_at_other_tables(odds) + (1 - discount) * odds,
        customers - 1,
    )
    at_others = customers_at_other_tables(odds)
    at_first = (1 - discount) * odds
    other_tables = -new_table_weight * np.expm1(-discount * np.log1p(odds)) / discount
    variance = other_tables - at_others**2 / (
        at_others * (1 + at_first) + at_first * (1 + odds)
    )
    return 1 + other_tables, np.sqrt(np.maximum(variance, 0))


def _bisect_odds(
    increasing_fn: Callable[[np.ndarray], np.ndarray], targets: np.ndarray
) -> np.ndarray:
    """Solve ``increasing_fn(odds) == targets`` for the odds ``z / (1 - z)`` by bisection."""
    log_odds = np.zeros(len(targets))
    for iteration in range(32):
        log_odds += (
            np.where(increasing_fn(np.exp(log_odds)) < targets, 32, -32) / 2**iteration
        )
    return np.exp(log_odds)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(value) for value in values.tolist()])
