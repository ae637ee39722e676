"""Blocked Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Conditional on the rest of the seating, ``c`` customers of one dish occupy ``t`` tables with
probability proportional to ``w ** t * S(c, t)``. Here ``w`` is the weight of opening a new table
for that dish, and the generalised Stirling number ``S`` sums the weights of all seatings with
``t`` tables. Predictions depend on the seating only through ``t``, so nothing else is stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from sparkmart.llm.arrays import sizes_to_offsets, hash_int_columns

_MAX_EXACT_CUSTOMERS = 128


@dataclass(frozen=True)
class PitmanYorParams:
    """Prior hyperparameters for all restaurants, and the number of burn-in and averaged sweeps."""

    discount: float = 0.85
    strength: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0 and self.samples > 0):
            raise ValueError("need 0 < discount < 1, strength > 0 and samples > 0")


def deterministic_uniforms(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash each key to a uniform value in (0, 1), so task retries draw the same values."""
    return ((hash_int_columns(keys, seed=seed) >> 12) + 0.5) / 2.0**52


def sample_table_counts(
    n_customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    uniforms: np.ndarray,
) -> np.ndarray:
    """Sample the number of tables for each dish.

    Sampling is exact for up to 128 customers. Above that, the distribution is sharply peaked, so a
    saddle-point normal approximation is used.
    """
    n_tables = np.minimum(n_customers, 1).astype(np.int64)
    capped_counts = np.minimum(n_customers, _MAX_EXACT_CUSTOMERS + 1).astype(np.uint8)
    dishes_by_count = np.split(
        np.argsort(capped_counts, kind="stable"),
        sizes_to_offsets(np.bincount(capped_counts))[1:-1],
    )
    log_stirling = np.zeros(1)
    for count, dishes in enumerate(dishes_by_count[2 : _MAX_EXACT_CUSTOMERS + 1], 2):
        log_join_weights = log_stirling + np.log(
            count - 1 - discount * np.arange(1, count)
        )
        log_stirling = np.logaddexp(
            np.append(log_join_weights, -np.inf), [-np.inf, *log_stirling]
        )
        log_weights = log_stirling[:, None] + np.outer(
            np.arange(count), np.log(new_table_weight[dishes])
        )
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        n_tables[dishes] = 1 + (cum_weights < uniforms[dishes] * cum_weights[-1]).sum(
            axis=0
        )
    is_large = n_customers > _MAX_EXACT_CUSTOMERS
    n_tables[is_large] = _sample_table_counts_approx(
        n_customers[is_large], new_table_weight[is_large], discount, uniforms[is_large]
    )
    return n_tables


def _sample_table_counts_approx(
    n_customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    uniforms: np.ndarray,
) -> np.ndarray:
    """Sample table counts from the saddle-point normal approximation.

    The saddle point ``z`` solves ``new_table_weight * z * (1 - z) ** (discount - 1) = n_customers``.
    """
    logit, step = np.zeros(len(n_customers)), 256.0
    while step > 1e-7:
        log_z = -np.logaddexp(0, -logit)
        log_one_minus_z = -np.logaddexp(0, logit)
        logit -= step * np.sign(
            np.log(new_table_weight / n_customers)
            + log_z
            + (discount - 1) * log_one_minus_z
        )
        step /= 2
    mean = -new_table_weight / discount * np.expm1(discount * log_one_minus_z)
    variance = np.maximum(mean - n_customers / (1 + (1 - discount) * np.exp(logit)), 0)
    normals = np.fromiter(map(NormalDist().inv_cdf, uniforms), float, len(uniforms))
    return np.clip(
        np.rint(mean + np.exp(log_z) + normals * np.sqrt(variance)), 1, n_customers
    )
