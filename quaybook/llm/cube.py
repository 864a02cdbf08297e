"""Balanced sampling on total size and count with the cube method (Deville and Tillé, 2004)."""

import numpy as np

from quaybook.llm.words import splitmix64

# The flight phase stops at this many undecided units, few enough to enumerate every outcome.
LANDING_UNITS = 14
# Above this many units, each step updates independent triples; otherwise, all units jointly.
_WIDE_UNITS = 300
# The count constraint is relaxed only for units larger than this multiple of the mean size.
_OVERSIZED_MEAN_FACTOR = 2
# Landing phase penalty per unit of count error, as a fraction of the mean size.
_COUNT_COST = 0.05
_TOLERANCE = 1e-9


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Randomly round inclusion probabilities to 0 or 1 until at most ``LANDING_UNITS`` remain.

    Each step moves in a direction that preserves the expected size and count until a unit reaches
    0 or 1. The sign of the step is drawn so that each unit's inclusion probability is preserved.
    The final steps resolve the largest units, leaving small ones for the landing phase. Random
    numbers are derived from the units' 64-bit ``seeds``.
    """
    probs = probs.astype(float)
    sizes = sizes.astype(float)
    rng_states = seeds.astype(np.uint64)
    undecided = np.argsort(-sizes, kind="stable")
    size_limit = _OVERSIZED_MEAN_FACTOR * sizes.mean()
    while len(undecided := undecided[probs[undecided] % 1 > 0]) > LANDING_UNITS:
        if len(undecided) > _WIDE_UNITS:
            groups = undecided[len(undecided) % 3 :].reshape(-1, 3)
            direction = np.cross(np.ones(3), sizes[groups])
            direction[~direction.any(axis=1)] = (1.0, -1.0, 0.0)
        else:
            groups = undecided[None]
            direction = _first_unit_direction(
                probs[undecided], sizes[undecided], size_limit
            )[None]
        current, first_units = probs[groups], groups[:, 0]
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        rng_states[first_units] = splitmix64(rng_states[first_units] + np.uint64(1))
        is_forward = rng_states[first_units] / 2.0**64 < backward / (forward + backward)
        updated = (
            current + np.where(is_forward, forward, -backward)[:, None] * direction
        )
        probs[groups] = np.where(
            abs(updated - np.rint(updated)) < _TOLERANCE, np.rint(updated), updated
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities to 0 or 1, minimizing size error plus a count penalty."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    if not len(undecided):
        return probs
    outcomes = (
        np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    deltas = outcomes - probs[undecided]
    cost = abs(deltas @ sizes[undecided]) / max(sizes.mean(), 1)
    cost += _COUNT_COST * np.floor(abs(deltas.sum(axis=1)) + _TOLERANCE)
    best = np.flatnonzero(cost <= cost.min() + _TOLERANCE)
    rounded = probs.copy()
    rounded[undecided] = outcomes[best[abs(deltas[best]).sum(axis=1).argmin()]]
    return rounded


def _first_unit_direction(
    probs: np.ndarray, sizes: np.ndarray, size_limit: float
) -> np.ndarray:
    """Return a direction that moves the first unit, offset by the others weighted by variance.

    If the first unit exceeds ``size_limit`` and the others cannot offset it without changing the
    expected count, only the expected size is preserved.
    """
    variances = (probs * (1 - probs))[1:]
    other_sizes = sizes[1:]
    mean = variances @ other_sizes / variances.sum()
    excess = sizes[0] - mean
    deviations = variances * (other_sizes - mean)
    if sizes[0] > size_limit and excess > abs(deviations).sum() and mean > 0:
        return np.append(
            1.0, -variances * other_sizes * sizes[0] / (variances @ other_sizes**2)
        )
    if other_sizes.min() == other_sizes.max():
        return np.concatenate([[0.0, 1.0, -1.0], np.zeros(len(other_sizes) - 2)])
    return np.append(
        1.0,
        -variances / variances.sum()
        - deviations * excess / (deviations @ (other_sizes - mean)),
    )


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each row's largest step along ``direction`` that keeps probabilities in [0, 1]."""
    distance = np.where(direction > 0, 1 - probs, probs)
    unbounded = np.full_like(distance, np.inf)
    return np.divide(distance, abs(direction), out=unbounded, where=direction != 0).min(
        axis=1
    )
