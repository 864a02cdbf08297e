"""SetSketch (Ertl, 2021): a compact, mergeable sketch for LSH banding and similarity estimation.

Each register has its own hash function with exponentially distributed values. It stores the level
``floor(1 - log_b(x))`` of the set's minimum hash value ``x``, so levels are exponentially spaced
and the sketch of a union is the element-wise maximum of the input sketches. The probability that
two sets match in a register is at least their Jaccard similarity.
"""

import numpy as np

from quaybook.llm.words import splitmix64

# Chosen so that registers fit in 16 bits for any set, and unrelated sets rarely collide.
_BASE = 1.001
_RATE = 20.0
_SIMILARITY_GRID = np.linspace(0.0, 1.0, 51)


def registers(
    elements: np.ndarray, bounds: np.ndarray, register_count: int
) -> np.ndarray:
    """Compute a row of registers for each set of 64-bit hashes delimited by ``bounds``."""
    sketches = np.zeros((len(bounds) - 1, register_count), np.uint16)
    non_empty = np.flatnonzero(np.diff(bounds))
    if not len(non_empty):
        return sketches
    values = elements.astype(np.uint32) | np.uint32(1)
    factors = splitmix64(np.arange(1, register_count + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    hashed = np.empty_like(values)
    starts = bounds[non_empty]
    minima = [
        np.minimum.reduceat(np.multiply(values, factor, out=hashed), starts)
        for factor in factors
    ]
    # The hash-to-level transform is monotonic, so it only needs to be applied to the minima.
    exponential = -np.log1p(-np.transpose(minima).astype(float) / 2**32) / _RATE
    sketches[non_empty] = np.floor(1 - np.log(exponential) / np.log(_BASE)).clip(
        0, 2**16 - 1
    )
    return sketches


def band_keys(sketches: np.ndarray, band_count: int) -> np.ndarray:
    """Hash each sketch's registers into one key per LSH band."""
    keys = np.zeros((len(sketches), band_count), np.uint64)
    for level in np.moveaxis(sketches.reshape(len(sketches), band_count, -1), 2, 0):
        keys = splitmix64(keys + level)
    return keys


def log_likelihoods(
    sketch: np.ndarray,
    size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
    similarities: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood of the registers per other set (rows) and similarity (columns).

    The joint likelihood counts the registers that are greater than, less than and equal to the
    other set's. Set sizes determine how the symmetric difference is split and bound the similarity.
    """
    size_fraction = (size / (size + other_sizes))[:, None]

    def probability_greater(fraction: np.ndarray) -> np.ndarray:
        exclusive_fraction = (fraction - (1 - fraction) * similarities).clip(min=1e-12)
        return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / np.log(_BASE)

    p_greater = probability_greater(size_fraction)
    p_less = probability_greater(1 - size_fraction)
    outcomes = (
        (np.greater, p_greater),
        (np.less, p_less),
        (np.equal, 1 - p_greater - p_less),
    )
    log_likelihood = sum(
        compare(sketch, other_sketches).sum(axis=1, keepdims=True)
        * np.log(probability.clip(min=1e-12))
        for compare, probability in outcomes
    )
    max_similarity = np.minimum(size_fraction, 1 - size_fraction) / np.maximum(
        size_fraction, 1 - size_fraction
    )
    return np.where(similarities <= max_similarity + 1e-9, log_likelihood, -np.inf)


def estimate(
    sketch: np.ndarray,
    size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood similarity to each other set, and a log-likelihood ratio.

    The ratio measures evidence against reaching ``threshold``, and is 0 if the estimate reaches it.
    """
    grid = np.append(_SIMILARITY_GRID, threshold)
    log_likelihood = log_likelihoods(sketch, size, other_sketches, other_sizes, grid)
    log_likelihood_gap = log_likelihood.max(axis=1) - log_likelihood[
        :, grid >= threshold
    ].max(axis=1)
    return grid[log_likelihood.argmax(axis=1)], log_likelihood_gap
