"""A count-min sketch (Cormode and Muthukrishnan, 2005) for detecting duplicate keys."""

import numpy as np

from quaybook.llm.words import splitmix64

# These settings give a false-positive rate of about 1 in 5,000 for keys that occur once.
DEPTH = 4
CELLS_PER_KEY = 8
# Counters saturate at this value, so each cell fits in a byte.
REPEATED = 2


class CountMinSketch:
    """Rows of saturating counters, each with its own hash. Never underestimates a capped count."""

    def __init__(self, width: int, depth: int = DEPTH):
        self.cells = np.zeros((depth, max(width, 1)), np.uint8)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge in a sparse sketch, given as 64-bit ``keys`` and their ``counts``."""
        for row, counters in enumerate(self.cells):
            columns, inverse = np.unique(self._columns(keys, row), return_inverse=True)
            totals = counters[columns] + np.bincount(inverse, counts, len(columns))
            counters[columns] = np.minimum(totals, REPEATED)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Return an upper bound on each key's count, capped at ``REPEATED``."""
        estimates = [
            counters[self._columns(keys, row)]
            for row, counters in enumerate(self.cells)
        ]
        return np.minimum.reduce(estimates)

    def _columns(self, keys: np.ndarray, row: int) -> np.ndarray:
        hashed = splitmix64(keys.view(np.uint64) + np.uint64(row + 1))
        return (hashed % np.uint64(self.cells.shape[1])).astype(np.int64)
