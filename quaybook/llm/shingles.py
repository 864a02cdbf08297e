"""Shingle-based near-duplicate matching for a bounded number of texts within a single task."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quaybook.llm import set_sketch
from quaybook.llm.words import (
    WHITESPACE_LOWER_TABLE,
    PhraseHashes,
    TokenizedTexts,
    distinct_per_segment,
    concat_ranges,
    prefix_sums,
)

# Skip exact verification if the sketches' log-likelihood ratio against a match exceeds this value.
# This misses about one in ten million pairs whose similarity is exactly at the threshold.
_MAX_LOG_LIKELIHOOD_GAP = 14.0


class SimilarityConfig(NamedTuple):
    """Settings for linking texts whose shingle Jaccard similarity is at least ``threshold``.

    With the default bands, the false negative rate for a pair exactly at the threshold is three in
    a million at 0.8 and two in a billion at 0.85. A lower threshold needs more or narrower bands.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 42
    band_registers: int = 6


class ShingleSets:
    """Shingle sets for a batch of texts, stored as sorted hashes and SetSketch registers."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, similarity: SimilarityConfig):
        self._similarity = similarity
        self._words = words = TokenizedTexts(texts, WHITESPACE_LOWER_TABLE)
        counts = np.maximum(
            words.counts - similarity.shingle_words + 1, words.counts > 0
        )
        lengths = np.repeat(np.minimum(words.counts, similarity.shingle_words), counts)
        hashes = PhraseHashes(words.hashes()).at(
            concat_ranges(words.bounds[:-1], counts), lengths
        )
        self.hashes, self.bounds = distinct_per_segment(hashes, prefix_sums(counts))
        self.sizes = np.diff(self.bounds)
        register_count = similarity.bands * similarity.band_registers
        self.sketches = set_sketch.registers(self.hashes, self.bounds, register_count)
        self._numbers: dict[bytes, int] = {}
        self._members: dict[int, np.ndarray] = {}

    def link(self, labels: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """Label each connected component of near duplicates with the smallest of its ``labels``.

        Two texts are compared only if they share a band, are on different ``sides`` and still have
        different labels, so a group of near duplicates costs about one verification per text.
        """
        labels = labels.copy()
        keys = np.ascontiguousarray(
            set_sketch.band_keys(self.sketches, self._similarity.bands).T
        )
        for index in range(1, len(labels)):
            shared_bands = (keys[:, :index] == keys[:, index, None]).sum(
                axis=0, dtype=np.int16
            )
            candidates = np.flatnonzero(
                (shared_bands > 0) & (sides[:index] != sides[index])
            )
            for batch in _iter_growing_batches(
                candidates[np.argsort(-shared_bands[candidates], kind="stable")]
            ):
                for match in self._confirmed(
                    index, batch[labels[batch] != labels[index]], labels
                ):
                    min_label, max_label = sorted((labels[index], labels[match]))
                    labels[labels == max_label] = min_label
        return labels

    def _confirmed(
        self, index: int, candidates: np.ndarray, labels: np.ndarray
    ) -> Iterator[int]:
        """Yield the ``candidates`` that pass the sketch filter and then the exact Jaccard check."""
        if not len(candidates):
            return
        threshold = self._similarity.threshold
        _, log_likelihood_gap = set_sketch.estimate(
            self.sketches[index],
            self.sizes[index],
            self.sketches[candidates],
            self.sizes[candidates],
            float(threshold),
        )
        for candidate in candidates[log_likelihood_gap <= _MAX_LOG_LIKELIHOOD_GAP]:
            if labels[candidate] != labels[index]:
                left = self._full_set(index)
                right = self._full_set(candidate)
                intersection_size = np.count_nonzero(
                    left.take(left.searchsorted(right), mode="clip") == right
                )
                union_size = len(left) + len(right) - intersection_size
                if (
                    intersection_size * threshold.denominator
                    >= union_size * threshold.numerator
                ):
                    yield candidate

    def _full_set(self, index: int) -> np.ndarray:
        """Return a text's exact shingle set as sorted dictionary-encoded IDs rather than hashes."""
        if index not in self._members:
            words = self._words.split(index)
            length = min(len(words), self._similarity.shingle_words)
            shingles = set(
                map(b" ".join, zip(*(words[offset:] for offset in range(length))))
            )
            shingle_ids = [
                self._numbers.setdefault(shingle, len(self._numbers))
                for shingle in shingles
            ]
            self._members[index] = np.sort(np.array(shingle_ids, np.int32))
        return self._members[index]


def _iter_growing_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the values in exponentially growing batches of size 1, 7, 56 and so on."""
    start, stop = 0, 1
    while start < len(values):
        yield values[start:stop]
        start, stop = stop, 8 * stop
