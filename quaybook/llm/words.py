"""Vectorized tokenization of texts into flat arrays, with word and n-gram hashing."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from quaybook.llm.batches import make_text_udf

_SPACE = ord(" ")
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_MULTIPLIER = 0x9E3779B97F4A7C15


def make_tokenizer_table(
    is_word_byte: Callable[[bytes], bool], fold_case: bool
) -> bytes:
    """Build a byte translation table that maps separators to spaces, and optionally A-Z to a-z."""
    table = b"".join(
        byte if is_word_byte(byte := bytes([code])) else b" " for code in range(256)
    )
    return table.lower() if fold_case else table


# Split on ASCII whitespace, either preserving case or lowercasing A-Z.
WHITESPACE_TABLE = make_tokenizer_table(
    lambda byte: not byte.isspace(), fold_case=False
)
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
# Words consist of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
ALPHANUMERIC_TABLE = make_tokenizer_table(
    lambda byte: byte.isalnum() or not byte.isascii(), fold_case=True
)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    ``data`` holds the concatenated texts, translated by the tokenizer table, with text ``i``
    starting at ``offsets[i]``. Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``i`` has the
    ``counts[i]`` words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, tokenizer_table: bytes):
        self.texts = to_utf8_bytes(texts)
        self.data = b" ".join([b"", *self.texts, b" " * 8]).translate(tokenizer_table)
        self.offsets = 1 + prefix_sums([len(text) + 1 for text in self.texts])
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def phrase(self, start: int, length: int) -> bytes:
        """Return ``length`` words from word index ``start``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + length - 1]].split()
        )

    def split(self, text_index: int) -> list[bytes]:
        """Return all words of one text."""
        return self.data[
            self.offsets[text_index] : self.offsets[text_index + 1]
        ].split()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of every word, reading eight bytes at a time."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            masked = chunks[positions] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            return splitmix64(
                masked + remaining_bytes.astype(np.uint64) * np.uint64(_MULTIPLIER)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_words), extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            ),
        )
        return hashes


class PhraseHashes:
    """Polynomial prefix sums for hashing any word n-gram in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(word_hashes), base, np.uint64))

        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * compute_powers(_MULTIPLIER), out=self._sums[1:])
        self._inverses = compute_powers(pow(_MULTIPLIER, -1, 1 << 64))

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hashes of the ``length``-word n-grams starting at the given word indices."""
        return splitmix64(
            (self._sums[starts + length] - self._sums[starts]) * self._inverses[starts]
        )


def word_count(text: Column, tokenizer_table: bytes = WHITESPACE_TABLE) -> Column:
    """Count the words in a text, returning 0 for null."""
    return make_text_udf(
        lambda texts: [TokenizedTexts(texts, tokenizer_table).counts], "words bigint"
    )(text)["words"]


def remove_word_spans(
    text: Column, starts: Column, lengths: Column, tokenizer_table: bytes
) -> Column:
    """Remove word spans, given by their first word indices and their lengths.

    Returns a struct of ``n_words``, ``n_removed`` and the remaining ``text``. Each word is removed
    with its trailing separators; everything else is preserved. Spans may overlap or extend past
    the end of the text.
    """

    def remove_spans(
        texts: pa.Array, starts: pa.ListArray, lengths: pa.ListArray
    ) -> list:
        words = TokenizedTexts(texts, tokenizer_table)
        span_counts = pc.list_value_length(starts).fill_null(0).to_numpy()
        removed_counts = np.zeros(len(texts), np.int64)
        cleaned_texts = []
        for row in np.flatnonzero(span_counts):
            span_starts = starts[row].values.to_numpy()
            span_lengths = lengths[row].values.to_numpy()
            is_removed = covered(
                words.counts[row],
                span_starts,
                span_starts + span_lengths.astype(np.int64),
            )
            word_offsets = (
                words.starts[words.bounds[row] : words.bounds[row + 1]]
                - words.offsets[row]
            )
            boundaries = np.append(word_offsets, len(words.texts[row]))[
                np.diff(is_removed, prepend=0, append=0) != 0
            ]
            removed_counts[row] = is_removed.sum()
            cleaned_texts.append(
                replace_spans(
                    words.texts[row],
                    ((*span, b"") for span in boundaries.reshape(-1, 2)),
                )
            )
        return [
            words.counts,
            removed_counts,
            replace_texts(texts, span_counts > 0, cleaned_texts),
        ]

    schema = "n_words bigint, n_removed bigint, text string"
    return make_text_udf(remove_spans, schema)(text, starts, lengths)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for null."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def replace_texts(
    texts: pa.Array, mask: np.ndarray, new_texts: list[bytes]
) -> pa.Array:
    """Replace the texts selected by ``mask`` with ``new_texts``, in order."""
    replacements = pa.array(new_texts, pa.binary()).view(pa.string()).cast(texts.type)
    return pc.replace_with_mask(texts, pa.array(mask, pa.bool_()), replacements)


def replace_spans(text: bytes, edits: Iterable[tuple[int, int, bytes]]) -> bytes:
    """Replace spans, which must be sorted by start. Spans nested in an earlier one are ignored."""
    parts, cursor = [], 0
    for start, end, replacement in edits:
        if end > cursor:
            parts += [text[cursor:start], replacement]
            cursor = end
    return b"".join([*parts, text[cursor:]])


def covered(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that marks the positions within any range."""
    start_counts, stop_counts = (
        np.bincount(positions.clip(max=size), minlength=size + 1)
        for positions in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:size] > 0


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def prefix_sums(counts: np.ndarray | list[int]) -> np.ndarray:
    """Return the cumulative sums with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def distinct_per_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment between ``bounds``; return the values and new bounds."""
    values = values.copy()
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[bounds] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, bounds)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
