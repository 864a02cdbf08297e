"""Detect and remove benchmark contamination in training documents.

The n-gram hashes of the normalized benchmark items are broadcast as a set. Document n-grams are
looked up map-side, and each match is verified against the actual words to rule out hash collisions.
A benchmark larger than ``part_bytes`` is split into parts, each broadcast for a separate scan.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from quaybook.llm.batches import to_list_array, make_text_udf
from quaybook.llm.corpus import drop_null_doc_ids, select_document_columns
from quaybook.llm.words import (
    ALPHANUMERIC_TABLE,
    PhraseHashes,
    TokenizedTexts,
    remove_word_spans,
    concat_ranges,
    word_count,
)
from quaybook.operators.columns import unused_column_name
from quaybook.operators.joins import join_by_id
from quaybook.sinks.scratch import staged

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD = Fraction(1, 20)
PART_BYTES = 16 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold: Fraction = CONTAMINATION_THRESHOLD,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of letters and digits,
    with A-Z lowercased. An n-gram is ``ngram_size`` consecutive words of an item, or the whole item
    if it is shorter. A document word is a hit if it is part of a matching n-gram. A document is
    contaminated if it has at least one hit and its hit ratio is at least ``threshold``.
    ``item_ids`` is a sorted array of strings.

    Null and empty texts have no words in either input. An n-gram shared by several items matches
    all of them. Item IDs are deduplicated, and items with a null ID produce hits but are not listed.
    """
    df, overlap = _with_overlap(documents, benchmark, ngram_size, part_bytes)
    overlap_col = col("found")
    return df.select("doc_id", overlap.alias("found")).select(
        "doc_id",
        "found.n_words",
        size("found.hit_words").cast("bigint").alias("n_hit"),
        array_sort("found.item_ids").alias("item_ids"),
        _is_contaminated(overlap_col, threshold).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold: Fraction = CONTAMINATION_THRESHOLD,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop rows that ``find_contamination`` flags as contaminated, leaving the rest unchanged."""
    df, overlap = _with_overlap(documents, benchmark, ngram_size, part_bytes)
    return select_document_columns(
        df.filter(~_is_contaminated(overlap, threshold)), documents
    )


def remove_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the words matched by ``find_contamination`` from each text, keeping all rows."""
    df, overlap = _with_overlap(documents, benchmark, ngram_size, part_bytes)
    hits = overlap["hit_words"]
    cleaned = remove_word_spans(
        col("text"), hits, array_repeat(lit(1), size(hits)), ALPHANUMERIC_TABLE
    )
    return select_document_columns(df.withColumn("text", cleaned["text"]), documents)


class _WindowSet(NamedTuple):
    """Index of benchmark n-grams, sorted by hash. N-gram ``i`` is ``data[starts[i]:ends[i]]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    occupied: np.ndarray
    lengths: list[int]
    item_ids: list[str | None]
    data: bytes

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> "_WindowSet":
        words = TokenizedTexts(items["text"], ALPHANUMERIC_TABLE)
        counts = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        lengths = np.repeat(np.minimum(words.counts, ngram_size), counts)
        hashes = PhraseHashes(words.hashes()).at(starts, lengths)
        occupied = np.zeros(1 << (8 * len(hashes)).bit_length(), bool)
        occupied[_hash_slots(hashes, occupied)] = True
        order = np.argsort(hashes)
        locations = (
            words.starts[starts],
            words.ends[starts + lengths - 1],
            words.text_of(starts),
        )
        return cls(
            hashes[order],
            *(column[order].astype(np.int32) for column in locations),
            occupied,
            np.unique(lengths).tolist(),
            items["item_id"].to_pylist(),
            words.data,
        )

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, frozenset]]:
        """Yield the start word index, length and item IDs of each verified n-gram match."""
        phrase_hashes = PhraseHashes(words.hashes())
        ids_by_phrase = {}
        for length in self.lengths:
            starts = words.windows(length)
            hashes = phrase_hashes.at(starts, length)
            is_candidate = self.occupied[_hash_slots(hashes, self.occupied)]
            starts, hashes = starts[is_candidate], hashes[is_candidate]
            low, high = (
                np.searchsorted(self.hashes, hashes, side) for side in ("left", "right")
            )
            for hit in np.flatnonzero(low < high):
                phrase = words.phrase(starts[hit], length)
                if phrase not in ids_by_phrase:
                    ids_by_phrase[phrase] = self._holders(
                        phrase, range(low[hit], high[hit])
                    )
                if ids_by_phrase[phrase]:
                    yield starts[hit], length, ids_by_phrase[phrase]

    def _holders(self, phrase: bytes, candidates: range) -> frozenset:
        return frozenset(
            self.item_ids[self.items[i]]
            for i in candidates
            if self.data[self.starts[i] : self.ends[i]].split() == phrase.split()
        )


def _hash_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(table) - 1)


def _is_contaminated(overlap: Column, threshold: Fraction) -> Column:
    n_hit = size(overlap["hit_words"]).cast("bigint")
    return (n_hit > 0) & (
        n_hit * threshold.denominator >= overlap["n_words"] * threshold.numerator
    )


def _with_overlap(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int, part_bytes: int
) -> tuple[DataFrame, Column]:
    """Return the documents and a struct column of ``n_words``, ``hit_words`` and ``item_ids``."""
    documents = drop_null_doc_ids(documents)
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    if total_bytes <= part_bytes:
        return documents, _compute_overlap(_broadcast_windows(items, ngram_size))

    part_count = math.ceil(total_bytes / part_bytes)
    hit_dfs = []
    items = staged(items.distinct())
    for part in range(part_count):
        part_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(part_count)) == part
        )
        ngram_index = _broadcast_windows(part_items, ngram_size)
        overlap_df = documents.select(
            "doc_id", inline(array(_compute_overlap(ngram_index)))
        )
        hit_dfs.append(staged(overlap_df.filter(size("hit_words") > 0)))
        ngram_index.destroy()

    fields = ("hit_words", "item_ids")
    hits_col = unused_column_name("hits", documents)
    aggs = [
        array_distinct(flatten(collect_list(field))).alias(field) for field in fields
    ]
    merged = (
        reduce(DataFrame.union, hit_dfs)
        .groupBy("doc_id")
        .agg(struct(*aggs).alias(hits_col))
    )
    overlap = struct(
        word_count(col("text"), ALPHANUMERIC_TABLE).alias("n_words"),
        *(coalesce(col(hits_col)[field], array()).alias(field) for field in fields),
    )
    return join_by_id(documents, staged(merged), "doc_id", "left"), overlap


def _broadcast_windows(items: DataFrame, ngram_size: int) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        tuple(_WindowSet.of(items.toArrow(), ngram_size))
    )


def _compute_overlap(ngram_index: Broadcast) -> Column:
    def scan_batch(texts: pa.Array) -> list:
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        is_hit = np.zeros(words.bounds[-1], bool)
        id_sets_by_row = defaultdict(set)
        for start, length, item_ids in _WindowSet(*ngram_index.value).occurrences(
            words
        ):
            is_hit[start : start + length] = True
            id_sets_by_row[words.text_of(start)].add(item_ids)
        hit_indices = np.flatnonzero(is_hit)
        row_indices = words.text_of(hit_indices)
        return [
            words.counts,
            to_list_array(
                hit_indices - words.bounds[row_indices], row_indices, len(texts)
            ),
            [
                list(set().union(*id_sets_by_row[row]) - {None})
                for row in range(len(texts))
            ],
        ]

    schema = "n_words bigint, hit_words array<int>, item_ids array<string>"
    return make_text_udf(scan_batch, schema)(col("text"))
