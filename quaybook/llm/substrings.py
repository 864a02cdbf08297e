"""Substring deduplication: remove long passages that already occur in an earlier document.

Exact duplicates are identified first, by digest. The remaining documents are read twice:

1. Each batch counts its windows in a sparse sketch. The sketches are merged into one count-min
   sketch that is sharded by key, so it scales with the corpus and no single node has to hold it.
2. Only the windows that the sketch estimates to be repeated are digested and grouped exactly.

A window's sketch key is its minimizer: the smallest hash among its half-length n-grams. Equal
windows have equal keys, so the sketch still never undercounts. Adjacent windows usually share a
key, so a whole run of them needs only one entry.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    sort_array,
    struct,
)

from quaybook.llm.batches import SLICE_BYTES, to_list_array, map_texts
from quaybook.llm.corpus import drop_null_doc_ids, select_document_columns
from quaybook.llm.count_min import CELLS_PER_KEY, REPEATED, CountMinSketch
from quaybook.llm.words import (
    WHITESPACE_TABLE,
    PhraseHashes,
    TokenizedTexts,
    remove_word_spans,
    splitmix64,
    concat_ranges,
    prefix_sums,
)
from quaybook.operators.columns import unused_column_name
from quaybook.operators.joins import join_few, join_stored, find_duplicates
from quaybook.session import shuffle_partitions
from quaybook.sinks.scratch import staged, staged_result

WINDOW_WORDS = 50
# Maximum amount of text per sketch shard, which corresponds to about a million keys.
SHARD_BYTES = 64 << 20
_ALL_WORDS = 2**31 - 1


def find_repeated_passages(
    documents: DataFrame,
    window_size: int = WINDOW_WORDS,
    cells_per_key: float = CELLS_PER_KEY,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for each row.

    Words are split on ASCII whitespace and compared verbatim. A word is removed if it is part of a
    sequence of ``window_size`` words that also occurs in an input document with a smaller
    ``doc_id``. ``cells_per_key`` sets the sketch size, which affects the cost but never the result.

    Null, empty and short texts are unchanged. Repeats within a document and duplicate rows are
    also kept, because neither has a smaller id.
    """
    joined_df, deduplicated = _with_deduplicated_text(
        documents, window_size, cells_per_key
    )
    return joined_df.select("doc_id", inline(array(deduplicated)))


def remove_repeated_passages(
    documents: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows with their text deduplicated as in ``find_repeated_passages``."""
    joined_df, deduplicated = _with_deduplicated_text(
        documents, window_size, CELLS_PER_KEY
    )
    return select_document_columns(
        joined_df.withColumn("text", deduplicated["text"]), documents
    )


def _with_deduplicated_text(
    documents: DataFrame, window_size: int, cells_per_key: float
) -> tuple[DataFrame, Column]:
    documents = drop_null_doc_ids(documents)
    texts = documents.select("doc_id", "text")
    spans_col = unused_column_name("cuts", documents)
    spans_df = staged_result(
        texts.sparkSession,
        lambda: _find_spans_to_remove(texts, window_size, cells_per_key),
    )
    joined_df = join_few(
        documents, spans_df.toDF("doc_id", spans_col), ["doc_id"], "left"
    )
    return joined_df, remove_word_spans(
        col("text"), col(spans_col)["first"], col(spans_col)["length"], WHITESPACE_TABLE
    )


def _find_spans_to_remove(
    texts: DataFrame, window_size: int, cells_per_key: float
) -> DataFrame:
    """Return the spans to remove (``first`` word and ``length``) for each affected ``doc_id``."""
    digests_df = map_texts(
        texts,
        lambda batch: _digest_texts(batch, window_size),
        "doc_id bigint, digest binary, size int",
    )
    digests_df = staged(digests_df)
    duplicates_df = staged(
        find_duplicates(digests_df, ["digest"], ["doc_id"]).select("doc_id")
    )
    total_bytes = digests_df.agg(F.sum("size")).first()[0] or 0
    num_shards = max(
        shuffle_partitions(texts.sparkSession), math.ceil(total_bytes / SHARD_BYTES)
    )

    def group_runs_by_document() -> DataFrame:
        originals_df = join_few(texts, duplicates_df, ["doc_id"], "left_anti")
        runs_df = _find_candidate_runs(
            originals_df, window_size, num_shards, cells_per_key
        )
        return runs_df.groupBy("doc_id").agg(
            collect_set(struct("first", "count")).alias("runs")
        )

    windows_df = map_texts(
        join_few(
            texts, staged_result(texts.sparkSession, group_runs_by_document), ["doc_id"]
        ),
        lambda batch: _digest_windows(batch, window_size),
        "high bigint, low bigint, doc_id bigint, first int",
    )
    spans_df = _find_duplicate_windows(windows_df).withColumn(
        "length", lit(window_size)
    )
    spans_df = spans_df.union(duplicates_df.select("doc_id", lit(0), lit(_ALL_WORDS)))
    sorted_spans = sort_array(collect_list(struct("first", "length")))
    return spans_df.groupBy("doc_id").agg(sorted_spans.alias("cuts"))


def _find_duplicate_windows(windows_df: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``first`` word of windows that also occur under a smaller id."""
    windows_df = staged(windows_df)
    doc_id_ranges_df = windows_df.groupBy("high", "low").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    shared_df = staged(
        doc_id_ranges_df.filter(col("earliest") < col("latest")).drop("latest")
    )
    matched_df = join_stored(windows_df, shared_df, ["high", "low"])
    return matched_df.filter(col("doc_id") > col("earliest")).select("doc_id", "first")


def _find_candidate_runs(
    texts: DataFrame, window_size: int, num_shards: int, cells_per_key: float
) -> DataFrame:
    """Return window runs (``doc_id``, ``first``, ``count``) that may occur in several documents."""

    def merge_and_query_sketch(shard_parts: pa.Table) -> pa.Table:
        columns = {
            name: pc.list_flatten(shard_parts[name])
            for name in shard_parts.column_names[1:]
        }
        keys = columns.pop("key").to_numpy()
        weights = columns.pop("weight").to_numpy()
        sketch = CountMinSketch(math.ceil(cells_per_key * len(keys)))
        sketch.add(keys, weights)
        return pa.table(columns).filter(
            (sketch.estimate(keys) >= REPEATED) | (weights == 0)
        )

    partial_sketches_df = map_texts(
        texts,
        lambda batch: _sketch_slice(batch, window_size, num_shards),
        "shard int, key array<bigint>, weight array<tinyint>,"
        " doc_id array<bigint>, first array<int>, count array<int>",
        4 * SLICE_BYTES,
    )
    # A run's shard depends on its batch. Staging keeps the assignment stable across task retries.
    by_shard = staged(partial_sketches_df).groupBy("shard")
    return by_shard.applyInArrow(
        merge_and_query_sketch, "doc_id bigint, first int, count int"
    )


def _sketch_slice(batch: pa.RecordBatch, window_size: int, num_shards: int) -> list:
    """Build a batch's sparse sketch as one row per shard, with the window runs for each key.

    The first run of a key stores the key's count in the batch as its ``weight``. Later runs are
    known to be repeated; they get weight 0 and are salted across shards to avoid hot-key skew.
    """
    words = TokenizedTexts(batch["text"], WHITESPACE_TABLE)
    starts, keys = _window_keys(words, window_size)
    run_starts = np.flatnonzero(
        (np.diff(starts, prepend=-2) != 1) | (keys != np.roll(keys, 1))
    )
    run_starts = np.union1d(run_starts, np.flatnonzero(np.isin(starts, words.bounds)))
    run_lengths = np.diff(run_starts, append=len(starts))
    starts = starts[run_starts]
    keys = splitmix64(keys[run_starts])
    rows = words.text_of(starts)

    _, first_indices, key_counts = np.unique(
        keys, return_index=True, return_counts=True
    )
    weights = np.zeros(len(keys), np.int8)
    weights[first_indices] = np.minimum(key_counts, REPEATED)
    doc_ids = batch["doc_id"].to_numpy().astype(np.int64)[rows]
    salted_keys = splitmix64(keys + doc_ids.view(np.uint64))
    shard_ids = np.where(weights > 0, keys, salted_keys) % np.uint64(num_shards)

    used_shards, shard_indices = np.unique(shard_ids, return_inverse=True)
    order = np.argsort(shard_indices, kind="stable")
    fields = (
        keys.view(np.int64),
        weights,
        doc_ids,
        starts - words.bounds[rows],
        run_lengths,
    )
    return [
        used_shards,
        *(
            to_list_array(field[order], shard_indices[order], len(used_shards))
            for field in fields
        ),
    ]


def _window_keys(
    words: TokenizedTexts, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the minimizer key of every window."""
    ngram_size = window_size // 2 + 1
    min_hashes = PhraseHashes(words.hashes()).at(
        np.arange(len(words.starts) - ngram_size + 1), ngram_size
    )
    ngrams_covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while ngrams_covered < ngrams_per_window:
        step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        ngrams_covered = ngrams_covered + step
    starts = words.windows(window_size)
    return starts, min_hashes[starts]


def _digest_texts(batch: pa.RecordBatch, window_size: int) -> list:
    """Return the id, digest and byte size of each text with at least ``window_size`` words."""
    words = TokenizedTexts(batch["text"], WHITESPACE_TABLE)
    eligible_rows = np.flatnonzero(words.counts >= window_size)
    texts = [words.texts[row] for row in eligible_rows]
    return [
        batch["doc_id"].take(eligible_rows),
        list(map(_digest, texts)),
        list(map(len, texts)),
    ]


def _digest_windows(batch: pa.RecordBatch, window_size: int) -> list:
    """Return both digest halves, the document id and the position of every window in ``runs``."""
    words = TokenizedTexts(batch["text"], WHITESPACE_TABLE)
    starts_by_row = []
    for row, runs in enumerate(batch["runs"]):
        starts = concat_ranges(
            *(runs.values.field(name).to_numpy() for name in ("first", "count"))
        )
        starts_by_row.append(
            np.unique(starts[starts + window_size <= words.counts[row]])
        )

    def iter_digests() -> Iterator[bytes]:
        for row, starts in enumerate(starts_by_row):
            doc_words = words.split(row)
            text = b" ".join(doc_words)
            offsets = prefix_sums([len(word) + 1 for word in doc_words])
            for start, stop in zip(
                offsets[starts].tolist(), (offsets[starts + window_size] - 1).tolist()
            ):
                yield _digest(text[start:stop])

    high, low = np.frombuffer(b"".join(iter_digests()), np.int64).reshape(-1, 2).T
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, starts_by_row)))
    return [high, low, doc_ids, np.concatenate([np.empty(0, np.int64), *starts_by_row])]


def _digest(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()[:16]
