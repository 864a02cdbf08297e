"""Tests for substring deduplication against a reference that indexes every window."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from quaybook.llm import substrings
from quaybook.llm.count_min import CELLS_PER_KEY, CountMinSketch
from quaybook.llm.substrings import remove_repeated_passages, find_repeated_passages
from tests.llm.made_up import (
    corpus,
    replace_random_words,
    check_passthrough_and_collect,
    generate_text,
)


def reference_deduplicate_substrings(rows, window):
    words_by_doc = {doc_id: (text or "").encode().split() for doc_id, text in rows}
    first_doc_by_window, results = {}, {}
    for doc_id, words in sorted(words_by_doc.items()):
        removed_positions = set()
        for i in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(tuple(words[i : i + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(i, i + window))
        results[doc_id] = (
            len(words),
            len(removed_positions),
            [w for i, w in enumerate(words) if i not in removed_positions],
        )
    return sorted((doc_id, *results[doc_id]) for doc_id, _ in rows)


def make_edge_case_rows():
    passage = generate_text(50, "passage")
    short_passage = generate_text(49, "almost")
    base = generate_text(400, "base")
    texts = [
        *(
            f"{generate_text(n % 7, n)} {passage} {generate_text(n % 5, -n)}"
            for n in range(40)
        ),
        *(f"{n} {short_passage} {n}" for n in range(3)),
        *(replace_random_words(base, n % 6, n) for n in range(30)),
        *(base.replace(" ", "\r\n\x0b"), base.upper(), base.replace(" ", "\xa0")),
        *(
            f"{generate_text(30_000, 1)} {base}",
            f"{generate_text(60, 'own')} " * 3,
            "la " * 70,
            "la " * 90,
        ),
        *(None, "", " ", "short", "short"),
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 500), len(texts)), texts))
    return rows + rows[40:43]


@pytest.mark.parametrize(
    "window, cells_per_key", [(50, CELLS_PER_KEY), (50, 0.01), (3, 1)]
)
def test_matches_reference_regardless_of_sketch_size(
    spark, setting, window, cells_per_key
):
    if cells_per_key < 1:
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = make_edge_case_rows()
    documents = corpus(spark, [*rows, (None, rows[0][1])])
    results = find_repeated_passages(documents, window, cells_per_key).collect()
    actual = sorted((*row[:3], (row.text or "").encode().split()) for row in results)
    assert actual == reference_deduplicate_substrings(rows, window)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\ta  b\nc y\n"), (3, "a b c"), (4, None)]
    documents = corpus(spark, rows)
    actual = check_passthrough_and_collect(
        remove_repeated_passages(documents, 3), documents
    )
    assert actual == [rows[0], (2, " x\ty\n"), (3, ""), rows[3]]


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(corpus(spark, [])).collect() == []


def test_merged_sketches_never_underestimate_and_rarely_overestimate():
    keys = np.arange(30_000)
    sketch = CountMinSketch(CELLS_PER_KEY * len(keys))
    for batch in (keys[:20_000], keys[15_000:], np.zeros(1_000, np.int64)):
        sketch.add(batch, np.ones(len(batch)))
    estimates = sketch.estimate(keys)
    expected = 1 + ((keys == 0) | (abs(keys - 17_499.5) < 2_500))
    assert (estimates >= expected).all() and (estimates > expected).mean() < 0.002


def test_unique_windows_are_filtered_before_exact_pass(spark):
    documents = corpus(spark, [(n, generate_text(500, n)) for n in range(100)]).select(
        "doc_id", "text"
    )
    candidates = substrings._find_candidate_runs(documents, 50, 3, CELLS_PER_KEY)
    assert (candidates.agg(F.sum("count")).first()[0] or 0) < 0.01 * 100 * 451


def test_passage_shared_by_all_documents_does_not_skew_shards():
    batch = pa.record_batch(
        {"doc_id": range(800), "text": [generate_text(50, 0)] * 800}
    )
    _, keys, *_ = substrings._sketch_slice(batch, 50, 8)
    assert pc.max(pc.list_value_length(keys)).as_py() < 150
