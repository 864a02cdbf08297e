"""Test decontamination against a brute-force search, using synthetic items and documents."""

import re

import numpy as np
import pyarrow as pa
import pytest

from quaybook.llm import decontamination
from quaybook.llm.decontamination import (
    remove_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from quaybook.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from tests.llm.made_up import (
    corpus,
    check_passthrough_and_collect,
    generate_text,
    table,
)
from tests.support.compare import assert_same_rows

QUESTION = generate_text(20, "question")
SHARED = generate_text(13, "shared")
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"{SHARED} one"),
    (100, f"two {SHARED}"),
    (4, "Who? Ærlig-Åse!"),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
]
DOCUMENTS = [
    (1, f"Intro. {QUESTION.replace('k', 'K').replace(' ', ',  ')}; outro"),
    (2, f"{SHARED} {generate_text(247, 2)}"),
    (3, f"{SHARED} {generate_text(248, 3)}"),
    (4, "who ÆRLIG Åse, but not who ærlig åse"),
    (5, " ".join(QUESTION.split()[:12])),
    (6, " ".join(QUESTION.split()[12:])),
    (7, f"{generate_text(60_000, 7)} {QUESTION}"),
    *[(8, "a nameless item")] * 2,
    (11, None),
    (12, ""),
    (None, QUESTION),
]


def reference_tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_contamination_report(doc_id, text):
    tokens = reference_tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, reference_tokenize(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
    ):
        n = min(len(item_tokens), 13)
        ngrams = {
            tuple(item_tokens[i : i + n]) for i in range(len(item_tokens) - n + 1)
        } - {()}
        for start in (
            i for i in range(len(tokens)) if tuple(tokens[i : i + n]) in ngrams
        ):
            matched_positions.update(range(start, start + n))
            matched_item_ids.add(item_id)
    sorted_item_ids = sorted(map(str, matched_item_ids - {None}))
    return (
        doc_id,
        len(tokens),
        len(matched_positions),
        sorted_item_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(tokens),
    )


@pytest.fixture
def benchmark(spark):
    return table(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 200])
def test_matches_brute_force_regardless_of_benchmark_partitioning(
    spark, benchmark, part_bytes
):
    documents = corpus(spark, DOCUMENTS)
    expected = [reference_contamination_report(*row) for row in DOCUMENTS[:-1]]
    assert_same_rows(
        find_contamination(documents, benchmark, part_bytes=part_bytes), expected
    )

    retained_rows = check_passthrough_and_collect(
        drop_contaminated(documents, benchmark, part_bytes=part_bytes), documents
    )
    assert retained_rows == [row for row in DOCUMENTS if row[0] in (3, 5, 6, 7, 11, 12)]


def test_removes_benchmark_passages_and_preserves_other_text(spark, benchmark):
    documents = corpus(spark, DOCUMENTS)
    texts = dict(
        check_passthrough_and_collect(
            remove_benchmark_passages(documents, benchmark), documents
        )
    )
    assert texts[1] == "Intro. outro"
    assert texts[4] == "but not who ærlig åse"
    assert texts[7] == generate_text(60_000, 7) + " "
    assert (texts[5], texts[11], texts[12]) == (DOCUMENTS[4][1], None, "")


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda self: np.zeros(len(self.starts), np.uint64)
    )
    items = pa.table({"item_id": ["a", "b"], "text": ["one two", "three four"]})
    tokenized = TokenizedTexts(pa.array(["two three four five"]), ALPHANUMERIC_TABLE)
    assert list(decontamination._WindowSet.of(items, 13).occurrences(tokenized)) == [
        (1, 2, {"b"})
    ]


def test_handles_empty_corpus_and_empty_benchmark(spark, benchmark):
    documents = corpus(spark, DOCUMENTS[:2])
    assert find_contamination(corpus(spark, []), benchmark).collect() == []
    assert (
        check_passthrough_and_collect(
            drop_contaminated(documents, benchmark.limit(0)), documents
        )
        == DOCUMENTS[:2]
    )


def test_scans_corpus_once_without_shuffle(spark, benchmark):
    decontaminated_df = drop_contaminated(corpus(spark, DOCUMENTS), benchmark)
    plan = decontaminated_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("in_slices(") == 1
