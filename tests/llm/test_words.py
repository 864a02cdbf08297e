"""Tests that vectorized tokenization matches plain string splitting."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaybook.llm.batches import make_text_udf
from quaybook.llm.words import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_TABLE,
    PhraseHashes,
    TokenizedTexts,
    distinct_per_segment,
)
from tests.llm.made_up import corpus

TEXTS = st.lists(
    st.none() | st.text("aAb1_. \t\x0b\x1c\x00\xa0Äß😀", max_size=40), max_size=5
)
TOKENIZER_CASES = [
    (WHITESPACE_TABLE, r"[^\x20\x09-\x0D]+"),
    (ALPHANUMERIC_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
]


@pytest.mark.parametrize(
    "rule, pattern", TOKENIZER_CASES, ids=["spaced", "alphanumeric"]
)
@given(texts=TEXTS)
@settings(deadline=None, database=None)
def test_tokens_match_regex_and_hashes_identify_phrases(rule, pattern, texts):
    normalized = [
        (text or "").replace("A", "a" if rule is ALPHANUMERIC_TABLE else "A")
        for text in texts
    ]
    expected = [
        [word.encode() for word in re.findall(pattern, text)] for text in normalized
    ]
    words = TokenizedTexts(pa.array(texts, pa.string()), rule)
    assert [words.split(i) for i in range(len(texts))] == expected
    assert words.counts.tolist() == list(map(len, expected))

    for length in (1, 2):
        starts = words.windows(length)
        phrases = [words.phrase(i, length) for i in starts]
        hashes = PhraseHashes(words.hashes()).at(starts, length).tolist()
        assert len(set(phrases)) == len(set(hashes)) == len(set(zip(phrases, hashes)))


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)]
    variants += ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    assert len(
        set(TokenizedTexts(pa.array(variants), WHITESPACE_TABLE).hashes())
    ) == len(variants)


def test_does_not_deduplicate_across_adjacent_segments():
    values, offsets = distinct_per_segment(
        np.array([2, 1, 2, 2, 3]), np.array([0, 3, 3, 5, 5])
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 2, 3], [0, 2, 2, 4, 4])


def test_udf_receives_complete_texts_in_bounded_slices(spark):
    texts = ["x" * 40] * 30 + [None, "y" * 1000, ""]

    def compute_lengths(text_slice: pa.Array) -> list:
        lengths = [len(text or "") for text in text_slice.to_pylist()]
        return [lengths, [sum(lengths[:-1])] * len(lengths)]

    lengths_udf = make_text_udf(compute_lengths, "own int, others int", slice_bytes=100)
    rows = [
        row[0]
        for row in corpus(spark, enumerate(texts)).select(lengths_udf("text")).collect()
    ]
    assert [row.own for row in rows] == [len(text or "") for text in texts]
    assert 0 < max(row.others for row in rows) < 100
