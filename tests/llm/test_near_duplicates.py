"""Test near-duplicate grouping against an all-pairs reference, and the underlying set sketch."""

import random
from itertools import combinations

import numpy as np
import pytest

from quaybook.llm import set_sketch
from quaybook.llm.components import connected_components
from quaybook.llm.near_duplicates import (
    BLOCK_BYTES,
    drop_near_duplicates,
    group_near_duplicates,
)
from quaybook.llm.shingles import SimilarityConfig
from quaybook.llm.words import splitmix64, prefix_sums
from tests.llm.made_up import (
    corpus,
    replace_random_words,
    check_passthrough_and_collect,
    generate_text,
    table,
)
from tests.support.compare import assert_same_rows


def reference_connected_components(nodes, edges) -> dict:
    components = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted((components[src], components[dst]))
        components = {
            node: min_label if label == max_label else label
            for node, label in components.items()
        }
    return components


def reference_duplicate_groups(rows, shingle_length):
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_length + 1, bool(tokens)))
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + shingle_length]) for start in starts
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if left
        and 100 * (overlap := len(left & right))
        >= 80 * (len(left) + len(right) - overlap)
    ]
    components = reference_connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def make_edge_case_texts() -> list[str | None]:
    base_text = generate_text(120, "base")
    shared_passage = generate_text(60, "passage")
    long_text = generate_text(20_000, "long")
    return [
        *(replace_random_words(base_text, i % 11, i) for i in range(110)),
        *(f"{shared_passage} {generate_text(4 + i % 20, i)}" for i in range(60)),
        *(make_numbered_text(5 * step, 5 * step + 80) for step in range(25)),
        *[base_text.replace(" ", "\t\n").replace("k", "K")] * 30,
        *(make_numbered_text(1000, stop) for stop in (1081, 1101)),
        *(make_numbered_text(2000, stop) for stop in (2080, 2101)),
        *(
            long_text,
            replace_random_words(long_text, 100, 0),
            "one",
            "ONE",
            "Ä",
            "ä",
            None,
            None,
            "",
            " \n",
        ),
    ]


@pytest.mark.parametrize("length, block_bytes", [(5, BLOCK_BYTES), (2, 30_000)])
def test_groups_match_brute_force_regardless_of_block_size(spark, length, block_bytes):
    texts = make_edge_case_texts()
    rows = list(zip(random.Random(0).sample(range(-100, 900), len(texts)), texts))
    rows += rows[:3]
    documents = corpus(spark, [*rows, (None, texts[0])])
    groups = group_near_duplicates(documents, SimilarityConfig(length), block_bytes)
    assert_same_rows(groups, reference_duplicate_groups(rows, length))


@pytest.mark.usefixtures("as_if_large")
def test_keeps_one_row_per_group_with_broadcast_disabled(spark):
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    rows = [
        (2, text),
        (2, text),
        (3, other_text),
        (4, None),
        (5, None),
        (7, replace_random_words(text, 1, 0)),
    ]
    documents = corpus(spark, [*rows, (8, other_text), (8, other_text), (None, "x")])
    assert (
        check_passthrough_and_collect(drop_near_duplicates(documents), documents)
        == rows[1:5]
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(corpus(spark, [])).collect() == []


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (700, 700),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(table(spark, edges + edges[:5], "a bigint, b bigint"))
    assert_same_rows(
        result, [(node, root) for node, root in expected.items() if node != root]
    )


def sketches(*sets: range) -> np.ndarray:
    hashes = splitmix64(
        np.concatenate([np.array(elements, np.uint64) for elements in sets])
    )
    return set_sketch.registers(hashes, prefix_sums(list(map(len, sets))), 252)


def test_union_sketch_equals_elementwise_max_of_input_sketches():
    empty, left, right, union = sketches(
        range(0), range(700), range(500, 900), range(900)
    )
    assert (np.maximum.reduce([empty, left, right]) == union).all()


@pytest.mark.parametrize(
    "start, stop", [(0, 1000), (0, 800), (110, 1110), (500, 1500), (990, 3000)]
)
def test_joint_jaccard_estimate_is_within_tolerance(start, stop):
    true_jaccard = (min(stop, 1000) - start) / max(stop, 1000)
    left, right = sketches(range(1000), range(start, stop))
    (estimated_jaccard,), (rejection_score,) = set_sketch.estimate(
        left, 1000, right[None], np.array([stop - start]), 0.8
    )
    assert estimated_jaccard == pytest.approx(true_jaccard, abs=0.07)
    assert rejection_score < 5 if true_jaccard >= 0.8 else rejection_score > 50
