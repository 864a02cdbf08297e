"""Test that mixes meet their targets and the cube method preserves totals and probabilities."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quaybook.llm import cube
from quaybook.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from quaybook.llm.queries import source_mix
from tests.llm.made_up import corpus, table
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.plain import groups


def make_weights_df(spark, weights: dict):
    return table(spark, weights.items(), "source string, weight double")


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 500, 90)
    probabilities = rng.uniform(size=90)
    sizes[:30] = 7
    seeds = rng.integers(2**62, size=(600, 90))
    flight_results = np.array(
        [
            cube.run_flight_phase(probabilities, sizes, trial_seeds)
            for trial_seeds in seeds
        ]
    )
    assert flight_results @ sizes == pytest.approx(probabilities @ sizes)
    assert flight_results.sum(axis=1) == pytest.approx(probabilities.sum())
    assert ((flight_results > 0) & (flight_results < 1)).sum(
        axis=1
    ).max() <= cube.LANDING_UNITS
    assert flight_results.mean(axis=0) == pytest.approx(probabilities, abs=0.08)

    selection = cube.run_landing_phase(flight_results[0], sizes)
    assert set(selection) == {0, 1}
    assert (
        abs((selection - probabilities) @ sizes) < 10
        and abs((selection - probabilities).sum()) < 2
    )


def test_targets_are_capped_redistributed_and_met_across_blocks(spark):
    rng = random.Random(0)
    doc_counts = {
        "hot": 4_000,
        "mid": 800,
        "small": 420,
        "tiny": 20,
        None: 700,
        "unwanted": 60,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, None, source, int(rng.lognormvariate(4, 1)))
        for doc_id, source in enumerate(sources)
    ]
    weights = {
        "hot": 1.0,
        "mid": 1.0,
        "small": 1.0,
        "tiny": 4.0,
        None: 0.5,
        "absent": 9.0,
    }
    documents = corpus(spark, rows, "source string", "tokens int")

    def collect_plan(documents, seed=0):
        options = {"size": col("tokens"), "seed": seed, "block_documents": 200}
        return sorted(
            plan_mix(documents, make_weights_df(spark, weights), **options).collect()
        )

    plan = collect_plan(documents)
    rows_by_source = groups(plan, lambda row: row.source)
    targets = {
        source: source_rows[0].target for source, source_rows in rows_by_source.items()
    }
    assert sum(targets.values()) == pytest.approx(sum(row[3] for row in rows))
    assert (
        targets["hot"] == targets["mid"] == 2 * targets[None]
        and targets["unwanted"] == 0
    )
    assert {row.copies for row in rows_by_source["tiny"] + rows_by_source["small"]} == {
        3
    }
    for source, source_rows in rows_by_source.items():
        sampling_rate = targets[source] / source_rows[0].source_size
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= 20
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 3
        )
        assert all(abs(row.copies - sampling_rate) < 1 for row in source_rows)
    assert (
        collect_plan(documents.repartition(2))
        == plan
        != collect_plan(documents, seed=1)
    )


def test_handles_duplicate_null_empty_and_oversized_documents(spark):
    rows = [
        (1, "a b", "small"),
        (1, "a b", "small"),
        (2, None, "small"),
        (3, "", "wordless"),
    ]
    rows += [(4, "x " * 50_000, None), (None, "lost", "small")]
    documents = corpus(spark, rows, "source string")
    mixed_df = mix_sources(
        documents, make_weights_df(spark, {"small": 1.0, "wordless": 1.0, None: 1.0})
    )
    assert mixed_df.columns == [*documents.columns, "copy_no_"]
    copy_counts = Counter(
        (row.doc_id, row.copy_no_, row.copy_no) for row in mixed_df.collect()
    )
    expected = {
        (doc_id, copy_no, "copy_no"): 3 - doc_id
        for doc_id in (1, 2)
        for copy_no in (1, 2, 3)
    }
    assert copy_counts == {**expected, (4, 1, "copy_no"): 1}


@pytest.mark.usefixtures("as_if_large")
def test_mix_matches_plan_with_broadcast_disabled(spark):
    rows = [(i, "word " * (i % 37), ("a", "b", None)[i % 3]) for i in range(3_000)]
    documents = corpus(spark, rows, "source string")
    weights = make_weights_df(spark, {"a": 1.0, "b": 2.5, None: 4.0})
    plan_df = (
        plan_mix(documents, weights).filter("copies > 0").select("doc_id", "copies")
    )
    assert_same_rows(
        mix_sources(documents, weights).groupBy("doc_id").count(),
        collect_tuples(plan_df),
    )


def test_handles_empty_input(spark):
    documents = corpus(spark, [], "source string")
    assert (
        mix_sources(documents, assign_cyclic_weights(documents, (1, 2))).collect() == []
    )


def test_weights_cycle_in_code_point_order(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    sources = ["", "B", "a", "s10", "s2", "é", "￿", "😀", None]
    documents = table(spark, zip(sources[::-1] * 2), "source string")
    assert_same_rows(
        assign_cyclic_weights(documents, (1, 2, 3)), zip(sources, (1, 2, 3) * 3)
    )


def test_sample_sources_meet_targets_within_tolerance(spark, corpus_dir):
    source_totals = (
        source_mix(spark, corpus_dir).groupBy("source", "target").agg(F.sum("taken"))
    )
    assert all(
        word_count == pytest.approx(target, rel=0.01)
        for _, target, word_count in collect_tuples(source_totals)
    )
