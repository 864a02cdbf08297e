"""Tests for quality classifier accuracy on held-out labels and shrinkage on synthetic sites."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, xxhash64

from quaybook.llm.corpus import bounded_sample
from quaybook.llm.quality import filter_by_quality, score_quality, parse_url_site
from quaybook.sources.tables import read_table
from tests.llm.made_up import (
    corpus,
    check_passthrough_and_collect,
    generate_text,
    table,
)
from tests.support.compare import collect_tuples

SITE_FIELDS = ("site string", "folder string")


def make_labels_df(spark, rows):
    return table(spark, rows, "doc_id bigint, quality int")


def test_predicts_held_out_labels(spark, corpus_dir):
    documents, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.hash("doc_id") % 3 == 0
    scores = score_quality(
        documents, labels.filter(~is_held_out), col("source"), col("lang")
    )
    predictions = labels.filter(is_held_out).join(
        scores.select("doc_id", "kept"), "doc_id"
    )
    keep_rates_df = (
        predictions.dropna().groupBy("quality").agg(avg(col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.05


def test_identical_texts_are_scored_by_site_with_shrinkage_for_sparse_sites(spark):
    rng = random.Random(0)
    site_specs = {(f"host{n}", "a"): (60, 0.1 + 0.8 * (n % 2)) for n in range(8)}
    site_specs |= {
        ("host0", "clean"): (40, 0.95),
        ("host0", "new"): (0, 0),
        ("host1", "new"): (0, 0),
    }
    site_specs |= {("sparse", "a"): (1, 0.0), (None, None): (0, 0)}
    rows, labels, unlabelled_ids = [], [], {}
    for site, (count, positive_rate) in site_specs.items():
        unlabelled_ids[site] = len(rows)
        labels += [
            (len(rows) + n, int(rng.random() < positive_rate))
            for n in range(1, count + 1)
        ]
        rows += [
            (len(rows) + n, "all texts are alike", *site) for n in range(count + 1)
        ]

    documents = corpus(spark, rows, *SITE_FIELDS)
    scores = score_quality(
        documents, make_labels_df(spark, labels), col("site"), col("folder")
    )
    scores_by_id = {row.doc_id: row for row in scores.collect()}
    quality = {
        site: scores_by_id[doc_id].quality for site, doc_id in unlabelled_ids.items()
    }
    global_mean = sum(label for _, label in labels) / len(labels)
    assert quality["host2", "a"] < 0.25 and quality["host3", "a"] > 0.75
    assert quality["host0", "a"] < 0.25 and quality["host0", "clean"] > 0.75
    assert quality["host0", "new"] < 0.55 and quality["host1", "new"] > 0.75
    assert quality["host2", "a"] < quality["sparse", "a"] < global_mean
    assert quality[None, None] == pytest.approx(global_mean, abs=0.02)


def test_filter_handles_edge_case_rows(spark):
    good_rows = [(n, generate_text(40 + n, n), "a", None) for n in range(20)]
    spam_rows = [(n, "BUY!! $$$ " * n, None, "b") for n in range(20, 40)]
    long_row = (40, generate_text(50_000, 0), "a", "c")
    empty_rows = [(41, None, "a", "c"), (42, " ", None, None)]
    documents = corpus(
        spark,
        [
            *good_rows,
            good_rows[0],
            *spam_rows,
            long_row,
            *empty_rows,
            (None, "x", "a", "a"),
        ],
        *SITE_FIELDS,
    )
    labels = [(n, int(n < 20)) for n in range(5, 35)] + [
        (30, 1),
        (0, None),
        (None, 1),
        (99, 0),
    ]
    filtered_df = filter_by_quality(
        documents, make_labels_df(spark, labels), col("site"), col("folder")
    )
    assert check_passthrough_and_collect(filtered_df, documents) == [
        row[:2] for row in (good_rows[0], *good_rows, long_row)
    ]


@pytest.mark.parametrize("labels, quality", [([], 0.5), ([(1, 1)], (1 + 2 / 3) / 2)])
def test_keeps_non_empty_documents_when_a_label_class_is_missing(
    spark, labels, quality
):
    documents = corpus(spark, [(1, "one"), (2, "two"), (3, "")])
    scores = score_quality(documents, make_labels_df(spark, labels), lit("a"), lit("b"))
    rows = scores.orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True, True, False]
    assert rows[1].quality == pytest.approx(quality, abs=0.01)


def test_empty_input_returns_no_rows(spark):
    scores = score_quality(
        corpus(spark, []), make_labels_df(spark, [(1, 1)]), lit("a"), lit("b")
    )
    assert scores.collect() == []


def test_parses_host_and_path_from_url(spark):
    urls = [
        "https://WWW.Example.org/news/2024/a?b=/c/",
        "http://example.org/top.html",
        "::",
        None,
    ]
    sites = table(spark, zip(urls), "url string").select(*parse_url_site(col("url")))
    assert collect_tuples(sites) == [
        ("example.org", "news"),
        ("example.org", ""),
        *[(None, None)] * 2,
    ]


def test_sample_is_bounded_per_group_and_deterministic(spark):
    df = spark.range(5_000).withColumn("kind", col("id") < 7)
    first, second = (
        sorted(
            collect_tuples(
                bounded_sample(
                    df.repartition(num_partitions), 50, xxhash64("id"), ["kind"]
                )
            )
        )
        for num_partitions in (1, 3)
    )
    assert first == second
    assert [kind for _, kind in first] == [True] * 7 + [False] * 50
