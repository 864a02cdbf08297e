"""Tests for generic DataFrame operators against brute-force reference results."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit

from quaybook.operators import columns
from quaybook.operators.chains import find_ancestors, find_roots
from quaybook.operators.groups import find_upserts, top_per_key
from quaybook.operators.medians import exact_medians
from quaybook.operators.ordered import aggregate_preceding
from tests.support.build import make_df_from_csv
from tests.support.compare import assert_same_rows, collect_tuples


def test_headers_are_normalized_and_first_duplicate_keeps_its_name(spark):
    df = make_df_from_csv(spark, " Første (NOK)\xa0;2023; 2023;2023.1\n1;2;3;4")
    normalized_df = columns.normalize_headers(df)
    assert normalized_df.columns == ["første (nok)", "2023", "2023.1", "2023.1.1"]


def test_resolves_first_matching_alias_regardless_of_column_order(spark):
    df = make_df_from_csv(spark, "b;a.`x`\n1;2")
    weight_col = columns.resolve_required_column(df, "weight", ["z", "a.`x`", "b"])
    assert collect_tuples(
        df.select(weight_col, columns.resolve_optional_column(df, ["z"], lit(0)))
    ) == [("2", 0)]


@pytest.mark.parametrize("accuracy", [4, 10, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(1)
    values_by_key = {
        size: [rng.random() for _ in range(size)] for size in [*range(1, 45), 999, 1000]
    }
    values_by_key[-1] = [1.0] * 500 + [3.0] * 500
    values_by_key[-2] = [float(rng.randint(1, 3)) for _ in range(1001)]
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key int, value double")
    expected = [
        (key, len(values), median(values)) for key, values in values_by_key.items()
    ]
    assert_same_rows(exact_medians(df, ["key"], "value", accuracy), expected)


@pytest.fixture(scope="module")
def parents():
    rng = random.Random(2)
    random_graph = {node: rng.randint(0, 110) for node in range(100)}
    chain = {node: node + 1 for node in range(1000, 1130)}
    cycle = {2000 + i: 2000 + (i + 1) % 8 for i in range(8)}
    return random_graph | chain | cycle | {3000: 3000, 3001: 2003}


def walk_parent_chain(parents, node):
    ancestors = []
    while node in parents and parents[node] not in ancestors:
        node = parents[node]
        ancestors.append(node)
    return ancestors


def test_find_roots_handles_long_branching_and_cyclic_chains(spark, parents):
    paths = {node: walk_parent_chain(parents, node) for node in parents}
    expected = [
        (node, None, None) if path[-1] in parents else (node, path[-1], len(path))
        for node, path in paths.items()
    ]
    edges_df = spark.createDataFrame(parents.items(), "node bigint, parent bigint")
    assert_same_rows(find_roots(edges_df), expected)


def test_find_ancestors_returns_no_duplicates_for_cycles(spark, parents):
    expected = [
        (node, ancestor)
        for node in parents
        for ancestor in walk_parent_chain(parents, node)
    ]
    edges_df = spark.createDataFrame(parents.items(), "node bigint, parent bigint")
    assert_same_rows(find_ancestors(edges_df), expected)


@pytest.mark.parametrize("count", [3, 1200])
def test_top_per_key_handles_large_and_small_groups(spark, count):
    df = spark.range(5002, numPartitions=3).withColumn("key", col("id") < 5000)
    expected = [(4999 - i, True, i + 1) for i in range(count)]
    expected += [(5001, False, 1), (5000, False, 2)]
    assert_same_rows(top_per_key(df, ["key"], [desc("id")], count, "place"), expected)


@pytest.mark.parametrize("band_size", [None, 1, 7])
def test_aggregate_preceding_propagates_max_across_buckets(spark, band_size):
    rng = random.Random(3)
    rows = [
        (rng.randint(1, 3), position, rng.randint(0, 999)) for position in range(60)
    ]
    expected = [
        (
            key,
            position,
            value,
            max((v for k, p, v in rows if k == key and p < position), default=None),
        )
        for key, position, value in rows
    ]
    df = spark.createDataFrame(rows, "key int, at int, value int")
    bucket = band_size and floor(df.at / band_size)
    result_df = aggregate_preceding(
        df, "most", F.max, col("value"), ["key"], ["at"], bucket
    )
    assert_same_rows(result_df, expected)


def test_find_upserts_returns_only_new_keys_and_newer_versions(spark):
    schema = "key string, version int, text string"
    stored_df = spark.createDataFrame(
        [("a", 1, "x"), ("b", 2, "x"), ("c", 1, "x")], schema
    )
    incoming_df = spark.createDataFrame(
        [("a", 2, None), ("b", 1, "y"), ("d", 1, "y")] * 2, schema
    )
    upserts_df = find_upserts(incoming_df, stored_df, ["key"], ["version"])
    result_df = upserts_df.select(
        "key", "version", "text", col("previous.text").alias("before")
    )
    assert_same_rows(result_df, [("a", 2, None, "x"), ("d", 1, "y", None)])
