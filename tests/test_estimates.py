"""Test that sketches and samples stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from operator import attrgetter
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from quaybook.audits import lines as line_audits
from quaybook.audits import profiles
from quaybook.reports import vessels
from quaybook.sources.tables import read_ledger
from tests.support import plain
from tests.support.build import read_rows
from tests.support.compare import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def ledger_rows(data_dir):
    return read_rows(data_dir, "landing_lines")


def assert_profile_within_tolerance(profile, values):
    row_count, missing_count, max_length, distinct_count, top_value, top_count = profile
    counts = Counter(filter(plain.present, values))
    assert (row_count, missing_count) == (len(values), len(values) - counts.total())
    if not counts:
        assert (max_length, distinct_count, top_value, top_count) == (
            None,
            0,
            None,
            None,
        )
        return
    assert max_length == max(map(len, counts))
    assert abs(distinct_count - len(counts)) <= max(3, 0.1 * len(counts))
    assert top_value in counts
    assert max(counts.values()) - counts[top_value] <= 0.005 * row_count
    assert abs(top_count - counts[top_value]) <= 0.005 * row_count


def test_column_profiles(spark, data_dir, ledger_rows):
    rows_by_year = plain.groups(ledger_rows, lambda row: row["extract_year"])
    actual = collect_tuples(profiles.approx_column_profile(spark, data_dir))
    assert len(actual) == len(rows_by_year) * len(profiles.TEXT_COLUMNS)
    for year, column, *profile in actual:
        assert_profile_within_tolerance(
            profile, [row[column] for row in rows_by_year[year]]
        )


def test_column_profiles_beyond_sketch_capacity(spark):
    row_id = col("id")
    df = spark.range(60_000, numPartitions=5).select(
        lit(1).alias("part"),
        row_id.cast("string").alias("unique"),
        when(row_id % 90 == 0, "🐟" * 9)
        .otherwise(row_id.cast("string"))
        .alias("one_common"),
        when(row_id % 2 == 0, "NA").alias("missing"),
    )
    values_by_column = df.toArrow().to_pydict()
    for _, column, *profile in collect_tuples(
        profiles.profile_columns(df, df.columns[1:], "part")
    ):
        assert_profile_within_tolerance(profile, values_by_column[column])


def assert_quantiles_within_tolerance(summary, weights):
    count, *quantiles, max_weight = summary
    weights = sorted(map(float, weights))
    assert (count, max_weight) == (len(weights), weights[-1])
    assert quantiles == sorted(quantiles)
    for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
        ranks = range(
            bisect_left(weights, estimate) + 1, bisect_right(weights, estimate) + 1
        )
        assert (
            min(abs(rank - probability * count) for rank in ranks) <= 1 + 0.005 * count
        )


def test_weight_quantiles(spark, data_dir, ledger_rows):
    positive_lines = [
        line for line in plain.get_sales_lines(ledger_rows) if line.weight > 0
    ]
    lines_by_species_year = plain.groups(
        positive_lines, attrgetter("species_code", "year")
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(profiles.approx_weight_quantiles(spark, data_dir))
    }
    assert actual.keys() == lines_by_species_year.keys()
    for key, group in lines_by_species_year.items():
        assert_quantiles_within_tolerance(actual[key], [line.weight for line in group])


def test_weight_quantiles_beyond_sketch_capacity(spark):
    weight = (pmod(F.hash("id"), 100_000) + 1).alias("weight")
    lines_df = spark.range(200_000, numPartitions=9).select(
        lit("cod").alias("species_code"), lit(2024).alias("year"), weight
    )
    (summary,) = collect_tuples(profiles.estimate_weight_quantiles(lines_df))
    assert_quantiles_within_tolerance(
        summary[2:], lines_df.toArrow()["weight"].to_pylist()
    )


def test_active_vessels(spark, data_dir, ledger_rows):
    ids_by_group = {}
    for line in plain.get_sales_lines(ledger_rows):
        if None not in (line.species_code, line.vessel_id):
            levels = {
                "month": (line.year, line.month),
                "year": (line.year, None),
                "all": (None, None),
            }
            for level, period in levels.items():
                ids_by_group.setdefault((level, line.species_code, *period), []).append(
                    line.vessel_id
                )
    actual = {
        row[:4]: row[4:]
        for row in collect_tuples(vessels.approx_active_vessels(spark, data_dir))
    }
    assert actual.keys() == ids_by_group.keys()
    for key, ids in ids_by_group.items():
        assert actual[key] == (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))


def test_merging_large_monthly_sketches_deduplicates_vessels(spark, output):
    lines_df = spark.range(300_000).select(
        lit("cod").alias("species_code"),
        lit(2024).alias("year"),
        (col("id") % 3 + 1).alias("month"),
        (col("id") % 100_000).alias("vessel_id"),
    )
    vessels.write_vessel_sketches(lines_df, output)
    actual = vessels.estimate_active_vessels(
        spark.read.parquet(f"{output}/vessel_sketches")
    ).collect()
    assert [row.vessels for row in actual] == [pytest.approx(100_000, rel=0.05)] * 5


def test_monthly_sample_is_uniform_complete_and_deterministic(
    spark, data_dir, ledger_rows
):
    lines_by_month = plain.groups(
        plain.get_sales_lines(ledger_rows, current=True), attrgetter("year", "month")
    )
    sample_df = line_audits.audit_sample_by_month(spark, data_dir)
    samples_by_month = plain.groups(collect_tuples(sample_df), lambda row: row[:2])
    assert samples_by_month.keys() == lines_by_month.keys()

    key_ranks, weight_ranks = [], []
    for month, population in lines_by_month.items():
        lines = sorted(
            (line.document_id, line.line_no, float(line.weight)) for line in population
        )
        expected_numbering = [
            (i + 1, len(population)) for i in range(min(25, len(population)))
        ]
        assert sorted(row[2:4] for row in samples_by_month[month]) == expected_numbering
        assert len({row[4:] for row in samples_by_month[month]}) == len(
            expected_numbering
        )
        for ranks, sorted_lines in (
            (key_ranks, lines),
            (weight_ranks, sorted(lines, key=lambda row: row[2])),
        ):
            ranks += [
                (sorted_lines.index(row[4:]) + 0.5) / len(population)
                for row in samples_by_month[month]
            ]
    for ranks in (key_ranks, weight_ranks):
        assert mean(ranks) == pytest.approx(0.5, abs=1.5 / len(ranks) ** 0.5)
    assert_same_rows(
        line_audits.sample_lines_by_month(read_ledger(spark, data_dir).repartition(5)),
        sample_df,
    )
