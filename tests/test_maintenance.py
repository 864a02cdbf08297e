"""Tests that stored tables reach the same state after reordered, repeated or interrupted loads."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from quaybook.maintenance import corrections, editions, extracts
from quaybook.operators.monthly import project_monthly, published_totals
from quaybook.sinks.scratch import staged
from quaybook.sources.tables import bind_sheets, read_table
from quaybook.vocabulary import MONTH_NAMES
from tests.support import awkward, plain
from tests.support.build import (
    YEARS,
    create_data_dir,
    make_delivery,
    make_extract,
    make_input_df,
    line,
    read_rows,
    make_sheet_row,
)
from tests.support.compare import assert_same_rows, run_reference_sql, collect_tuples
from tests.support.meters import collect_task_metrics
from tests.support.stops import stop_at_marker


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return create_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


def expected_series(rows):
    for key, history in plain.figures(rows).items():
        (*_, first_value), (_, sheet_id, _, latest_value) = history[0], history[-1]
        yield *key, latest_value, sheet_id, first_value, len(
            {entry[1] for entry in history}
        )


@pytest.mark.usefixtures("as_if_large")
def test_upserts_are_order_independent_resumable_and_idempotent(
    spark, awkward_dir, output
):
    expected = run_reference_sql(corrections.ledger_upsert_current, awkward_dir)
    raw_df = read_table(spark, awkward_dir, "landing_lines").select(
        expected.schema.names
    )
    corrections.upsert_extracts(raw_df.filter("extract_year = 2025"), output)
    with stop_at_marker("-2024"):
        corrections.upsert_extracts(raw_df, output)
    resumed_df = corrections.upsert_extracts(raw_df, output)
    assert_same_rows(resumed_df, expected)
    assert set(corrections.upsert_extracts(raw_df, output).inputFiles()) == set(
        resumed_df.inputFiles()
    )


def test_extract_with_new_rows_is_merged_again(spark, output):
    rows = [line(1), line(1, version_no=1, rundvekt=None)]
    for row_count in (1, 2):
        stored_df = corrections.upsert_extracts(
            make_input_df(spark, "landing_lines", rows[:row_count]), output
        )
    assert collect_tuples(stored_df.select("version_no", "rundvekt")) == [(1, None)]


@pytest.mark.usefixtures("as_if_large")
def test_failure_between_lines_and_totals_commits_does_not_double_count(
    spark, awkward_dir, output
):
    raw_df = read_table(spark, awkward_dir, "landing_lines")
    with stop_at_marker("totals/_steps/0000000002"):
        corrections.merge_monthly_loads(raw_df, output)
    totals = corrections.merge_monthly_loads(raw_df, output)

    expected = run_reference_sql(corrections.monthly_incremental_merge, awkward_dir)
    changelog_df = totals.history().select(
        "extract_year", "year", "month", "action", *published_totals()
    )
    assert_same_rows(changelog_df, expected)
    assert set(expected["action"].to_pylist()) == {"insert", "update", "delete"}
    latest_by_month = {row[1:3]: row[4:] for row in sorted(collect_tuples(expected))}
    expected_totals = [
        (*month, *sums) for month, sums in latest_by_month.items() if sums[-1]
    ]
    assert_same_rows(project_monthly(totals.read()), expected_totals)


def test_retrying_failed_load_with_new_rows_does_not_double_count(spark, output):
    with stop_at_marker("totals/_steps"):
        corrections.merge_monthly_loads(
            make_input_df(spark, "landing_lines", [line(1)]), output
        )
    extended_df = make_input_df(spark, "landing_lines", [line(1), line(2)])
    totals = corrections.merge_monthly_loads(extended_df, output)
    assert collect_tuples(project_monthly(totals.read())) == [(2024, 1, 2.0, 20.0, 2)]


def test_merged_editions_match_reference_implementation(spark, data_dir):
    expected = expected_series(read_rows(data_dir, "crosstab_rows"))
    assert_same_rows(editions.crosstab_edition_merge(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_edition_merge_handles_partial_out_of_order_and_duplicate_sheets(spark, output):
    rows = awkward.generate_tables()["crosstab_rows"]
    sheets_df = bind_sheets(make_input_df(spark, "crosstab_rows", rows))
    with stop_at_marker("series/_steps/0000000002"):
        editions.merge_editions(sheets_df.filter(col("row_no") > 2), output)
    series = editions.EditionSeries(spark, output)
    for label in ("all", "all", "all again"):
        series.record(label, sheets_df)
        series.settle()
    assert_same_rows(series.read().rows, expected_series(rows))
    assert_same_rows(series.read().rejected, [(41, 1, 2021, "5 t")])


def test_large_load_does_not_collect_keys_to_driver(spark, setting, tmp_path, output):
    setting("spark.sql.autoBroadcastJoinThreshold", "2m")
    year_values = {f"y{year}": "1" for year in YEARS}
    rows = [
        make_sheet_row(1, month, name, **year_values)
        for month, name in enumerate(MONTH_NAMES, 1)
    ]
    value_cols = {
        name: F.abs(F.hash("id", "row_no", lit(name))).cast("string")
        for name in year_values
    }
    id_cols = {"sheet_id": col("id"), "receiver_id": xxhash64("id")}
    replicated_df = make_input_df(spark, "crosstab_rows", rows).crossJoin(
        spark.range(2_000)
    )
    sheets_df = bind_sheets(
        staged(replicated_df.withColumns(value_cols | id_cols).drop("id"))
    )
    series = editions.EditionSeries(spark, output)

    def merge_twice():
        for label in ("all", "all again"):
            series.record(label, sheets_df)
            series.settle()

    tasks = collect_task_metrics(spark, merge_twice, tmp_path / "events")
    # Allow for the few kilobytes of metrics included in every task result.
    assert sum(max(task["Result Size"] - 20_000, 0) for task in tasks) < 500_000
    assert collect_tuples(series.read().rows.groupBy("editions").count()) == [
        (1, 2_000 * 12 * len(YEARS))
    ]


def test_refresh_atomically_replaces_extracts_only_with_newer_valid_ones(spark, output):
    def refresh_and_collect(*rows):
        table = extracts.ExtractMonthlyTotals(spark, output)
        table.refresh(make_input_df(spark, "extract_archives", list(rows)))
        return sorted(collect_tuples(table.read().rows.select("archive_id", "month")))

    may, june = "0;2024-05-01;1;1", "0;2024-06-01;1;1"
    first_batch = [
        make_extract(n, 2024, may, june, office=office)
        for n, office in enumerate("abcd", 1)
    ]
    initial_rows = refresh_and_collect(*first_batch)
    second_batch = [
        make_extract(5, 2024, june, office="a"),
        make_extract(6, 2024, office="b"),
        make_delivery(7, "c/fangstdata_2024.csv.zip", "no archive at all"),
        make_extract(8, 2024, june, office="d", day=0),
    ]
    with stop_at_marker("extracts/_steps"):
        refresh_and_collect(*second_batch)
    assert refresh_and_collect() == initial_rows

    expected = [(3, 5), (3, 6), (4, 5), (4, 6), (5, 6)]
    assert refresh_and_collect(*second_batch) == expected
    assert refresh_and_collect(*first_batch, *second_batch) == expected
    rejected_df = extracts.ExtractMonthlyTotals(spark, output).read().rejected
    assert collect_tuples(rejected_df.select("archive_id", "fault")) == [(7, "not_zip")]
