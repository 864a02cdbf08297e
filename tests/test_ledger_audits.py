"""Tests that ledger audits comparing rows shuffle them once and handle skewed documents."""

from datetime import datetime, timedelta

import pytest

from quaybook.audits.documents import double_reported_documents
from quaybook.audits.ledger import monthly_overcount_audit
from tests.support.build import create_data_dir, line
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.meters import collect_task_metrics

DOCUMENTS, LINES = 500, 8
BASELINE_ROWS = [
    line(
        document_id,
        line_no=line_no,
        rundvekt=str(line_no),
        vessel_id=document_id % (DOCUMENTS - 5),
    )
    for document_id in range(DOCUMENTS)
    for line_no in range(LINES)
]
SKEWED_ROW_FACTORIES = {
    "lines": lambda n: line(-1, line_no=n),
    "versions": lambda n: line(-1, version_no=100 * n, rundvekt=str(n)),
    "copies": lambda n: line(
        -1, received_at=datetime(2024, 1, 16) + timedelta(seconds=n)
    ),
}
AUDITS = [double_reported_documents, monthly_overcount_audit]


def count_shuffle_rows_per_task(spark, audit, data_dir, event_log_dir) -> list[int]:
    """Run an audit and return the number of shuffle records read by each task."""
    tasks = collect_task_metrics(
        spark, lambda: audit(spark, data_dir).collect(), event_log_dir
    )
    return [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks]


@pytest.mark.parametrize("audit", AUDITS)
def test_audit_shuffles_lines_once(spark, setting, tmp_path, audit):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    data_dir = create_data_dir(tmp_path, landing_lines=BASELINE_ROWS)
    assert sum(
        count_shuffle_rows_per_task(spark, audit, data_dir, tmp_path / "events")
    ) < 1.25 * len(BASELINE_ROWS)


def test_overcount_audit_sums_duplicates_and_compares_versions_with_one_sort(
    spark, tmp_path
):
    monthly_df = monthly_overcount_audit(
        spark, create_data_dir(tmp_path, landing_lines=BASELINE_ROWS)
    )
    assert (
        monthly_df._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_high_version_numbers_do_not_trigger_second_shuffle(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path, landing_lines=[row | {"version_no": 20_000} for row in BASELINE_ROWS]
    )
    rows_per_task = count_shuffle_rows_per_task(
        spark, monthly_overcount_audit, data_dir, tmp_path / "events"
    )
    assert sum(rows_per_task) < 1.25 * len(BASELINE_ROWS)


@pytest.mark.parametrize("audit", AUDITS)
@pytest.mark.parametrize("row", SKEWED_ROW_FACTORIES.values(), ids=SKEWED_ROW_FACTORIES)
def test_skewed_document_is_distributed_across_tasks(
    spark, setting, tmp_path, audit, row
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_rows = [row(i) for i in range(5_000)]
    null_id_rows = [record | {"document_id": None} for record in skewed_rows]
    data_dir = create_data_dir(
        tmp_path, landing_lines=BASELINE_ROWS + skewed_rows + null_id_rows
    )
    assert (
        max(count_shuffle_rows_per_task(spark, audit, data_dir, tmp_path / "events"))
        < len(skewed_rows) / 2
    )


@pytest.mark.parametrize("audit", AUDITS)
@pytest.mark.parametrize("row", SKEWED_ROW_FACTORIES.values(), ids=SKEWED_ROW_FACTORIES)
def test_audit_matches_reference_sql_for_skewed_and_regular_documents(
    spark, tmp_path, audit, row
):
    skewed_rows = [row(i) for i in range(5_000)]
    duplicate_rows = [record | {"document_id": -2} for record in skewed_rows]
    last_row_only = [skewed_rows[-1] | {"document_id": -3}]
    data_dir = create_data_dir(
        tmp_path,
        landing_lines=BASELINE_ROWS + skewed_rows + duplicate_rows + last_row_only,
    )
    assert_same_rows(audit(spark, data_dir), run_reference_sql(audit, data_dir))


def test_double_report_audit_handles_nulls_duplicates_and_withdrawn_lines(
    spark, tmp_path
):
    null_fields = {"vessel_id": None, "species_code": None, "forstehandsverdi": None}
    rows = [
        *[line(1, **null_fields)] * 2,
        line(2, line_no=None, version_no=None, received_at=None, **null_fields),
        line(3, **null_fields),
        line(3, line_no=2),
        line(3, line_no=2, version_no=1, dokumenttype=None),
        line(4, replaces_id=1, **null_fields),
        line(5, landingsdato=None, **null_fields),
        line(None, rundvekt="7"),
        line(6, rundvekt="7,0"),
    ]
    result_df = double_reported_documents(
        spark, create_data_dir(tmp_path, landing_lines=rows)
    )
    assert_same_rows(result_df, [(2, 1, 1, 1.0), (3, 1, 1, 1.0), (6, None, 1, 7.0)])


def test_overcount_audit_handles_nulls_duplicates_and_withdrawn_lines(spark, tmp_path):
    rows_by_month = {
        1: [line(None), line(None), line(None, version_no=-1, rundvekt="4")],
        2: [line(2, line_no=None), line(2, line_no=None, version_no=1, rundvekt=None)],
        3: [line(3), line(3, version_no=20_000, dokumenttype=None)],
        4: [line(4, received_at=None), line(5, version_no=None)],
        5: [line(6), line(6, received_at=datetime(2024, 6, 1), rundvekt="2")],
        6: [line(7, line_no=None), line(7, line_no=None, version_no=20_000)],
    }
    rows = [
        row | {"landingsdato": f"2024-{month}-15"}
        for month in rows_by_month
        for row in rows_by_month[month]
    ]
    assert_same_rows(
        monthly_overcount_audit(spark, create_data_dir(tmp_path, landing_lines=rows)),
        [
            (2024, 1, 1, 1, 1, 1.0, 1.0, 4.0),
            (2024, 2, 1, 0, 1, 0.0, 0.0, 1.0),
            (2024, 3, 0, 0, 1, 0.0, 0.0, 1.0),
            (2024, 4, 0, 2, 0, 0.0, 1.0, 0.0),
            (2024, 5, 1, 1, 0, 2.0, 1.0, 0.0),
            (2024, 6, 2, 0, 0, 2.0, 0.0, 0.0),
        ],
    )


@pytest.mark.parametrize("audit", AUDITS)
def test_audit_returns_no_rows_for_empty_ledger(spark, tmp_path, audit):
    assert_same_rows(audit(spark, create_data_dir(tmp_path, landing_lines=[])), [])
