"""Compare the adjusted monthly tables with the audits' SQL results applied in pure Python."""

import re
from operator import attrgetter

from quaybook.audits.documents import double_reported_documents, replacement_chains
from quaybook.audits.notation import date_order_audit
from quaybook.operators.ledger import bind_ledger
from quaybook.reports import adjusted
from tests.support import plain
from tests.support.build import make_input_df, line, read_rows
from tests.support.compare import assert_same_rows, run_reference_sql


def totals(lines):
    amounts = (
        float(sum(getattr(sale, name) for sale in lines))
        for name in ("weight", "value")
    )
    return *amounts, len(lines)


def test_net_monthly_excludes_replaced_and_duplicate_documents(spark, data_dir):
    chains = run_reference_sql(replacement_chains, data_dir).to_pylist()
    acyclic_chains = [row for row in chains if row["status"] != "loop"]
    replaced_ids = {row["original_id"] for row in acyclic_chains}
    replaced_ids |= {
        row["document_id"] for row in acyclic_chains if not row["in_force"]
    }
    duplicate_ids = set(
        run_reference_sql(double_reported_documents, data_dir)[
            "document_id"
        ].to_pylist()
    )

    def classify_sale(sale):
        if sale.document_id in replaced_ids:
            return "replaced"
        return (
            "doubled"
            if sale.document_id in duplicate_ids and sale.replaces_id is None
            else "counted"
        )

    expected = []
    lines = plain.get_sales_lines(read_rows(data_dir, "landing_lines"), current=True)
    for month, month_lines in plain.groups(lines, attrgetter("year", "month")).items():
        by_status = plain.groups(month_lines, classify_sale)
        deductions = [
            totals(by_status.get(status, []))[0] for status in ("replaced", "doubled")
        ]
        expected.append((*month, *totals(by_status.get("counted", [])), *deductions))
    assert_same_rows(adjusted.net_monthly(spark, data_dir), expected)


def test_redated_monthly_applies_detected_date_order(spark, data_dir):
    audit_rows = run_reference_sql(date_order_audit, data_dir).to_pylist()
    month_first_ids = {
        row["receiver_id"] for row in audit_rows if row["verdict"] == "month_first"
    }
    rows = read_rows(data_dir, "landing_lines")
    for row in rows:
        raw_date = (row["landingsdato"] or "").strip()
        if row["receiver_id"] in month_first_ids - {None}:
            row["landingsdato"] = re.sub(
                r"^([0-9]{1,2})\.([0-9]{1,2})\.", r"\2.\1.", raw_date
            )
        row["is_redated"] = (row["landingsdato"] or "").strip() != raw_date
    lines_by_month = plain.groups(
        plain.get_sales_lines(rows), attrgetter("year", "month")
    )
    expected = [
        (*month, *totals(month_lines), sum(sale.is_redated for sale in month_lines))
        for month, month_lines in lines_by_month.items()
    ]
    assert_same_rows(adjusted.redated_monthly(spark, data_dir), expected)


def test_corrects_dates_for_month_first_receiver(spark):
    dates = [(1, "01.13.2024"), (1, "01.02.2024"), (1, "2024-01-03"), (2, "01.02.2024")]
    rows = [
        line(1, receiver_id=receiver, landingsdato=text) for receiver, text in dates
    ]
    actual_df = adjusted.aggregate_redated_months(
        bind_ledger(make_input_df(spark, "landing_lines", rows))
    )
    assert_same_rows(
        actual_df, [(2024, 1, 3.0, 30.0, 3, 2), (2024, 2, 1.0, 10.0, 1, 0)]
    )
