"""Compare the mixed-format inbox rollup with a pure-Python reference implementation."""

import re
from collections import Counter

import pytest

from quaybook.plans.inbox import roll_up_inbox
from quaybook.sources.tables import read_table
from quaybook.vocabulary import DOMESTIC, FOREIGN
from tests.support import plain
from tests.support.build import read_rows
from tests.support.compare import assert_same_rows, collect_tuples

FALLBACK_DATE_PATTERNS = {
    r"(\d{4})/(\d\d?)/(\d\d?)": r"\1-\2-\3",
    r"(\d\d?)/(\d\d?)/(\d{4})": r"\3-\2-\1",
    r"(\d{4})(\d\d)(\d\d)": r"\1-\2-\3",
}


@pytest.fixture
def further_dates(monkeypatch):
    def parse_timestamp(text, default_parser=plain.instant):
        for pattern, replacement in FALLBACK_DATE_PATTERNS.items():
            if match := re.fullmatch(pattern, (text or "").strip(), re.ASCII):
                return default_parser(match.expand(replacement))
        return default_parser(text)

    monkeypatch.setattr(plain, "instant", parse_timestamp)


def sniff_separator(lines: list[str]) -> str | None:
    def count_consistent_lines(separator: str) -> int:
        counts = Counter(
            len(plain.split_outside_quotes(line, separator)) for line in lines
        )
        return max(
            (n_lines for n_fields, n_lines in counts.items() if n_fields > 1), default=0
        )

    return max(
        filter(count_consistent_lines, ";,\t|:"),
        key=count_consistent_lines,
        default=None,
    )


def read(row: dict):
    """Parse an inbox row into a file object with ``kind``, ``fault`` and ``months`` set."""
    if row["file_path"].endswith(".zip"):
        file = plain.Archive({**row, "archive_id": row["file_id"]})
        file.kind = "archive"
    else:
        file = plain.Export(row)
        lines = file.table.lines
        file.table = plain.Table(lines, file.table.separator or sniff_separator(lines))
        file.crosstab_origin = FOREIGN if "utenland" in file.name else DOMESTIC
        aliases = file.crosstab_origin.aliases
        header = set(file.table.header)
        is_ledger = header & {*aliases.date} and header & {*aliases.weight}
        file.kind = "ledger" if is_ledger else "crosstab"
        file.sales, file.fault = file.table.sales(aliases, plain.tolerant, [])
    if file.kind != "crosstab":
        file.months = [] if file.fault else plain.months([file])
        return file
    file._read_crosstab()
    by_month = plain.groups([] if file.fault else file.cells, lambda cell: cell[:2])
    file.months = [
        (*month, sum(cell[2] for cell in cells), 0.0, len(cells))
        for month, cells in by_month.items()
    ]
    return file


@pytest.mark.usefixtures("further_dates")
def test_monthly_totals_and_rejected_files_match_reference(spark, data_dir, output):
    files = plain.latest(map(read, read_rows(data_dir, "inbox_files")))
    monthly_df, rejected_df = roll_up_inbox(
        read_table(spark, data_dir, "inbox_files"), output
    )
    assert_same_rows(
        monthly_df, [(f.id, f.path, f.kind, *row) for f in files for row in f.months]
    )
    assert_same_rows(
        rejected_df, [(f.id, f.path, f.kind, f.fault) for f in files if f.fault]
    )
    assert {file.kind for file in files if file.months} == {
        "archive",
        "ledger",
        "crosstab",
    }


def test_directory_input_respects_options_and_rerun_overwrites_output(
    spark, tmp_path, output
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.txt").write_text(
        "date;rundvekt\n2024/2/1;1\n1/3/2024;2\n20240401;3\n1.1.2024;4"
    )
    (inbox / "b.txt").write_text("m:2023\nmai:5\nmai:6")

    def run_rollup(*options):
        monthly_df, rejected_df = roll_up_inbox(str(inbox), output, *options)
        return collect_tuples(
            monthly_df.select("month", "rundvekt_tonn")
        ), collect_tuples(rejected_df.select("fault"))

    assert run_rollup() == ([(5, 11), (1, 4), (2, 1), (3, 2), (4, 3)], [])
    assert run_rollup((), False) == ([(1, 4)], [("no_year",)])
