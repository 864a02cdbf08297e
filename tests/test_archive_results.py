"""Compare the zipped extract jobs with pure-Python reference implementations."""

from collections import Counter
from itertools import pairwise

import pytest

from quaybook.catalog import table_jobs
from quaybook.vocabulary import LEDGER_ALIASES
from tests.support.build import read_rows
from tests.support.compare import assert_same_rows
from tests.support.plain import Archive, groups, latest, months


def get_current_archives(archives, *allowed_errors):
    return [
        a for a in latest(archives) if a.year and a.fault in (None, *allowed_errors)
    ]


def cells(archive, limit=None):
    return [
        (archive.id, record_no, column_no, name, cell)
        for record_no, record in enumerate(archive.table.records[:limit], 1)
        for column_no, (name, cell) in enumerate(zip(archive.table.written, record), 1)
    ]


def ledger(archive, limit=None):
    records = archive.table.roles(LEDGER_ALIASES)[:limit]
    return [
        (archive.id, record_no, archive.year, code, date, weight, value)
        for record_no, (date, code, weight, value) in enumerate(records, 1)
    ]


def starts_well(archive):
    table = archive.table
    return not any(table.surplus[:10]) and "\ufffd" not in "".join(table.lines[:11])


def archive_year_monthly(archives):
    return months(
        archive for archive in get_current_archives(archives) if archive.year == 2024
    )


def archive_backfill_monthly(archives):
    by_year = groups(get_current_archives(archives), lambda a: a.year)
    return [
        (year, *month) for year, group in by_year.items() for month in months(group)
    ]


def combine_extract_years(archives):
    for period, rows in groups(
        archive_backfill_monthly(archives), lambda row: row[1:3]
    ).items():
        totals = [sum(row[i] for row in rows) for i in (3, 4, 5)]
        cross_year_rows = [row for row in rows if row[0] != row[1]]
        cross_year_weight = float(sum(row[3] for row in cross_year_rows))
        yield *period, *totals, len(rows), sum(
            row[5] for row in cross_year_rows
        ), cross_year_weight


def archive_ledger_load(archives):
    return [
        record
        for a in get_current_archives(archives, "bad_number")
        for record in ledger(a)
    ]


def extract_records(archives):
    return archive_ledger_load(archives)


def first_extract_records(archives):
    for archive in filter(starts_well, archives):
        if all(
            archive.table.column(aliases) is not None for aliases in LEDGER_ALIASES[:3]
        ):
            yield from ledger(archive, 10)


def archive_preview(archives):
    return [
        cell for archive in filter(starts_well, archives) for cell in cells(archive, 10)
    ]


def zipped_cells(archives):
    well_formed_archives = [a for a in archives if a.is_readable and not a.table.fault]
    return [cell for archive in well_formed_archives for cell in cells(archive)]


def archive_validation(archives):
    latest_archives = latest(archives)
    for archive in archives:
        record_count = len(archive.table.records) if archive.is_readable else None
        yield archive.id, archive.year, archive in latest_archives, archive.member, record_count, archive.fault


def ledger_alias_binding(archives):
    for archive in (a for a in archives if a.is_readable):
        header = archive.table.header
        for role, aliases in LEDGER_ALIASES._asdict().items():
            if matches := [alias for alias in aliases if alias in header]:
                yield archive.id, role, matches[0], header.index(matches[0]) + 1, len(
                    matches
                ), "bound"
            else:
                yield archive.id, role, None, None, 0, (
                    "default" if role == "value" else "absent"
                )


def archive_header_drift(archives):
    readable_archives = [a for a in latest(archives) if a.year and a.is_readable]
    for folder, group in groups(readable_archives, lambda a: a.folder).items():
        for earlier, later in pairwise(sorted(group, key=lambda a: a.year)):
            headers = earlier.table.header, later.table.header
            for name in {*headers[0], *headers[1]}:
                old_pos, new_pos = (
                    h.index(name) + 1 if name in h else None for h in headers
                )
                if old_pos != new_pos:
                    drift = (
                        "added" if not old_pos else "moved" if new_pos else "removed"
                    )
                    yield folder, later.year, name, earlier.year, drift, old_pos, new_pos


def archive_redelivery_diff(archives):
    for versions in groups(
        (a for a in archives if not a.fault), lambda a: a.path
    ).values():
        for older, newer in pairwise(sorted(versions, key=lambda a: a.order)):
            count_deltas = Counter(newer.sales)
            count_deltas.subtract(older.sales)
            changes = [(*sale, delta) for sale, delta in count_deltas.items() if delta]
            for period, rows in groups(
                changes, lambda row: (row[0].year, row[0].month)
            ).items():
                counts = [
                    sum(max(sign * row[3], 0) for row in rows) for sign in (1, -1)
                ]
                amounts = [sum(row[i] * row[3] for row in rows) for i in (1, 2)]
                yield newer.id, *period, older.id, *counts, *amounts


def extract_refresh_monthly(archives):
    for archive in latest(a for a in archives if a.year and not a.fault):
        yield from (
            (archive.path, archive.id, archive.year, *month)
            for month in months([archive])
        )


def stream_archive_ingest(archives):
    for archive in (a for a in archives if a.year and not a.fault):
        yield from (
            (archive.id, archive.path, archive.year, *month)
            for month in months([archive])
        )


@pytest.fixture(scope="module")
def archives(data_dir):
    return [Archive(row) for row in read_rows(data_dir, "extract_archives")]


@pytest.mark.parametrize(
    "expected",
    [
        archive_year_monthly,
        archive_backfill_monthly,
        combine_extract_years,
        archive_ledger_load,
        extract_records,
        first_extract_records,
        archive_preview,
        zipped_cells,
        archive_validation,
        ledger_alias_binding,
        archive_header_drift,
        archive_redelivery_diff,
        extract_refresh_monthly,
        stream_archive_ingest,
    ],
)
def test_job_matches_reference(spark, data_dir, archives, expected):
    assert_same_rows(
        table_jobs()[expected.__name__](spark, data_dir), expected(archives)
    )
