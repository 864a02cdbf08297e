"""Test that the CLI dispatches to each job with the given arguments."""

from pathlib import Path

import pytest

from quaybook import cli
from tests.support.build import (
    create_data_dir,
    make_delivery,
    make_extract,
    line,
    make_sheet_row,
    write_table,
)

SLASH_DATE_EXTRACT = make_extract(1, 2024, "0;2024/05/15;7;1")
COLON_SEPARATED_EXPORT = make_delivery(1, "landings_og_art.csv", "m:2024\nmai:7")

COMMANDS = [
    ("monthly", "landing_lines", ["--date-format", "yyyy-M-d"], "monthly"),
    ("clean", "landing_lines", [], "lines/extract_year=2024"),
    ("to-crosstab", "landing_lines", ["--years", "2024"], "species_crosstabs.csv"),
    ("year", "extract_archives", ["2024"], "monthly_2024"),
    (
        "backfill",
        "extract_archives",
        ["--years", "2024", "--redo"],
        "monthly/extract_year=2024",
    ),
    ("combine", "extract_archives", [], "monthly_combined"),
    ("load", "extract_archives", [], "ledger/extract_year=2024"),
    ("preview", "extract_archives", ["--records", "1"], "preview"),
    ("crosstabs", "export_files", ["domestic"], "domestic"),
    ("publish", "export_files", [], "landings_foreign_monthly.csv"),
    ("loose", "export_files", [], "loose_monthly"),
    (
        "inbox",
        "export_files",
        ["--no-sniff", "--further-date-formats"],
        "inbox_monthly",
    ),
    ("cells", "export_files", ["--sniff"], "cells"),
    ("upsert", "landing_lines", [], "current_lines"),
    ("merge", "landing_lines", [], "totals"),
    ("editions", "crosstab_rows", [], "series"),
    ("refresh", "extract_archives", [], "extracts"),
    ("stream", "landing_lines", ["intake-quality"], "intake_quality"),
    ("report", None, ["date_order_audit"], "date_order_audit"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return create_data_dir(
        tmp_path_factory.mktemp("input"),
        landing_lines=[line(1), line(2, rundvekt="2 t")],
        crosstab_rows=[make_sheet_row(1, 1, "mai", y2024="1")],
        extract_archives=[make_extract(1, 2024, "0;2024-05-01;1;1")],
        export_files=[make_delivery(1, "landings_og_art.csv", "m;2024\nmai;1")],
    )


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize(
    "command, table, options, written", COMMANDS, ids=[c[0] for c in COMMANDS]
)
def test_command_writes_output(folder, output, command, table, options, written):
    cli.main(
        [command, f"{folder}/{table}.parquet" if table else folder, output, *options]
    )
    assert Path(output, written).exists()


def test_prints_rejected_rows(folder, output, capsys):
    cli.main(["monthly", f"{folder}/landing_lines.parquet", output])
    stdout = capsys.readouterr().out
    assert "Rejected: 1" in stdout and "2 t" in stdout


def test_salvage_accepts_archives_and_exports(folder, output):
    archives = f"{folder}/extract_archives.parquet"
    exports = f"{folder}/export_files.parquet"
    cli.main(["salvage", archives, output, exports])
    assert (
        Path(output, "salvaged").exists() and Path(output, "salvaged_rejected").exists()
    )


@pytest.mark.parametrize(
    "command, file, option, written",
    [
        (
            ["year", "2024"],
            SLASH_DATE_EXTRACT,
            ["--date-format", "yyyy/M/d"],
            "monthly_2024",
        ),
        (["backfill"], SLASH_DATE_EXTRACT, ["--date-format", "yyyy/M/d"], "monthly"),
        (
            ["publish"],
            COLON_SEPARATED_EXPORT,
            ["--sniff"],
            "landings_no_monthly.parquet",
        ),
    ],
    ids=["year", "backfill", "publish"],
)
def test_non_default_formats_are_opt_in(
    spark, tmp_path, output, command, file, option, written
):
    table = "export_files" if file is COLON_SEPARATED_EXPORT else "extract_archives"
    source = str(write_table(tmp_path, table, [file]))
    for options, expected in (([], []), (option, [(2024, 5, 7.0)])):
        cli.main([command[0], source, output, *command[1:], *options])
        reader = spark.read.schema("year int, month int, rundvekt_tonn double")
        assert [
            row[:3] for row in reader.parquet(f"{output}/{written}").collect()
        ] == expected
