"""Tests that salvage recovers the original records from synthetic, deliberately corrupted files."""

import zipfile

import pytest

from quaybook.plans.salvage import salvage
from tests.support.build import (
    make_delivery,
    make_input_df,
    make_zip,
    make_streamed_zip,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.plain import groups

HEADER = "Dokumenttype;Merknad;Landingsdato;Rundvekt;Førstehandsverdi\n"
ROW_COUNT = 400
BODY = "".join(f"0;på kai;2024-03-15;{n},5;{2000 + n * n}\n" for n in range(ROW_COUNT))
EXPECTED_SALES = [(2024, 3, n + 0.5, 2000.0 + n * n) for n in range(ROW_COUNT)]
LEDGER = HEADER + BODY
BODY_WITH_UNNAMED_LAST_COLUMN = BODY.replace(
    "på kai;2024-03-15", "2024-03-15;7"
).replace("\n", ";1\n")

ARCHIVES = {
    "sound": make_zip({"a.csv": LEDGER}),
    "cut": make_zip({"notes.txt": "read me", "a.csv": LEDGER})[:1500],
    "cut stored": make_zip({"a.csv": LEDGER}, zipfile.ZIP_STORED)[:1500],
    "cut stream": make_streamed_zip({"notes.txt": "read me", "a.csv": LEDGER})[:1500],
    "cut stored stream": make_streamed_zip(
        {"b": "c", "a.csv": LEDGER}, zipfile.ZIP_STORED
    )[:1500],
    "cut utf-16": make_zip({"a.csv": LEDGER.encode("utf-16")}, zipfile.ZIP_STORED)[
        :3000
    ],
    "no directory": make_streamed_zip(
        {"a.csv.md5": "0f", "a.csv": LEDGER.encode("utf-16")}
    )[:-60],
    "checksum first": make_zip({"a.csv.md5": "0f", "a.csv": "Uttrekk\n" + LEDGER}),
    "all too long": make_zip({"a.csv": HEADER + BODY.replace("\n", ";extra\n")}),
    "unnamed last": make_zip(
        {
            "a.csv": HEADER.replace("Merknad;Landingsdato", "Landingsdato;Nr")
            + BODY_WITH_UNNAMED_LAST_COLUMN
        }
    ),
    "all shifted": make_zip({"a.csv": HEADER + BODY.replace("på ", "på;")}),
    "colons": make_zip({"a.csv": LEDGER.replace(";", ":").replace("-", "/")}),
    "misnamed": make_zip({"a.csv.txt": LEDGER}),
    "latin": make_zip({"a.csv": LEDGER.encode("latin-1")}),
    "utf-16": make_zip({"a.csv": LEDGER.encode("utf-16")}),
    "mixed": make_zip({"a.csv": HEADER.encode() + BODY.encode("latin-1")}),
    "titled": make_zip({"a.csv": "Uttrekk 2024, foreløpig\n\n" + LEDGER}),
    "respelt": make_zip({"a.csv": LEDGER.replace("Rundvekt", "Rund vekt")}),
    "renamed date": make_zip({"a.csv": LEDGER.replace("Landingsdato", "Dag")}),
    "junk": make_zip(
        {"a.csv": LEDGER + "0;;2024-03-15;ca 5;1\n1;;2024-03-15;5;1\n0;;?;5;1"}
    ),
    "shifted": make_zip(
        {"a.csv": LEDGER + "0;på;kai;1.4.2024;7;8\n0;kai;1.5.2024;7;8;extra\n"}
    ),
    "no code": make_zip({"a.csv": LEDGER.replace("Dokumenttype", "Slag")}),
    "web page": b"<html>busy</html>",
}
CROSSTABS = {
    "sound": "m;2024\nmai;1",
    "titled": "Landinger\n;2023;2024\nmai;2000;2001\nTotalt;2000;2001",
    "label second": "art;m;2023;2024\ntorsk;mai;2000;2001",
    "worded years": "m;År 2023;År 2024\nmai;2000;2001",
    "junk": "m;2023;2024\nmai;2000;2001\njuni;x;Rundvekt",
    "in doubt": "m,2023,2024\nmai,2000,2001\njuni,1,5,2",
}


@pytest.fixture(scope="module")
def salvaged(spark, tmp_path_factory):
    archives = [
        make_delivery(n, name, content)
        for n, (name, content) in enumerate(ARCHIVES.items())
    ]
    exports = [
        make_delivery(n, f"{name}/landings_og_art.csv", text)
        for n, (name, text) in enumerate(CROSSTABS.items())
    ]
    exports.append(
        make_delivery(99, "sedler_utenland.csv", "Title\ndate,qty_kg\n1.1.2024,3")
    )
    output = str(tmp_path_factory.mktemp("salvage"))
    recovered_df, rejected_df = salvage(
        make_input_df(spark, "extract_archives", archives),
        make_input_df(spark, "export_files", exports),
        output,
    )
    dropped_df = spark.read.parquet(f"{output}/salvaged_dropped")
    columns = [
        "file_path",
        "repairs",
        "year",
        "month",
        "rundvekt_tonn",
        "forstehandsverdi_nok",
    ]
    rows_by_path = groups(
        collect_tuples(recovered_df.orderBy("record_no", "year").select(columns)),
        lambda row: row[0],
    )
    return (
        rows_by_path,
        dict(collect_tuples(rejected_df.select("file_path", "fault"))),
        dropped_df,
    )


def get_recovered_rows(salvaged, path):
    return [row[1:] for row in salvaged[0].get(path, [])]


@pytest.mark.parametrize(
    "name, repairs",
    [
        *((name, "encoding_guessed") for name in ("latin", "utf-16", "mixed")),
        *(
            (name, "fields_realigned")
            for name in ("all too long", "unnamed last", "all shifted")
        ),
        ("junk", ""),
        ("misnamed", "member_guessed"),
        ("no directory", "zip_checks_ignored,encoding_guessed"),
        ("checksum first", "title_lines_skipped"),
        ("colons", "separator_guessed,date_notation_guessed"),
        ("titled", "title_lines_skipped"),
        ("respelt", "header_respelt"),
        ("renamed date", "date_column_guessed"),
    ],
)
def test_recovers_all_sales_from_corrupt_archive(salvaged, name, repairs):
    assert get_recovered_rows(salvaged, name) == [
        (repairs, *sale) for sale in EXPECTED_SALES
    ]


@pytest.mark.parametrize("name", [name for name in ARCHIVES if name.startswith("cut")])
def test_recovers_only_complete_records_from_truncated_archive(salvaged, name):
    recovered_rows = get_recovered_rows(salvaged, name)
    assert 30 < len(recovered_rows) < ROW_COUNT
    repairs = "cut_end_dropped" + ",encoding_guessed" * name.endswith("utf-16")
    assert recovered_rows == [
        (repairs, *sale) for sale in EXPECTED_SALES[: len(recovered_rows)]
    ]


def test_shifted_and_trailing_fields_are_realigned(salvaged):
    realigned_rows = [("fields_realigned", 2024, month, 7.0, 8.0) for month in (4, 5)]
    assert (
        get_recovered_rows(salvaged, "shifted")
        == [("", *sale) for sale in EXPECTED_SALES] + realigned_rows
    )


@pytest.mark.parametrize(
    "name, repairs",
    [
        ("titled", "title_lines_skipped"),
        ("label second", "label_column_moved"),
        ("worded years", "header_respelt"),
        ("junk", ""),
        ("in doubt", ""),
    ],
)
def test_recovers_unambiguous_cells_from_malformed_crosstab(salvaged, name, repairs):
    expected = [(repairs, 2023, 5, 2000.0, 0.0), (repairs, 2024, 5, 2001.0, 0.0)]
    assert get_recovered_rows(salvaged, f"{name}/landings_og_art.csv") == expected


def test_standalone_ledger_uses_source_specific_column_aliases(salvaged):
    expected = [("title_lines_skipped", 2024, 1, 3.0, 0.0)]
    assert get_recovered_rows(salvaged, "sedler_utenland.csv") == expected


def test_skips_valid_files_and_reports_unrecoverable_files(salvaged):
    assert not get_recovered_rows(salvaged, "sound") + get_recovered_rows(
        salvaged, "sound/landings_og_art.csv"
    )
    assert salvaged[1] == {"no code": "missing_column", "web page": "not_zip"}


def test_every_dropped_record_is_reported_with_its_reason(salvaged):
    assert_same_rows(
        salvaged[2].select("file_path", "record_no", "reason"),
        [
            ("junk", ROW_COUNT + 1, "bad_number"),
            ("junk", ROW_COUNT + 3, "bad_date"),
            ("junk/landings_og_art.csv", 2, "bad_number"),
            ("in doubt/landings_og_art.csv", 2, "surplus_field"),
            *(("no code", i + 1, "missing_column") for i in range(ROW_COUNT)),
        ],
    )
