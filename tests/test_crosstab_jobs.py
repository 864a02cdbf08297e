"""Test the crosstab jobs' output, rejected records and validation errors."""

from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException

from quaybook.operators.columns import MissingColumnError
from quaybook.plans import crosstabs
from quaybook.plans.exports import aggregate_unzipped_ledgers
from quaybook.sources.tables import bind_sheets
from quaybook.vocabulary import DOMESTIC, FOREIGN
from tests.support.build import (
    YEARS,
    read_csv_lines,
    make_delivery,
    make_input_df,
    make_sheet_row,
    make_df_from_csv,
)
from tests.support.compare import assert_same_rows, collect_tuples

CROSSTAB = """;2024;2023;2023;Totalt
Landingsmåned;Rundvekt (tonn);Rundvekt (tonn);;Rundvekt (tonn)
Desember;-3,5;7;99;3,5
Januar;2 000;1\xa0234,5;99;3 234,5
 februar ;10,25;-;99;10,25
MARS;.;;;
April;5;Rundvekt;;5
Kilde;junk;;;
"""
EXPECTED_WEIGHTS = [
    *[(2023, 1, 1234.5), (2023, 2, 0.0), (2023, 3, 0.0), (2023, 12, 7.0)],
    *[
        (2024, 1, 2000.0),
        (2024, 2, 10.25),
        (2024, 3, 0.0),
        (2024, 4, 5.0),
        (2024, 12, -3.5),
    ],
]
EXPECTED_MONTHLY_ROWS = [(*weight, 0.0, 1) for weight in EXPECTED_WEIGHTS]
CROSSTAB_WITH_CODES = """Måned;Dokument type;Date;2024
januar;0;2020-06-01;10
februar;1;2020-06-01;20
mars;0;ugyldig;30
"""


def test_unpivots_table_to_sorted_monthly_rows(spark):
    assert (
        collect_tuples(crosstabs.table_to_monthly(make_df_from_csv(spark, CROSSTAB)))
        == EXPECTED_MONTHLY_ROWS
    )


def test_duplicate_months_are_not_aggregated(spark):
    monthly_df = crosstabs.table_to_monthly(
        make_df_from_csv(spark, "m;2024\nmai;1\nMai;2")
    )
    assert_same_rows(monthly_df, [(2024, 5, 1.0, 0.0, 1), (2024, 5, 2.0, 0.0, 1)])


@pytest.mark.parametrize(
    "origin, months", [(DOMESTIC, [1]), (FOREIGN, [1, 2]), (None, [1, 2, 3])]
)
def test_filters_domestic_by_code_and_both_origins_by_date(spark, origin, months):
    monthly_df = crosstabs.table_to_monthly(
        make_df_from_csv(spark, CROSSTAB_WITH_CODES), origin
    )
    assert collect_tuples(monthly_df.select("year", "month")) == [
        (2024, month) for month in months
    ]


def test_label_defaults_to_first_non_year_column(spark):
    df = make_df_from_csv(spark, "2024;Art;Måned\n1;torsk;mai")
    assert crosstabs.table_to_monthly(df).isEmpty()
    assert collect_tuples(crosstabs.table_to_monthly(df, label="måned")) == [
        (2024, 5, 1.0, 0.0, 1)
    ]


def test_single_table_raises_on_invalid_number(spark):
    with pytest.raises(SparkRuntimeException, match="'abc'"):
        crosstabs.table_to_monthly(
            make_df_from_csv(spark, f"{CROSSTAB}Mai;abc;;;")
        ).collect()


@pytest.mark.parametrize(
    "text, lacking", [("2023;2024\n1;2", "label"), ("m;2025*\nmai;1", "year")]
)
def test_table_requires_label_and_year_columns(spark, text, lacking):
    with pytest.raises(MissingColumnError, match=f"No {lacking} column"):
        crosstabs.table_to_monthly(make_df_from_csv(spark, text))


def test_stored_sheets_require_label_and_year_columns(spark):
    sheets_df = make_input_df(spark, "crosstab_rows", [])
    with pytest.raises(MissingColumnError, match="No label column"):
        bind_sheets(sheets_df.drop("month_name"))
    with pytest.raises(MissingColumnError, match="No year column"):
        bind_sheets(sheets_df.drop(*(f"y{year}" for year in YEARS)))


def test_rejects_invalid_sheet_and_sorts_valid_sheets(spark):
    rows = [
        make_sheet_row(1, 1, "mai", y2020="1 t"),
        make_sheet_row(2, 1, "juni"),
        make_sheet_row(2, 2, "mai"),
    ]
    monthly_df, rejected_df = crosstabs.sheets_to_monthly(
        bind_sheets(make_input_df(spark, "crosstab_rows", rows))
    )
    assert collect_tuples(monthly_df) == [
        (2, year, month, 0.0, 0.0, 1) for year in YEARS for month in (5, 6)
    ]
    assert collect_tuples(rejected_df) == [(1, 1, 2020, "1 t")]


def test_rejects_invalid_latest_file_without_falling_back_to_older_version(spark):
    path_a, path_b = (f"{office}/{DOMESTIC.crosstab_file}" for office in "ab")
    files = [
        make_delivery(1, path_a, CROSSTAB),
        make_delivery(2, path_b, CROSSTAB),
        make_delivery(3, path_b, "m;2024\nmai;x"),
    ]
    monthly_df, rejected_df = crosstabs.crosstab_files_to_monthly(
        make_input_df(spark, "export_files", files), DOMESTIC
    )
    assert collect_tuples(monthly_df) == [
        (path_a, *month) for month in EXPECTED_MONTHLY_ROWS
    ]
    assert collect_tuples(rejected_df) == [(3, path_b, "domestic", "bad_number")]


def test_publish_overwrites_domestic_output_even_if_foreign_fails(
    spark, tmp_path, output
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / DOMESTIC.crosstab_file).write_text(CROSSTAB_WITH_CODES, "latin-1")
    (raw_dir / FOREIGN.crosstab_file).write_text(CROSSTAB_WITH_CODES, "utf-16")
    assert crosstabs.publish_crosstabs(str(raw_dir), output).rows.count() == 2 * (1 + 2)

    (raw_dir / DOMESTIC.crosstab_file).write_text(CROSSTAB)
    domestic_cells = crosstabs.current_file_cells(str(raw_dir), DOMESTIC)

    def fail_on_foreign(files, origin, *options):
        # Both origins are read concurrently, so the call order is nondeterministic.
        if origin == FOREIGN:
            raise OSError
        return domestic_cells

    with patch.object(crosstabs, "current_file_cells", side_effect=fail_on_foreign):
        with pytest.raises(OSError):
            crosstabs.publish_crosstabs(str(raw_dir), output)

    header, *records = read_csv_lines(f"{output}/landings_no_monthly.csv")
    assert header == "year,month,rundvekt_tonn,forstehandsverdi_nok,rows"
    assert records == [",".join(map(str, month)) for month in EXPECTED_MONTHLY_ROWS]
    assert (
        collect_tuples(spark.read.parquet(f"{output}/landings_no_monthly.parquet"))
        == EXPECTED_MONTHLY_ROWS
    )
    assert spark.read.parquet(f"{output}/landings_foreign_monthly.parquet").count() == 2


def test_reports_rejection_reason_for_unzipped_ledgers(spark):
    expected_errors = {
        "": "empty",
        "date;rundvekt\n1.1.2024;1;2": "surplus_field",
        "date;qty_kg\n1.1.2024;1": "missing_column",
        "date;rundvekt\n1.1.2024;1 t": "bad_number",
    }
    files = [
        make_delivery(i, f"{i}/sedler.csv", text)
        for i, text in enumerate(expected_errors)
    ]
    monthly_df, rejected_df = aggregate_unzipped_ledgers(
        make_input_df(spark, "export_files", files)
    )
    assert monthly_df.isEmpty()
    assert_same_rows(
        rejected_df.select("file_id", "fault"), enumerate(expected_errors.values())
    )
