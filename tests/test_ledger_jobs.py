"""Tests for ledger job outputs, rejected rows and input validation."""

import pytest

from quaybook.audits.lines import find_price_outliers
from quaybook.operators.columns import MissingColumnError
from quaybook.operators.ledger import bind_ledger
from quaybook.plans.crosstabs import table_to_monthly
from quaybook.plans.exports import MAX_COLUMNS, read_export_table
from quaybook.plans.ledger import (
    build_monthly_table,
    publish_species_crosstabs,
    roll_up_ledger,
    write_clean_lines,
)
from tests.support.build import (
    LEDGER_HEADER,
    read_csv_lines,
    make_input_df,
    line,
    make_df_from_csv,
)
from tests.support.compare import assert_same_rows, collect_tuples

LEDGER = f"""{LEDGER_HEADER}
0;2024-01-15;1 200,5;10 000,25
0;2024-01-20;300;
1;2024-01-21;junk;999
 0 ;2024-02-01;;500
0;ikke dato;junk;50
0;2023-12-31;-10,25;-100
00;2024-02-29;0,75;1,5
;2024-02-29;8;8
"""
EXPECTED_MONTHLY_ROWS = [
    (2023, 12, -10.25, -100.0, 1),
    (2024, 1, 1500.5, 10000.25, 2),
    (2024, 2, 0.75, 501.5, 2),
]


def test_sales_are_aggregated_and_sorted_by_month(spark):
    monthly_df, rejected_df = build_monthly_table(make_df_from_csv(spark, LEDGER))
    assert collect_tuples(monthly_df) == EXPECTED_MONTHLY_ROWS
    assert rejected_df.isEmpty()


def test_missing_value_column_defaults_to_zero(spark):
    monthly_df = build_monthly_table(
        make_df_from_csv(spark, LEDGER).drop("Førstehandsverdi")
    ).rows
    assert collect_tuples(monthly_df) == [
        (*row[:3], 0.0, row[4]) for row in EXPECTED_MONTHLY_ROWS
    ]


@pytest.mark.parametrize(
    "column, role",
    [("Landingsdato", "date"), ("Dokumenttype (kode)", "code"), ("Rundvekt", "weight")],
)
def test_missing_required_column_raises_error_with_role_name(spark, column, role):
    with pytest.raises(MissingColumnError, match=f"No {role} column"):
        build_monthly_table(make_df_from_csv(spark, LEDGER).drop(column))


def test_sums_do_not_depend_on_row_order_or_partitioning(spark):
    weights = ["0,1"] * 1000 + ["1e15", "-1e15"]
    raw_df = make_input_df(
        spark, "landing_lines", [line(1, rundvekt=weight) for weight in weights]
    )
    for repartitioned_df in (raw_df.coalesce(1), raw_df.repartition(7)):
        assert build_monthly_table(repartitioned_df).rows.first().rundvekt_tonn == 100.0


def test_invalid_numbers_are_quarantined_and_rerun_overwrites_both_outputs(
    spark, tmp_path, output
):
    source_path = tmp_path / "ledger.csv"
    source_path.write_text(f"{LEDGER}0;2020-01-01;5 t;-\n0;2020-01-01;5;ca 9\n")
    monthly_df, rejected_df = roll_up_ledger(spark, str(source_path), output)
    assert collect_tuples(monthly_df) == EXPECTED_MONTHLY_ROWS
    assert_same_rows(
        rejected_df,
        [
            ("0", "2020-01-01", "5 t", "-", "weight", "5 t"),
            ("0", "2020-01-01", "5", "ca 9", "value", "ca 9"),
        ],
    )

    source_path.write_text(f"{LEDGER_HEADER}\n0;02.01.2024;1;2\n0;13.01.2024;junk;2\n")
    roll_up_ledger(spark, str(source_path), output, date_formats=["M.d.yyyy"])
    assert collect_tuples(spark.read.parquet(f"{output}/monthly")) == [
        (2024, 2, 1.0, 2.0, 1)
    ]
    assert spark.read.parquet(f"{output}/monthly_rejected").isEmpty()


def test_every_row_is_either_clean_or_quarantined_unchanged(spark, output):
    invalid_rows = {
        "code": line(1, dokumenttype=None, landingsdato="x"),
        "date": line(2, landingsdato=None, rundvekt="x"),
        "weight": line(3, rundvekt="-", forstehandsverdi="x", remark="kept as it is"),
        "value": line(4, forstehandsverdi="x"),
    }
    raw_df = make_input_df(
        spark,
        "landing_lines",
        [*invalid_rows.values(), line(5), line(6, extract_year=2025)],
    )
    clean_df, rejected_df = write_clean_lines(raw_df, output)
    assert_same_rows(
        clean_df.select("document_id", "extract_year"), [(5, 2024), (6, 2025)]
    )
    assert all("/extract_year=" in path for path in clean_df.inputFiles())
    expected = [
        (*map(row.get, raw_df.columns), failed_check)
        for failed_check, row in invalid_rows.items()
    ]
    assert_same_rows(rejected_df, expected)


def test_published_crosstabs_round_trip(spark, output):
    lines = [
        line(1, rundvekt="12 345 678,9"),
        line(2, rundvekt="0,25", landingsdato="2023-05-01", species_code=None),
        line(3, rundvekt="7", landingsdato="2014-01-01"),
    ]
    publish_species_crosstabs(
        make_input_df(spark, "landing_lines", lines), output, years=[2023, 2024]
    )
    path = f"{output}/species_crosstabs.csv"
    assert (
        read_csv_lines(path)[0]
        == "month_name;species_code;2023;2024;other_years;totalt"
    )
    assert "januar;cod;;12345678,9;7,0;12345685,9" in read_csv_lines(path)

    monthly_df = table_to_monthly(read_export_table(path)).select(
        "year", "month", "rundvekt_tonn"
    )
    assert monthly_df.count() == 2 * 12 * 2
    assert collect_tuples(monthly_df.filter("rundvekt_tonn <> 0")) == [
        (2023, 5, 0.25),
        (2024, 1, 12345678.9),
    ]


def test_csv_ledger_has_no_column_limit_but_validates_required_columns(
    spark, tmp_path, output
):
    source_path = tmp_path / "ledger.csv"
    extra_headers = ";".join(f"c{i}" for i in range(MAX_COLUMNS + 1))
    source_path.write_text(f"{LEDGER_HEADER};{extra_headers}\n0;2024-01-15;1;2")
    assert collect_tuples(roll_up_ledger(spark, str(source_path), output).rows) == [
        (2024, 1, 1.0, 2.0, 1)
    ]
    source_path.write_text(LEDGER_HEADER.replace("Rundvekt", "Vekt"))
    with pytest.raises(MissingColumnError, match="No weight column in .*ledger.csv"):
        roll_up_ledger(spark, str(source_path), output)


def test_rerun_removes_stale_partitions_in_dynamic_overwrite_mode(
    spark, setting, output
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for year in (2023, 2024):
        raw_df = make_input_df(spark, "landing_lines", [line(1, extract_year=year)])
        assert collect_tuples(
            write_clean_lines(raw_df, output).rows.select("extract_year")
        ) == [(year,)]


def test_price_exactly_at_threshold_is_not_an_outlier(spark):
    baseline_amounts = {
        "quotient too low": [("0,3", "0,1")] * 5,
        "quotient too high": [("2,1", "0,7")] * 5,
        "two middles": [("0,2", "0,1"), ("2,8", "0,7")] * 3,
    }
    boundary_amounts = [("12", "1"), ("0,075", "0,1")]
    outlier_amounts = [
        ("12000000000,000001", "1000000000"),
        ("749999999,999999", "1000000000"),
    ]
    rows = [
        line(
            document_id,
            line_no=line_no,
            species_code=species,
            forstehandsverdi=value,
            rundvekt=weight,
        )
        for document_id, (species, amounts) in enumerate(baseline_amounts.items())
        for line_no, (value, weight) in enumerate(
            outlier_amounts + boundary_amounts + amounts
        )
    ]
    outliers_df = find_price_outliers(
        bind_ledger(make_input_df(spark, "landing_lines", rows))
    )
    assert_same_rows(
        outliers_df.select("line_no", "direction"),
        [(0, "high"), (1, "low")] * len(baseline_amounts),
    )
