"""Test the column functions that parse individual strings. Malformed inputs are synthetic."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, transform

from quaybook.functions import cells, dates, fields, numbers, paths, text
from quaybook.functions.fingerprints import multiset_fingerprint
from tests.support import plain
from tests.support.compare import collect_tuples

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)

NUMBER_PARSING_CASES = {
    **dict.fromkeys(
        [None, "", "NA", "#N/A N/A", "-0", "0e99", "1e-999999999"], (0.0, 0.0)
    ),
    **dict.fromkeys(["-", " . ", " ", "\xa0"], (None, 0.0)),
    **dict.fromkeys(
        ["1 234,5", "1234.5", "\xa0+1 234,5\u202f", "1,2345E3"], (1234.5, 1234.5)
    ),
    **dict.fromkeys(["1\xa0234,5", "1\t2\r\n34,5"], (None, 1234.5)),
    **dict.fromkeys(
        ["1.234,5", ",", "abc", "1d", "0x1p3", "−5", "inf", "1_000"], (None, None)
    ),
    **dict.fromkeys(["1e22", "1" + "0" * 22, "1e999999999999"], (None, None)),
    **dict.fromkeys(["٣", " NA", "1\u202f0"], (None, None)),
    "1,234": (1.234, 1.234),
    ",5": (0.5, 0.5),
    "4.": (4.0, 4.0),
    "- 3,5": (-3.5, -3.5),
    "-0,0000005": (-0.000001, -0.000001),
    "4.9e-7": (0.0, 0.0),
}

TIMESTAMP_PARSING_CASES = {
    "2024-1-5": datetime(2024, 1, 5),
    "\xa013.01.2024 7:05\n": datetime(2024, 1, 13, 7, 5),
    "2024-01-31T23:30-02:30": datetime(2024, 2, 1, 2),
    "2024-01-01 0:30:00+01:00": datetime(2023, 12, 31, 23, 30),
    "2024-03-10T02:30:01.25Z": datetime(2024, 3, 10, 2, 30, 1, 250_000),
    "0001-01-01": datetime(1, 1, 1),
    **dict.fromkeys(
        ["31.02.2024", "2024-01-01T24:00", "2024-01-01 10:00:60", "0000-01-01"]
    ),
    **dict.fromkeys(
        ["2024", "2024/01/01", "1.1.24", "2024-01-01Z", "1.1.2024 10:00Z", "", None]
    ),
    **dict.fromkeys(
        ["2024-01-01T10:00+01:60", "2024-01-01T10:00:00.1234567", "2024-01-01\nx"]
    ),
}


def read(spark, raw_values, *parsers):
    df = spark.createDataFrame(
        pa.table({"raw": pa.array(list(raw_values), pa.string())})
    )
    parsed_columns = [parser(df.raw).alias(f"_{i}") for i, parser in enumerate(parsers)]
    rows = collect_tuples(df.select("raw", *parsed_columns))
    return {
        raw: tuple(values) if len(values) > 1 else values[0] for raw, *values in rows
    }


def test_strict_and_tolerant_number_parsing(spark):
    actual = read(
        spark, NUMBER_PARSING_CASES, numbers.strict_number, numbers.tolerant_number
    )
    assert actual == NUMBER_PARSING_CASES


def test_fast_invalid_number_check_matches_strict_parser(spark):
    expected = {
        raw: strict is None for raw, (strict, _) in NUMBER_PARSING_CASES.items()
    }
    assert read(spark, expected, numbers.is_bad_strict_number) == expected


@few_examples
@given(
    st.lists(st.text("0123456789 ,.-+e\xa0\t", max_size=7), min_size=200, max_size=400)
)
def test_number_parsing_matches_reference_on_arbitrary_text(spark, raw_values):
    def parse_with_reference(raw):
        parsed_values = plain.strict(raw), plain.tolerant(raw)
        return tuple(None if value is None else float(value) for value in parsed_values)

    actual = read(spark, raw_values, numbers.strict_number, numbers.tolerant_number)
    assert actual == {raw: parse_with_reference(raw) for raw in raw_values}


@few_examples
@given(st.lists(st.integers(-(10**15), 10**15), min_size=50))
def test_formatted_numbers_round_trip(spark, unscaled_values):
    values = [Decimal(unscaled).scaleb(-6) for unscaled in unscaled_values]
    expected = {f"{v:,f}".replace(",", " ").replace(".", ","): float(v) for v in values}
    assert read(spark, expected, numbers.strict_number) == expected


def test_parse_error_includes_raw_value(spark):
    with pytest.raises(SparkRuntimeException, match="Not a number: '12 t'"):
        read(
            spark,
            ["1", "12 t"],
            lambda raw: numbers.raise_if_unparsed(numbers.strict_number(raw), raw),
        )


def test_parses_timestamps_as_utc(spark):
    assert (
        read(spark, TIMESTAMP_PARSING_CASES, dates.parse_timestamp_utc)
        == TIMESTAMP_PARSING_CASES
    )


def test_timestamps_are_independent_of_session_time_zone(spark):
    actual = read(
        spark,
        TIMESTAMP_PARSING_CASES,
        lambda raw: dates.utc_ntz_to_timestamp(dates.parse_timestamp_utc(raw)),
    )
    assert actual == TIMESTAMP_PARSING_CASES


def test_custom_date_formats_override_defaults(spark):
    expected = {
        "02.01.2024": datetime(2024, 2, 1),
        "2024/01/01 00:30 +01:00": datetime(2023, 12, 31, 23, 30),
        "13.01.2024": None,
        "2024-01-01": None,
    }
    formats = ["M.d.yyyy", "yyyy/MM/dd HH:mm XXX"]
    assert (
        read(spark, expected, lambda raw: dates.parse_timestamp_utc(raw, formats))
        == expected
    )


def test_parses_document_codes_as_numbers(spark):
    expected = {
        "0": 0,
        " 00\xa0": 0,
        "0.0": 0,
        "01": 1,
        "0,0": None,
        "O": None,
        "": None,
    }
    assert read(spark, expected, numbers.document_code) == expected


def test_parses_month_names(spark):
    expected = {"januar": 1, "\tDESEMBER\xa0": 12, "jan": None, "1": None, None: None}
    assert read(spark, expected, cells.month_number) == expected


def test_clean_text_trims_unicode_whitespace_and_preserves_inner_spaces(spark):
    expected = {"\u2003FØRST (NOK)\xa0\n": "først (nok)", " ": "", None: None}
    assert read(spark, expected, text.clean_text) == expected


def test_extract_year_requires_exact_filename_match(spark):
    expected = {
        "a/b/fangstdata_2024.csv.zip": (2024, "a/b"),
        "fangstdata_2024.csv.zip": (2024, ""),
        "a/fangstdata_2024.csv.zip.bak": (None, "a"),
        "a/fangstdata_20245.csv.zip": (None, "a"),
        "a/fangstdata_2024xcsv.zip": (None, "a"),
    }
    assert read(spark, expected, paths.extract_year, paths.folder_name) == expected


def test_split_fields_handles_quoted_fields_of_any_length(spark):
    long_field = 'a|"b" ' * 50_000
    expected = {
        "a||": ["a", "", ""],
        '"a|b"|""|"c ""d"""|': ["a|b", "", 'c "d"', ""],
        '5" nail|6" nail|x': ['5" nail', '6" nail', "x"],
        '"' + long_field.replace('"', '""') + '"|z': [long_field, "z"],
    }

    def split_and_unquote(raw):
        return transform(fields.split_fields(raw, lit("|")), fields.unquote)

    assert read(spark, expected, split_and_unquote) == expected


def test_fingerprint_reflects_duplicates_and_null_positions_but_not_row_order(spark):
    datasets = {
        "first": [(1, None), (2, 3)],
        "reordered": [(2, 3), (1, None)],
        "null moved": [(None, 1), (2, 3)],
        "repeated": [(1, None), (2, 3), (2, 3), (2, 3)],
    }
    rows = [(name, *row) for name, dataset in datasets.items() for row in dataset]
    df = spark.createDataFrame(rows, "name string, a int, b int")
    fingerprints = dict(
        collect_tuples(df.groupBy("name").agg(multiset_fingerprint(df.a, df.b)))
    )
    assert fingerprints["first"] == fingerprints["reordered"]
    assert len(set(fingerprints.values())) == 3
