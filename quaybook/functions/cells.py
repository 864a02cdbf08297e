"""Parse and classify crosstab labels and cells."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, when

from quaybook.functions.literals import literal_array
from quaybook.functions.numbers import tolerant_number
from quaybook.functions.text import clean_text, is_missing, contains_ignore_case, strip
from quaybook.vocabulary import (
    HEADER_ROW_KEYWORD,
    MONTH_NAMES,
    ZERO_MARKER,
    TOTAL_LABEL,
    UNIT_CELL_KEYWORD,
    SUPPRESSED_MARKER,
)


def month_number(label: Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Map a month name to 1-12, ignoring case and padding; return null for other labels."""
    position = array_position(literal_array(names), clean_text(label))
    return get(
        literal_array([None, *range(1, len(names) + 1)], "int"), position.cast("int")
    )


def parse_year_header(header: Column) -> Column:
    """Parse an all-digit column header as a year."""
    return header.try_cast("int")


def is_header_label(label: Column) -> Column:
    """Check whether a label marks a repeated header row."""
    return contains_ignore_case(label, HEADER_ROW_KEYWORD)


def is_total_label(label: Column) -> Column:
    """Check whether a label marks the annual totals row."""
    return clean_text(label).eqNullSafe(TOTAL_LABEL)


def is_unit_cell(cell: Column) -> Column:
    """Check whether a cell contains a unit label instead of an amount."""
    return contains_ignore_case(cell, UNIT_CELL_KEYWORD)


def is_unreported(cell: Column) -> Column:
    """Check whether a cell is missing or blank."""
    return is_missing(cell) | _matches_marker(cell, "")


def is_withheld(cell: Column) -> Column:
    """Check whether a cell is the dot that marks a suppressed amount."""
    return _matches_marker(cell, SUPPRESSED_MARKER)


def is_nil(cell: Column) -> Column:
    """Check whether a cell is the dash that marks zero landings."""
    return _matches_marker(cell, ZERO_MARKER)


def figure(cell: Column) -> Column:
    """Parse a cell's amount: a dash is 0; missing values, dots, units and invalid text are null."""
    return when(
        ~is_missing(cell) & ~_matches_marker(cell, "", SUPPRESSED_MARKER),
        tolerant_number(cell),
    )


def _matches_marker(cell: Column, *markers: str) -> Column:
    """Check whether the stripped cell is in ``markers``; common values skip the stripping."""
    starts_with_digit = (cell >= "0") & (cell < ":")
    return (
        when(cell.isNull() | starts_with_digit, False)
        .when(cell == ZERO_MARKER, ZERO_MARKER in markers)
        .otherwise(strip(cell).isin(*markers))
    )
