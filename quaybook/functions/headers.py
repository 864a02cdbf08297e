"""Resolve columns from headers stored as one array of normalized names per file."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_position,
    get,
    struct,
    transform,
    when,
)

from quaybook.functions.cells import parse_year_header
from quaybook.functions.fields import split_fields, unquote
from quaybook.functions.literals import literal_array
from quaybook.functions.text import clean_text


def parse_header_names(header_record: Column, separator: Column) -> Column:
    """Parse a header record into stripped, lowercase column names; null for a null record."""
    names = transform(
        split_fields(header_record, separator), lambda f: clean_text(unquote(f))
    )
    return when(header_record.isNotNull(), names)


def find_header_aliases(header: Column, aliases: Sequence[str]) -> Column:
    """Return the aliases present in the header, in the order of ``aliases``."""
    return array_intersect(literal_array(aliases), header)


def find_alias_position(header: Column, aliases: Sequence[str]) -> Column:
    """Return the 1-based position of the first matching alias, or null if none matches."""
    return array_position(header, get(find_header_aliases(header, aliases), 0)).cast(
        "int"
    )


def label_column_no(header: Column) -> Column:
    """Return the 1-based position of the first non-year column, or null if all are years."""
    label = get(F.filter(header, lambda name: ~_is_year(name)), 0)
    return array_position(header, label).cast("int")


def year_columns(header: Column) -> Column:
    """Return a ``(year, column_no)`` struct for the first occurrence of each all-digit name."""
    return transform(
        array_distinct(F.filter(header, _is_year)),
        lambda name: struct(
            parse_year_header(name).alias("year"),
            array_position(header, name).cast("int").alias("column_no"),
        ),
    )


def _is_year(name: Column) -> Column:
    return name.rlike(r"^\d+\z")
