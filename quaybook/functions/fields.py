"""Parse delimited records with a per-row separator, so that one scan handles any dialect."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    get,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    try_element_at,
    when,
)

from quaybook.functions.literals import literal_array
from quaybook.vocabulary import HEADER_SEPARATORS, SNIFFED_SEPARATORS

# Matches an optionally quoted field and its separator. SEP is replaced with the escaped separator.
_FIELD_PATTERN = '((?:"[^"]*+")*+[^SEP]*+)SEP'


def remove_quoted_text(record: Column) -> Column:
    """Remove quoted substrings from a record."""
    return regexp_replace(record, '"[^"]*+"', "")


def detect_header_separator(
    header_record: Column, candidates: Iterable[str] = tuple(HEADER_SEPARATORS.values())
) -> Column:
    """Return the first candidate separator found outside quotes in the header, or null."""
    unquoted_text = remove_quoted_text(header_record)
    return coalesce(*(when(unquoted_text.contains(sep), sep) for sep in candidates))


def separator_name(separator: Column) -> Column:
    """Map a separator to its name, such as ``semicolon`` for ``;``."""
    separators = literal_array(SNIFFED_SEPARATORS.values())
    names = literal_array(SNIFFED_SEPARATORS)
    return try_element_at(map_from_arrays(separators, names), separator)


def split_fields(record: Column, separator: Column) -> Column:
    """Split a record into fields, preserving quotes. A null separator yields a single field.

    Unquoting is deferred to ``unquote`` and ``field_at``, since most jobs need only a few fields.
    """
    escaped = concat(lit("\\"), separator)
    pattern = replace(lit(_FIELD_PATTERN), lit("SEP"), escaped)
    return (
        when(separator.isNull(), array(record))
        .when(
            record.contains('"'), regexp_extract_all(concat(record, separator), pattern)
        )
        .otherwise(split(record, escaped))
    )


def unquote(field: Column) -> Column:
    """Remove a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def field_at(fields: Column, position: Column) -> Column:
    """Return the unquoted field at a 1-based position; null for a null or out-of-range position."""
    return unquote(get(fields, position - 1))


def has_surplus(fields: Column, header_width: Column) -> Column:
    """Check whether a record has a non-empty field beyond the first ``header_width`` fields."""
    extra_fields = F.slice(fields, header_width + 1, size(fields) - header_width)
    non_empty_fields = array_remove(array_remove(extra_fields, ""), '""')
    return when(size(fields) > header_width, size(non_empty_fields) > 0).otherwise(
        False
    )
