"""Infer the narrowest type compatible with every value in a string column."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_and, btrim, lit, lower, when

from quaybook.functions.numbers import parse_numeral
from quaybook.functions.text import is_missing

_BOOLEAN, _BIGINT, _DOUBLE = 1, 2, 4


def strip_ascii(text: Column) -> Column:
    """Strip the surrounding ASCII whitespace that is ignored when parsing typed values."""
    return btrim(text, lit(" \t\n\v\f\r"))


def inferred_type(text: Column) -> Column:
    """Aggregate a column to its type: ``empty``, ``boolean``, ``bigint``, ``double`` or ``string``.

    Missing values are ignored. A single value with a decimal comma makes the column ``string``.
    """
    common_mask = bit_and(_compatible_type_mask(text))
    return (
        when(common_mask.isNull(), "empty")
        .when(common_mask == _BOOLEAN, "boolean")
        .when(common_mask == _BIGINT + _DOUBLE, "bigint")
        .when(common_mask == _DOUBLE, "double")
        .otherwise("string")
    )


def _compatible_type_mask(text: Column) -> Column:
    stripped = strip_ascii(text)
    is_bigint = when(
        stripped.rlike(r"^[+-]?\d++\z"), stripped.try_cast("bigint")
    ).isNotNull()
    return (
        when(is_missing(text), None)
        .when(is_bigint, _BIGINT + _DOUBLE)
        .when(parse_numeral(stripped).isNotNull(), _DOUBLE)
        .when(lower(stripped).isin("true", "false"), _BOOLEAN)
        .otherwise(0)
    )
