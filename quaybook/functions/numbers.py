"""Parse numbers that use decimal commas and spaces as thousands separators.

Numbers stay decimals until they are published, so that sums are exact and independent of
partitioning. Invalid text parses to null, which lets a job reject the row; ``raise_if_unparsed``
turns that into an error for callers that prefer to fail fast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    raise_error,
    replace,
    translate,
    try_divide,
    when,
)

from quaybook.functions.text import is_missing, strip
from quaybook.vocabulary import ZERO_MARKER, SUPPRESSED_MARKER

NUMBER_TYPE = "decimal(28,6)"
SUM_TYPE = "decimal(38,6)"

_NUMERAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Fast path: the common format needs no stripping or exponent handling and is always in range.
_PLAIN_PATTERN = r"^-?\d[\d ]{0,20}+(?:[.,]\d*+)?\z"


def zero() -> Column:
    """Return a literal 0 of ``NUMBER_TYPE``."""
    return lit(0).cast(NUMBER_TYPE)


def parse_numeral(text: Column) -> Column:
    """Parse a numeric literal such as ``-4.5`` or ``2e1`` to six decimals; null if invalid."""
    # A decimal cast fails or stalls on huge exponents, even when the value only rounds to zero.
    underflows = F.abs(text.try_cast("double")) < 1e-7
    value = when(underflows, zero()).otherwise(text.try_cast(NUMBER_TYPE))
    return when(text.rlike(_NUMERAL_PATTERN), value)


def strict_number(text: Column) -> Column:
    """Parse a ledger amount, ignoring spaces and accepting a decimal comma; missing text is 0."""
    return _parse_number(text, _parse_strict_fallback(text))


def tolerant_number(text: Column) -> Column:
    """Parse a crosstab amount.

    Like ``strict_number``, but placeholders are 0 and NBSP, tabs and line breaks are removed.
    """
    return when(text == ZERO_MARKER, zero()).otherwise(
        _parse_number(text, _parse_tolerant_fallback(text))
    )


def is_bad_strict_number(text: Column) -> Column:
    """Check whether ``strict_number`` would be null, without parsing fast-path values."""
    return _needs_fallback_parse(text) & _parse_strict_fallback(text).isNull()


def is_invalid_tolerant_number(text: Column) -> Column:
    """Check whether ``tolerant_number`` would be null, without parsing fast-path values."""
    return (
        (text != ZERO_MARKER)
        & _needs_fallback_parse(text)
        & _parse_tolerant_fallback(text).isNull()
    )


def document_code(text: Column) -> Column:
    """Parse a document type code so that ``0``, ``00`` and ``0.0`` are equal; null if invalid."""
    return (
        when(text == "0", zero())
        .when(text == "1", 1)
        .otherwise(parse_numeral(strip(text)))
    )


def raise_if_unparsed(number: Column, text: Column) -> Column:
    """Return ``number``, or raise an error quoting the source ``text`` if it is null."""
    return coalesce(number, raise_error(format_string("Not a number: '%s'", text)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimals would keep only six places; null for a zero denominator."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def sum_where(condition: Column, number: Column) -> Column:
    """Sum ``number`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, number)), zero())


def _parse_number(text: Column, fallback: Column) -> Column:
    return (
        when(
            text.rlike(_PLAIN_PATTERN),
            _normalize_separators(text).try_cast(NUMBER_TYPE),
        )
        .when(is_missing(text), zero())
        .otherwise(fallback)
    )


def _needs_fallback_parse(text: Column) -> Column:
    return ~text.rlike(_PLAIN_PATTERN) & ~is_missing(text)


def _parse_strict_fallback(text: Column) -> Column:
    return parse_numeral(_normalize_separators(strip(text)))


def _parse_tolerant_fallback(text: Column) -> Column:
    stripped = strip(text)
    normalized = translate(stripped, ", \xa0\t\r\n", ".")
    return when(stripped.isin("", ZERO_MARKER, SUPPRESSED_MARKER), zero()).otherwise(
        parse_numeral(normalized)
    )


def _normalize_separators(text: Column) -> Column:
    return replace(replace(text, lit(" ")), lit(","), lit("."))
