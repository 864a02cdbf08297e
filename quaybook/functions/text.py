"""Normalize whitespace, case and missing values in string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, when

from quaybook.vocabulary import MISSING_TOKENS

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and NBSP."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(value: Column) -> Column:
    """Normalize a value to a stripped, lowercase string for comparing labels and headers."""
    return lower(strip(value.cast("string")))


def is_missing(text: Column) -> Column:
    """Check for null, empty text or missing-value tokens such as ``NA``; never returns null."""
    return text.isNull() | text.isin(*MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other text unchanged."""
    return when(~text.isin(*MISSING_TOKENS), text)


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring case; false for null text."""
    return coalesce(lower(text).contains(substring.lower()), lit(False))
