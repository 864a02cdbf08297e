"""Parse landing dates and derive calendar months.

Parsed dates are ``timestamp_ntz`` values in UTC, so their day, month and year do not depend on the
session time zone.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    floor,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    when,
)

from quaybook.functions.text import strip

# Sentinel that selects the default formats in a list of date formats.
STANDARD_DATES = "standard"

_PADDING = r"\p{IsWhite_Space}*+"
_YEAR = r"(?!0000)(\d{4})"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = r"([T ]\d\d?:\d\d(?::\d\d(?:\.\d{1,6})?)?)"
_ISO = rf"{_YEAR}-(\d\d?)-(\d\d?)(?:{_ISO_TIME}(?:Z|{_OFFSET})?)?"
_DAY_FIRST = rf"(\d\d?)\.(\d\d?)\.{_YEAR}( \d\d?:\d\d(?::\d\d)?)?"
_ISO_DAY = rf"^{_YEAR}-\d\d-\d\d\z"
_DOTTED_DAY = rf"^\d\d\.\d\d\.{_YEAR}\z"
# Failed casts incur exception overhead, so only cast text with three consecutive numeric parts.
_DATE_HINT_PATTERN = r"\d[-.]\d\d?[-.]\d"

# Groups 1-4 are year, month, day and time of an ISO date, groups 5-8 day, month, year and time of a
# day-first one. Unmatched groups are empty, so any other text is rewritten to "--".
_DATE_OR_FALLBACK_PATTERN = (
    rf"(?s)^(?:{_PADDING}(?:{_ISO}|{_DAY_FIRST}){_PADDING}\z|.+)"
)
_ISO_REPLACEMENT = "$1$7-$2$6-$3$5$4$8"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"

# Regex for each numeric date token in a Spark datetime pattern.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": _YEAR,
    "MM": r"\d\d",
    "dd": r"\d\d",
    "M": r"\d\d?",
    "d": r"\d\d?",
}


def parse_timestamp_utc(text: Column, formats: Sequence[str] | None = None) -> Column:
    """Parse text as a UTC timestamp, returning null if it is invalid.

    The default formats are ``yyyy-M-d`` with optional time and offset, and day-first ``d.M.yyyy``
    with optional time. ``formats`` overrides these with Spark datetime patterns, tried in order;
    include ``STANDARD_DATES`` to keep the defaults. Values with an offset are converted to UTC, and
    those without are assumed to be UTC. Each row is parsed independently.
    """
    if formats:
        return coalesce(*(_parse_with_format(text, pattern) for pattern in formats))
    # Fast path: most values are ten-character dates that do not need the regex rewrite.
    reordered = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return (
        when(text.rlike(_ISO_DAY), text.try_cast("timestamp_ntz"))
        .when(text.rlike(_DOTTED_DAY), reordered.try_cast("timestamp_ntz"))
        .when(text.rlike(_DATE_HINT_PATTERN), _parse_any_format(text))
    )


def utc_ntz_to_timestamp(utc_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``; a cast would use the session time zone."""
    return timestamp_seconds((utc_time - expr(_EPOCH)).cast("decimal(18,6)"))


def timestamp_to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to UTC ``timestamp_ntz``; the inverse of ``utc_ntz_to_timestamp``."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def year_and_month(utc_time: Column) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from a timestamp or date, for use with ``withColumns``."""
    return {"year": F.year(utc_time), "month": F.month(utc_time)}


def month_index(year: Column, month: Column) -> Column:
    """Encode a year and month as an index that increases by 1 each month."""
    return year * 12 + month - 1


def year_and_month_from_index(index: Column) -> dict[str, Column]:
    """Decode a ``month_index`` into ``year`` and ``month`` columns."""
    return {
        "year": floor(index / 12).cast("int"),
        "month": (index % 12 + 1).cast("int"),
    }


def _parse_any_format(text: Column) -> Column:
    local_time = regexp_replace(
        text, _DATE_OR_FALLBACK_PATTERN, _ISO_REPLACEMENT
    ).try_cast("timestamp_ntz")
    offset = regexp_extract(concat(text, lit("+00:00")), _OFFSET, 0)
    hhmm = replace(offset, lit(":")).cast("int")
    return local_time - make_dt_interval(
        hours=(hhmm / 100).cast("int"), mins=hhmm % 100
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    if pattern == STANDARD_DATES:
        return parse_timestamp_utc(text)
    # Append " Z" to default to UTC; text with an offset only matches the original pattern.
    text = strip(text)
    parsed_as_utc = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    tokens = [match[0] for match in re.finditer(r"(.)\1*", pattern)]
    if all(token in _FORMAT_TOKEN_PATTERNS or token in "-./" for token in tokens):
        regex = "".join(
            _FORMAT_TOKEN_PATTERNS.get(token) or re.escape(token) for token in tokens
        )
        return timestamp_to_utc_ntz(when(text.rlike(rf"^{regex}\z"), parsed_as_utc))
    return timestamp_to_utc_ntz(
        coalesce(parsed_as_utc, try_to_timestamp(text, lit(pattern)))
    )
