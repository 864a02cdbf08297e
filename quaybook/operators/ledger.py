"""Parse a raw ledger, with one row per document line, into typed sales lines.

``bind_ledger`` maps any ledger to the role columns ``code_text``, ``date_text``, ``weight_text``
and ``value_text``. Later steps derive ``landed_at``, ``year``, ``month``, ``weight`` and ``value``.
Except for selecting current rows, all steps are row-wise and work in both batch and streaming.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from quaybook.functions.dates import parse_timestamp_utc, year_and_month
from quaybook.functions.numbers import (
    document_code,
    is_bad_strict_number,
    strict_number,
)
from quaybook.operators.columns import (
    normalize_headers,
    resolve_optional_column,
    resolve_required_column,
    with_pinned_column,
)
from quaybook.operators.groups import last_per_key
from quaybook.vocabulary import LEDGER_ALIASES, SALES_NOTE_CODE, ColumnAliases

ROLE_COLUMNS = ("code_text", "date_text", "weight_text", "value_text")
LINE_KEY = ("document_id", "line_no")
VERSION_ORDER = ("version_no", "received_at")

# Jobs that sort a line's versions split the line across tasks if it has more versions than this.
VERSIONS_PER_TASK = 10_000


def bind_ledger(
    raw_df: DataFrame, aliases: ColumnAliases = LEDGER_ALIASES
) -> DataFrame:
    """Add the role columns. Date, code and weight are required; value defaults to null."""
    df = normalize_headers(raw_df)
    role_cols = {
        "code_text": resolve_required_column(df, "code", aliases.code),
        "date_text": resolve_required_column(df, "date", aliases.date),
        "weight_text": resolve_required_column(df, "weight", aliases.weight),
        "value_text": resolve_optional_column(df, aliases.value, lit(None)),
    }
    return df.withColumns(
        {name: column.cast("string") for name, column in role_cols.items()}
    )


def is_document_type(code: int = SALES_NOTE_CODE) -> Column:
    """Check whether a row has this document type. A missing or invalid code is false, not null."""
    return document_code(col("code_text")).eqNullSafe(code)


def filter_document_type(ledger: DataFrame, code: int = SALES_NOTE_CODE) -> DataFrame:
    """Keep the rows of one document type, sales notes by default."""
    return ledger.filter(is_document_type(code))


def derive_period(
    ledger: DataFrame, date_formats: Sequence[str] | None = None
) -> DataFrame:
    """Add ``landed_at`` and its UTC ``year`` and ``month``, all null without a valid date."""
    landed_at = parse_timestamp_utc(col("date_text"), date_formats)
    with_timestamp = with_pinned_column(ledger, "landed_at", landed_at)
    return with_timestamp.withColumns(year_and_month(col("landed_at")))


def drop_invalid_dates(ledger: DataFrame) -> DataFrame:
    """Drop the rows for which ``derive_period`` found no valid date."""
    return ledger.filter(col("landed_at").isNotNull())


def parse_amounts(ledger: DataFrame, number=strict_number) -> DataFrame:
    """Add ``weight`` and ``value`` using the parser ``number``: 0 if missing, null if invalid."""
    with_weight = with_pinned_column(ledger, "weight", number(col("weight_text")))
    return with_pinned_column(with_weight, "value", number(col("value_text")))


def has_valid_amounts() -> Column:
    """Check whether ``parse_amounts`` could parse both amounts of a row."""
    return col("weight").isNotNull() & col("value").isNotNull()


def is_priced() -> Column:
    """Check whether a line's weight and value are both positive, so that it has a price."""
    return (col("weight") > 0) & (col("value") > 0)


def sales_lines(
    ledger: DataFrame, date_formats: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows with a sales code, a valid date and valid amounts, without deduplicating."""
    return (
        ledger.transform(filter_document_type)
        .transform(derive_period, date_formats)
        .transform(drop_invalid_dates)
        .transform(parse_amounts)
        .filter(has_valid_amounts())
    )


def parse_rows(ledger: DataFrame) -> DataFrame:
    """Add the parsed columns to every row and flag valid sales lines with ``is_sale``."""
    is_sale = is_document_type() & col("landed_at").isNotNull() & has_valid_amounts()
    return parse_amounts(derive_period(ledger)).withColumn("is_sale", is_sale)


def failed_test(date_formats: Sequence[str] | None = None) -> Column:
    """Return a row's first failed check (``code``, ``date``, ``weight`` or ``value``), or null."""
    return (
        when(~is_document_type(), "code")
        .when(parse_timestamp_utc(col("date_text"), date_formats).isNull(), "date")
        .when(is_bad_strict_number(col("weight_text")), "weight")
        .when(is_bad_strict_number(col("value_text")), "value")
    )


def find_invalid_amount_rows(
    ledger: DataFrame,
    date_formats: Sequence[str] | None = None,
    aliases: ColumnAliases = LEDGER_ALIASES,
) -> DataFrame:
    """Return validly dated sales rows with an invalid amount, with ``failed_test`` and ``bad_text``.

    Only key, version and role alias columns are kept, so the others can be pruned from the scan.
    """
    report_cols = {*LINE_KEY, *VERSION_ORDER, *chain(*aliases)}
    weight = col("weight_text")
    value = col("value_text")
    bad_text = (
        when(col("failed_test") == "weight", weight).otherwise(value).alias("bad_text")
    )
    candidates = ledger.filter(
        is_bad_strict_number(weight) | is_bad_strict_number(value)
    )
    return (
        with_pinned_column(candidates, "failed_test", failed_test(date_formats))
        .filter(col("failed_test").isin("weight", "value"))
        .select(
            *(name for name in ledger.columns if name in report_cols),
            "failed_test",
            bad_text,
        )
    )


def current_rows(ledger: DataFrame, *columns: str) -> DataFrame:
    """Return each line's latest row by ``VERSION_ORDER``, with its role columns and ``columns``."""
    projected = ledger.select(*LINE_KEY, *VERSION_ORDER, *ROLE_COLUMNS, *columns)
    return last_per_key(projected, LINE_KEY, VERSION_ORDER)


def current_sales_lines(ledger: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to the latest version of each line, then keep the valid sales lines."""
    return sales_lines(current_rows(ledger, *columns))
