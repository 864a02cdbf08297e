"""Readers for zipped yearly ledger extracts."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quaybook.functions.headers import find_alias_position
from quaybook.functions.numbers import strict_number
from quaybook.functions.paths import extract_year
from quaybook.operators.ledger import is_document_type
from quaybook.sources import unpack
from quaybook.sources.deliveries import (
    Deliveries,
    load_deliveries,
    get_latest_deliveries,
)
from quaybook.sources.records import (
    parse_records,
    record_fault_rank,
    extract_role_texts,
    repartition_blocks,
    unpack_files,
    with_header,
)
from quaybook.vocabulary import EXTRACT_FILENAME_TEMPLATE, LEDGER_ALIASES

ARCHIVE_COLUMNS = ("archive_id", "file_path", "extract_year")


def list_archives(
    archives: Deliveries, template: str = EXTRACT_FILENAME_TEMPLATE
) -> DataFrame:
    """List all delivered archives, with ``extract_year`` parsed from the file name if present."""
    deliveries = load_deliveries(archives, "archive_id")
    return deliveries.withColumn(
        "extract_year", extract_year(col("file_path"), template)
    )


def filter_yearly_extracts(
    archives: Deliveries,
    years: Collection[int] | None = None,
    template: str = EXTRACT_FILENAME_TEMPLATE,
) -> DataFrame:
    """Filter archives by file name to ``years`` (default: any year), without opening them."""
    year = col("extract_year")
    year_filter = year.isNotNull() if years is None else year.isin(list(years))
    return list_archives(archives, template).filter(year_filter)


def get_latest_extracts(
    archives: Deliveries, years: Collection[int] | None = None
) -> DataFrame:
    """Return the latest delivery of each path selected by ``filter_yearly_extracts``."""
    return get_latest_deliveries(filter_yearly_extracts(archives, years), "archive_id")


def read_archive_blocks(
    archives: DataFrame, max_records: int | None = None
) -> DataFrame:
    """Read each archive's ledger as blocks, optionally only its first ``max_records`` records."""
    blocks = unpack_files(
        archives, partial(unpack.archive_blocks, max_records=max_records)
    )
    return with_header(repartition_blocks(blocks, "archive_id"), lit(";"))


def read_archive_headers(archives: DataFrame) -> DataFrame:
    """Return one row per readable archive with its ``header``. Unpacking tasks emit no records."""
    blocks = unpack_files(archives, unpack.status_only(unpack.archive_blocks))
    return with_header(blocks.filter(col("read_fault").isNull()), lit(";"))


def read_archive_records(
    archives: DataFrame, max_records: int | None = None
) -> DataFrame:
    """Read raw ledger records, resolving role columns from each archive's own header.

    ``fault_rank`` flags records that indicate an invalid archive layout. An archive without
    records yields one row with a null ``record_no``.
    """
    roles = LEDGER_ALIASES._asdict().items()
    positions = {
        role: find_alias_position(col("header"), aliases) for role, aliases in roles
    }
    is_missing = (
        col("date_no").isNull() | col("code_no").isNull() | col("weight_no").isNull()
    )
    raw_records = extract_role_texts(
        read_archive_blocks(archives, max_records), positions
    )
    return raw_records.withColumn(
        "fault_rank", record_fault_rank(missing_column=is_missing)
    )


def archive_records(
    archives: DataFrame, date_formats: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``read_archive_records`` output; ``is_sale`` requires a sales code and a valid date."""
    return parse_records(
        read_archive_records(archives), is_document_type(), strict_number, date_formats
    )
