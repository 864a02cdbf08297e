"""Read standalone delimited exports, detecting the encoding and separator of each file."""

import codecs
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline_outer,
    is_valid_utf8,
    least,
    lit,
    octet_length,
    posexplode,
    replace,
    size,
    struct,
    when,
)

from quaybook.functions.cells import is_unit_cell, month_number
from quaybook.functions.dates import parse_timestamp_utc
from quaybook.functions.faults import fault_rank
from quaybook.functions.fields import (
    field_at,
    detect_header_separator,
    remove_quoted_text,
)
from quaybook.functions.headers import (
    find_alias_position,
    label_column_no,
    year_columns,
)
from quaybook.functions.literals import literal_array
from quaybook.functions.numbers import tolerant_number
from quaybook.operators.columns import with_pinned_column
from quaybook.operators.joins import join_by_id
from quaybook.operators.ledger import is_document_type
from quaybook.sinks.scratch import staged
from quaybook.sources import unpack
from quaybook.sources.deliveries import Deliveries, load_deliveries, with_origin
from quaybook.sources.records import (
    parse_records,
    explode_raw_records,
    record_fault_rank,
    extract_role_texts,
    repartition_blocks,
    unpack_files,
    with_header,
)
from quaybook.vocabulary import (
    HEADER_SEPARATORS,
    ORIGINS,
    SNIFFED_SEPARATORS,
    ColumnAliases,
    Origin,
)

EXPORT_COLUMNS = ("file_id", "file_path", "origin")


def filter_crosstab_files(
    files: Deliveries, origins: Sequence[Origin] = ORIGINS
) -> DataFrame:
    """Keep deliveries that match an origin's crosstab file name and add their ``origin``."""
    origin_by_file_name = {origin.crosstab_file: origin.name for origin in origins}
    return with_origin(load_deliveries(files, "file_id"), origin_by_file_name)


def filter_ledger_files(
    files: Deliveries, origins: Sequence[Origin] = ORIGINS
) -> DataFrame:
    """Keep deliveries that match an origin's ledger file name and add their ``origin``."""
    origin_by_file_name = {origin.ledger_file: origin.name for origin in origins}
    return with_origin(load_deliveries(files, "file_id"), origin_by_file_name)


def read_export_blocks(
    files: DataFrame,
    sniff: bool = False,
    unpacker: unpack.Unpacker = unpack.export_blocks,
) -> DataFrame:
    """Read each file into blocks with its ``encoding``, ``separator`` and ``header``.

    The separator is detected from the header. If the header has none, each record is read as a
    single field, unless ``sniff`` is set, in which case an extra pass infers the separator from all
    of the file's records. The result is joined before the file is split, so that the join does not
    shuffle its blocks back into one partition.
    """
    separator = detect_header_separator(col("header_record"))
    if sniff:
        unresolved_blocks = unpack_files(files, _blocks_to_sniff).filter(
            separator.isNull()
        )
        sniffed = sniff_separators(
            repartition_blocks(unresolved_blocks, "file_id")
        ).select("file_id", "separator")
        files = join_by_id(files, staged(sniffed.dropna()), "file_id", "left")
        separator = coalesce(separator, col("separator"))
    return with_header(
        repartition_blocks(unpack_files(files, unpacker), "file_id"), separator
    )


def export_encodings(files: DataFrame) -> DataFrame:
    """Detect the ``encoding`` of each ``file_id``.

    Native Spark functions distinguish UTF-8 from Latin-1. Only files with a UTF-16 BOM, or those
    too large to fit in a row, are decoded in Python.
    """
    content = col("file_bytes")
    lacks_utf16_bom = ~content.substr(1, 2).isin(
        codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE
    )
    encoding = when(is_valid_utf8(content.cast("string")), "utf-8").otherwise("latin-1")
    python_detected = read_export_headers(
        files.filter(content.isNull() | ~lacks_utf16_bom)
    )
    spark_detected = files.filter(lacks_utf16_bom).select(
        "file_id", encoding.alias("encoding")
    )
    return spark_detected.union(python_detected.select("file_id", "encoding"))


def read_export_headers(files: DataFrame) -> DataFrame:
    """Return each file's dialect and ``header``. The unpacking task emits no data records."""
    blocks = unpack_files(files, unpack.header_only(unpack.export_blocks))
    return with_header(blocks, detect_header_separator(col("header_record")))


def sniff_separators(blocks: DataFrame) -> DataFrame:
    """Infer each file's ``separator`` as the one with the same unquoted count in the most records.

    ``field_count`` is the resulting number of fields and ``consistency`` is the fraction of records
    with that count, header included. A file with no separator has one fully consistent column.
    """
    candidates = list(SNIFFED_SEPARATORS.values())
    records = explode_raw_records(blocks, "file_id").filter(col("record").isNotNull())
    unquoted = col("bare")
    counts = [
        octet_length(unquoted) - octet_length(replace(unquoted, lit(sep)))
        for sep in candidates
    ]
    frequencies = (
        with_pinned_column(records, "bare", remove_quoted_text(col("record")))
        .select("file_id", posexplode(array(*counts)).alias("candidate", "count"))
        .groupBy("file_id", "candidate", "count")
        .agg(count("*").alias("support"))
    )
    ranking_key = struct("support", (-col("candidate")).alias("preference"), "count")
    best_candidates = frequencies.groupBy("file_id").agg(
        F.max(when(col("count") > 0, ranking_key)).alias("best"),
        (F.sum("support") / len(candidates)).alias("records"),
    )
    return best_candidates.select(
        "file_id",
        get(literal_array(candidates), -col("best.preference")).alias("separator"),
        coalesce(col("best.count") + 1, lit(1)).alias("field_count"),
        coalesce(col("best.support") / col("records"), lit(1.0)).alias("consistency"),
    )


def parse_ledger_files(
    files: DataFrame, date_formats: Sequence[str] | None = None, sniff: bool = False
) -> DataFrame:
    """Parse the files from ``filter_ledger_files``, flagging qualifying records as ``is_sale``.

    The code column is optional, and amounts are parsed with ``tolerant_number``.
    """
    lacks_required_column = col("date_no").isNull() | col("weight_no").isNull()
    records = extract_role_texts(
        read_export_blocks(files, sniff), resolve_role_columns(*ColumnAliases._fields)
    )
    checked_records = records.withColumn(
        "fault_rank", record_fault_rank(missing_column=lacks_required_column)
    )
    return parse_records(
        checked_records, passes_code_filter(), tolerant_number, date_formats
    )


def parse_crosstab_files(
    files: DataFrame, date_formats: Sequence[str] | None = None, sniff: bool = False
) -> DataFrame:
    """Parse crosstab files into cells, using the first non-year column as the row label."""
    header = col("header")
    blocks = read_export_blocks(files, sniff).withColumn("years", year_columns(header))
    role_columns = {
        **resolve_role_columns("date", "code"),
        "label": label_column_no(header),
    }
    rank = record_fault_rank(
        no_label=col("label_no").isNull(), no_year=size("years") == 0
    )
    return extract_crosstab_cells(
        extract_role_texts(blocks, role_columns).withColumn("fault_rank", rank),
        date_formats,
    )


def extract_crosstab_cells(
    records: DataFrame, date_formats: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot the ``years`` columns of month rows that pass the date and code filters.

    Every other record, and every file without records, yields one placeholder row so that no file
    or fault is dropped. ``is_kept`` is false for placeholder rows and unit cells.
    """
    label = col("label_text")
    date = parse_timestamp_utc(col("date_text"), date_formats)
    passes_date_filter = col("date_no").isNull() | date.isNotNull()
    month = when(
        label.isNotNull() & passes_code_filter() & passes_date_filter,
        month_number(label),
    )
    is_invalid_weight = col("weight").isNull()
    is_kept = col("column_no").isNotNull() & ~(
        is_invalid_weight & is_unit_cell(col("cell"))
    )
    rank = least(
        "fault_rank", fault_rank(bad_number=col("is_kept") & is_invalid_weight)
    )
    return (
        with_pinned_column(records, "month", month)
        .select("*", inline_outer(when(col("month").isNotNull(), col("years"))))
        .transform(
            with_pinned_column, "cell", field_at(col("fields"), col("column_no"))
        )
        .transform(with_pinned_column, "weight", tolerant_number(col("cell")))
        .withColumn("is_kept", is_kept)
        .withColumn("fault_rank", rank)
    )


def resolve_role_columns(*roles: str) -> dict[str, Column]:
    """Map each role to its column number in ``header``, using the aliases for its ``origin``."""

    def resolve_column_no(role: str, origin: Origin) -> Column:
        position = find_alias_position(col("header"), getattr(origin.aliases, role))
        return when(col("origin") == origin.name, position)

    return {
        role: coalesce(*(resolve_column_no(role, origin) for origin in ORIGINS))
        for role in roles
    }


def passes_code_filter() -> Column:
    """Return whether a record has a sales code or its file has no code column to filter on."""
    return col("code_no").isNull() | is_document_type()


def _blocks_to_sniff(file: BinaryIO) -> Iterator[unpack.Block]:
    """Read a file's blocks, skipping it if the header has a separator before its first quote."""

    def may_lack_separator(block: unpack.Block) -> bool:
        unquoted_prefix = (block.header_record or "").partition('"')[0]
        return not any(sep in unquoted_prefix for sep in HEADER_SEPARATORS.values())

    return takewhile(may_lack_separator, unpack.export_blocks(file))
