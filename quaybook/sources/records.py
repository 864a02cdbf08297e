"""Convert a DataFrame of files into a DataFrame of records.

Each file is unpacked by the task that reads it and split into blocks of about 1 MB. The blocks are
then shuffled, so even a single very large file is split, parsed and aggregated in parallel.
"""

import io
import string
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    exists,
    get,
    least,
    posexplode,
    posexplode_outer,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quaybook.functions.faults import fault_rank
from quaybook.functions.fields import field_at, has_surplus, split_fields, unquote
from quaybook.functions.headers import parse_header_names
from quaybook.functions.text import null_if_missing
from quaybook.operators.columns import with_pinned_column
from quaybook.operators.ledger import derive_period, has_valid_amounts, parse_amounts
from quaybook.sources.unpack import BLOCK_SIZE, Block, Unpacker

_READ_FAULTS = ("not_zip", "no_csv", "bad_encoding", "empty")
_BLOCK_SCHEMA = pa.schema(
    {
        "member_name": pa.string(),
        "encoding": pa.string(),
        "read_fault": pa.string(),
        "header_record": pa.string(),
        "first_record_no": pa.int64(),
        "records": pa.list_(pa.string()),
        "digest": pa.binary(),
    }
)


class StorageError(Exception):
    """A read from storage failed. This fails the task, as it does not imply the file is corrupt."""


def unpack_files(files: DataFrame, unpacker: Unpacker) -> DataFrame:
    """Unpack files into one row per block, replacing ``file_bytes`` with the ``Block`` fields."""
    metadata_schema = files.drop("file_bytes").schema
    schema = StructType([*metadata_schema, *from_arrow_schema(_BLOCK_SCHEMA)])

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _unpack_batch(batch, unpacker)

    return files.mapInArrow(unpack_batches, schema)


def repartition_blocks(blocks: DataFrame, id_column: str) -> DataFrame:
    """Rebalance blocks across partitions, regardless of their source file."""
    return blocks.hint("rebalance", id_column, "first_record_no")


def with_header(blocks: DataFrame, separator: Column) -> DataFrame:
    """Add ``separator``, the normalized column names as ``header`` and their count as ``width``."""
    with_separator = with_pinned_column(blocks, "separator", separator)
    with_names = with_separator.withColumn(
        "header", parse_header_names(col("header_record"), col("separator"))
    )
    return with_names.withColumn("width", array_size("header"))


def explode_raw_records(blocks: DataFrame, *keep_columns: str) -> DataFrame:
    """Return each raw ``record`` with its ``record_no``. The header is record 0 and may be null."""
    is_first_block = col("first_record_no") == 1
    header_and_records = when(is_first_block, concat(array("header_record"), "records"))
    record_no = col("first_record_no") + col("offset") - is_first_block.cast("int")
    records = posexplode(header_and_records.otherwise(col("records"))).alias(
        "offset", "record"
    )
    return blocks.select("*", records).select(
        *keep_columns, record_no.alias("record_no"), "record"
    )


def explode_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per data record, with its ``fields`` and 1-based ``record_no``.

    A file without records yields one placeholder row in which both are null.
    """
    records = blocks.select("*", posexplode_outer("records").alias("offset", "record"))
    return (
        with_pinned_column(
            records, "fields", split_fields(col("record"), col("separator"))
        )
        .withColumn("record_no", col("first_record_no") + col("offset"))
        .drop("records", "record", "first_record_no", "offset")
    )


def extract_role_texts(
    blocks: DataFrame, role_columns: Mapping[str, Column]
) -> DataFrame:
    """Return records with ``<role>_no`` and ``<role>_text``, given each role's column number."""
    with_positions = blocks.withColumns(
        {f"{role}_no": column_no for role, column_no in role_columns.items()}
    )
    return with_role_texts(explode_records(with_positions), role_columns)


def with_role_texts(records: DataFrame, roles: Iterable[str]) -> DataFrame:
    """Add ``<role>_text`` for each role, taken from the field at position ``<role>_no``."""
    return records.withColumns(
        {f"{role}_text": field_at(col("fields"), col(f"{role}_no")) for role in roles}
    )


def parse_records(
    records: DataFrame,
    code_filter: Column,
    number_parser: Callable[[Column], Column],
    date_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Parse ledger records, add ``is_sale`` and record a fault for sales with invalid amounts."""
    is_invalid_sale = col("is_sale") & ~has_valid_amounts()
    return (
        parse_amounts(derive_period(records, date_formats), number_parser)
        .withColumn("is_sale", code_filter & col("landed_at").isNotNull())
        .withColumn(
            "fault_rank", least("fault_rank", fault_rank(bad_number=is_invalid_sale))
        )
    )


def has_extra_fields() -> Column:
    """Return whether a record has populated fields beyond the header's column count."""
    return has_surplus(col("fields"), col("width"))


def record_fault_rank(**conditions: Column) -> Column:
    """Return a record's fault rank, based on read faults, extra fields and the given conditions."""
    read_faults = {fault: col("read_fault") == fault for fault in _READ_FAULTS}
    return fault_rank(
        **{**read_faults, "surplus_field": has_extra_fields(), **conditions}
    )


def block_fault_rank() -> Column:
    """Return the highest-priority ``record_fault_rank`` among a block's records."""

    def exceeds_header_width(record: Column) -> Column:
        return has_surplus(split_fields(record, col("separator")), col("width"))

    return record_fault_rank(surplus_field=exists("records", exceeds_header_width))


def explode_records_with_faults(blocks: DataFrame) -> DataFrame:
    """Explode blocks into records, setting ``fault_rank`` for unreadable or malformed input."""
    return explode_records(blocks).withColumn("fault_rank", record_fault_rank())


def explode_cells(records: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode each record into one row per header column.

    Returns ``keep_columns`` plus ``record_no``, ``column_no``, ``header`` and ``cell``. Placeholder
    rows for files without records or a header are preserved.
    """
    exploded = records.select(
        *keep_columns,
        "record_no",
        "fields",
        posexplode_outer("header").alias("position", "header"),
    )
    cell = null_if_missing(unquote(get("fields", col("position"))))
    column_no = (col("position") + 1).alias("column_no")
    return exploded.select(
        *keep_columns, "record_no", column_no, "header", cell.alias("cell")
    )


def _unpack_batch(
    files: pa.RecordBatch, unpacker: Unpacker
) -> Iterator[pa.RecordBatch]:
    metadata = files.drop_columns("file_bytes")
    file_indices, blocks, buffered_size = [], [], 0
    for file_index, (path, content) in enumerate(
        zip(files["file_path"], files["file_bytes"])
    ):
        with _open(path.as_py(), content.as_py()) as file:
            for block in unpacker(file):
                file_indices.append(file_index)
                blocks.append(block)
                buffered_size += sum(map(len, block.records))
                if buffered_size >= BLOCK_SIZE:
                    yield _to_record_batch(metadata.take(file_indices), blocks)
                    file_indices, blocks, buffered_size = [], [], 0
    if blocks:
        yield _to_record_batch(metadata.take(file_indices), blocks)


def _open(path: str, content: bytes | None) -> BinaryIO:
    """Open the in-memory content, or the stored file if it was too large to fit in a row."""
    if content is not None:
        return io.BytesIO(content)
    filesystem, fs_path = FileSystem.from_uri(quote(path, safe=string.punctuation))
    return _StoredFile(filesystem.open_input_file(fs_path))


class _StoredFile(io.RawIOBase):
    """A file wrapper with ``BytesIO`` seek semantics.

    Failed reads raise ``StorageError`` so that they are not mistaken for corrupt data.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError(f"Negative position {offset}")
        self._position = max((0, self._position, self._size)[whence] + offset, 0)
        return self._position

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._size - self._position, 0)
        size = remaining if size < 0 else min(size, remaining)
        try:
            content = self._file.read_at(size, self._position) if size else b""
        except OSError as error:
            raise StorageError(str(error)) from error
        self._position += len(content)
        return content

    def close(self) -> None:
        self._file.close()
        super().close()


def _to_record_batch(batch: pa.RecordBatch, blocks: list[Block]) -> pa.RecordBatch:
    for field, values in zip(_BLOCK_SCHEMA, zip(*blocks)):
        batch = batch.append_column(field, pa.array(values, field.type))
    return batch
