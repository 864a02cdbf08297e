"""Unzip, decode and split files into blocks, which Spark has no built-in functions for.

These helpers run inside tasks and stream their input, so memory use is bounded by a few blocks or
one record regardless of the uncompressed size. Spark handles field splitting and all later steps.
"""

import codecs
import copy
import hashlib
import lzma
import re
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

BLOCK_SIZE = 1 << 20
_SMALL_CHUNK_SIZE = 1 << 14

# Exceptions raised when unzipping corrupt data. A failed read from storage never raises these.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_ZIP_METHODS = (
    zipfile.ZIP_STORED,
    zipfile.ZIP_DEFLATED,
    zipfile.ZIP_BZIP2,
    zipfile.ZIP_LZMA,
)
_ENCRYPTED_FLAG = 1
_OPEN_FIELD = re.compile(r'(?:^|[;,\t|:])"(?:[^"]++|"")*+\Z')
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


class Block(NamedTuple):
    """Consecutive data records from one file. Every file has at least one block, possibly empty.

    A ``read_fault`` detected mid-read is set on the last block and invalidates all earlier blocks.
    """

    member_name: str | None = None
    encoding: str | None = None
    read_fault: str | None = None
    header_record: str | None = None
    first_record_no: int = 1
    records: Sequence[str] = ()
    digest: bytes | None = None


Unpacker = Callable[[BinaryIO], Iterator[Block]]
# Returns text in chunks of complete lines, restarting from the beginning on each call.
TextSource = Callable[[], Iterable[str]]


def export_blocks(file: BinaryIO) -> Iterator[Block]:
    """Read a UTF-8, UTF-16 or Latin-1 text file into blocks."""
    encoding = detect_file_encoding(file)
    batches = iter_record_batches(
        lambda: iter_text_chunks(iter_byte_chunks(file), encoding)
    )
    return as_blocks(batches, Block(encoding=encoding))


def archive_blocks(file: BinaryIO, max_records: int | None = None) -> Iterator[Block]:
    """Read the first ``.csv`` member of a ZIP archive into blocks. The member must be UTF-8.

    Each member is decompressed once and validated as it is read. With ``max_records``, reading
    stops at that limit, and checksums, remaining data and other members are not checked.
    """
    try:
        archive = zipfile.ZipFile(file)
    except ZIP_ERRORS:
        return iter([Block(read_fault="not_zip")])
    csv_member = next(
        (m for m in archive.infolist() if m.filename.lower().endswith(".csv")), None
    )
    other_members = (
        m for m in archive.infolist() if m is not csv_member and _is_supported_member(m)
    )
    if max_records is None and not all(_is_intact(archive, m) for m in other_members):
        return iter([Block(read_fault="not_zip")])
    if csv_member is None:
        return iter([Block(read_fault="no_csv")])
    if max_records is None:
        return _read_member(archive, csv_member)
    return _read_member_head(archive, csv_member, max_records)


def header_only(unpacker: Unpacker) -> Unpacker:
    """Wrap ``unpacker`` to return only the first block of a file, without its records."""
    return lambda file: iter([next(unpacker(file))._replace(records=())])


def status_only(unpacker: Unpacker) -> Unpacker:
    """Like ``header_only``, but return the last block, which carries any read fault."""
    return lambda file: iter([deque(unpacker(file), maxlen=1)[0]._replace(records=())])


def with_digest(unpacker: Unpacker) -> Unpacker:
    """Wrap ``unpacker`` to add the file's SHA-256 digest to every block."""

    def unpack_with_digest(file: BinaryIO) -> Iterator[Block]:
        checksum = hashlib.sha256()
        for chunk in iter_byte_chunks(file):
            checksum.update(chunk)
        return (block._replace(digest=checksum.digest()) for block in unpacker(file))

    return unpack_with_digest


def detect_file_encoding(file: BinaryIO) -> str:
    """Run ``detect_content_encoding`` on an entire file."""
    return detect_content_encoding(iter_byte_chunks(file))


def detect_content_encoding(chunks: Iterator[bytes], is_whole: bool = True) -> str:
    """Detect valid UTF-8 or valid UTF-16 with a BOM, falling back to Latin-1."""
    head = b"".join(islice(chunks, 2))
    candidate = (
        "utf-16" if head[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE) else "utf-8"
    )
    decoder = codecs.getincrementaldecoder(candidate)()
    try:
        for chunk in chain([head], chunks):
            decoder.decode(chunk)
        decoder.decode(b"", final=is_whole)
    except UnicodeError:
        return "latin-1"
    return candidate


def iter_byte_chunks(file: BinaryIO, position: int = 0) -> Iterator[bytes]:
    """Yield byte chunks starting at ``position``. Iterators over one file can be interleaved."""
    while file.seek(position) == position and (chunk := file.read(BLOCK_SIZE)):
        position += len(chunk)
        yield chunk


def iter_text_chunks(
    chunks: Iterable[bytes], encoding: str, errors: str = "strict"
) -> Iterator[str]:
    """Decode bytes into chunks of complete lines, stripping any byte order mark."""
    decoded_chunks = codecs.iterdecode(chunks, encoding, errors)
    partial_line = []
    first_chunk = next(decoded_chunks, "").removeprefix(
        "\ufeff" if encoding == "utf-8" else ""
    )
    for text in chain([first_chunk], decoded_chunks):
        lines, line_end, remainder = text.rpartition("\n")
        if line_end:
            yield "".join([*partial_line, lines, line_end])
            partial_line.clear()
        partial_line.append(remainder)
    if any(partial_line):
        yield "".join(partial_line)


def iter_record_batches(text: TextSource) -> Iterator[list[str]]:
    """Yield the records that end in each chunk. An unclosed quote does not join lines.

    A quote is only known to be unclosed at EOF. To avoid buffering every line until then, a second
    reader looks ahead for the closing quote once a field has been open for an entire chunk.
    """
    pending_lines: list[str] = []
    closing_indices = (
        i
        for i, chunk in enumerate(text())
        if any(map(_has_odd_quotes, _split_lines(chunk)))
    )
    next_closing_index = -1
    for chunk_index, chunk in enumerate(text()):
        lines = _split_lines(chunk)
        yield _lines_to_records(
            _join_quoted(lines, pending_lines)
            if pending_lines or '"' in chunk
            else lines
        )
        if len(pending_lines) > len(lines) and next_closing_index <= chunk_index:
            next_closing_index = next(
                (i for i in closing_indices if i > chunk_index), -1
            )
            if next_closing_index < 0:
                yield _lines_to_records(pending_lines)
                pending_lines.clear()
    yield _lines_to_records(pending_lines)


def as_blocks(batches: Iterable[list[str]], file: Block) -> Iterator[Block]:
    """Convert batches to blocks, using ``file`` as a template. The first record is the header."""
    non_empty_batches = filter(None, batches)
    header, *first_batch = next(non_empty_batches, [None])
    fault = "empty" if header is None else file.read_fault
    file = file._replace(header_record=header, read_fault=fault)
    first_record_no = 1
    for records in chain(
        [first_batch or next(non_empty_batches, [])], non_empty_batches
    ):
        yield file._replace(first_record_no=first_record_no, records=records)
        first_record_no += len(records)


def unchecked_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    """Read a member without a CRC check. On corruption, yield all preceding bytes, then raise."""
    member_without_crc, offset = copy.copy(member), 0
    del member_without_crc.CRC
    try:
        stream = archive.open(member_without_crc)
        while chunk := stream.read1(_SMALL_CHUNK_SIZE):
            offset += len(chunk)
            yield chunk
    except zlib.error:
        # The error discards the entire corrupt chunk, so reread it byte by byte.
        stream = archive.open(member_without_crc)
        stream.MIN_READ_SIZE = 1
        while offset:
            offset -= len(stream.read1(min(offset, _SMALL_CHUNK_SIZE)))
        while chunk := stream.read1(1):
            yield chunk


def _read_member(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[Block]:
    """Yield a member's blocks, buffering one so that a read fault can replace the last block."""
    batches = iter_record_batches(
        lambda: iter_text_chunks(iter_byte_chunks(archive.open(member)), "utf-8")
    )
    blocks = as_blocks(batches, Block(member.filename, "utf-8"))
    pending_block = Block()
    try:
        pending_block = next(blocks)
        for block in blocks:
            yield pending_block
            pending_block = block
    except ZIP_ERRORS as error:
        fault_block = Block(read_fault="not_zip")
        if isinstance(error, UnicodeError) and _is_intact(archive, member):
            fault_block = Block(member.filename, read_fault="bad_encoding")
        pending_block = fault_block._replace(
            first_record_no=pending_block.first_record_no
        )
    yield pending_block


def _read_member_head(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, max_records: int
) -> Iterator[Block]:
    def read_text() -> Iterator[str]:
        return iter_text_chunks(
            unchecked_member(archive, member), "utf-8", "surrogateescape"
        )

    try:
        records = list(
            islice(chain.from_iterable(iter_record_batches(read_text)), max_records + 1)
        )
    except ZIP_ERRORS:
        return iter([Block(read_fault="not_zip")])
    if any(map(_UNDECODED_BYTE.search, records)):
        return iter([Block(member.filename, read_fault="bad_encoding")])
    return as_blocks([records], Block(member.filename, "utf-8"))


def _is_supported_member(member: zipfile.ZipInfo) -> bool:
    return (
        not member.flag_bits & _ENCRYPTED_FLAG and member.compress_type in _ZIP_METHODS
    )


def _is_intact(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> bool:
    try:
        deque(iter_byte_chunks(archive.open(member)), maxlen=0)
    except ZIP_ERRORS:
        return False
    return True


def _split_lines(chunk: str) -> list[str]:
    return (chunk if chunk.endswith("\n") else chunk + "\r\n").split("\n")[:-1]


def _has_odd_quotes(line: str) -> bool:
    return line.count('"') % 2 == 1


def _join_quoted(lines: Iterable[str], pending_lines: list[str]) -> Iterator[str]:
    """Join the lines of multiline quoted fields, buffering unclosed ones in ``pending_lines``."""
    for line in lines:
        odd_quotes = '"' in line and _has_odd_quotes(line)
        if pending_lines and odd_quotes:
            yield "\n".join([*pending_lines, line])
            pending_lines.clear()
        elif pending_lines or (odd_quotes and _OPEN_FIELD.search(line)):
            pending_lines.append(line)
        else:
            yield line


def _lines_to_records(lines: Iterable[str]) -> list[str]:
    return [record for line in lines if (record := line.removesuffix("\r"))]
