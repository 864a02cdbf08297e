"""Recover records from archives with truncated, misnamed or incorrectly encoded members."""

import re
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from typing import BinaryIO, NamedTuple

from quaybook.sources import unpack
from quaybook.sources.unpack import ZIP_ERRORS, Block

TRUNCATED = "cut_short"

# ZIP local file header: signature, flags, method, compressed size, name and extra field lengths.
_MEMBER_HEADER = "<6xHH8xL4xHH"
_MEMBER_HEADER_SIZE = struct.calcsize(_MEMBER_HEADER)
_MEMBER_SIGNATURE = b"PK\x03\x04"
# A member written as a stream sets this flag, omits its size and is followed by a data descriptor.
_DATA_DESCRIPTOR_FLAG = 8
_DATA_DESCRIPTOR_SIGNATURE = b"PK\x07\x08"
_READ_CHUNK_SIZE = 4096
_UNDECODED_LINE = re.compile("(?m)^.*?[\udc80-\udcff].*")


class _Member(NamedTuple):
    """A ZIP member's name and a byte reader that raises on reaching truncated or corrupt data."""

    name: str
    read: Callable[[], Iterator[bytes]]


def damaged_archive_blocks(file: BinaryIO) -> Iterator[Block]:
    """Recover the complete records from an archive's CSV member.

    Uses the first member whose name ends in ``.csv``, falling back to the first whose name contains
    it. Checksums are ignored and the encoding is detected. If the member is truncated, every block
    has ``read_fault`` set to ``TRUNCATED`` and the partial record is dropped.
    """
    csv_members = [m for m in _members(file) if ".csv" in m.name.lower()]
    member = min(
        csv_members, key=lambda m: not m.name.lower().endswith(".csv"), default=None
    )
    if member is None:
        return iter([Block(read_fault="no_csv")])

    fault = TRUNCATED
    with suppress(*ZIP_ERRORS):
        deque(member.read(), maxlen=0)
        fault = None
    encoding = unpack.detect_content_encoding(
        _iter_until_error(member.read()), is_whole=fault is None
    )
    batches = unpack.iter_record_batches(
        lambda: _decode_chunks(_buffer_chunks(member.read()), encoding)
    )
    return unpack.as_blocks(
        _iter_until_error(batches), Block(member.name, encoding, fault)
    )


def _iter_until_error(items: Iterator) -> Iterator:
    with suppress(*ZIP_ERRORS):
        yield from filter(None, items)


def _buffer_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Combine small chunks into block-sized ones, flushing the buffer before re-raising errors."""
    buffer = bytearray()
    try:
        for chunk in chunks:
            buffer += chunk
            if len(buffer) >= unpack.BLOCK_SIZE:
                yield bytes(buffer)
                buffer.clear()
    except ZIP_ERRORS:
        yield bytes(buffer)
        raise
    yield bytes(buffer)


def _decode_chunks(chunks: Iterable[bytes], encoding: str) -> Iterator[str]:
    """Decode chunks, applying Latin-1 per line because appends may have mixed it with UTF-8."""
    if encoding != "latin-1":
        return unpack.iter_text_chunks(chunks, encoding)

    def decode_as_latin1(line_match: re.Match) -> str:
        return line_match[0].encode("utf-8", "surrogateescape").decode("latin-1")

    text_chunks = unpack.iter_text_chunks(chunks, "utf-8", "surrogateescape")
    return (_UNDECODED_LINE.sub(decode_as_latin1, chunk) for chunk in text_chunks)


def _members(file: BinaryIO) -> Iterable[_Member]:
    try:
        archive = zipfile.ZipFile(file)
    except ZIP_ERRORS:
        return _scan_members(file)
    read_member = partial(unpack.unchecked_member, archive)
    return [_Member(m.filename, partial(read_member, m)) for m in archive.infolist()]


def _scan_members(file: BinaryIO) -> Iterator[_Member]:
    """Scan for local file headers, since a truncated ZIP loses its central directory first."""
    position = 0
    while (position := _find_signature(file, _MEMBER_SIGNATURE, position)) is not None:
        file.seek(position)
        if len(header := file.read(_MEMBER_HEADER_SIZE)) < _MEMBER_HEADER_SIZE:
            return
        flags, method, size, name_length, extra_length = struct.unpack(
            _MEMBER_HEADER, header
        )
        name = file.read(name_length).decode(errors="replace")
        start = position + _MEMBER_HEADER_SIZE + name_length + extra_length
        position = start + size
        if method == zipfile.ZIP_STORED:
            end = (
                _find_signature(file, _DATA_DESCRIPTOR_SIGNATURE, start)
                if flags & _DATA_DESCRIPTOR_FLAG
                else position
            )
            yield _Member(name, partial(_read_stored, file, start, end))
        else:
            yield _Member(name, partial(_read_deflated, file, start))


def _find_signature(file: BinaryIO, signature: bytes, position: int) -> int | None:
    tail = b""
    for chunk in unpack.iter_byte_chunks(file, position):
        if (index := (tail + chunk).find(signature)) >= 0:
            return position - len(tail) + index
        position = position + len(chunk)
        tail = (tail + chunk)[1 - len(signature) :]
    return None


def _read_stored(file: BinaryIO, position: int, end: int | None) -> Iterator[bytes]:
    for chunk in unpack.iter_byte_chunks(file, position):
        if end is not None and position + len(chunk) >= end:
            yield chunk[: end - position]
            return
        position += len(chunk)
        yield chunk
    raise EOFError


def _read_deflated(file: BinaryIO, position: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for block in unpack.iter_byte_chunks(file, position):
        for start in range(0, len(block), _READ_CHUNK_SIZE):
            chunk, snapshot = (
                block[start : start + _READ_CHUNK_SIZE],
                decompressor.copy(),
            )
            try:
                yield decompressor.decompress(chunk)
            except zlib.error:
                yield from (snapshot.decompress(bytes([byte])) for byte in chunk)
                raise
            if decompressor.eof:
                return
    raise EOFError
