"""Tests that parsing is independent of file size, using synthetic, deliberately corrupted files."""

import io
import random
import zipfile
import zlib
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from quaybook.audits.archives import resolve_column_aliases, validate_archives
from quaybook.audits.exports import dialect_profiles, equal_files
from quaybook.plans.archives import read_archive_cells
from quaybook.sources import records, unpack
from quaybook.sources.deliveries import read_folder
from quaybook.sources.exports import export_encodings
from quaybook.sources.unpack_damaged import damaged_archive_blocks
from tests.support import awkward
from tests.support.build import LEDGER_HEADER, make_delivery, make_input_df, make_zip
from tests.support.compare import assert_same_rows

RNG = random.Random(0)
SALES = [
    f"0;2024-01-15;{RNG.getrandbits(60)};{RNG.getrandbits(60)}" for _ in range(70_000)
]
LEDGER = "\n".join([LEDGER_HEADER, *SALES]).encode()


def flip_bits(content: bytes, offset: int, mask: int = 255) -> bytes:
    return content[:offset] + bytes([content[offset] ^ mask]) + content[offset + 1 :]


def make_zip_with_encrypted_attachment() -> bytes:
    content = make_zip({"a.csv": f"{LEDGER_HEADER}\n{SALES[0]}", "secret.pdf": "x"})
    return flip_bits(content, content.rindex(b"PK\x01\x02") + 8, 1)


def flatten_records(blocks) -> list[str]:
    return [record for block in blocks for record in block.records]


@pytest.mark.parametrize("is_zipped", [False, True])
def test_opening_quote_is_stray_only_if_unclosed_at_eof(is_zipped):
    def read_blocks(text: str) -> list[unpack.Block]:
        if is_zipped:
            return list(unpack.archive_blocks(io.BytesIO(make_zip({"a.csv": text}))))
        return list(unpack.export_blocks(io.BytesIO(text.encode())))

    unclosed_record = '1;"' + "line\n" * 1_500_000
    assert flatten_records(read_blocks(f'a;b\n{unclosed_record}"\n2;x')) == [
        f'{unclosed_record}"',
        "2;x",
    ]
    stray_quote_blocks = read_blocks(f"a;b\n{unclosed_record}")
    assert len(flatten_records(stray_quote_blocks)) == 1_500_000
    assert max(len(block.records) for block in stray_quote_blocks) < 500_000


def test_ledger_is_decompressed_once_and_preview_stops_early(monkeypatch):
    decompressed_chunks = []
    original_read = zipfile.ZipExtFile._read1

    def read_spy(member, size):
        decompressed_chunks.append(chunk := original_read(member, size))
        return chunk

    monkeypatch.setattr(zipfile.ZipExtFile, "_read1", read_spy)
    content = make_zip({"a.csv": LEDGER})
    assert flatten_records(unpack.archive_blocks(io.BytesIO(content))) == SALES
    assert sum(map(len, decompressed_chunks)) == len(LEDGER)
    decompressed_chunks.clear()
    assert flatten_records(unpack.archive_blocks(io.BytesIO(content), 10)) == SALES[:10]
    assert sum(map(len, decompressed_chunks)) < unpack.BLOCK_SIZE / 10


@pytest.mark.parametrize("sound_records, is_shown", [(9, False), (11, True)])
def test_preview_requires_only_requested_records_to_be_intact(sound_records, is_shown):
    valid_prefix = "\n".join([LEDGER_HEADER, *SALES[:sound_records], ""]).encode()
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    corrupt_stream = (
        compressor.compress(valid_prefix)
        + compressor.flush(zlib.Z_FULL_FLUSH)
        + b"\xff"
    )
    content = bytearray(make_zip({"a.csv": LEDGER[:9_000]}))
    content[35 : 35 + len(corrupt_stream)] = corrupt_stream

    (preview,) = unpack.archive_blocks(io.BytesIO(content), 10)
    assert list(preview.records) == SALES[: 10 * is_shown]
    assert [
        block.read_fault for block in unpack.archive_blocks(io.BytesIO(content))
    ] == ["not_zip"]
    for corrupt_zip in (content, content[:-30]):
        assert (
            flatten_records(damaged_archive_blocks(io.BytesIO(corrupt_zip)))[:8]
            == SALES[:8]
        )


def test_corruption_beyond_preview_fails_validation_but_not_preview(spark):
    uncompressed_zip = make_zip({"a.csv": LEDGER}, zipfile.ZIP_STORED)
    contents = [
        flip_bits(uncompressed_zip, len(LEDGER), 1),
        make_zip({"a.csv": LEDGER + b"\xe5"}),
        flip_bits(uncompressed_zip, len(LEDGER) // 2),
        make_zip_with_encrypted_attachment(),
    ]
    rows = [
        make_delivery(archive_id, "a", content)
        for archive_id, content in enumerate(contents)
    ]
    archives_df = make_input_df(spark, "extract_archives", rows)
    validation_df = validate_archives(archives_df).select(
        "archive_id", "member_name", "records", "fault"
    )
    assert_same_rows(
        validation_df,
        [
            (0, None, None, "not_zip"),
            (1, "a.csv", None, "bad_encoding"),
            (2, None, None, "not_zip"),
            (3, "a.csv", 1, None),
        ],
    )
    assert_same_rows(
        resolve_column_aliases(archives_df).select("archive_id"), [(3,)] * 4
    )
    assert read_archive_cells(archives_df, 10).rejected.isEmpty()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")
    tables = awkward.generate_tables()
    contents = [
        row["file_bytes"] for row in tables["extract_archives"] + tables["export_files"]
    ]
    contents += [flip_bits(make_zip({"a.csv": LEDGER[:999]}, zipfile.ZIP_BZIP2), 60)]
    for i, content in enumerate([*contents, make_zip_with_encrypted_attachment()]):
        (input_dir / f"{i}.{'zip' if content[:2] == b'PK' else 'csv'}").write_bytes(
            content
        )
    return input_dir


@pytest.mark.parametrize(
    "unpacker",
    [
        unpack.with_digest(unpack.export_blocks),
        unpack.archive_blocks,
        partial(unpack.archive_blocks, max_records=10),
        damaged_archive_blocks,
    ],
    ids=["export", "archive", "preview", "salvage"],
)
def test_blocks_match_for_streamed_and_inline_files(folder, unpacker):
    for path in folder.iterdir():
        with records._open(path.as_uri(), None) as stream:
            assert list(unpacker(stream)) == list(
                unpacker(io.BytesIO(path.read_bytes()))
            )


@pytest.mark.parametrize(
    "job, file_id, ending",
    [
        (validate_archives, "archive_id", ".zip"),
        (equal_files, "file_id", ".csv"),
        (dialect_profiles, "file_id", ".csv"),
        (export_encodings, "file_id", ".csv"),
    ],
)
def test_job_results_match_for_streamed_and_inline_files(
    spark, folder, job, file_id, ending
):
    matches_extension = col("file_path").endswith(ending)
    streamed_df, inline_df = (
        job(
            read_folder(spark, str(folder), file_id, max_inline_bytes).filter(
                matches_extension
            )
        )
        for max_inline_bytes in (0, 1 << 20)
    )
    assert_same_rows(streamed_df, inline_df)


def test_io_error_is_not_treated_as_archive_corruption():
    def raise_io_error(size, position):
        raise OSError("connection reset")

    storage = SimpleNamespace(
        size=lambda: 100, read_at=raise_io_error, close=lambda: None
    )
    with pytest.raises(records.StorageError, match="connection reset"):
        list(unpack.archive_blocks(records._StoredFile(storage)))
