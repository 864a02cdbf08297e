"""Tests for file readers. All test data, including the corrupt files, is synthetic."""

import csv
import io
import zipfile
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    spark_partition_id,
)

from quaybook.plans.archives import read_archive_cells, read_raw_ledger
from quaybook.plans.exports import read_export_cells, read_export_table
from quaybook.sources import unpack
from quaybook.sources.archives import (
    list_archives,
    archive_records,
    filter_yearly_extracts,
)
from quaybook.sources.delimited import cast_inferred_types, read_delimited
from quaybook.sources.deliveries import get_latest_deliveries, read_folder
from quaybook.sources.unpack_damaged import damaged_archive_blocks
from tests.support import awkward
from tests.support.build import (
    make_delivery,
    make_extract,
    make_input_df,
    make_df_from_csv,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.plain import Export

TABLE = [
    ["Måned", "2023", "Note"],
    ["januar", "1\n234,5", 'a;b,"c"'],
    ["NA", "", "\t|"],
]
EXPECTED_RECORDS = [("januar", "1\n234,5", 'a;b,"c"'), (None, None, "\t|")]


def written(separator: str, line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator=line_terminator).writerows(
        TABLE
    )
    return buffer.getvalue()


def exports(spark, *contents):
    rows = [make_delivery(i, f"{i}.csv", content) for i, content in enumerate(contents)]
    return make_input_df(spark, "export_files", rows)


def test_mixed_dialects_in_one_folder_parse_to_same_rows(spark, tmp_path):
    encodings = [("", "utf-8"), ("", "latin-1")]
    encodings += [("\ufeff", name) for name in ("utf-8", "utf-16-le", "utf-16-be")]
    dialects = list(product(encodings, ";,\t|:", ["\n", "\r\n"]))
    for i, ((bom, encoding), separator, line_terminator) in enumerate(dialects):
        text = bom + written(separator, line_terminator)
        (tmp_path / f"{i}.csv").write_bytes(text.encode(encoding))
    df = read_export_table(str(tmp_path))
    assert df.columns == ["måned", "2023", "note"]
    assert_same_rows(df, EXPECTED_RECORDS * len(dialects))


def test_columns_of_different_files_are_matched_by_name(spark):
    df = read_export_table(exports(spark, "a;b;a\n1;2;3\n4", "B,c,a\n5,6,7", "a;b"))
    assert df.columns == ["a", "b", "c"]
    assert_same_rows(df, [("1", "2", None), ("4", None, None), ("7", "5", "6")])


@pytest.mark.parametrize(
    "content, fault", [("a;b\n1;2;;3", "surplus_field"), ("", "empty")]
)
def test_read_export_table_raises_on_malformed_file(spark, content, fault):
    with pytest.raises(SparkRuntimeException, match=f"1.csv: {fault}"):
        read_export_table(exports(spark, "a;b\n1;2", content)).collect()


def test_read_export_cells_rejects_malformed_files_and_reads_valid_files(spark):
    cells_df, rejected_df = read_export_cells(
        exports(spark, "a\n1;2", "a;b\n1;2\n1;2;3", "\n")
    )
    assert_same_rows(cells_df, [(0, 1, 1, "a", "1;2")])
    assert_same_rows(
        rejected_df, [(1, "1.csv", "surplus_field"), (2, "2.csv", "empty")]
    )


@pytest.mark.parametrize("largest_inline", [10, 10_000])
def test_read_folder_includes_nested_empty_and_oversized_files(
    spark, tmp_path, monkeypatch, largest_inline
):
    monkeypatch.setattr(
        type(spark.range(0)), "inputFiles", lambda _: pytest.fail("paths fetched")
    )
    nested_dir = tmp_path / "kontor på 100% ø"
    nested_dir.mkdir()
    (nested_dir / "a.zip").write_bytes(make_zip({"a.csv": "x\n1"}))
    (nested_dir / "b.csv").write_text("name;age\nKari;3\n", "utf-16")
    (nested_dir / "c d.csv").touch()
    files_df = read_folder(spark, str(tmp_path), "file_id", largest_inline)
    assert files_df.count() == files_df.select("file_id").distinct().count() == 3

    cells_df, rejected_df = read_export_cells(
        files_df.filter(col("file_path").endswith(".csv"))
    )
    assert_same_rows(
        cells_df.select("header", "cell"), [("name", "Kari"), ("age", "3")]
    )
    assert_same_rows(rejected_df.select("fault"), [("empty",)])
    unzipped_df = read_archive_cells(
        files_df.withColumnRenamed("file_id", "archive_id")
    ).rows
    assert_same_rows(unzipped_df.select("header", "cell"), [("x", "1")])


def test_get_latest_deliveries_breaks_ties_by_highest_id(spark):
    day_by_id = {1: 9, 2: 9, 3: 1}
    files_df = make_input_df(
        spark,
        "export_files",
        [make_delivery(n, "a", "", day) for n, day in day_by_id.items()],
    )
    assert collect_tuples(
        get_latest_deliveries(files_df, "file_id").select("file_id")
    ) == [(2,)]


def test_extracts_are_filtered_by_filename_template(spark):
    paths = ["a/catch.2023.zip", "a/catch.2024.zip", "a/catch-2024.zip"]
    archives_df = make_input_df(
        spark,
        "extract_archives",
        [make_delivery(*id_and_path, b"") for id_and_path in enumerate(paths)],
    )
    matched_df = filter_yearly_extracts(
        archives_df, [2024], template="catch.{year}.zip"
    )
    assert collect_tuples(matched_df.select("archive_id", "extract_year")) == [
        (1, 2024)
    ]


def test_large_archive_is_parsed_in_parallel_with_sequential_record_numbers(spark):
    num_records = 800_000
    records = [
        f'0;2024-01-15;{record_no};"1\n"' for record_no in range(1, num_records + 1)
    ]
    archives_df = list_archives(
        make_input_df(spark, "extract_archives", [make_extract(1, 2024, *records)])
    )
    summary_df = (
        archive_records(archives_df)
        .withColumn("task", spark_partition_id())
        .agg(
            count_if(col("record_no") == col("weight")),
            count("*"),
            count_distinct("task"),
        )
    )
    matching_count, total_count, num_partitions = summary_df.first()
    assert matching_count == total_count == num_records
    assert num_partitions > 1


def test_malformed_record_in_last_block_rejects_entire_archive(spark):
    records = ["0;2024-01-15;1;" + " " * 1000] * 3000 + ["0;2024-01-15;1;1;extra"]
    archives_df = list_archives(
        make_input_df(spark, "extract_archives", [make_extract(1, 2024, *records)])
    )
    valid_df, rejected_df = read_raw_ledger(archives_df)
    assert valid_df.isEmpty()
    assert collect_tuples(rejected_df.select("fault")) == [("surplus_field",)]


@pytest.mark.parametrize(
    "content, encoding",
    [
        (b"a" * (unpack.BLOCK_SIZE - 1) + "å".encode(), "utf-8"),
        (b"a" * 2 * unpack.BLOCK_SIZE + b"\xe5", "latin-1"),
        ("a;b".encode("utf-16") + b"\x00", "latin-1"),
        (b"\xff\xfe\x00\xd8a\x00", "latin-1"),
    ],
    ids=["letter across chunks", "last byte", "odd length", "lone surrogate"],
)
def test_encoding_detection_scans_entire_file(content, encoding):
    assert unpack.detect_file_encoding(io.BytesIO(content)) == encoding


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]
)
def test_archive_corruption_never_raises_or_silently_alters_records(method):
    content = make_zip({"notes.txt": "read me", "a.csv": "a;b\n1;2\n"}, method)
    for offset, mask in product(range(len(content)), [1, 4, 128, 255]):
        bit_flipped = (
            content[:offset] + bytes([content[offset] ^ mask]) + content[offset + 1 :]
        )
        for corrupted in (bit_flipped, content[:offset]):
            (block,) = unpack.archive_blocks(io.BytesIO(corrupted))
            assert block.read_fault or block.records == ["1;2"]
            assert list(damaged_archive_blocks(io.BytesIO(corrupted)))


def test_stray_quotes_do_not_merge_records():
    records = ['1;5" nail', "2;x", '3;6" nail', '4;"never closed', "5;y"]
    blocks = unpack.export_blocks(io.BytesIO("\n".join(["a;b", *records]).encode()))
    assert [record for block in blocks for record in block.records] == records


@pytest.mark.parametrize("block_size", [1, 7, 50])
def test_records_are_independent_of_block_size(monkeypatch, block_size):
    monkeypatch.setattr(unpack, "BLOCK_SIZE", block_size)
    for export in map(Export, awkward.generate_tables()["export_files"]):
        blocks = list(unpack.export_blocks(io.BytesIO(export.content)))
        numbered_records = [
            pair for b in blocks for pair in enumerate(b.records, b.first_record_no)
        ]
        assert numbered_records == list(enumerate(export.table.lines))[1:]
        assert {block.header_record for block in blocks} == set(
            export.table.lines[:1] or [None]
        )
        assert [block.first_record_no for block in blocks].count(1) == 1


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16", "ISO-8859-1"])
def test_native_reader_parses_known_dialect(spark, tmp_path, encoding):
    (tmp_path / "a.csv").write_bytes(written(",", "\r\n").encode(encoding))
    df = read_delimited(spark, str(tmp_path), ",", encoding, multi_line=True)
    assert df.columns == TABLE[0]
    assert_same_rows(df, EXPECTED_RECORDS)


@pytest.mark.parametrize("multi_line", [False, True])
def test_native_reader_pads_short_records_and_raises_on_extra_fields(
    spark, tmp_path, multi_line
):
    (tmp_path / "a.csv").write_text("\ufeff;2023;2023\nmai;1\n\njuni;1;2;;\n")
    df = read_delimited(spark, str(tmp_path / "a.csv"), multi_line=multi_line)
    assert df.columns == ["", "2023", "2023.1"]
    assert_same_rows(df, [("mai", "1", None), ("juni", "1", "2")])

    (tmp_path / "b.csv").write_text("a;b\n1;2;;extra\n")
    with pytest.raises(SparkRuntimeException, match="Surplus field in: 1;2;;extra"):
        read_delimited(spark, str(tmp_path / "b.csv"), multi_line=multi_line).select(
            "a"
        ).collect()


@pytest.mark.parametrize("other", [";2024;2023", ";2023;2024;2025"])
def test_header_mismatch_is_detected_with_blank_column_name(spark, tmp_path, other):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(";2023;2024\nmai;1;2\n")
    assert_same_rows(read_delimited(spark, str(tmp_path)), [("mai", "1", "2")] * 2)
    (tmp_path / "b.csv").write_text(f"{other}\nmai;2;1\n")
    with pytest.raises(ValueError, match="different headers"):
        read_delimited(spark, str(tmp_path))


def test_types_are_inferred_from_all_cells(spark):
    df = cast_inferred_types(
        make_df_from_csv(spark, "i;d;b;s;e\n 1;1;TRUE;1;NA\nNA;2.5e1;false;1,5;")
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert_same_rows(df, [(1, 1.0, True, "1", None), (None, 25.0, False, "1,5", None)])


def test_keep_as_text_preserves_leading_zeros(spark):
    raw_df = make_df_from_csv(spark, "code;number\n0504;0504\n504;504")
    typed_df = cast_inferred_types(raw_df, keep_as_text=["code"])
    assert_same_rows(typed_df, [("0504", 504), ("504", 504)])
