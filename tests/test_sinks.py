"""Tests for file sinks, persisted tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from quaybook.concurrency import run_concurrently
from quaybook.plans.archives import roll_up_year
from quaybook.sinks import scratch, tables
from quaybook.sinks.files import replace_extract_years, write_csv, write_parquet_and_csv
from quaybook.sinks.filesystem import is_folder
from quaybook.sinks.scratch import (
    IterationStager,
    create_scratch_folder,
    scratch_scope,
    shared_folder,
    staged,
)
from quaybook.sinks.tables import KeyedTable, LogTable
from tests.support.build import read_csv_lines, make_extract, make_input_df
from tests.support.compare import assert_same_rows

KEY_VALUE_SCHEMA = "key string, value int"


def test_csv_uses_plain_decimals_and_round_trips(spark, output):
    rows = [
        (' a,"b" ', 12345678.9),
        ("c", 0.000001),
        ("d", 0.0),
        ("e", -1e21),
        (None, 1e-30),
    ]
    df = spark.createDataFrame(rows, "name string, weight double")
    stored_df = write_csv(df.coalesce(1), output)
    assert read_csv_lines(output) == [
        "name,weight",
        '" a,""b"" ",12345678.9',
        "c,0.000001",
        "d,0.0",
        "e,-1000000000000000000000.0",
        ",1.0E-30",
    ]
    assert_same_rows(stored_df, rows)


def test_write_parquet_and_csv_computes_once_and_overwrites_output(spark, output):
    write_parquet_and_csv(spark.range(9), output, "table")
    nondeterministic_df = spark.range(1).selectExpr(
        "reflect('java.lang.System', 'nanoTime') AS t"
    )
    stored_df = write_parquet_and_csv(nondeterministic_df, output, "table")
    assert stored_df.count() == 2
    assert stored_df.select("t").distinct().count() == 1


def test_replace_extract_years_overwrites_or_clears_only_target_partitions(
    spark, output
):
    schema = "extract_year int, value int"
    replace_extract_years(
        spark.createDataFrame([(2022, 1), (2023, 2), (2024, 3)], schema), output
    )
    stored_df = replace_extract_years(
        spark.createDataFrame([(2023, 9)], schema), output, [2023, 2024]
    )
    assert_same_rows(stored_df, [(2022, 1), (2023, 9)])


@pytest.mark.parametrize("steps_per_fold", [2, 30])
def test_keyed_table_applies_upserts_and_deletes(
    spark, output, monkeypatch, steps_per_fold
):
    monkeypatch.setattr(tables, "STEPS_PER_FOLD", steps_per_fold)
    batches = [
        [("a", 1, False), ("b", 1, False), (None, 1, False)],
        [("a", None, False), ("b", 0, True)],
        [("c", 3, False), (None, 3, False)],
        [("b", 4, False), ("c", 0, True), ("d", 4, False)],
        [("d", 0, True)],
        [],
    ]
    for batch_id, rows in enumerate(batches):
        table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
        table.add(
            f"step/{batch_id}",
            spark.createDataFrame(rows, f"{KEY_VALUE_SCHEMA}, is_deleted boolean"),
        )
    assert_same_rows(table.read(), [("a", None), ("b", 4), (None, 3)])
    assert_same_rows(table.history(), [row[:2] for rows in batches for row in rows])


def test_log_compaction_preserves_rows_and_reduces_directory_count(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "STEPS_PER_FOLD", 2)
    for batch_id in range(7):
        LogTable(spark, output, "id bigint").add(
            str(batch_id), spark.range(batch_id, batch_id + 1)
        )
    log_df = LogTable(spark, output, "id bigint").read()
    assert_same_rows(log_df, spark.range(7))
    assert len({Path(path).parent for path in log_df.inputFiles()}) == 3


def test_log_append_is_atomic_and_idempotent(spark, output):
    df = spark.range(4, numPartitions=4).selectExpr("'a' AS key", "id AS value")
    failing_df = df.filter(when(col("value") < 3, True).otherwise(raise_error("key")))
    with pytest.raises(PySparkException):
        LogTable(spark, output, KEY_VALUE_SCHEMA).add("load", failing_df)
    assert LogTable(spark, output, KEY_VALUE_SCHEMA).read().isEmpty()

    for _ in range(2):
        LogTable(spark, output, KEY_VALUE_SCHEMA).add("load", df)
    assert_same_rows(LogTable(spark, output, KEY_VALUE_SCHEMA).read(), df)


def test_intermediate_tables_are_staged_in_shared_folder(spark):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    files = staged(spark.range(3)).inputFiles()
    assert files and all(
        Path(path.removeprefix("file:")).is_relative_to(shared_dir) for path in files
    )


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    unscoped_dir = create_scratch_folder(spark)
    with scratch_scope():
        scoped_dirs = [
            create_scratch_folder(spark),
            *run_concurrently(lambda: create_scratch_folder(spark)),
        ]
        assert all(is_folder(spark, path) for path in scoped_dirs)
    assert not any(is_folder(spark, path) for path in scoped_dirs)
    assert is_folder(spark, unscoped_dir) and is_folder(
        spark, create_scratch_folder(spark)
    )


def test_job_cleans_up_scratch_after_writing_output(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    archives_df = make_input_df(
        spark, "extract_archives", [make_extract(1, 2024, "0;2024-05-01;1;2")]
    )
    assert_same_rows(
        roll_up_year(archives_df, 2024, output).rows, [(2024, 5, 1.0, 2.0, 1)]
    )
    assert not any((tmp_path / "shared").iterdir())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_shared_folder_defaults_to_tempdir_in_local_mode_without_side_effects(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
        == f"file:{tmp_path}"
    )
    assert not any(tmp_path.iterdir())


def test_stager_deletes_previous_iteration_and_intermediate_results(spark):
    def first_file_exists(files):
        return Path(files[0].removeprefix("file:")).exists()

    stager, intermediate_dfs = IterationStager(), []

    def run_next_iteration():
        intermediate_dfs.append(staged(first_df))
        return intermediate_dfs[0].union(intermediate_dfs[0])

    first_df = stager.staged(spark.range(3))
    second_df = stager.staged_result(spark, run_next_iteration)
    assert second_df.count() == 6
    assert not first_file_exists(first_df.inputFiles()) and not first_file_exists(
        intermediate_dfs[0].inputFiles()
    )


def test_snapshot_and_incremental_reads_skip_folders_superseded_by_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "STEPS_PER_FOLD", 2)
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    for batch_id in range(5):
        table.add(
            str(batch_id),
            spark.sql(f"SELECT '{batch_id % 3}' AS key, {batch_id} AS value"),
        )
    reopened = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    obsolete_dirs = table.folded_folders()
    input_files = reopened.read().inputFiles() + reopened.history("3").inputFiles()
    assert len(obsolete_dirs) == 5 and not any(
        folder in file for folder in obsolete_dirs for file in input_files
    )
    assert_same_rows(reopened.read(), [("0", 3), ("1", 4), ("2", 2)])
    assert_same_rows(reopened.history("3"), [("0", 3)])
