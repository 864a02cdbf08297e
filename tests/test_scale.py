"""Tests for query plan scalability and data skew handling."""

import re
from datetime import date, datetime, timedelta
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, udf, when

from quaybook.audits import archives as archive_audits
from quaybook.audits.lines import audit_sample_by_month
from quaybook.catalog import table_jobs
from quaybook.maintenance import corrections, editions
from quaybook.operators import joins
from quaybook.operators.joins import join_few, join_lookup
from quaybook.operators.ledger import current_rows
from quaybook.plans.crosstabs import sheets_to_monthly
from quaybook.plans.ledger import build_monthly_table
from quaybook.reports.vessels import fleet_monthly, top_vessels_by_species
from quaybook.sources.archives import archive_records, get_latest_extracts
from quaybook.sources.deliveries import get_latest_deliveries
from quaybook.sources.exports import read_export_blocks
from quaybook.sources.tables import bind_sheets, read_ledger, read_sheets, read_table
from quaybook.streaming.ledger import CorrectedMonthlyStream, DeduplicationStream
from quaybook.streaming.notes import UnsettledNotesStream
from tests.support.build import (
    make_delivery,
    make_extract,
    make_input_df,
    line,
    make_sheet_row,
    write_table,
)
from tests.support.compare import assert_same_rows, run_reference_sql, collect_tuples
from tests.support.meters import count_scanned_rows, get_shuffle_columns


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partitionings(df) -> list[str]:
    return re.findall(
        r"Exchange (\w+partitioning|SinglePartition)", get_physical_plan(df)
    )


def test_rollup_prunes_columns_parses_once_and_aggregates_before_shuffle(
    spark, data_dir
):
    monthly_df = build_monthly_table(read_table(spark, data_dir, "landing_lines")).rows
    plan = get_physical_plan(monthly_df)
    (scan_cols,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        re.sub(r"#\d+", "", scan_cols)
        == "dokumenttype,landingsdato,rundvekt,forstehandsverdi"
    )
    assert plan.count("regexp_replace(date_text") == 1
    assert "partial_sum" in plan and "Python" not in plan and "Arrow" not in plan
    assert get_shuffle_partitionings(monthly_df) == [
        "rangepartitioning",
        "hashpartitioning",
    ]


def test_reshaping_sheets_shuffles_only_to_sort(spark, data_dir):
    assert get_shuffle_partitionings(
        sheets_to_monthly(read_sheets(spark, data_dir)).rows
    ) == ["rangepartitioning"]


def test_archives_are_unpacked_once_without_shuffling_file_bytes(spark, data_dir):
    records_df = archive_records(
        get_latest_extracts(read_table(spark, data_dir, "extract_archives"))
    )
    assert get_physical_plan(records_df).count("MapInArrow") == 1
    shuffle_cols = get_shuffle_columns(records_df)
    assert any("records#" in columns for columns in shuffle_cols)
    assert not any("file_bytes" in columns for columns in shuffle_cols)


def test_lines_are_partially_deduplicated_before_shuffle(spark, data_dir):
    assert "partial_max_by" in get_physical_plan(
        current_rows(read_ledger(spark, data_dir))
    )


@pytest.mark.parametrize("job", [top_vessels_by_species, audit_sample_by_month])
def test_top_n_applies_window_group_limit_before_shuffle(spark, data_dir, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(job(spark, data_dir))
    )


def test_register_entries_are_matched_without_a_join(spark, data_dir):
    assert "Join" not in get_physical_plan(fleet_monthly(spark, data_dir))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", "1k")
    setting("spark.sql.adaptive.enabled", False)
    id_col = col("id")
    join_key = when(id_col % 3 == 0, 2).when(id_col % 3 == 1, id_col)
    skewed_df = spark.range(30_000, numPartitions=1).withColumn("key", join_key)
    lookup_df = spark.range(0, 30_000, 2).select(
        id_col.cast("int").alias("key"), -id_col
    )

    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.25


@pytest.mark.parametrize(
    "name",
    [
        "crosstab_monthly",
        "monthly_overcount_audit",
        "region_period_subtotals",
        "replacement_chains",
        "unit_price_outliers",
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_results_match_reference_sql_with_broadcast_disabled(spark, data_dir, name):
    job = table_jobs()[name]
    assert_same_rows(job(spark, data_dir), run_reference_sql(job, data_dir))


def test_quarantine_scan_prunes_remark_column(spark, data_dir):
    rejected_df = build_monthly_table(
        read_table(spark, data_dir, "landing_lines")
    ).rejected
    (scan_cols,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(rejected_df)
    )
    assert (
        "document_id" in scan_cols
        and "remark" not in scan_cols
        and scan_cols.count(",") == 7
    )


def test_salt_count_scales_with_key_frequency(spark, setting):
    setting("spark.sql.shuffle.partitions", 200)
    id_col = col("id")
    join_key = when(id_col < 3_000, -1).when(id_col < 33_000, -2).otherwise(id_col)
    salt_counts = joins._find_hot_keys(spark.range(300_000), join_key)
    assert salt_counts.keys() == {-1, -2}
    assert salt_counts == pytest.approx({-1: 3_000 / 250, -2: 30_000 / 250}, rel=0.4)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("as_if_large")
def test_bloom_filter_join_matches_regular_join(spark, how):
    join_key = nullif(col("id") % 2_500, lit(7))
    left_df = spark.range(5_000).select(join_key.alias("key"), col("id").alias("words"))
    right_df = spark.range(0, 3_000, 7).select(col("id").cast("int").alias("key"), "id")
    assert_same_rows(
        join_few(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


def write_and_read_deliveries(spark, folder, rows):
    for part in range(4):
        path = write_table(folder, "extract_archives", rows[part::4], f"part{part}")
    return spark.read.parquet(str(path))


def get_partition_locality(files_df, transform):
    """Apply ``transform`` and return each row's path and whether it stayed in its scan task."""
    task_id_udf = udf(lambda _: TaskContext.get().taskAttemptId(), "bigint")
    result_df = transform(files_df.withColumn("read_by", task_id_udf("file_bytes")))
    return collect_tuples(
        result_df.select("file_path", col("read_by") == task_id_udf("file_path"))
    )


@pytest.mark.usefixtures("as_if_large")
def test_get_latest_deliveries_shuffles_minimal_file_content(spark, tmp_path):
    rows = [
        make_delivery(n, f"once {n}" if n < 300 else f"again {n % 20}", b"x")
        for n in range(400)
    ]
    files_df = write_and_read_deliveries(spark, tmp_path, rows)
    locality = get_partition_locality(
        files_df, lambda df: get_latest_deliveries(df, "archive_id")
    )
    assert len(locality) == len(dict(locality)) == 320
    assert sum(not is_local for _, is_local in locality) <= 6


@pytest.mark.usefixtures("as_if_large")
def test_redeliveries_of_same_path_are_unpacked_in_parallel(
    spark, tmp_path, monkeypatch
):
    unpack_spy = Mock(wraps=archive_audits.archive_records)
    monkeypatch.setattr(archive_audits, "archive_records", unpack_spy)
    rows = [make_extract(i, 2024, f"0;2024-01-15;{i};1") for i in range(40)]
    assert (
        archive_audits.diff_redeliveries(
            write_and_read_deliveries(spark, tmp_path, rows)
        ).count()
        == 39
    )
    assert (
        unpack_spy.call_args.args[0].select(spark_partition_id()).distinct().count() > 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_separator_sniffing_does_not_reshuffle_blocks(spark):
    blocks_df = read_export_blocks(
        make_input_df(spark, "export_files", [make_delivery(1, "a", "a:b\n1:2")]),
        sniff=True,
    )
    assert sum("records#" in columns for columns in get_shuffle_columns(blocks_df)) == 1
    assert collect_tuples(blocks_df.select("separator")) == [(":",)]


@pytest.mark.parametrize(
    "merge",
    [
        corrections.upsert_extracts,
        corrections.merge_monthly_loads,
        editions.merge_editions,
    ],
)
def test_merge_reads_input_once(spark, output, merge):
    years = (2023, 2024)
    rows_read = spark.sparkContext.accumulator(0)
    if merge is editions.merge_editions:
        sheet_rows = [
            make_sheet_row(year, 1, "mai", published_at=datetime(year, 1, 1))
            for year in years
        ]
        input_df = bind_sheets(make_input_df(spark, "crosstab_rows", sheet_rows))
    else:
        input_df = make_input_df(
            spark, "landing_lines", [line(year, extract_year=year) for year in years]
        )
    merge(
        input_df.filter(
            udf(lambda _: rows_read.add(1) is None, "boolean")("receiver_id")
        ),
        output,
    )
    assert rows_read.value == len(years)


@pytest.mark.parametrize(
    "job", [DeduplicationStream, CorrectedMonthlyStream, UnsettledNotesStream]
)
def test_late_arriving_row_does_not_trigger_full_history_scan(
    spark, tmp_path, output, job
):
    batch_size, scanned_counts = 20_000, []

    def make_row(index: int, **overrides) -> dict:
        day = date(2020, 1, 1) + timedelta(index * 30 // batch_size)
        arrival_fields = {
            "received_at": datetime(day.year, day.month, day.day),
            **overrides,
        }
        landing_fields = {"landingsdato": day.isoformat(), "vessel_id": index // 2}
        return line(
            index, dokumenttype=str(index % 2), **landing_fields, **arrival_fields
        )

    for batch_id in range(10):
        rows = [
            make_row(i)
            for i in range(batch_id * batch_size, (batch_id + 1) * batch_size)
        ]
        rows.append(
            make_row(batch_id, version_no=1, received_at=rows[-1]["received_at"])
        )
        source_path = str(
            write_table(tmp_path, "landing_lines", rows, f"part{batch_id}")
        )
        run_batch = partial(job(spark, output).run, source_path)
        scanned_counts.append(
            count_scanned_rows(spark, run_batch, tmp_path / f"events{batch_id}")
        )
    assert scanned_counts[2] >= batch_size
    assert scanned_counts[-1] - scanned_counts[2] < batch_size / 2
