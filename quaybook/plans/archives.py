"""Batch jobs over zipped yearly extracts.

Each job accepts the archives as a table or a folder. An invalid archive is excluded and reported
with its fault; it never blocks the others. See ``parse_timestamp_utc`` for ``date_formats``.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, transform, when

from quaybook.functions.fields import split_fields, unquote
from quaybook.functions.fingerprints import multiset_fingerprint
from quaybook.functions.literals import literal_array
from quaybook.functions.numbers import sum_where
from quaybook.functions.text import null_if_missing
from quaybook.operators.columns import empty_dataframe
from quaybook.operators.monthly import (
    MONTHLY_SCHEMA,
    PERIOD,
    project_monthly,
    published_totals,
    sort_by_period,
    summed_totals,
)
from quaybook.operators.screening import (
    Screened,
    aggregate_file_months,
    validate_files,
    validate_file_months,
)
from quaybook.sinks.files import read_with_schema_of, replace_extract_years
from quaybook.sinks.filesystem import list_folder, put_marker
from quaybook.sinks.scratch import create_scratch_folder, scratch_scope, staged
from quaybook.sources.archives import (
    ARCHIVE_COLUMNS,
    list_archives,
    read_archive_blocks,
    archive_records,
    read_archive_records,
    get_latest_extracts,
    filter_yearly_extracts,
)
from quaybook.sources.deliveries import Deliveries
from quaybook.sources.records import block_fault_rank, explode_cells, explode_records
from quaybook.sources.tables import read_table

PREVIEW_RECORDS = 10

_REJECTED_SCHEMA = "archive_id bigint, file_path string, fault string"


def aggregate_archive_months(
    archives: DataFrame, date_formats: Sequence[str] | None = None
) -> Screened:
    """Aggregate each valid archive's sales records into exact totals per landing month."""
    monthly_df = staged(
        aggregate_file_months(archive_records(archives, date_formats), ARCHIVE_COLUMNS)
    )
    return validate_file_months(monthly_df, ARCHIVE_COLUMNS)


@scratch_scope()
def roll_up_year(
    archives: Deliveries,
    year: int,
    output: str,
    date_formats: Sequence[str] | None = None,
) -> Screened:
    """Aggregate one extract year's latest archives by month and write to ``monthly_<year>``.

    Only that year's archives are decompressed. Records are included regardless of landing year.
    """
    monthly_result = aggregate_archive_months(
        get_latest_extracts(archives, [year]), date_formats
    )
    return monthly_result.map(_build_monthly_table).write(output, f"monthly_{year}")


def archive_year_monthly(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Write one extract year's monthly table to a scratch folder and return its rows."""
    archives = read_table(spark, data_dir, "extract_archives")
    return roll_up_year(archives, year, create_scratch_folder(spark)).rows


@scratch_scope()
def backfill_years(
    archives: Deliveries,
    output: str,
    years: Collection[int] | None = None,
    redo: bool = False,
    years_per_pass: int = 4,
    date_formats: Sequence[str] | None = None,
) -> Screened:
    """Backfill the monthly tables for ``years``, defaulting to all years with an archive.

    Years already completed with the same deliveries and date formats are skipped unless ``redo``
    is set, so an interrupted run can resume. Outputs for other years are unchanged. A year without
    an archive is reported with the fault ``no_archive``. Each batch of ``years_per_pass`` years
    reads the archives once, and an interruption loses at most one batch of work.
    """
    extracts = filter_yearly_extracts(archives, years)
    spark = extracts.sparkSession
    fingerprints = _fingerprint_deliveries_by_year(extracts, *(date_formats or ()))
    marker_paths = {}
    for year in sorted(fingerprints if years is None else years):
        fingerprint = fingerprints.get(year, "none")
        marker_dir = f"{output}/_finished/{year}"
        existing_markers = list_folder(spark, marker_dir)
        if (
            redo
            or not existing_markers
            or not existing_markers[-1].endswith(fingerprint)
        ):
            marker_paths[year] = (
                f"{marker_dir}/{len(existing_markers) + 1:06d}-{fingerprint}"
            )

    pending_years = list(marker_paths)
    for start in range(0, len(pending_years), years_per_pass):
        batch_years = pending_years[start : start + years_per_pass]
        monthly_df, rejected_df = aggregate_archive_months(
            get_latest_extracts(extracts, batch_years), date_formats
        )
        missing_years_df = _missing_year_faults(
            spark, set(batch_years) - fingerprints.keys()
        )
        Screened(
            _build_monthly_table(monthly_df, "extract_year"),
            rejected_df.unionByName(missing_years_df, allowMissingColumns=True),
        ).write(output, "monthly", partial(replace_extract_years, years=batch_years))
        for year in batch_years:
            put_marker(spark, marker_paths[year])
    return Screened(
        _read_year_partitions(spark, f"{output}/monthly", MONTHLY_SCHEMA),
        _read_year_partitions(spark, f"{output}/monthly_rejected", _REJECTED_SCHEMA),
    )


def archive_backfill_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all extract years' monthly tables to a scratch folder and return their rows."""
    archives = read_table(spark, data_dir, "extract_archives")
    return backfill_years(archives, create_scratch_folder(spark)).rows


@scratch_scope()
def combine_years(
    archives: Deliveries, output: str, date_formats: Sequence[str] | None = None
) -> Screened:
    """Write one monthly series across all extract years, with subtotals from other years' extracts."""
    monthly_result = aggregate_archive_months(
        get_latest_extracts(archives), date_formats
    )
    return monthly_result.map(_build_combined_series).write(output, "monthly_combined")


def combine_extract_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly series across all extract years to a scratch folder and return its rows."""
    archives = read_table(spark, data_dir, "extract_archives")
    return combine_years(archives, create_scratch_folder(spark)).rows


def read_raw_ledger(archives: DataFrame, max_records: int | None = None) -> Screened:
    """Read archive records with standardized column names, without filtering or parsing values.

    An invalid number does not reject an archive here, since values are kept as raw strings.
    """
    column_mapping = {
        "code_text": "dokumenttype",
        "date_text": "landingsdato",
        "weight_text": "rundvekt",
        "value_text": "forstehandsverdi",
    }
    records_df = read_archive_records(archives, max_records).select(
        *ARCHIVE_COLUMNS,
        "record_no",
        *(
            null_if_missing(col(source)).alias(target)
            for source, target in column_mapping.items()
        ),
        "fault_rank",
    )
    valid_df, rejected_df = validate_files(records_df, ARCHIVE_COLUMNS)
    ledger_df = valid_df.filter(col("record_no").isNotNull())
    return Screened(
        ledger_df.select(
            "archive_id", "record_no", "extract_year", *column_mapping.values()
        ),
        rejected_df,
    )


@scratch_scope()
def load_ledger(
    archives: Deliveries, output: str, years: Collection[int] | None = None
) -> Screened:
    """Overwrite raw ledger partitions for ``years``, defaulting to all years with an archive."""
    extracts = filter_yearly_extracts(archives, years)
    years_to_overwrite = (
        _fingerprint_deliveries_by_year(extracts) if years is None else years
    )
    ledger_result = read_raw_ledger(get_latest_extracts(extracts))
    return ledger_result.write(
        output, "ledger", partial(replace_extract_years, years=years_to_overwrite)
    )


def archive_ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw ledger of the latest archives to a scratch folder and return its rows."""
    archives = read_table(spark, data_dir, "extract_archives")
    return load_ledger(archives, create_scratch_folder(spark)).rows


def read_archive_cells(
    archives: Deliveries, max_records: int | None = None
) -> Screened:
    """Read every delivered archive's cells with original headers, up to ``max_records`` records each.

    Records stay in blocks during validation, so only blocks from valid archives are exploded.
    """
    separator = col("separator")
    raw_header = transform(split_fields(col("header_record"), separator), unquote)
    file_columns = ["archive_id", "file_path"]
    blocks_df = read_archive_blocks(list_archives(archives), max_records).select(
        *file_columns,
        separator,
        raw_header.alias("header"),
        "first_record_no",
        "records",
        block_fault_rank().alias("fault_rank"),
    )
    valid_df, rejected_df = validate_files(blocks_df, file_columns)
    records_df = explode_records(valid_df).filter(col("record_no").isNotNull())
    return Screened(explode_cells(records_df, "archive_id"), rejected_df)


def archive_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten records of every archive to inspect a delivery before a full run."""
    archives = read_table(spark, data_dir, "extract_archives")
    cells_df = (
        read_archive_cells(archives, PREVIEW_RECORDS)
        .report(create_scratch_folder(spark), "preview")
        .rows
    )
    return cells_df.withColumn("record_no", col("record_no").cast("int"))


def _build_monthly_table(months: DataFrame, *keys: str) -> DataFrame:
    totals_df = months.groupBy(*keys, *PERIOD).agg(*summed_totals())
    return project_monthly(totals_df, *keys).orderBy(*keys, *PERIOD)


def _build_combined_series(months: DataFrame) -> DataFrame:
    is_other_year = col("extract_year") != col("year")
    provenance_aggs = {
        "extract_years": count_distinct("extract_year"),
        "other_year_rows": F.sum(when(is_other_year, col("rows")).otherwise(0)),
        "other_year_weight": sum_where(is_other_year, col("weight")).cast("double"),
    }
    series_df = months.groupBy(*PERIOD).agg(
        *summed_totals(),
        *(agg_expr.alias(name) for name, agg_expr in provenance_aggs.items()),
    )
    return sort_by_period(
        series_df.select(*PERIOD, *published_totals(), *provenance_aggs)
    )


def _fingerprint_deliveries_by_year(
    extracts: DataFrame, *options: str
) -> dict[int, str]:
    """Fingerprint each year's deliveries. Four-digit years limit the collect to 10,000 rows."""
    metadata_columns = map(col, ("archive_id", "file_path", "delivered_at"))
    fingerprint = multiset_fingerprint(*metadata_columns, *map(lit, options))
    return dict(extracts.groupBy("extract_year").agg(F.hex(fingerprint)).collect())


def _missing_year_faults(spark: SparkSession, years: Collection[int]) -> DataFrame:
    years_df = spark.tvf.explode(literal_array(sorted(years), "int")).toDF(
        "extract_year"
    )
    return years_df.withColumn("fault", lit("no_archive"))


def _read_year_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table partitioned by extract year, or return an empty DataFrame if none is written."""
    empty_df = empty_dataframe(spark, f"extract_year int, {schema}")
    return read_with_schema_of(empty_df, path) if list_folder(spark, path) else empty_df
