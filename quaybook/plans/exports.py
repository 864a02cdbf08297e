"""Batch jobs for unzipped delimited files with unknown encodings and separators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    posexplode,
    raise_error,
    transform,
    when,
)

from quaybook.functions.faults import fault_name
from quaybook.functions.fields import field_at
from quaybook.functions.headers import find_alias_position
from quaybook.functions.literals import literal_array
from quaybook.functions.text import null_if_missing
from quaybook.operators.columns import MissingColumnError
from quaybook.operators.joins import join_by_id
from quaybook.operators.monthly import PERIOD, project_monthly, summed_totals
from quaybook.operators.screening import (
    Screened,
    find_invalid_files,
    aggregate_file_months,
    validate_file_months,
)
from quaybook.sinks.scratch import create_scratch_folder, staged
from quaybook.sources.deliveries import (
    Deliveries,
    load_deliveries,
    get_latest_deliveries,
)
from quaybook.sources.exports import (
    EXPORT_COLUMNS,
    read_export_blocks,
    parse_ledger_files,
    filter_ledger_files,
)
from quaybook.sources.records import (
    explode_records_with_faults,
    explode_cells,
    explode_records,
    with_role_texts,
)
from quaybook.sources.tables import read_table
from quaybook.vocabulary import LEDGER_ALIASES

MAX_COLUMNS = 10_000


def read_export_cells(files: Deliveries, sniff: bool = False) -> Screened:
    """Read all files as cells, detecting the CSV dialect per file. Missing cells are null.

    Files are validated in a separate pass, which is much cheaper than materializing all cells
    until each file has been fully read.
    """
    deliveries = load_deliveries(files, "file_id")
    records_with_faults = explode_records_with_faults(
        read_export_blocks(deliveries, sniff)
    )
    rejected_df = staged(
        find_invalid_files(records_with_faults, ["file_id", "file_path"])
    )
    valid_df = join_by_id(deliveries, rejected_df, "file_id", "left_anti")
    records = explode_records(read_export_blocks(valid_df, sniff)).filter(
        col("record_no").isNotNull()
    )
    return Screened(explode_cells(records, "file_id"), rejected_df)


def scan_auto_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all exports, including older deliveries and unrecognized files."""
    cells = read_export_cells(read_table(spark, data_dir, "export_files"))
    return cells.report(create_scratch_folder(spark), "cells").rows


def read_export_table(files: Deliveries) -> DataFrame:
    """Read files of any CSV dialect into one table with a string column per normalized header.

    Columns are matched by name, regardless of their order in each file. If a header contains no
    separator, one is inferred from the file's records. The job fails on an empty file, an extra
    field, or more than ``MAX_COLUMNS`` distinct headers, which is too wide for a Spark table.
    """
    blocks = read_export_blocks(load_deliveries(files, "file_id"), sniff=True)
    names = _column_names(blocks)
    positions = transform(
        literal_array(names),
        lambda name: array_position("header", name).cast("int"),
    )
    cells = [field_at(col("fields"), col("numbers")[i]) for i in range(len(names))]
    records = _explode_records_or_fail(blocks.withColumn("numbers", positions)).dropna(
        subset="record_no"
    )
    return records.select(
        *(null_if_missing(cell).alias(name) for cell, name in zip(cells, names))
    )


def read_export_ledger(files: Deliveries) -> DataFrame:
    """Read ledger files of any CSV dialect into one staged table of code, date, weight and value.

    Columns are resolved from each file's own header, and other columns are ignored. The job fails
    on a missing code, date or weight column, an empty file, or an extra field.
    """
    roles = {
        role: getattr(LEDGER_ALIASES, role)
        for role in ("code", "date", "weight", "value")
    }
    positions = {
        f"{role}_no": find_alias_position(col("header"), aliases)
        for role, aliases in roles.items()
    }
    blocks = read_export_blocks(
        load_deliveries(files, "file_id"), sniff=True
    ).withColumns(positions)
    errors = [
        when(
            col(f"{role}_no").isNull(),
            concat(lit(f"No {role} column in "), "file_path"),
        )
        for role in ("code", "date", "weight")
    ]
    text_columns = [
        null_if_missing(col(f"{role}_text")).alias(aliases[0])
        for role, aliases in roles.items()
    ]
    records = with_role_texts(_explode_records_or_fail(blocks), roles)
    ledger = staged(
        records.select(*text_columns, "record_no", coalesce(*errors).alias("complaint"))
    )
    if error_message := ledger.agg(F.min("complaint")).first()[0]:
        raise MissingColumnError(error_message)
    return ledger.dropna(subset="record_no").drop("record_no", "complaint")


def aggregate_unzipped_ledgers(
    files: Deliveries, date_formats: Sequence[str] | None = None, sniff: bool = False
) -> Screened:
    """Aggregate the latest unzipped ledger files by origin and month."""
    latest_files = get_latest_deliveries(filter_ledger_files(files), "file_id")
    records = parse_ledger_files(latest_files, date_formats, sniff)
    monthly_df, rejected_df = validate_file_months(
        staged(aggregate_file_months(records, EXPORT_COLUMNS)), EXPORT_COLUMNS
    )
    totals = monthly_df.groupBy("origin", *PERIOD).agg(*summed_totals())
    return Screened(project_monthly(totals, "origin"), rejected_df)


def loose_ledger_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domestic and foreign monthly tables for the delivered ledger files."""
    monthly_result = aggregate_unzipped_ledgers(
        read_table(spark, data_dir, "export_files")
    )
    return monthly_result.report(create_scratch_folder(spark), "loose_monthly").rows


def _explode_records_or_fail(blocks: DataFrame) -> DataFrame:
    """Explode blocks like ``explode_records``, but fail the job on a malformed file."""
    fault = fault_name(col("fault_rank"))
    read_error = raise_error(format_string("Cannot read %s: %s", "file_path", fault))
    record_no = when(fault.isNull(), col("record_no")).otherwise(read_error)
    return explode_records_with_faults(blocks).withColumn("record_no", record_no)


def _column_names(blocks: DataFrame) -> list[str]:
    """The different headers of the files, by their leftmost position."""
    header_rows = (
        blocks.filter(col("first_record_no") == 1)
        .select(posexplode("header").alias("position", "name"))
        .groupBy("name")
        .agg(F.min("position").alias("position"))
        .orderBy("position", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(header_rows) > MAX_COLUMNS:
        raise ValueError(
            f"Over {MAX_COLUMNS} different headers; read the files as cells instead"
        )
    return [row.name for row in header_rows]
