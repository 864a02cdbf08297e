"""Recover usable records from deliveries rejected by the other jobs.

The output is stored separately from the monthly tables because it relies on heuristic repairs,
which are listed on each row. Review it before use.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower, size, when

from quaybook.audits.archives import validate_archives
from quaybook.audits.exports import validate_crosstab_files
from quaybook.concurrency import run_concurrently
from quaybook.functions.cells import month_number
from quaybook.functions.dates import parse_timestamp_utc
from quaybook.functions.headers import label_column_no, year_columns
from quaybook.functions.numbers import tolerant_number
from quaybook.operators.columns import with_pinned_column
from quaybook.operators.crosstab import add_monthly_defaults
from quaybook.operators.joins import join_by_id
from quaybook.operators.ledger import has_valid_amounts
from quaybook.operators.mending import (
    ALL_DATE_FORMATS,
    split_by_detected_header,
    realign_fields,
)
from quaybook.operators.monthly import PERIOD, published_totals
from quaybook.operators.screening import Screened, find_invalid_files
from quaybook.sinks.files import write_parquet
from quaybook.sinks.scratch import create_scratch_folder, scratch_scope, staged
from quaybook.sources import unpack
from quaybook.sources.deliveries import Deliveries, load_deliveries
from quaybook.sources.exports import (
    extract_crosstab_cells,
    filter_crosstab_files,
    parse_ledger_files,
    filter_ledger_files,
    passes_code_filter,
    resolve_role_columns,
)
from quaybook.sources.records import (
    parse_records,
    explode_raw_records,
    repartition_blocks,
    unpack_files,
    with_role_texts,
)
from quaybook.sources.tables import read_table
from quaybook.sources.unpack_damaged import TRUNCATED, damaged_archive_blocks
from quaybook.vocabulary import DOMESTIC, ColumnAliases

_FILE_KEY = ("file_kind", "file_id")
_FILE_COLUMNS = (*_FILE_KEY, "file_path", "fault")


@scratch_scope()
def salvage(archives: Deliveries, exports: Deliveries, output: str) -> Screened:
    """Write the sales records and crosstab cells that can be recovered from rejected deliveries.

    ``file_kind`` is ``archive``, ``ledger`` or ``crosstab``, ``fault`` is the rejection reason,
    and ``repairs`` lists the fixes applied beyond ignoring that fault. A valid crosstab that
    produces no rows has the fault ``no_months``.

    Amounts are never imputed. Every potentially eligible record that is dropped, or has a cell
    dropped, is listed in ``salvaged_dropped`` with its ``reason``. Deliveries with no recoverable
    records are reported.
    """
    raw_records = staged(_read_rejected_records(archives, exports))
    split_records = staged(split_by_detected_header(raw_records, _FILE_KEY))
    records = staged(_bind_roles(realign_fields(split_records, _FILE_KEY)))
    classified_df = staged(_classify_records(records))
    is_usable = col("reason").isNull()
    dropped_df = (
        classified_df.filter(~is_usable)
        .select(*_FILE_COLUMNS, "record_no", "reason")
        .distinct()
    )
    recovered_df, _ = run_concurrently(
        lambda: write_parquet(
            classified_df.filter(is_usable).drop("reason"), f"{output}/salvaged"
        ),
        lambda: write_parquet(dropped_df, f"{output}/salvaged_dropped"),
    )

    attempted_files = raw_records.select(*_FILE_COLUMNS).distinct()
    unrecoverable_files = attempted_files.join(
        recovered_df.select(*_FILE_KEY).distinct(), list(_FILE_KEY), "left_anti"
    )
    return Screened(recovered_df, unrecoverable_files).report(output, "salvaged")


def damaged_file_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records recovered from all rejected archives and exports."""
    archives = read_table(spark, data_dir, "extract_archives")
    exports = read_table(spark, data_dir, "export_files")
    return salvage(archives, exports, create_scratch_folder(spark)).rows


def _read_rejected_records(archives: Deliveries, exports: Deliveries) -> DataFrame:
    """Read raw records from rejected deliveries, with the presumed header as record 0."""
    archive_files = load_deliveries(archives, "archive_id")
    crosstabs = filter_crosstab_files(exports)
    ledgers = filter_ledger_files(exports)
    no_months_fault = when(col("kept_cells") == 0, "no_months")

    def filter_rejected(
        files: DataFrame, validation_df: DataFrame, id_column: str = "file_id"
    ) -> DataFrame:
        faults = validation_df.select(id_column, "fault").dropna()
        return join_by_id(files, staged(faults), id_column).withColumnRenamed(
            id_column, "file_id"
        )

    rejected_archives, rejected_crosstabs, rejected_ledgers = run_concurrently(
        lambda: filter_rejected(
            archive_files, validate_archives(archive_files), "archive_id"
        ),
        lambda: filter_rejected(
            crosstabs,
            validate_crosstab_files(crosstabs).withColumn(
                "fault", coalesce("fault", no_months_fault)
            ),
        ),
        lambda: filter_rejected(
            ledgers, find_invalid_files(parse_ledger_files(ledgers), ["file_id"])
        ),
    )
    extracts = rejected_archives.withColumns(
        {"file_kind": lit("archive"), "origin": lit(DOMESTIC.name)}
    )
    text_files = rejected_crosstabs.withColumn("file_kind", lit("crosstab")).union(
        rejected_ledgers.withColumn("file_kind", lit("ledger"))
    )
    blocks = unpack_files(extracts, damaged_archive_blocks).unionByName(
        unpack_files(text_files, unpack.export_blocks)
    )
    metadata_columns = ("origin", "member_name", "encoding", "read_fault")
    return explode_raw_records(
        repartition_blocks(blocks, "file_id"), *_FILE_COLUMNS, *metadata_columns
    )


def _bind_roles(records: DataFrame) -> DataFrame:
    """Add the role columns, inferring them from the data when the header is insufficient."""
    header = col("header")
    is_crosstab = col("file_kind") == "crosstab"
    positions = resolve_role_columns(*ColumnAliases._fields)
    is_date_inferred = ~is_crosstab & positions["date"].isNull()
    positions["date"] = when(is_date_inferred, col("dated_no")).otherwise(
        positions["date"]
    )
    positions["label"] = coalesce("month_no", label_column_no(header))
    is_truncated = col("read_fault").eqNullSafe(TRUNCATED)
    date = col("date_text")
    repairs = {
        "cut_end_dropped": is_truncated,
        "zip_checks_ignored": (col("fault") == "not_zip") & ~is_truncated,
        "member_guessed": ~lower("member_name").endswith(".csv"),
        "encoding_guessed": (col("file_kind") == "archive")
        & (col("encoding") != "utf-8"),
        "separator_guessed": col("separator") == ":",
        "title_lines_skipped": col("header_no") > 0,
        "header_respelt": col("is_respelt"),
        "date_column_guessed": is_date_inferred,
        "date_notation_guessed": date.isNotNull() & parse_timestamp_utc(date).isNull(),
        "label_column_moved": is_crosstab
        & (col("month_no") != label_column_no(header)),
        "fields_realigned": col("is_realigned"),
    }
    resolved_df = records.withColumns(
        {f"{role}_no": position for role, position in positions.items()}
    )
    return with_role_texts(resolved_df, positions).withColumns(
        {
            "years": year_columns(header),
            "repairs": concat_ws(
                ",", *(when(applied, name) for name, applied in repairs.items())
            ),
            "fault_rank": lit(None).cast("int"),
        }
    )


def _classify_records(records: DataFrame) -> DataFrame:
    """Parse sales records and crosstab cells, setting ``reason`` on unparseable candidates."""
    is_crosstab = col("file_kind") == "crosstab"
    is_ambiguous = col("fields").isNull()
    # Extracts contain all document types, so sales cannot be identified without a code column.
    lacks_code = (col("file_kind") == "archive") & col("code_no").isNull()
    lacks_column = lacks_code | col("date_no").isNull() | col("weight_no").isNull()
    has_invalid_date = parse_timestamp_utc(col("date_text"), ALL_DATE_FORMATS).isNull()
    reason = (
        when(is_ambiguous, "surplus_field")
        .when(
            when(is_crosstab, size("years") == 0).otherwise(lacks_column),
            "missing_column",
        )
        .when(col("date_no").isNotNull() & has_invalid_date, "bad_date")
    )
    has_valid_label = ~is_crosstab | month_number(col("label_text")).isNotNull()
    records = records.filter(is_ambiguous | passes_code_filter() & has_valid_label)
    records = with_pinned_column(records, "reason", reason)

    is_unparseable = col("reason").isNotNull()
    cells = extract_crosstab_cells(records.filter(is_crosstab), ALL_DATE_FORMATS)
    cells = add_monthly_defaults(cells.filter(col("is_kept") | is_unparseable))
    ledgers = records.filter(~is_crosstab).withColumn("rows", lit(1))
    sales = parse_records(
        ledgers, passes_code_filter(), tolerant_number, ALL_DATE_FORMATS
    )
    reason = coalesce("reason", when(~has_valid_amounts(), "bad_number")).alias(
        "reason"
    )
    return sales.unionByName(cells, allowMissingColumns=True).select(
        *_FILE_COLUMNS, "repairs", "record_no", *PERIOD, *published_totals(), reason
    )
