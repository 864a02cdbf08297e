"""Monthly aggregation for a mixed inbox where file names do not reliably indicate content."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from quaybook.functions.dates import STANDARD_DATES
from quaybook.functions.headers import label_column_no, year_columns
from quaybook.functions.numbers import tolerant_number, zero
from quaybook.functions.paths import file_name
from quaybook.operators.monthly import PERIOD, project_monthly
from quaybook.operators.screening import (
    Screened,
    aggregate_file_months,
    validate_file_months,
)
from quaybook.sinks.scratch import create_scratch_folder, scratch_scope, staged
from quaybook.sources.archives import archive_records
from quaybook.sources.deliveries import (
    Deliveries,
    load_deliveries,
    get_latest_deliveries,
)
from quaybook.sources.exports import (
    extract_crosstab_cells,
    read_export_blocks,
    passes_code_filter,
    resolve_role_columns,
)
from quaybook.sources.records import (
    parse_records,
    record_fault_rank,
    extract_role_texts,
)
from quaybook.sources.tables import read_table
from quaybook.vocabulary import (
    DOMESTIC,
    FOREIGN,
    FOREIGN_KEYWORD,
    FALLBACK_DATE_FORMATS,
    ColumnAliases,
)

_FILE_COLUMNS = ("file_id", "file_path", "kind")
_AMOUNT = (*PERIOD, "weight", "value")


@scratch_scope()
def roll_up_inbox(
    files: Deliveries,
    output: str,
    further_date_formats: Sequence[str] = FALLBACK_DATE_FORMATS,
    sniff: bool = True,
) -> Screened:
    """Write monthly totals for each latest delivery to ``inbox_monthly`` and report invalid files.

    A file's ``kind`` is ``archive`` if its name ends in ``.zip``. Any other file is a ``ledger``
    if it has date and weight columns and a ``crosstab`` otherwise; it is foreign if its name
    contains ``FOREIGN_KEYWORD``. ``further_date_formats`` extends the standard date formats. With
    ``sniff``, the separator is inferred from a file's records if its header contains none.
    """
    latest_files = get_latest_deliveries(load_deliveries(files, "file_id"), "file_id")
    date_formats = (STANDARD_DATES, *further_date_formats)
    basename = file_name(col("file_path"))

    archives = latest_files.filter(basename.endswith(".zip")).withColumn(
        "archive_id", col("file_id")
    )
    archive_rows = archive_records(archives, date_formats).withColumn(
        "kind", lit("archive")
    )
    origin = when(basename.contains(FOREIGN_KEYWORD), FOREIGN.name).otherwise(
        DOMESTIC.name
    )
    exports = latest_files.filter(~basename.endswith(".zip")).withColumn(
        "origin", origin
    )
    export_rows = _parse_export_amounts(
        read_export_blocks(exports, sniff), date_formats
    )

    totals = aggregate_file_months(archive_rows, _FILE_COLUMNS).union(
        aggregate_file_months(export_rows, _FILE_COLUMNS, "counts")
    )
    monthly_df, rejected_df = validate_file_months(staged(totals), _FILE_COLUMNS)
    sorted_df = project_monthly(monthly_df, *_FILE_COLUMNS).orderBy(*PERIOD, "file_id")
    return Screened(sorted_df, rejected_df).write(output, "inbox_monthly")


def inbox_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return monthly totals for the latest inbox files that pass validation."""
    return roll_up_inbox(
        read_table(spark, data_dir, "inbox_files"), create_scratch_folder(spark)
    ).rows


def _parse_export_amounts(blocks: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Parse ledger records and crosstab cells in one pass; ``counts`` flags rows to aggregate."""
    header = col("header")
    is_crosstab = col("kind") == "crosstab"
    positions = resolve_role_columns(*ColumnAliases._fields)
    lacks_ledger_column = positions["date"].isNull() | positions["weight"].isNull()
    blocks = blocks.withColumn(
        "kind", when(lacks_ledger_column, "crosstab").otherwise("ledger")
    )
    raw_records = extract_role_texts(
        blocks.withColumn("years", when(is_crosstab, year_columns(header))),
        {**positions, "label": when(is_crosstab, label_column_no(header))},
    )
    fault_rank = record_fault_rank(
        no_label=is_crosstab & col("label_no").isNull(), no_year=size("years") == 0
    )
    code_filter = ~is_crosstab & passes_code_filter()
    records = (
        parse_records(
            raw_records.withColumn("fault_rank", fault_rank),
            code_filter,
            tolerant_number,
            date_formats,
        )
        .withColumn("sale", when(col("is_sale"), struct(*_AMOUNT)))
        .drop(*_AMOUNT)
    )
    cells = extract_crosstab_cells(records, date_formats).withColumn("value", zero())
    amount = coalesce("sale", struct(*_AMOUNT))
    return cells.select(
        *_FILE_COLUMNS,
        "fault_rank",
        (col("is_sale") | col("is_kept")).alias("counts"),
        *(amount[name].alias(name) for name in _AMOUNT),
    )
