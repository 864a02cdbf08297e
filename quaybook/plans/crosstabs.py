"""Batch jobs that unpivot month-by-year crosstabs into monthly table rows.

There is no aggregation or deduplication: each cell becomes one row, and missing values and
placeholders become 0. File-based jobs accept ``date_formats`` (see ``parse_timestamp_utc``). With
``sniff``, they infer the separator from a file's records if its header contains none.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quaybook.concurrency import started
from quaybook.functions.dates import parse_timestamp_utc
from quaybook.functions.numbers import document_code, raise_if_unparsed
from quaybook.operators.columns import find_alias, normalize_headers
from quaybook.operators.crosstab import (
    add_monthly_defaults,
    find_invalid_cells,
    bind_crosstab,
    drop_header_rows,
    kept_cells,
    find_label_header,
    unpivot_month_rows,
    parse_cell_weights,
)
from quaybook.operators.groups import first_per_key
from quaybook.operators.joins import join_stored
from quaybook.operators.monthly import PERIOD, project_monthly
from quaybook.operators.screening import Screened, validate_files
from quaybook.sinks.files import write_parquet_and_csv
from quaybook.sinks.scratch import create_scratch_folder, scratch_scope, staged
from quaybook.sources.deliveries import Deliveries, get_latest_deliveries
from quaybook.sources.exports import (
    EXPORT_COLUMNS,
    parse_crosstab_files,
    filter_crosstab_files,
)
from quaybook.sources.tables import read_sheets, read_table
from quaybook.vocabulary import DOMESTIC, FOREIGN, ORIGINS, SALES_NOTE_CODE, Origin


def table_to_monthly(
    raw: DataFrame, origin: Origin | None = None, label: str | None = None
) -> DataFrame:
    """Unpivot a crosstab DataFrame into monthly rows, failing on any unparseable amount.

    The row label defaults to the first non-year column unless ``label`` is given. If ``origin``
    is set, rows are filtered on that origin's code and date columns, where present.
    """
    df = normalize_headers(raw)
    if origin and (code := find_alias(df, origin.aliases.code)) is not None:
        df = df.filter(document_code(code.cast("string")) == SALES_NOTE_CODE)
    if origin and (date := find_alias(df, origin.aliases.date)) is not None:
        df = df.filter(parse_timestamp_utc(date.cast("string")).isNotNull())
    crosstab = bind_crosstab(df, find_label_header(df) if label is None else label)
    cells = kept_cells(drop_header_rows(crosstab))
    validated_df = cells.withColumn(
        "weight", raise_if_unparsed(col("weight"), col("cell"))
    )
    return _cells_to_monthly(validated_df.orderBy(*PERIOD))


def sheets_to_monthly(sheets: DataFrame) -> Screened:
    """Unpivot bound sheets into monthly rows, rejecting any sheet with an unparseable amount."""
    invalid_cells = find_invalid_cells(sheets).drop("month")
    rejected_df = staged(first_per_key(invalid_cells, ["sheet_id"], ["row_no", "year"]))
    valid_df = join_stored(sheets, rejected_df, ["sheet_id"], "left_anti")
    # A sort samples its input first, so parse after sorting to avoid parsing the cells twice.
    sorted_df = unpivot_month_rows(valid_df, "sheet_id", "row_no").orderBy(
        "sheet_id", *PERIOD, "row_no"
    )
    return Screened(
        _cells_to_monthly(parse_cell_weights(sorted_df), "sheet_id"), rejected_df
    )


def crosstab_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rows for every stored sheet, including older editions."""
    return (
        sheets_to_monthly(read_sheets(spark, data_dir))
        .report(create_scratch_folder(spark), "sheets")
        .rows
    )


def current_file_cells(
    files: Deliveries,
    origin: Origin,
    date_formats: Sequence[str] | None = None,
    sniff: bool = False,
) -> Screened:
    """Return the ``is_kept`` cells of an origin's latest crosstab files, rejecting invalid files."""
    latest_files = get_latest_deliveries(
        filter_crosstab_files(files, [origin]), "file_id"
    )
    cells = parse_crosstab_files(latest_files, date_formats, sniff)
    filtered_cells = cells.filter(col("is_kept") | col("fault_rank").isNotNull())
    columns = (*EXPORT_COLUMNS, "record_no", *PERIOD, "weight", "fault_rank")
    return validate_files(filtered_cells.select(*columns), EXPORT_COLUMNS)


def crosstab_files_to_monthly(
    files: Deliveries,
    origin: Origin,
    date_formats: Sequence[str] | None = None,
    sniff: bool = False,
) -> Screened:
    """Return monthly rows for each of an origin's latest crosstab files, in any CSV dialect."""
    cells, rejected_df = current_file_cells(files, origin, date_formats, sniff)
    sorted_df = cells.orderBy("file_path", *PERIOD, "record_no")
    return Screened(_cells_to_monthly(sorted_df, "file_path"), rejected_df)


def domestic_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rows for the domestic crosstab files, including only sales notes."""
    monthly_result = crosstab_files_to_monthly(
        read_table(spark, data_dir, "export_files"), DOMESTIC
    )
    return monthly_result.report(create_scratch_folder(spark), DOMESTIC.dataset).rows


def foreign_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rows for the foreign crosstab files, including all document types."""
    monthly_result = crosstab_files_to_monthly(
        read_table(spark, data_dir, "export_files"), FOREIGN
    )
    return monthly_result.report(create_scratch_folder(spark), FOREIGN.dataset).rows


@scratch_scope()
def publish_crosstabs(
    files: Deliveries,
    output: str,
    date_formats: Sequence[str] | None = None,
    sniff: bool = False,
) -> Screened:
    """Write each origin's monthly rows as Parquet and CSV, and return the union of all four outputs.

    The domestic outputs are written first, so they persist even if the foreign ones fail.
    """
    readers = [
        partial(current_file_cells, files, origin, date_formats, sniff)
        for origin in ORIGINS
    ]
    with started(*readers) as futures:
        results = [
            _publish(future.result(), origin, output)
            for origin, future in zip(ORIGINS, futures)
        ]
    return Screened(*(reduce(DataFrame.union, dfs) for dfs in zip(*results)))


def publish_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the domestic and foreign monthly rows and return one copy per file format."""
    files = read_table(spark, data_dir, "export_files")
    return publish_crosstabs(files, create_scratch_folder(spark)).rows


def _publish(validation_result: Screened, origin: Origin, output: str) -> Screened:
    cells, rejected_df = validation_result.report(output, origin.dataset)
    # Use file and record as tiebreakers so that a skewed month can be sorted across many tasks.
    monthly_df = _cells_to_monthly(cells.orderBy(*PERIOD, "file_id", "record_no"))
    written_df = write_parquet_and_csv(monthly_df, output, origin.dataset)
    return Screened(
        written_df.select(lit(origin.dataset).alias("dataset"), "*"), rejected_df
    )


def _cells_to_monthly(cells: DataFrame, *keys: str) -> DataFrame:
    return project_monthly(add_monthly_defaults(cells), *keys)
