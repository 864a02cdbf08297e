"""Parquet and CSV writers. Each overwrites its previous output and reads the result back."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, regexp_replace, translate, when
from pyspark.sql.types import FractionalType

from quaybook.concurrency import run_concurrently
from quaybook.operators.columns import column_named
from quaybook.session import setting
from quaybook.sinks.filesystem import list_folder

_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the whole Parquet table at ``path``, regardless of the session's overwrite mode."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return read_with_schema_of(rows, path)


def write_csv(
    rows: DataFrame, path: str, separator: str = ",", decimal_mark: str = "."
) -> DataFrame:
    """Overwrite ``path`` with UTF-8 CSV, including a header and avoiding scientific notation.

    Fractional columns are read back as strings if ``decimal_mark`` is not a period.
    """
    formatted_columns = {
        field.name: translate(
            _plain_notation(column_named(field.name)), ".", decimal_mark
        )
        for field in rows.schema
        if isinstance(field.dataType, FractionalType)
    }
    formatted_df = rows.withColumns(formatted_columns)
    csv_options = {"header": True, "sep": separator, "escape": '"'}
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    formatted_df.write.csv(path, mode="overwrite", **csv_options, **whitespace_options)
    schema = rows.schema if decimal_mark == "." else formatted_df.schema
    return rows.sparkSession.read.csv(
        path, schema=schema, multiLine=True, **csv_options
    )


def write_parquet_and_csv(rows: DataFrame, output_dir: str, stem: str) -> DataFrame:
    """Compute ``rows`` once and write them as ``<stem>.parquet`` and ``<stem>.csv``.

    Returns the union of both outputs with a leading ``file_format`` column.
    """
    # Without this, a small table would be cached and written as one part per shuffle partition.
    with setting(rows.sparkSession, _COALESCE_CACHED, True):
        rows = rows.persist()
    try:
        parquet_df, csv_df = run_concurrently(
            lambda: write_parquet(rows, f"{output_dir}/{stem}.parquet"),
            lambda: write_csv(rows, f"{output_dir}/{stem}.csv"),
        )
    finally:
        rows.unpersist()
    tagged_df = parquet_df.select(lit("parquet").alias("file_format"), "*")
    return tagged_df.union(csv_df.select(lit("csv"), "*"))


def replace_extract_years(
    rows: DataFrame, path: str, years: Collection[int] = ()
) -> DataFrame:
    """Dynamically overwrite the ``extract_year`` partitions present in ``rows``.

    Partitions in ``years`` that receive no rows are truncated; all others are left unchanged.
    Returns the full table.
    """
    spark = rows.sparkSession
    previous_files = {
        year: list_folder(spark, _year_partition_path(path, year)) for year in years
    }
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy="extract_year")
    for year, file_names in previous_files.items():
        # Each write generates new file names, so an unchanged listing means no rows were written.
        if file_names and file_names == list_folder(
            spark, _year_partition_path(path, year)
        ):
            write_parquet(
                rows.drop("extract_year").limit(0), _year_partition_path(path, year)
            )
    return read_with_schema_of(rows, path)


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` using the schema of ``rows``, even if it is empty."""
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*map(column_named, rows.columns))


def _year_partition_path(path: str, year: int) -> str:
    return f"{path}/extract_year={year}"


def _plain_notation(value: Column) -> Column:
    """Format a number as ``12345678.9`` instead of ``1.23456789E7`` if no precision is lost."""
    decimal = value.try_cast("decimal(38,16)")
    trimmed = regexp_replace(decimal.cast("string"), r"(\.\d+?)0+\z", "$1")
    return (
        when(value == 0, "0.0")
        .when(decimal == value, trimmed)
        .otherwise(value.cast("string"))
    )
