"""Intermediate steps in ingesting delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, inline, posexplode

from quaybook.functions.fields import field_at, separator_name, split_fields
from quaybook.functions.headers import label_column_no, year_columns
from quaybook.plans.archives import PREVIEW_RECORDS, read_archive_cells, read_raw_ledger
from quaybook.sources.archives import list_archives, get_latest_extracts
from quaybook.sources.deliveries import load_deliveries
from quaybook.sources.exports import (
    filter_crosstab_files,
    read_export_blocks,
    export_encodings,
    read_export_headers,
)
from quaybook.sources.tables import read_table


def file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected encoding of each export."""
    return export_encodings(_read_exports(spark, data_dir))


def header_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the separator detected in each export's header, if any."""
    return _select_separators(read_export_headers(_read_exports(spark, data_dir)))


def settled_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's separator, inferred from its records if the header has none."""
    blocks = read_export_blocks(_read_exports(spark, data_dir), sniff=True)
    return _select_separators(blocks.filter(col("first_record_no") == 1))


def cleaned_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's raw and normalized column names."""
    fields = split_fields(col("header_record"), col("separator"))
    column_no = col("position") + 1
    return (
        read_export_headers(_read_exports(spark, data_dir))
        .withColumn("fields", fields)
        .select("file_id", "fields", posexplode("header").alias("position", "header"))
        .select(
            "file_id",
            column_no.alias("column_no"),
            field_at(col("fields"), column_no).alias("written"),
            "header",
        )
    )


def label_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row label column of each crosstab file, if any."""
    column_no = label_column_no(col("header"))
    return read_export_headers(
        filter_crosstab_files(_read_exports(spark, data_dir))
    ).select(
        "file_id",
        column_no.alias("column_no"),
        get("header", column_no - 1).alias("header"),
    )


def crosstab_year_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year columns of each crosstab file."""
    headers = read_export_headers(filter_crosstab_files(_read_exports(spark, data_dir)))
    return headers.select("file_id", "origin", inline(year_columns(col("header"))))


def crosstab_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year columns by origin and parsed year."""
    columns = crosstab_year_columns(spark, data_dir)
    return columns.groupBy("origin", "year").agg(count("*").alias("columns"))


def zipped_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells from the archives that can be parsed as tables."""
    return read_archive_cells(read_table(spark, data_dir, "extract_archives")).rows


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger records from each year's latest extract, before they are written."""
    return read_raw_ledger(
        get_latest_extracts(read_table(spark, data_dir, "extract_archives"))
    ).rows


def first_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each archive's column mapping with the raw role values of its first ten records."""
    archives = list_archives(read_table(spark, data_dir, "extract_archives"))
    return read_raw_ledger(archives, PREVIEW_RECORDS).rows


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_deliveries(read_table(spark, data_dir, "export_files"), "file_id")


def _select_separators(files: DataFrame) -> DataFrame:
    separator = separator_name(col("separator")).alias("separator")
    return files.select("file_id", separator, col("width").alias("header_fields"))
