"""Intermediate steps in reshaping the stored crosstab sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from quaybook.functions.text import clean_text
from quaybook.operators.crosstab import (
    add_monthly_defaults,
    drop_header_rows,
    drop_unit_cells,
    kept_cells,
    filter_month_rows,
    unpivot_years,
    with_month,
)
from quaybook.operators.monthly import PERIOD, project_monthly
from quaybook.sources.tables import read_sheets

_ROW_KEY = ("sheet_id", "row_no")


def cleaned_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and normalized label."""
    label = clean_text(col("month_name")).alias("label")
    return read_sheets(spark, data_dir).select(*_ROW_KEY, "month_name", label)


def label_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct label with its row count and parsed month, if any."""
    label_counts = (
        read_sheets(spark, data_dir).groupBy("month_name").agg(count("*").alias("rows"))
    )
    return with_month(label_counts)


def rows_below_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that remain after dropping repeated headers."""
    return drop_header_rows(read_sheets(spark, data_dir)).select(
        *_ROW_KEY, "month_name"
    )


def rows_with_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose label parses as a month."""
    return filter_month_rows(read_sheets(spark, data_dir)).select(
        *_ROW_KEY, "month_name", "month"
    )


def year_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the year columns into one row per raw cell."""
    return unpivot_years(read_sheets(spark, data_dir), *_ROW_KEY, "month_name")


def cells_without_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year cells, excluding unit labels."""
    return drop_unit_cells(year_cells(spark, data_dir))


def cell_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retained cell with its weight from the tolerant parser, or null if invalid."""
    cells = kept_cells(read_sheets(spark, data_dir), *_ROW_KEY)
    return cells.select(*_ROW_KEY, *PERIOD, "cell", col("weight").cast("double"))


def cells_as_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid cells to the monthly schema, keeping the source row key."""
    cells = kept_cells(read_sheets(spark, data_dir), *_ROW_KEY).filter(
        col("weight").isNotNull()
    )
    return project_monthly(add_monthly_defaults(cells), *_ROW_KEY)


def cells_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid cells with only the five columns of the monthly schema."""
    return cells_as_totals(spark, data_dir).drop(*_ROW_KEY)
