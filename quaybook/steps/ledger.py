"""Intermediate steps in the monthly ledger aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from quaybook.functions.text import is_missing
from quaybook.operators.ledger import (
    LINE_KEY,
    derive_period,
    drop_invalid_dates,
    filter_document_type,
    parse_amounts,
    sales_lines,
)
from quaybook.operators.monthly import (
    PERIOD,
    aggregate_monthly,
    project_monthly,
    sort_by_period,
)
from quaybook.sources.tables import read_ledger

_ROW_KEY = (*LINE_KEY, "version_no")


def required_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw code, date and weight."""
    return read_ledger(spark, data_dir).select(
        *_ROW_KEY, "code_text", "date_text", "weight_text"
    )


def optional_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw value and whether it will default to 0."""
    is_defaulted = is_missing(col("value_text")).alias("is_defaulted")
    return read_ledger(spark, data_dir).select(*_ROW_KEY, "value_text", is_defaulted)


def sales_note_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that pass the document type filter."""
    return filter_document_type(read_ledger(spark, data_dir)).select(
        *_ROW_KEY, "code_text"
    )


def landing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw date and parsed UTC timestamp."""
    return derive_period(read_ledger(spark, data_dir)).select(
        *_ROW_KEY, "date_text", "landed_at"
    )


def dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a valid date."""
    return drop_invalid_dates(landing_times(spark, data_dir)).drop("landed_at")


def landing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing year and month of each row with a valid date."""
    valid_rows = drop_invalid_dates(derive_period(read_ledger(spark, data_dir)))
    return valid_rows.select(*_ROW_KEY, "landed_at", *PERIOD)


def extract_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a valid date by extract year, landing year and month."""
    valid_rows = drop_invalid_dates(derive_period(read_ledger(spark, data_dir)))
    return valid_rows.groupBy("extract_year", *PERIOD).agg(count("*").alias("rows"))


def ledger_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and strictly parsed amounts. Invalid amounts parse to null."""
    amounts = [col(name).cast("double") for name in ("weight", "value")]
    parsed_rows = parse_amounts(read_ledger(spark, data_dir))
    return parsed_rows.select(*_ROW_KEY, "weight_text", "value_text", *amounts)


def monthly_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the weight and value of sales lines by month."""
    return _build_monthly_table(spark, data_dir).drop("rows")


def monthly_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines by month, including those with missing amounts."""
    return _build_monthly_table(spark, data_dir).select(*PERIOD, "rows")


def ordered_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly table in chronological order, before it is written."""
    return sort_by_period(_build_monthly_table(spark, data_dir))


def _build_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_monthly(aggregate_monthly(sales_lines(read_ledger(spark, data_dir))))
