"""Round-trip each extract's monthly totals through every output format."""

from pyspark.sql import DataFrame, SparkSession

from quaybook.operators.ledger import sales_lines
from quaybook.operators.monthly import aggregate_monthly, project_monthly
from quaybook.sinks.files import (
    replace_extract_years,
    write_csv,
    write_parquet,
    write_parquet_and_csv,
)
from quaybook.sinks.scratch import create_scratch_folder
from quaybook.sources.tables import read_ledger


def months_from_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly totals to Parquet and read them back."""
    return write_parquet(
        _aggregate_extract_months(spark, data_dir),
        f"{create_scratch_folder(spark)}/monthly",
    )


def months_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly totals to CSV and read them back."""
    return write_csv(
        _aggregate_extract_months(spark, data_dir),
        f"{create_scratch_folder(spark)}/monthly",
    )


def months_from_both_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly totals to Parquet and CSV and read both back with their ``file_format``."""
    monthly_totals = _aggregate_extract_months(spark, data_dir)
    return write_parquet_and_csv(
        monthly_totals, create_scratch_folder(spark), "monthly"
    )


def months_from_yearly_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly totals partitioned by extract year and read them back."""
    monthly_totals = _aggregate_extract_months(spark, data_dir)
    return replace_extract_years(
        monthly_totals, f"{create_scratch_folder(spark)}/monthly"
    )


def _aggregate_extract_months(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = sales_lines(read_ledger(spark, data_dir))
    return project_monthly(aggregate_monthly(lines, "extract_year"), "extract_year")
