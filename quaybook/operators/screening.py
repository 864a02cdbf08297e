"""Separate valid rows from invalid input and report the rejections."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quaybook.concurrency import run_concurrently
from quaybook.functions.faults import fault_name
from quaybook.operators.joins import join_lookup
from quaybook.operators.monthly import PERIOD, line_totals
from quaybook.sinks.files import write_parquet
from quaybook.sinks.scratch import staged


class Screened(NamedTuple):
    """A job's valid rows and a report of its rejected input."""

    rows: DataFrame
    rejected: DataFrame

    def map(self, func: Callable[..., DataFrame], *args) -> "Screened":
        """Apply a transformation to the valid rows."""
        return Screened(func(self.rows, *args), self.rejected)

    def write(
        self, output_dir: str, name: str, writer: Callable = write_parquet
    ) -> "Screened":
        """Write both tables, as ``<name>`` and ``<name>_rejected``, and return them as stored."""
        return Screened(
            *run_concurrently(
                lambda: writer(self.rows, f"{output_dir}/{name}"),
                lambda: writer(self.rejected, f"{output_dir}/{name}_rejected"),
            )
        )

    def report(self, output_dir: str, name: str) -> "Screened":
        """Write only the rejection report, as ``<name>_rejected``."""
        return Screened(
            self.rows, write_parquet(self.rejected, f"{output_dir}/{name}_rejected")
        )


def find_invalid_files(df: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Return files where any row has a ``fault_rank``, each with its highest-priority ``fault``."""
    return (
        df.filter(col("fault_rank").isNotNull())
        .groupBy(*file_columns)
        .agg(fault_name(F.min("fault_rank")).alias("fault"))
    )


def validate_files(df: DataFrame, file_columns: Sequence[str]) -> Screened:
    """Drop every row of a file in which any row has a ``fault_rank``, and report these files.

    ``file_columns`` are the file's metadata columns, starting with its ID. The rows are staged and
    computed only once, because even the last record can invalidate the whole file.
    """
    df = staged(df)
    rejected = find_invalid_files(df, file_columns)
    valid = join_lookup(df.drop("fault_rank"), rejected, file_columns[:1], "left_anti")
    return Screened(valid, rejected)


def aggregate_file_months(
    records: DataFrame, file_columns: Sequence[str], counts: str = "is_sale"
) -> DataFrame:
    """Aggregate records by file and month in one pass, with the file's ``fault`` on each row.

    Records whose ``counts`` column is false are grouped under a null month, so every file has a
    row. The fault is propagated after aggregation, when even the largest file has only a few rows.
    """
    period = [when(col(counts), col(name)).alias(name) for name in PERIOD]
    min_fault_rank = F.min("fault_rank").over(Window.partitionBy(file_columns[0]))
    return (
        records.groupBy(*file_columns, *period)
        .agg(*line_totals(), F.min("fault_rank").alias("fault_rank"))
        .withColumn("fault", fault_name(min_fault_rank))
        .drop("fault_rank")
    )


def validate_file_months(
    file_months: DataFrame, file_columns: Sequence[str]
) -> Screened:
    """Split ``aggregate_file_months`` output into valid files' monthly totals and rejected files."""
    is_valid = col("fault").isNull()
    return Screened(
        file_months.filter(is_valid & col("month").isNotNull()).drop("fault"),
        file_months.filter(~is_valid).select(*file_columns, "fault").distinct(),
    )
