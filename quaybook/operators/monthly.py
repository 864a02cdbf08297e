"""Schema and aggregations for the monthly output table shared by ledgers and crosstabs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
)

from quaybook.functions.numbers import SUM_TYPE

PERIOD = ("year", "month")
MONTHLY_SCHEMA = "year int, month int, rundvekt_tonn double, forstehandsverdi_nok double, rows bigint"

# Schema of the exact per-group sums persisted between runs.
TOTALS_SCHEMA = f"weight {SUM_TYPE}, value {SUM_TYPE}, rows bigint"


def line_totals() -> list[Column]:
    """Return aggregates for the exact ``weight`` and ``value`` sums and the line count ``rows``."""
    return [
        F.sum("weight").alias("weight"),
        F.sum("value").alias("value"),
        count("*").alias("rows"),
    ]


def summed_totals() -> list[Column]:
    """Return aggregates that roll up ``line_totals`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("weight", "value", "rows")]


def published_totals() -> list[Column]:
    """Cast and rename the totals to the published schema. Weights keep the unit of the input."""
    return [
        col("weight").cast("double").alias("rundvekt_tonn"),
        col("value").cast("double").alias("forstehandsverdi_nok"),
        col("rows").cast("bigint").alias("rows"),
    ]


def aggregate_monthly(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum the lines by ``keys``, year and month, including negatives. Empty months are omitted."""
    return lines.groupBy(*keys, *PERIOD).agg(*line_totals())


def project_monthly(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Select ``keys`` followed by the five columns of the monthly table."""
    return totals.select(*keys, *PERIOD, *published_totals())


def sort_by_period(df: DataFrame) -> DataFrame:
    """Order the rows by year, then month."""
    return df.orderBy(*PERIOD)


def earliest_months(df: DataFrame, limit: int) -> DataFrame:
    """Return the earliest ``limit`` rows, numbered from 1 in ``place``."""
    sorted_rows = sort_array(collect_list(struct(*PERIOD, struct("*").alias("row"))))
    return (
        sort_by_period(df)
        .limit(limit)
        .select(posexplode(sorted_rows).alias("position", "earliest"))
        .select((col("position") + 1).alias("place"), "earliest.row.*")
    )
