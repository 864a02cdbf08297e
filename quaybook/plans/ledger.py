"""Batch jobs for ledgers that are already in tabular form."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from quaybook.concurrency import run_concurrently
from quaybook.functions.dates import utc_ntz_to_timestamp
from quaybook.functions.literals import literal_array
from quaybook.functions.text import is_missing
from quaybook.operators.columns import with_pinned_column
from quaybook.operators.ledger import (
    LINE_KEY,
    ROLE_COLUMNS,
    find_invalid_amount_rows,
    bind_ledger,
    failed_test,
    sales_lines,
)
from quaybook.operators.monthly import (
    earliest_months,
    aggregate_monthly,
    project_monthly,
    sort_by_period,
)
from quaybook.operators.screening import Screened
from quaybook.plans.exports import read_export_ledger
from quaybook.sinks.files import write_csv, write_parquet
from quaybook.sinks.scratch import create_scratch_folder, scratch_scope, staged
from quaybook.sources.tables import read_ledger, read_table, table_path
from quaybook.vocabulary import LEDGER_ALIASES, MONTH_NAMES, ColumnAliases

CROSSTAB_YEARS = range(2018, 2026)


def build_monthly_table(
    raw_df: DataFrame,
    aliases: ColumnAliases = LEDGER_ALIASES,
    date_formats: Sequence[str] | None = None,
) -> Screened:
    """Aggregate a raw ledger into sales weight, value and line count per UTC landing month.

    Rows with other document types or invalid dates are filtered out. Any remaining row with an
    unparseable amount is rejected entirely. Duplicates and all versions of a line are included.
    """
    ledger = bind_ledger(raw_df, aliases)
    monthly_df = project_monthly(aggregate_monthly(sales_lines(ledger, date_formats)))
    return Screened(
        sort_by_period(monthly_df),
        find_invalid_amount_rows(ledger, date_formats, aliases),
    )


@scratch_scope()
def roll_up_ledger(
    spark: SparkSession,
    source: str,
    output: str,
    date_formats: Sequence[str] | None = None,
) -> Screened:
    """Run ``build_monthly_table`` on a Parquet or ``.csv`` ledger and write ``<output>/monthly``."""
    is_csv = source.lower().rstrip("/").endswith(".csv")
    raw_df = read_export_ledger(source) if is_csv else spark.read.parquet(source)
    return build_monthly_table(raw_df, date_formats=date_formats).write(
        output, "monthly"
    )


def ledger_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly table for the full ledger."""
    source = table_path(data_dir, "landing_lines")
    return roll_up_ledger(spark, source, create_scratch_folder(spark)).rows


def earliest_ten_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest rows of the monthly table to help spot mistyped years."""
    monthly_df = aggregate_monthly(sales_lines(read_ledger(spark, data_dir)))
    return earliest_months(project_monthly(monthly_df), 10)


def write_clean_lines(raw_df: DataFrame, output: str) -> Screened:
    """Write typed sales lines partitioned by extract year, and other rows with the failed check."""
    ledger = bind_ledger(raw_df)
    lines = sales_lines(ledger).select(
        *LINE_KEY,
        "version_no",
        "extract_year",
        utc_ntz_to_timestamp(col("landed_at")).alias("landed_at"),
        "year",
        "month",
        col("weight").cast("double").alias("rundvekt_tonn"),
        col("value").cast("double").alias("forstehandsverdi_nok"),
        is_missing(col("value_text")).alias("value_missing"),
        "vessel_id",
        "receiver_id",
        "species_code",
    )
    rejected_df = (
        with_pinned_column(ledger, "failed_test", failed_test())
        .filter(col("failed_test").isNotNull())
        .drop(*ROLE_COLUMNS)
    )
    written_dfs = run_concurrently(
        lambda: write_parquet(lines, f"{output}/lines", "extract_year"),
        lambda: write_parquet(rejected_df, f"{output}/lines_rejected"),
    )
    return Screened(*written_dfs)


def ledger_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed sales lines for the full ledger."""
    raw_df = read_table(spark, data_dir, "landing_lines")
    return write_clean_lines(raw_df, create_scratch_folder(spark)).rows


def species_crosstabs(
    lines: DataFrame, years: Sequence[int] = CROSSTAB_YEARS
) -> DataFrame:
    """Pivot weight by year into twelve month rows per species. Cells without sales are null."""
    year_col = col("year")
    weight_col = col("weight")
    sums = {str(year): F.sum(when(year_col == year, weight_col)) for year in years}
    sums["other_years"] = F.sum(when(~year_col.isin(list(years)), weight_col))
    sums["totalt"] = F.sum(weight_col)
    cells = struct(*(total.cast("double").alias(name) for name, total in sums.items()))
    crosstabs = (
        lines.groupBy("species_code", "year", "month")
        .agg(F.sum(weight_col).alias("weight"))
        .groupBy("species_code", "month")
        .agg(cells.alias("cells"))
        .groupBy("species_code")
        .agg(map_from_entries(collect_list(struct("month", "cells"))).alias("by_month"))
    )
    months = posexplode(literal_array(MONTH_NAMES)).alias("position", "month_name")
    return (
        crosstabs.select("*", months)
        .withColumn("month", col("position") + 1)
        .withColumn("cells", try_element_at("by_month", col("month")))
        .select("month", "month_name", "species_code", "cells.*")
    )


def publish_species_crosstabs(
    raw_df: DataFrame, output: str, years: Sequence[int] = CROSSTAB_YEARS
) -> DataFrame:
    """Write the ``species_crosstabs`` of a raw ledger as CSV that the crosstab jobs can read."""
    crosstabs = staged(species_crosstabs(sales_lines(bind_ledger(raw_df)), years))
    sorted_df = crosstabs.orderBy("species_code", "month").drop("month")
    write_csv(
        sorted_df, f"{output}/species_crosstabs.csv", separator=";", decimal_mark=","
    )
    return crosstabs.drop("month")


def ledger_to_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full ledger's crosstabs and return them with stored-sheet year column names."""
    raw_df = read_table(spark, data_dir, "landing_lines")
    crosstabs = publish_species_crosstabs(raw_df, create_scratch_folder(spark))
    return crosstabs.withColumnsRenamed(
        {str(year): f"y{year}" for year in CROSSTAB_YEARS}
    )
