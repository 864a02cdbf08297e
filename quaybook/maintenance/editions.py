"""Merge successive crosstab editions into one stored time series per receiver."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, year

from quaybook.concurrency import run_concurrently
from quaybook.functions.numbers import NUMBER_TYPE
from quaybook.maintenance.loads import split_into_yearly_loads
from quaybook.operators.crosstab import (
    SERIES_KEY,
    find_invalid_cells,
    aggregate_figures,
)
from quaybook.operators.joins import join_lookup
from quaybook.operators.screening import Screened
from quaybook.sinks.scratch import create_scratch_folder, scratch_scope
from quaybook.sinks.tables import KeyedTable, LogTable
from quaybook.sources.tables import read_sheets

_EDITION_KEY = ("sheet_id", *SERIES_KEY)
_FIGURE_TYPE = f"struct<published_at timestamp_ntz, sheet_id bigint, row_no int, figure {NUMBER_TYPE}>"
_MONTH_SCHEMA = f"""
    receiver_id bigint, origin string, year int, month int, earliest {_FIGURE_TYPE}, latest {_FIGURE_TYPE}
"""


class EditionSeries:
    """Tracks each month's earliest and latest figure, and the number of sheets that report one.

    ``<output>/editions`` records which sheets reported each month. This keeps the count in
    ``<output>/series`` correct when a sheet is redelivered or arrives in parts, in any order.
    """

    def __init__(self, spark: SparkSession, output: str):
        edition_schema = f"sheet_id bigint, {_MONTH_SCHEMA}, is_new boolean"
        series_schema = f"{_MONTH_SCHEMA}, editions bigint"
        rejected_schema = "sheet_id bigint, row_no int, year int, bad_text string"
        self.editions = LogTable(
            spark, f"{output}/editions", edition_schema, ["sheet_id"]
        )
        self.series = KeyedTable(spark, f"{output}/series", series_schema, SERIES_KEY)
        self.rejected = LogTable(spark, f"{output}/series_rejected", rejected_schema)

    def record(self, label: str, sheets: DataFrame) -> None:
        """Record the figures from bound sheets and quarantine their invalid cells."""
        if not (self.editions.has(label) and self.rejected.has(label)):
            run_concurrently(
                lambda: self.editions.add(label, self._editions_in(sheets)),
                lambda: self.rejected.add(label, find_invalid_cells(sheets)),
            )

    def settle(self) -> None:
        """Apply pending editions to the series. The next load may be recorded concurrently."""
        for label in self.series.behind(self.editions):
            self.series.add(label, self._series_changes(self.editions.history(label)))

    def read(self) -> Screened:
        """Return the series in its output schema, along with the rejected cells."""
        series_df = self.series.read().select(
            *SERIES_KEY,
            col("latest.figure").cast("double").alias("rundvekt_tonn"),
            "latest.sheet_id",
            col("earliest.figure").cast("double").alias("first_figure"),
            "editions",
        )
        return Screened(series_df, self.rejected.read().distinct())

    def _editions_in(self, sheets: DataFrame) -> DataFrame:
        sheet_columns = ["sheet_id", "receiver_id", "origin"]
        figures_df = aggregate_figures(
            sheets, sheet_columns, earliest=F.min, latest=F.max
        )
        existing_keys_df = (
            self.editions.versions_of(sheets).filter("is_new").select(*_EDITION_KEY)
        )
        lookup_df = existing_keys_df.withColumn("is_known", lit(True))
        joined_df = join_lookup(
            figures_df, lookup_df, _EDITION_KEY, "left", bare_keys=True
        )
        return joined_df.withColumn("is_new", col("is_known").isNull())

    def _series_changes(self, editions_df: DataFrame) -> DataFrame:
        # The count never decreases, so the maximum stored value is the current one.
        edition_count = coalesce(F.max("editions"), lit(0)) + count_if("is_new")
        return (
            editions_df.unionByName(
                self.series.versions_of(editions_df), allowMissingColumns=True
            )
            .groupBy(*SERIES_KEY)
            .agg(
                F.min("earliest").alias("earliest"),
                F.max("latest").alias("latest"),
                edition_count.alias("editions"),
                count("sheet_id").alias("arrivals"),
            )
            .filter(col("arrivals") > 0)
        )


@scratch_scope()
def merge_editions(sheets: DataFrame, output: str) -> Screened:
    """Merge bound sheets into the stored series, one publication year at a time."""
    series = EditionSeries(sheets.sparkSession, output)
    for load in split_into_yearly_loads(sheets, year("published_at"), "published_at"):
        run_concurrently(series.settle, partial(series.record, load.label, load.rows))
    series.settle()
    return series.read()


def crosstab_edition_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all sheets and return the stored series."""
    return merge_editions(
        read_sheets(spark, data_dir), create_scratch_folder(spark)
    ).rows
