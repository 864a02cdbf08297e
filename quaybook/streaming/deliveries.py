"""Streaming file ingestion jobs. Invalid files are logged and never fail the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from quaybook.concurrency import run_concurrently
from quaybook.functions.faults import fault_name
from quaybook.operators.crosstab import add_monthly_defaults
from quaybook.operators.joins import join_lookup
from quaybook.operators.monthly import MONTHLY_SCHEMA, project_monthly
from quaybook.plans.archives import aggregate_archive_months
from quaybook.sinks.tables import KeyedTable, LogTable
from quaybook.sources.archives import ARCHIVE_COLUMNS, filter_yearly_extracts
from quaybook.sources.exports import (
    EXPORT_COLUMNS,
    parse_crosstab_files,
    filter_crosstab_files,
)
from quaybook.streaming.job import StreamJob, foreach_batch_writer

_ARCHIVE_SCHEMA = "archive_id bigint, file_path string, extract_year int"
_EXPORT_SCHEMA = (
    "file_id bigint, file_path string, origin string, delivered_at timestamp_ntz"
)


class ArchiveIngestStream(StreamJob):
    """Appends monthly totals of valid extracts to ``months``; logs rejects in ``months_rejected``."""

    table = "extract_archives"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.months = LogTable(
            spark, f"{output}/months", f"{_ARCHIVE_SCHEMA}, {MONTHLY_SCHEMA}"
        )
        self.rejected = LogTable(
            spark, f"{output}/months_rejected", f"{_ARCHIVE_SCHEMA}, fault string"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "months": foreach_batch_writer(filter_yearly_extracts(stream), self._apply)
        }

    def result(self) -> DataFrame:
        return self.months.read()

    def _apply(self, batch_label: str, archives: DataFrame) -> None:
        monthly_df, rejected_df = aggregate_archive_months(archives)
        run_concurrently(
            lambda: self.months.add(
                batch_label, project_monthly(monthly_df, *ARCHIVE_COLUMNS)
            ),
            lambda: self.rejected.add(batch_label, rejected_df),
        )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all archives and return the monthly totals for each one."""
    return ArchiveIngestStream.replay(spark, data_dir)


class CrosstabPublishStream(StreamJob):
    """Publishes the monthly rows of the latest valid crosstab file for each path.

    A file's cells are appended to ``cells`` first. A single-row upsert into ``in_force`` then makes
    it the current file for its path, replacing all of that path's rows atomically.
    """

    table = "export_files"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        cell_schema = (
            "year int, month int, weight decimal(28,6), is_kept boolean, fault_rank int"
        )
        self.cells = LogTable(
            spark, f"{output}/cells", f"{_EXPORT_SCHEMA}, {cell_schema}"
        )
        self.in_force = KeyedTable(
            spark, f"{output}/in_force", _EXPORT_SCHEMA, ["file_path"]
        )
        self.rejected = LogTable(
            spark, f"{output}/cells_rejected", f"{_EXPORT_SCHEMA}, fault string"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "cells": foreach_batch_writer(filter_crosstab_files(stream), self._apply)
        }

    def result(self) -> DataFrame:
        retained_cells = self.cells.read().filter("is_kept")
        published_cells = join_lookup(
            retained_cells,
            self.in_force.read().select("file_id"),
            ["file_id"],
            "left_semi",
        )
        return project_monthly(
            add_monthly_defaults(published_cells), "origin", "file_path", "file_id"
        )

    def _apply(self, batch_label: str, files: DataFrame) -> None:
        self.cells.add(batch_label, parse_crosstab_files(files))
        validation_df = (
            self.cells.history(batch_label)
            .groupBy(*EXPORT_COLUMNS, "delivered_at")
            .agg(fault_name(F.min("fault_rank")).alias("fault"))
        )
        is_valid = col("fault").isNull()
        order_by = ["delivered_at", "file_id"]
        run_concurrently(
            lambda: self.in_force.add_newest(
                batch_label, validation_df.filter(is_valid), order_by
            ),
            lambda: self.rejected.add(batch_label, validation_df.filter(~is_valid)),
        )


def stream_crosstab_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all exports and return the published monthly rows."""
    return CrosstabPublishStream.replay(spark, data_dir)
