"""Monthly totals per extract, refreshed incrementally as new deliveries arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
    when,
)

from quaybook.functions.fingerprints import multiset_fingerprint
from quaybook.operators.groups import first_per_key
from quaybook.operators.joins import filter_by_ids
from quaybook.operators.monthly import MONTHLY_SCHEMA, PERIOD, published_totals
from quaybook.operators.screening import Screened, aggregate_file_months
from quaybook.sinks.scratch import create_scratch_folder, scratch_scope, staged
from quaybook.sinks.tables import KeyedTable, LogTable
from quaybook.sources.archives import archive_records, filter_yearly_extracts
from quaybook.sources.deliveries import Deliveries
from quaybook.sources.tables import read_table

_DELIVERY_COLUMNS = ("archive_id", "file_path", "extract_year", "delivered_at")
_DELIVERY_SCHEMA = (
    "archive_id bigint, file_path string, extract_year int, delivered_at timestamp_ntz"
)
_DELIVERY_ORDER = ("delivered_at", "archive_id")


class ExtractMonthlyTotals:
    """Monthly totals from the latest valid delivery of each extract.

    ``<output>/extracts`` has one row per path containing all its months, so an extract is replaced
    atomically. ``<output>/deliveries`` logs every processed delivery, along with its validation
    error if it has one.
    """

    def __init__(self, spark: SparkSession, output: str):
        extract_schema = f"{_DELIVERY_SCHEMA}, months array<struct<{MONTHLY_SCHEMA}>>"
        delivery_schema = f"{_DELIVERY_SCHEMA}, fault string"
        self.extracts = KeyedTable(
            spark, f"{output}/extracts", extract_schema, ["file_path"]
        )
        self.deliveries = LogTable(spark, f"{output}/deliveries", delivery_schema)

    def refresh(
        self, archives: Deliveries, date_formats: Sequence[str] | None = None
    ) -> None:
        """Apply new deliveries without unpacking those already processed.

        An invalid delivery, or one older than the stored one, leaves the totals unchanged.
        """
        extracts = filter_yearly_extracts(archives)
        processed_ids_df = self.deliveries.read().select("archive_id")
        new_ids_df = staged(
            extracts.select("archive_id").join(
                processed_ids_df, "archive_id", "left_anti"
            )
        )
        new_count, label = new_ids_df.agg(
            count("*"), F.hex(multiset_fingerprint(new_ids_df.archive_id))
        ).first()
        if not new_count:
            return
        month_struct = when(
            col("month").isNotNull(), struct(*PERIOD, *published_totals())
        )
        aggregated_df = staged(
            aggregate_file_months(
                archive_records(filter_by_ids(extracts, new_ids_df), date_formats),
                _DELIVERY_COLUMNS,
            )
            .groupBy(*_DELIVERY_COLUMNS, "fault")
            .agg(sort_array(collect_list(month_struct)).alias("months"))
        )
        valid_df = aggregated_df.filter(col("fault").isNull())
        self.extracts.add_newest(label, valid_df, _DELIVERY_ORDER)
        self.deliveries.add(label, aggregated_df)

    def read(self) -> Screened:
        """Return one row per extract and month, along with the rejected deliveries."""
        monthly_df = self.extracts.read().select(
            "file_path", "archive_id", "extract_year", inline("months")
        )
        return Screened(
            monthly_df, self.deliveries.read().filter(col("fault").isNotNull())
        )


@scratch_scope()
def refresh_extracts(
    archives: Deliveries, output: str, date_formats: Sequence[str] | None = None
) -> Screened:
    """Refresh the table in ``output``, applying initial deliveries first and then redeliveries."""
    extracts = filter_yearly_extracts(archives)
    metadata_df = extracts.select("file_path", *_DELIVERY_ORDER)
    initial_ids_df = first_per_key(metadata_df, ["file_path"], _DELIVERY_ORDER).select(
        "archive_id"
    )
    table = ExtractMonthlyTotals(extracts.sparkSession, output)
    table.refresh(filter_by_ids(extracts, initial_ids_df), date_formats)
    table.refresh(extracts, date_formats)
    return table.read()


def extract_refresh_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract's stored monthly totals after applying all its deliveries."""
    archives = read_table(spark, data_dir, "extract_archives")
    return refresh_extracts(archives, create_scratch_folder(spark)).rows
