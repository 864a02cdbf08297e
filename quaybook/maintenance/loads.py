"""Split an input into yearly load batches that are merged one at a time."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quaybook.sinks.files import write_parquet
from quaybook.sinks.scratch import create_scratch_folder

_LOAD_YEAR_COLUMN = "load_year"


class LoadBatch(NamedTuple):
    """One year's rows and the label under which their merge is committed."""

    year: int
    label: str
    rows: DataFrame


def split_into_yearly_loads(
    df: DataFrame, year: Column, arrival_col: str
) -> list[LoadBatch]:
    """Return loads in ascending year order. ``df`` is read once and staged, partitioned by year.

    Each label includes the load's row count and latest ``arrival_col`` timestamp, so a restart
    skips unchanged years but reprocesses any year that has gained rows.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/loads"
    partition_col = col(_LOAD_YEAR_COLUMN)
    staged_df = write_parquet(
        df.withColumn(_LOAD_YEAR_COLUMN, year), path, _LOAD_YEAR_COLUMN
    )
    year_stats = (
        staged_df.groupBy(partition_col)
        .agg(count("*"), F.max(arrival_col).cast("string"))
        .collect()
    )
    return [
        LoadBatch(
            load_year,
            f"{load_year}, {row_count} rows until {last_arrival}",
            staged_df.filter(partition_col == load_year).drop(_LOAD_YEAR_COLUMN),
        )
        for load_year, row_count, last_arrival in sorted(year_stats)
    ]
