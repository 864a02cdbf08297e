"""Repartitioning helpers for chained window functions."""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 200_000


def repartition_for_windows(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys``, sizing partitions for windows over ``row_count`` total rows.

    Each sort in a chain of windows buffers its entire partition. Spark sizes partitions by their
    much smaller compressed shuffle size, but it respects an explicit partition count.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(row_count / ROWS_PER_TASK), cores), *keys)
