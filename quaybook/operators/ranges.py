"""Summarize many keys as a few range predicates that let Parquet scans skip files and pages."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, unix_date
from pyspark.sql.types import DateType, IntegralType

_NUM_BUCKETS = 4_096
_MAX_RANGES = 32


def build_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate on the column ``key`` that covers all its non-null values in ``df``.

    The value range is split at its widest gaps, so a few very old keys among many new ones do not
    force a scan of everything in between. Keys that are neither integers nor dates get one range.
    """
    column = col(key)
    dtype = df.schema[key].dataType
    numeric_key = unix_date(column) if isinstance(dtype, DateType) else column
    numeric_key = (
        numeric_key.cast("double")
        if isinstance(dtype, DateType | IntegralType)
        else lit(0.0)
    )
    non_null_keys = df.filter(column.isNotNull()).select(
        column, numeric_key.alias("number")
    )
    low, high = non_null_keys.agg(F.min("number"), F.max("number")).first()
    if low is None:
        return lit(False)

    bucket = floor((col("number") - low) * _NUM_BUCKETS / (high - low + 1))
    buckets = sorted(
        non_null_keys.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    )
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][0] - buckets[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(buckets)]
    ranges = [
        column.between(buckets[start][1], buckets[stop - 1][2])
        for start, stop in pairwise(splits)
    ]
    return reduce(lambda acc, predicate: acc | predicate, ranges)
