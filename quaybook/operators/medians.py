"""Exact medians for groups that are too large to fit in a single task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    width_bucket,
)

from quaybook.operators.joins import join_lookup
from quaybook.operators.ordered import aggregate_preceding

_BANDS = 1024


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    accuracy: int = 1_000,
    details: Column | None = None,
) -> DataFrame:
    """Compute the exact ``median`` of the non-null ``value_col`` and the row ``count`` per key.

    The built-in median keeps all values of a group in one task's memory. Here a quantile sketch
    with a guaranteed rank error first bounds the median. A second pass clamps the values to those
    bounds and counts them, which leaves a fraction of at most ``6 / accuracy`` to be sorted, in
    bands. ``df`` is read twice and its keys must not be null.

    If ``details`` is given, ``lower`` and ``upper`` hold its values for the two middle rows.
    """
    margin = 2 / accuracy
    bounds = df.groupBy(*keys).agg(
        F.count("*").alias("count"),
        percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        ),
    )
    low = col("bracket")[0]
    high = col("bracket")[1]
    count = col("count")
    # Small groups need no clamping, and their bounds may not cover both middle rows.
    is_small = count <= 2 * accuracy
    clamped = when(is_small, col(value_col)).otherwise(
        least(greatest(value_col, low), high)
    )
    band = when(is_small | (low == high), 0).otherwise(
        width_bucket(clamped, low, high, _BANDS)
    )
    unclamped_details = F.min(when(clamped == col(value_col), details)).alias("details")
    value_counts = (
        join_lookup(df, bounds, keys)
        .groupBy(*keys, "count", clamped.alias(value_col), band.alias("slice"))
        .agg(F.count("*").alias("times"), unclamped_details)
    )
    ranked = aggregate_preceding(
        value_counts, "below", F.sum, col("times"), keys, [value_col], col("slice")
    )
    cumulative_count = coalesce("below", lit(0)) + col("times")
    lower = F.min(when(cumulative_count * 2 >= count, struct(value_col, "details")))
    upper = F.min(when(cumulative_count * 2 > count, struct(value_col, "details")))
    medians = ranked.groupBy(*keys, "count").agg(
        ((lower[value_col] + upper[value_col]) / 2).alias("median"),
        lower["details"].alias("lower"),
        upper["details"].alias("upper"),
    )
    return medians.drop("lower", "upper") if details is None else medians
