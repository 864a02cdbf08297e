"""Detect the months in which a receiver's series stops and resumes reporting.

Sparse or seasonal series naturally have many missing months. A gap is therefore scored by how
unlikely it is, given how often the series has a weight in the same calendar months of other years.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    when,
)

from quaybook.functions.dates import month_index, year_and_month_from_index
from quaybook.operators.joins import join_lookup
from quaybook.operators.windows import repartition_for_windows
from quaybook.sinks.scratch import staged

SERIES_KEY = ("receiver_id", "source")

# A source is active from the first to the last month with this fraction of its peak series count.
_ACTIVE_SHARE_THRESHOLD = 0.25


def detect_coverage_changes(
    series: DataFrame, min_months: int = 6, min_odds: float = 1e5
) -> DataFrame:
    """Find the ``year`` and ``month`` when a series ``stopped``, ``resumed`` or ``started`` late.

    These are the boundaries of gaps that last at least ``min_months`` and have a probability of at
    most ``1 / min_odds`` of occurring by chance. ``score`` expresses it in standard errors.
    """
    index = col("index")
    is_reported = col("is_reported")
    series_window = Window.partitionBy(*SERIES_KEY)
    month_window = series_window.orderBy(index % 12).rangeBetween(0, 0)
    gap_month_window = Window.partitionBy(*SERIES_KEY, "gap", is_reported, index % 12)
    other_year_count = count("*").over(month_window) - count("*").over(gap_month_window)
    report_probability = count_if(is_reported).over(month_window) / (
        other_year_count + 1
    )
    gaps = (
        _build_month_spine(series)
        .withColumn("gap", count_if(is_reported).over(series_window.orderBy(index)))
        .withColumn("surprise", -log1p(-report_probability))
        .filter(~is_reported)
        .groupBy(*SERIES_KEY, "gap", "first", "last")
        .agg(
            F.min(index).alias("since"),
            F.max(index).alias("until"),
            F.sum("surprise").alias("surprise"),
        )
        .filter(col("until") - col("since") + 1 >= min_months)
        .filter(col("surprise") >= log(lit(min_odds)))
    )
    reported_before = col("since") > col("first")
    reported_after = col("until") < col("last")
    gap_end_cause = when(reported_before, "resumed").otherwise("started")
    boundaries = create_map(
        *("since", when(reported_before, "stopped")),
        *(col("until") + 1, when(reported_after, gap_end_cause)),
    )
    score = sqrt(2 * col("surprise")).alias("score")
    changes = gaps.select(
        *SERIES_KEY, score, explode(boundaries).alias("index", "likely_cause")
    ).dropna()
    return changes.withColumns(year_and_month_from_index(index)).drop("index")


def _build_month_spine(series: DataFrame) -> DataFrame:
    """Build one row per series and month in its source's active range, ``first`` to ``last``."""
    index = month_index(col("year"), col("month")).alias("index")
    reported = series.filter(col("weight") > 0).select(*SERIES_KEY, index)
    is_active = col("count") >= _ACTIVE_SHARE_THRESHOLD * F.max("count").over(
        Window.partitionBy("source")
    )
    active_ranges = (
        reported.groupBy("source", "index")
        .count()
        .select("source", when(is_active, col("index")).alias("busy"))
        .groupBy("source")
        .agg(F.min("busy").alias("first"), F.max("busy").alias("last"))
    )
    reported_months = reported.groupBy(*SERIES_KEY).agg(
        collect_set("index").alias("months")
    )
    series_ranges = staged(join_lookup(reported_months, active_ranges, ["source"]))
    (month_count,) = series_ranges.agg(F.sum(col("last") - col("first") + 1)).first()
    return (
        repartition_for_windows(series_ranges, month_count or 0, *SERIES_KEY)
        .withColumn("index", explode(sequence("first", "last")))
        .withColumn("is_reported", array_contains("months", col("index")))
        .drop("months")
    )
