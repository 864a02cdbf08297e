"""Cluster vessels by the distribution of their landed weight across calendar months."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from quaybook.functions.literals import literal_array
from quaybook.functions.numbers import ratio
from quaybook.operators.ledger import sales_lines
from quaybook.sinks.scratch import staged
from quaybook.sources.tables import read_ledger


def build_season_profiles(lines: DataFrame) -> DataFrame:
    """Compute each vessel's total weight, ``peak_month`` and ``profile`` of 12 monthly shares."""
    weight = col("weight")
    vessels = (
        lines.filter(col("vessel_id").isNotNull() & (weight > 0))
        .groupBy("vessel_id", "month")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("vessel_id")
        .agg(
            F.sum(weight).cast("double").alias("rundvekt_tonn"),
            max_by("month", struct(weight, -col("month"))).alias("peak_month"),
            map_from_entries(collect_list(struct("month", weight))).alias("by_month"),
        )
    )

    def monthly_share(month: Column) -> Column:
        month_weight = try_element_at("by_month", month)
        return coalesce(ratio(month_weight, col("rundvekt_tonn")), lit(0.0))

    profile = transform(sequence(lit(1), lit(12)), monthly_share)
    return vessels.withColumn("profile", profile).drop("by_month")


def segment_vessels(
    lines: DataFrame, segments: int = 6, tolerance: float = 0.01
) -> DataFrame:
    """Assign each vessel a ``segment`` and compute its ``distance`` from the segment's centroid.

    Runs k-means initialized by bucketing vessels on peak month, so the result is deterministic, no
    worse than that initial grouping, and numbered in calendar order. It converges when the fraction
    of vessels closer to another centroid is at most ``tolerance``. Each iteration is a single
    aggregation that collects ``segments`` rows to the driver.
    """
    if not (1 <= segments <= 12 and tolerance > 0):
        raise ValueError("segments must be from 1 to 12, and tolerance above 0")
    profiles = staged(build_season_profiles(lines))
    segment = floor((col("peak_month") - 1) * segments / 12).cast("int")
    centroids, _ = _update_centroids(profiles, segment, segment)
    while True:
        nearest = _nearest_centroid(centroids)
        next_centroids, reassigned_fraction = _update_centroids(
            profiles, segment, nearest
        )
        if reassigned_fraction <= tolerance:
            break
        segment, centroids = nearest, next_centroids
    distance = sqrt(_squared_distance(try_element_at(centroids, col("segment"))))
    return (
        profiles.withColumn("segment", segment)
        .withColumn("distance", distance)
        .drop("profile")
    )


def vessel_season_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vessels in the ledger into six seasonal segments."""
    return segment_vessels(sales_lines(read_ledger(spark, data_dir)))


def _update_centroids(
    profiles: DataFrame, old_segment: Column, new_segment: Column
) -> tuple[Column, float]:
    """Return a map from ``new_segment`` to centroid, and the fraction of vessels reassigned."""
    segment_stats = (
        profiles.select(
            "profile", old_segment.alias("before"), new_segment.alias("segment")
        )
        .groupBy("segment")
        .agg(
            array(*(avg(col("profile")[i]) for i in range(12))).alias("mean"),
            count("*").alias("vessels"),
            count_if(col("before") != col("segment")).alias("moved"),
        )
        .collect()
    )
    centroids = literal_array(
        ({"segment": row.segment, "mean": row.mean} for row in segment_stats),
        "struct<segment: int, mean: array<double>>",
    )
    vessel_count = sum(row.vessels for row in segment_stats)
    return map_from_entries(centroids), sum(row.moved for row in segment_stats) / max(
        vessel_count, 1
    )


def _nearest_centroid(centroids: Column) -> Column:
    candidates = transform(
        map_entries(centroids),
        lambda entry: struct(
            _squared_distance(entry["value"]), entry["key"].alias("segment")
        ),
    )
    return array_min(candidates)["segment"]


def _squared_distance(centroid: Column) -> Column:
    diffs = zip_with("profile", centroid, lambda x, y: x - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
