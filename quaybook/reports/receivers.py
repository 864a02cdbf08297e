"""Landings by receiver and region, including duplicates and all versions of each ledger line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    grouping_id,
    lag,
    last,
    lead,
    lit,
    nullif,
    sequence,
    when,
)

from quaybook.functions.dates import month_index, year_and_month_from_index
from quaybook.functions.numbers import ratio, zero
from quaybook.functions.text import clean_text
from quaybook.operators.joins import join_stored
from quaybook.operators.ledger import sales_lines
from quaybook.operators.monthly import (
    PERIOD,
    line_totals,
    published_totals,
    summed_totals,
)
from quaybook.sources.tables import read_ledger, read_table

UNKNOWN_REGION = "ukjent"

_SUBTOTAL_KEYS = ("region_name", "year", "month")
_SUBTOTAL_LEVELS = {
    "region_month": ("region_name", "year", "month"),
    "region_year": ("region_name", "year"),
    "region": ("region_name",),
    "year": ("year",),
    "all": (),
}


def monthly_trends(sales: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series per receiver with YTD, rolling and year-over-year weights.

    Windows run over monthly aggregates, so even the largest receiver has only one row per month.
    """
    monthly_totals = (
        sales.filter(col("receiver_id").isNotNull())
        .groupBy("receiver_id", month_index(col("year"), col("month")).alias("sold_in"))
        .agg(F.sum("weight").alias("sold"))
    )
    receiver_window = Window.partitionBy("receiver_id")
    sale_idx = col("sold_in")
    month_idx = col("index")
    gap_end = coalesce(
        lead(sale_idx).over(receiver_window.orderBy(sale_idx)) - 1, sale_idx
    )
    series = (
        monthly_totals.withColumn("gap_end", gap_end)
        .withColumn("index", explode(sequence(sale_idx, "gap_end")))
        .withColumns(year_and_month_from_index(month_idx))
        .withColumn(
            "weight", when(month_idx == sale_idx, col("sold")).otherwise(zero())
        )
    )

    # Derive each total as a difference of cumulative sums, which costs one addition per row.
    window = receiver_window.orderBy(month_idx)
    weight, cum_sum = col("weight"), col("so_far")
    prev_cum_sum = cum_sum - weight
    is_year_start = (col("month") == 1) | lag(month_idx).over(window).isNull()
    ytd_baseline = last(when(is_year_start, prev_cum_sum), ignorenulls=True).over(
        window
    )
    prior_year = lag(weight, 12).over(window)
    return series.withColumn("so_far", F.sum(weight).over(window)).select(
        "receiver_id",
        *PERIOD,
        weight.cast("double").alias("rundvekt_tonn"),
        (cum_sum - ytd_baseline).cast("double").alias("year_to_date"),
        (cum_sum - lag(prev_cum_sum, 11).over(window))
        .cast("double")
        .alias("rolling_year"),
        prior_year.cast("double").alias("year_before"),
        when(prior_year > 0, ratio(weight - prior_year, prior_year)).alias("growth"),
    )


def receiver_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and compute monthly trends for each receiver."""
    return monthly_trends(sales_lines(read_ledger(spark, data_dir)))


def region_subtotals(ledger: DataFrame, receivers: DataFrame) -> DataFrame:
    """Aggregate totals and exact distinct vessel counts by region and month, with subtotals."""
    region = nullif(clean_text(col("region_name")), lit(""))
    regions = receivers.select("receiver_id", region.alias("region_name"))
    vessel_months = (
        join_stored(ledger, regions, ["receiver_id"], "left")
        .transform(sales_lines)
        .fillna({"region_name": UNKNOWN_REGION})
        .groupBy(*_SUBTOTAL_KEYS, "vessel_id")
        .agg(*line_totals())
    )
    level = coalesce(
        *(
            when(grouping_id() == _grouping_id(group_keys), name)
            for name, group_keys in _SUBTOTAL_LEVELS.items()
        )
    )
    return (
        vessel_months.groupingSets(list(_SUBTOTAL_LEVELS.values()), *_SUBTOTAL_KEYS)
        .agg(
            level.alias("level"),
            *summed_totals(),
            count_distinct("vessel_id").alias("vessels"),
        )
        .select("level", *_SUBTOTAL_KEYS, *published_totals(), "vessels")
    )


def region_period_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and compute subtotals by receiver region and period."""
    return region_subtotals(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "receivers")
    )


def _grouping_id(group_keys: tuple[str, ...]) -> int:
    """Return Spark's grouping ID for a grouping set: one bit per key, set if it is excluded."""
    return int("".join("0" if key in group_keys else "1" for key in _SUBTOTAL_KEYS), 2)
