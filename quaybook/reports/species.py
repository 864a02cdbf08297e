"""Weights, prices and seasons by species, including duplicates and all ledger line versions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, struct, to_date, when

from quaybook.functions.numbers import ratio
from quaybook.operators.chains import find_ancestors
from quaybook.operators.ledger import is_priced, sales_lines
from quaybook.operators.monthly import (
    PERIOD,
    line_totals,
    published_totals,
    summed_totals,
)
from quaybook.sources.tables import read_ledger, read_table


def monthly_prices(sales: DataFrame, species: DataFrame) -> DataFrame:
    """Aggregate monthly totals per species, with the weighted average price of priced lines."""
    priced_value, priced_weight = (
        F.sum(when(is_priced(), col(name))) for name in ("value", "weight")
    )
    monthly_totals = sales.groupBy("species_code", *PERIOD).agg(
        *line_totals(), ratio(priced_value, priced_weight).alias("unit_price")
    )
    return monthly_totals.join(species, "species_code", "left").select(
        "species_code", *PERIOD, "species_name", *published_totals(), "unit_price"
    )


def species_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and compute monthly totals and first-hand prices by species."""
    sales = sales_lines(read_ledger(spark, data_dir))
    return monthly_prices(sales, read_table(spark, data_dir, "species"))


def price_index(sales: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year change in sale value into price and volume indexes.

    Prices are weighted by prior-year quantities (Laspeyres) of the species sold in both months.
    """
    monthly_totals = (
        sales.filter(is_priced() & col("species_code").isNotNull())
        .groupBy("species_code", *PERIOD)
        .agg(*line_totals())
    )
    yoy_window = Window.partitionBy("species_code", "month").orderBy("year")
    basket = monthly_totals.withColumn(
        "then", lag(struct("year", "weight", "value")).over(yoy_window)
    ).filter(col("then.year") == col("year") - 1)
    repriced_value = ratio(col("value"), col("weight")) * col("then.weight")
    indexes = basket.groupBy(*PERIOD).agg(
        count("*").alias("basket_species"),
        ratio(F.sum("value"), F.sum("then.value")).alias("value_index"),
        ratio(F.sum(repriced_value), F.sum("then.value")).alias("price_index"),
    )
    return indexes.withColumn(
        "volume_index", ratio(col("value_index"), col("price_index"))
    )


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and compute monthly year-over-year value, price and volume indexes."""
    return price_index(sales_lines(read_ledger(spark, data_dir)))


def season_profiles(sales: DataFrame) -> DataFrame:
    """Find the peak month and the dates landed weight reaches 10/50/90%, per species and year."""
    daily_totals = (
        sales.filter(col("species_code").isNotNull() & (col("weight") > 0))
        .groupBy("species_code", *PERIOD, to_date("landed_at").alias("day"))
        .agg(F.sum("weight").alias("weight"))
    )
    # Each window partition holds at most a year of daily totals, regardless of input row count.
    season_window = Window.partitionBy("species_code", "year")
    running_totals = daily_totals.withColumns(
        {
            "so_far": F.sum("weight").over(season_window.orderBy("day")),
            "in_year": F.sum("weight").over(season_window),
            "in_month": F.sum("weight").over(
                season_window.orderBy("month").rangeBetween(0, 0)
            ),
        }
    )

    def find_percentile_date(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("in_year") * percent, col("day")))

    return running_totals.groupBy("species_code", "year").agg(
        F.sum("weight").cast("double").alias("rundvekt_tonn"),
        max_by("month", struct("in_month", -col("month"))).alias("peak_month"),
        ratio(F.max("in_month"), F.sum("weight")).alias("peak_share"),
        find_percentile_date(10).alias("season_start"),
        find_percentile_date(50).alias("season_middle"),
        find_percentile_date(90).alias("season_end"),
    )


def species_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and compute the season profile of each species."""
    return season_profiles(sales_lines(read_ledger(spark, data_dir)))


def roll_up_species_groups(sales: DataFrame, species: DataFrame) -> DataFrame:
    """Compute yearly totals for each known species and all of its ancestor groups.

    Sales are pre-aggregated by species, so only the aggregates fan out in the hierarchy join.
    """
    nodes = species.select(col("species_code").alias("node"))
    edges = species.select(
        col("species_code").alias("node"), col("parent_code").alias("parent")
    ).dropna()
    memberships = (
        find_ancestors(edges)
        .filter(col("node") != col("ancestor"))
        .union(nodes.withColumn("ancestor", col("node")))
    )
    node_totals = sales.groupBy(col("species_code").alias("node"), "year").agg(
        *line_totals()
    )
    return (
        node_totals.join(memberships, "node")
        .groupBy(col("ancestor").alias("species_code"), "year")
        .agg(*summed_totals(), count("*").alias("member_codes"))
        .join(species, "species_code")
        .select(
            "species_code", "year", "species_name", *published_totals(), "member_codes"
        )
    )


def species_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and roll up yearly totals through the species hierarchy."""
    sales = sales_lines(read_ledger(spark, data_dir))
    return roll_up_species_groups(sales, read_table(spark, data_dir, "species"))
