"""Forecast next year's monthly weight for each species."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    try_element_at,
)

from quaybook.functions.numbers import NUMBER_TYPE, ratio, sum_where, zero
from quaybook.operators.ledger import sales_lines
from quaybook.operators.monthly import PERIOD
from quaybook.sinks.scratch import staged
from quaybook.sources.tables import read_ledger

# Prior standard deviations, excluding sampling noise: a species' annual growth around the overall
# growth, and a month's weight around the mean of its neighbouring months.
_GROWTH_PRIOR_STDDEV = 0.03
_SEASONAL_PRIOR_STDDEV = 0.15


def forecast_species(lines: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Forecast the twelve months after ``last_year``, alongside actual and prior-year weights.

    Each forecast is the month's historical mean, extrapolated along the species' trend. The more a
    total is dominated by a few large catches, the more the trend is shrunk towards the overall
    trend and the month towards its neighbours, and the further a typical month falls below the
    mean. The model therefore smooths sparse data and fits dense data closely.
    """
    num_years = last_year - first_year + 1
    offsets = [i - (num_years - 1) / 2 for i in range(num_years)]
    offset_variance = sum(offset**2 for offset in offsets) / num_years
    species = staged(_aggregate_species_history(lines, first_year, last_year))

    def estimate_growth(year_weighted_sum: Column, weight: Column) -> Column:
        return coalesce(
            ratio(year_weighted_sum, weight * 2 * offset_variance), lit(0.0)
        )

    (overall_growth,) = species.agg(
        estimate_growth(F.sum("tilt"), F.sum("pooled"))
    ).first()
    species_growth = estimate_growth(col("tilt"), col("pooled"))
    growth = _shrink_towards(
        species_growth,
        overall_growth,
        _relative_variance(col("pooled") * offset_variance),
        _GROWTH_PRIOR_STDDEV,
    )
    trend_factor = exp(growth * (num_years + 1) / 2) / sum(
        exp(growth * offset) for offset in offsets
    )

    pooled, prev_month, next_month = (
        _month_sum("pooled", month_offset) for month_offset in (0, -1, 1)
    )
    moving_avg = (prev_month + pooled + next_month) / 3
    mean = _shrink_towards(
        pooled, moving_avg, _relative_variance(moving_avg), _SEASONAL_PRIOR_STDDEV
    ) * col("next_year")
    forecast = col("mean") / sqrt(1 + _relative_variance(col("mean")))
    return (
        species.withColumn("next_year", trend_factor)
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .withColumn("mean", mean)
        .select(
            "species_code",
            lit(last_year + 1).alias("year"),
            "month",
            _month_sum("actual").alias("actual_weight"),
            _month_sum("last_year").alias("last_year_weight"),
            coalesce(forecast, lit(0.0)).alias("forecast_weight"),
        )
    )


def species_monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2025 from ledger data for 2018 to 2024."""
    return forecast_species(sales_lines(read_ledger(spark, data_dir)), 2018, 2024)


def _aggregate_species_history(
    lines: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return one row per species with training data. All sums are exact, hence deterministic.

    ``pooled`` is the total weight in the training years, ``tilt`` is that sum weighted by twice
    each year's offset from the midpoint, and ``catch`` is the tonnage-weighted mean line size.
    """
    year, weight = col("year"), col("weight")
    is_history = year <= last_year
    clipped_weight = greatest(weight, zero())
    squared_weight = F.pow(weight, 2).try_cast(NUMBER_TYPE)
    return (
        lines.filter(
            col("species_code").isNotNull() & year.between(first_year, last_year + 1)
        )
        .groupBy("species_code", *PERIOD)
        .agg(F.sum(weight).alias("weight"), F.sum(squared_weight).alias("squares"))
        .groupBy("species_code", "month")
        .agg(
            bool_or(is_history).alias("has_history"),
            sum_where(
                is_history, clipped_weight * (2 * year - first_year - last_year)
            ).alias("tilt"),
            sum_where(is_history, col("squares")).alias("squares"),
            struct(
                sum_where(is_history, clipped_weight).alias("pooled"),
                sum_where(year == last_year, weight).alias("last_year"),
                sum_where(~is_history, weight).alias("actual"),
            ).alias("sums"),
        )
        .groupBy("species_code")
        .agg(
            bool_or("has_history").alias("has_history"),
            F.sum("tilt").alias("tilt"),
            F.sum("sums.pooled").alias("pooled"),
            ratio(F.sum("squares"), F.sum("sums.pooled")).alias("catch"),
            map_from_entries(collect_list(struct("month", "sums"))).alias("by_month"),
        )
        .filter("has_history")
    )


def _relative_variance(weight: Column) -> Column:
    """Return the relative variance of a total ``weight``, assuming catches arrive at random."""
    return ratio(col("catch"), weight)


def _shrink_towards(
    estimate: Column, prior: Column | float, variance: Column, prior_stddev: float
) -> Column:
    return estimate + (prior - estimate) * coalesce(
        variance / (variance + prior_stddev**2), lit(1.0)
    )


def _month_sum(field: str, month_offset: int = 0) -> Column:
    month = pmod(col("month") - 1 + month_offset, lit(12)) + 1
    return coalesce(try_element_at("by_month", month)[field].cast("double"), lit(0.0))
