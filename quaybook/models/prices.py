"""First-hand price model for imputing missing sale values, which would otherwise count as zero.

Log price is modelled as a sum of effects. Each stage is fitted on the residuals of the previous
stages, and effects supported by fewer lines are shrunk more strongly towards 0.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    rint,
    when,
    xxhash64,
)

from quaybook.functions.numbers import ratio
from quaybook.functions.text import is_missing
from quaybook.operators.joins import join_stored
from quaybook.operators.ledger import LINE_KEY, current_sales_lines, is_priced
from quaybook.operators.monthly import PERIOD
from quaybook.sinks.scratch import staged
from quaybook.sources.tables import read_ledger

FEATURE_COLUMNS = ("species_code", "gear", "grade")

Features = tuple[str, ...]

# Feature combinations fitted in each stage. Combinations within a stage have little overlap.
_SPECIES = ("species_code",)
_STAGES = (
    (("grade",), ("gear",)),
    (_SPECIES,),
    ((*_SPECIES, "month"), (*_SPECIES, "gear")),
)

_LOG_PRICE_STEP = 0.25
_OUTLIER_DISTANCE = math.log(5)
_PRIOR_LINES = 5
_TREND_YEARS = 10


class Effects(NamedTuple):
    """One model stage: a ``level`` and yearly ``slope`` per ``key`` of its feature combinations."""

    combinations: Sequence[Features]
    table: DataFrame

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add this stage's effects to the ``expected`` log price. Unseen keys contribute 0."""
        effect = coalesce(col("level") + col("slope") * col("years_on"), lit(0.0))
        for features in self.combinations:
            joined = join_stored(
                df.withColumn("key", _feature_key(features)),
                self.table,
                ["key"],
                "left",
            )
            df = joined.withColumn("expected", col("expected") + effect).select(
                *df.columns
            )
        return df


class PriceModel(NamedTuple):
    """A baseline log price, used for unknown species, and the effects added to it."""

    base: float
    stages: Sequence[Effects]
    last_year: int

    def with_expected(self, df: DataFrame) -> DataFrame:
        """Add the ``expected`` log price."""
        # Clamp the offset so a mistyped year cannot skew a trend or produce an extreme price.
        year_offset = least(col("year") - self.last_year, lit(_TREND_YEARS))
        df = df.withColumns(
            {
                "years_on": greatest(year_offset, lit(-_TREND_YEARS)),
                "expected": lit(self.base),
            }
        )
        for effects in self.stages:
            df = effects.add_to(df)
        return df


def fit_prices(lines: DataFrame, last_year: int) -> PriceModel | None:
    """Fit the model on priced lines through ``last_year``, or return None if there are none.

    Lines are pre-aggregated by feature combination, month and price bin, so the training table
    stays bounded as the ledger grows. The model is initialized with each species' median. Outliers
    far from that median, which suggest a misplaced decimal separator, are excluded from fitting.
    """
    log_price = log(ratio(col("value"), col("weight")))
    price_bin = rint(log_price / _LOG_PRICE_STEP) * _LOG_PRICE_STEP
    binned = staged(
        lines.filter(is_priced() & (col("year") <= last_year))
        .groupBy(*FEATURE_COLUMNS, *PERIOD, price_bin.alias("step"))
        .agg(count("*").alias("lines"), avg(log_price).alias("log_price"))
    )
    medians = staged(_median_price_bins(binned))
    (base,) = medians.agg(_weighted_mean(col("median"))).first()
    if base is None:
        return None

    median_effects = medians.select(
        "key", (col("median") - base).alias("level"), lit(0).alias("slope")
    )
    stages = [Effects([_SPECIES], median_effects)]
    residual = col("log_price") - col("expected")
    fitted = PriceModel(base, stages, last_year).with_expected(binned)
    fitted = fitted.filter(F.abs(residual) <= _OUTLIER_DISTANCE)
    for combinations in _STAGES:
        stages.append(_fit_effects(fitted, combinations, residual))
        fitted = stages[-1].add_to(fitted)
    return PriceModel(base, stages, last_year)


def estimate_values(ledger: DataFrame, test_start_year: int = 2025) -> DataFrame:
    """Predict values for current sales lines with a missing value and for a held-out test set.

    The model is trained on years before ``test_start_year``; later priced lines form the test set.
    """
    subset = when(is_missing(col("value_text")), "missing").when(
        is_priced() & (col("year") >= test_start_year), "test"
    )
    lines = staged(
        current_sales_lines(ledger, *FEATURE_COLUMNS)
        .filter(col("weight") > 0)
        .select(
            *LINE_KEY,
            *FEATURE_COLUMNS,
            *PERIOD,
            "weight",
            "value",
            subset.alias("subset"),
        )
    )
    model = fit_prices(lines, test_start_year - 1)
    inference_df = lines.filter(col("subset").isNotNull()).drop("value")
    scored = (
        model.with_expected(inference_df)
        if model
        else inference_df.withColumn("expected", lit(None))
    )
    weight = col("weight").cast("double")
    return scored.select(
        *LINE_KEY,
        "subset",
        weight.alias("rundvekt_tonn"),
        (weight * exp("expected")).alias("predicted_value"),
    )


def missing_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ledger values, and score priced lines from 2025 onward as a test set."""
    return estimate_values(read_ledger(spark, data_dir))


def _median_price_bins(binned: DataFrame) -> DataFrame:
    species_window = Window.partitionBy("key")
    cumulative_share = F.sum("lines").over(species_window.orderBy("step")) / F.sum(
        "lines"
    ).over(species_window)
    return (
        binned.groupBy(_feature_key(_SPECIES).alias("key"), "step")
        .agg(F.sum("lines").alias("lines"))
        .withColumn("upper_step", when(cumulative_share >= 0.5, col("step")))
        .groupBy("key")
        .agg(F.min("upper_step").alias("median"), F.sum("lines").alias("lines"))
    )


def _fit_effects(
    binned: DataFrame, combinations: Sequence[Features], residual: Column
) -> Effects:
    """Fit a regularized mean residual per key, plus a regularized yearly trend for species."""
    year_offset = col("years_on")
    line_count = F.sum("lines")
    slope = lit(0.0)
    if _SPECIES in combinations:
        covariance = _weighted_mean(year_offset * residual) - _weighted_mean(
            year_offset
        ) * _weighted_mean(residual)
        variance = _weighted_mean(year_offset**2) - _weighted_mean(year_offset) ** 2
        slope = covariance / (variance + _PRIOR_LINES * _TREND_YEARS / line_count)
    level = _weighted_mean(residual) * line_count / (
        line_count + _PRIOR_LINES
    ) - slope * _weighted_mean(year_offset)
    keyed = binned.withColumn("key", explode(array(*map(_feature_key, combinations))))
    coefficients = keyed.groupBy("key").agg(level.alias("level"), slope.alias("slope"))
    return Effects(combinations, staged(coefficients))


def _feature_key(traits: Features) -> Column:
    """Hash the feature names and values into a single null-safe join key."""
    return xxhash64(*(part for name in traits for part in (lit(name), col(name))))


def _weighted_mean(value: Column) -> Column:
    return F.sum(col("lines") * value) / F.sum("lines")
