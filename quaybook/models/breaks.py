"""Detect persistent level shifts and gaps in each receiver's monthly time series.

All windows run over one receiver's monthly totals, so the number of months bounds partition size.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    exp,
    greatest,
    inline,
    lag,
    least,
    lit,
    log,
    median,
    percentile,
    row_number,
    signum,
    sqrt,
    struct,
    when,
)

from quaybook.functions.dates import month_index, year_and_month
from quaybook.functions.numbers import ratio, strict_number
from quaybook.models.gaps import SERIES_KEY, detect_coverage_changes
from quaybook.operators.crosstab import get_latest_figures
from quaybook.operators.ledger import current_sales_lines
from quaybook.operators.monthly import PERIOD
from quaybook.operators.windows import repartition_for_windows
from quaybook.sinks.scratch import staged
from quaybook.sources.tables import read_ledger, read_sheets, read_table

KILOGRAMS_PER_TONNE = 1000

_RATIO_SOURCE = "crosstab_per_ledger"

# Median absolute difference between two normal samples, in standard deviations.
_MEDIAN_ABS_DIFF_SCALE = 0.954
_MIN_NOISE = 0.05


def build_receiver_series(ledger: DataFrame, sheets: DataFrame) -> DataFrame:
    """Aggregate monthly ``weight`` and record count (``parts``) per receiver and ``source``.

    The sources are ``ledger``, ``crosstab`` and their ratio. Seasonality and random variation
    cancel in the ratio, so it reveals reporting changes even when landings are noisy. Every
    receiver in a source also gets a row with a null month, so none is missing from the output.
    """
    keys = ["receiver_id", *PERIOD]
    lines = current_sales_lines(ledger, "receiver_id").filter(
        col("receiver_id").isNotNull()
    )
    figures = get_latest_figures(sheets).filter(col("figure") != 0)
    ledger_aggs, crosstab_aggs = (
        (F.sum(name), count(name)) for name in ("weight", "figure")
    )
    sources = {
        "ledger": ledger_aggs,
        "crosstab": crosstab_aggs,
        _RATIO_SOURCE: map(ratio, crosstab_aggs, ledger_aggs),
    }
    series = [
        struct(
            lit(source).alias("source"),
            weight.cast("double").alias("weight"),
            record_count.cast("double").alias("parts"),
        )
        for source, (weight, record_count) in sources.items()
    ]
    receivers = ledger.select("receiver_id", lit("ledger").alias("source"))
    receivers = (
        receivers.union(sheets.select("receiver_id", lit("crosstab")))
        .dropna()
        .distinct()
    )
    return (
        lines.unionByName(figures, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(array(*series).alias("series"))
        .select(*keys, inline("series"))
        .unionByName(receivers, allowMissingColumns=True)
    )


def build_weighing_series(tickets: DataFrame) -> DataFrame:
    """Aggregate weigh tickets into the ``build_receiver_series`` format, with source ``scales``."""
    weighed_on = col("weighed_on")
    weight = when(weighed_on.isNotNull(), strict_number(col("rundvekt")))
    return (
        tickets.filter(col("receiver_id").isNotNull())
        .withColumns(
            {**year_and_month(weighed_on), "source": lit("scales"), "weight": weight}
        )
        .groupBy(*SERIES_KEY, *PERIOD)
        .agg(
            F.sum("weight").cast("double").alias("weight"),
            count("weight").alias("parts"),
        )
    )


def find_breaks(
    series: DataFrame, min_factor: float = 2, min_score: float = 5, min_months: int = 8
) -> DataFrame:
    """Find level shifts and reporting gaps in the output of ``build_receiver_series``.

    The 12 months starting at each month are compared with the previous 12; both windows need
    ``min_months`` with a weight. A break must change both mean and median by ``min_factor``, so a
    few outliers cannot trigger one. It must also reach ``min_score`` standard errors and be the
    largest shift within a year on either side.

    ``likely_cause`` is ``unit`` for a factor near 1000, ``activity`` if the receiver's other source
    shifts with it, ``coverage`` if the number of lines or figures does, and otherwise ``practice``.
    ``detect_coverage_changes`` adds breaks with cause ``stopped``, ``resumed`` or ``started``.

    Every series gets a ``status``: ``break`` (one row per break), ``none`` (one row with the
    highest-scoring candidate) or ``too_short`` (too few months for any comparison).
    """
    shift = col("shift")
    is_break = col("is_break")
    magnitude = struct(F.abs(shift), "index")
    robust_shift = least(F.abs(shift), col("median_shift") * signum(shift))
    break_condition = (
        (magnitude == F.max(magnitude).over(_month_range_window(-11, 11)))
        & (robust_shift >= math.log(min_factor))
        & (col("score") >= min_score)
    )
    series = staged(series)
    shifts = (
        _compute_year_on_year_shifts(series)
        .filter(least("months_before", "months_after") >= min_months)
        .withColumn("is_break", break_condition)
        .withColumn("likely_cause", when(is_break, _classify_break_cause()))
    )
    gaps = detect_coverage_changes(series.filter(col("source") != _RATIO_SOURCE))
    series_exists = (col("source") != _RATIO_SOURCE) & col("month").isNull() | col(
        "weight"
    ).isNotNull()
    all_series = (
        series.filter(series_exists)
        .select(*SERIES_KEY)
        .distinct()
        .withColumn("is_break", lit(False))
    )

    rank_window = _series_window().orderBy(is_break.desc(), desc("score"), *PERIOD)
    status = (
        when(is_break, "break")
        .when(col("score").isNull(), "too_short")
        .otherwise("none")
    )
    result_cols = [
        "level_before",
        "level_after",
        "factor",
        "score",
        "is_break",
        "likely_cause",
    ]
    return (
        shifts.unionByName(
            gaps.withColumn("is_break", lit(True)), allowMissingColumns=True
        )
        .unionByName(all_series, allowMissingColumns=True)
        .withColumn("place", row_number().over(rank_window))
        .filter(is_break | (col("place") == 1))
        .select(*SERIES_KEY, status.alias("status"), *PERIOD, *result_cols)
    )


def monthly_series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breaks in each receiver's ledger and crosstab series."""
    return find_breaks(
        build_receiver_series(
            read_ledger(spark, data_dir), read_sheets(spark, data_dir)
        )
    )


def weighing_series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breaks in each receiver's weigh ticket series."""
    return find_breaks(
        build_weighing_series(read_table(spark, data_dir, "weigh_tickets"))
    )


def _compute_year_on_year_shifts(series: DataFrame) -> DataFrame:
    """Compare seasonally adjusted log weights in the years before and after each month."""
    before_window = _month_range_window(-12, -1)
    after_window = _month_range_window(0, 11)

    def window_diff(statistic: Column) -> Column:
        return statistic.over(after_window) - statistic.over(before_window)

    log_weight = log("weight")
    level = col("level")
    month_window = _series_window().orderBy("month").rangeBetween(0, 0)
    seasonality = avg(log_weight).over(month_window) - avg(log_weight).over(
        _series_window()
    )
    noise = greatest(
        median("step").over(_series_window()) / _MEDIAN_ABS_DIFF_SCALE, lit(_MIN_NOISE)
    )
    std_error = col("noise") * sqrt(
        F.pow("months_before", -1) + F.pow("months_after", -1)
    )
    reported = series.filter(col("weight") > 0)
    return (
        repartition_for_windows(reported, reported.count(), "receiver_id")
        .withColumn("index", month_index(col("year"), col("month")))
        .withColumn("level", log_weight - seasonality)
        .withColumn(
            "step", F.abs(level - lag(level).over(_series_window().orderBy("index")))
        )
        .withColumns(
            {
                "noise": noise,
                "months_before": count("*").over(before_window),
                "months_after": count("*").over(after_window),
                "level_before": exp(avg(level).over(before_window)),
                "level_after": exp(avg(level).over(after_window)),
                "shift": window_diff(avg(level)),
                "median_shift": window_diff(percentile(level, 0.5)),
                "parts_shift": window_diff(avg(log("parts"))),
            }
        )
        .withColumns({"factor": exp("shift"), "score": F.abs("shift") / std_error})
    )


def _classify_break_cause() -> Column:
    shift = col("shift")
    is_measured = col("source") != _RATIO_SOURCE

    def matches_shift(other_shift: Column) -> Column:
        return other_shift * signum(shift) >= F.abs(shift) / 2

    total_shift = F.sum(when(is_measured, shift)).over(
        Window.partitionBy("receiver_id", "index")
    )
    return (
        when(F.abs(F.abs(shift) - math.log(KILOGRAMS_PER_TONNE)) <= math.log(3), "unit")
        .when(is_measured & matches_shift(total_shift - shift), "activity")
        .when(matches_shift(col("parts_shift")), "coverage")
        .otherwise("practice")
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY)


def _month_range_window(start: int, end: int) -> WindowSpec:
    return _series_window().orderBy("index").rangeBetween(start, end)
