"""Audits that select sales lines for manual review: price outliers and a random sample."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    try_add,
    try_multiply,
    when,
    xxhash64,
)

from quaybook.functions.numbers import ratio
from quaybook.operators.groups import top_per_key
from quaybook.operators.joins import join_lookup
from quaybook.operators.ledger import LINE_KEY, current_sales_lines, is_priced
from quaybook.operators.medians import exact_medians
from quaybook.operators.monthly import PERIOD
from quaybook.sinks.scratch import staged
from quaybook.sources.tables import read_ledger


def find_price_outliers(
    ledger: DataFrame, factor: float = 4, min_group_size: int = 5
) -> DataFrame:
    """Find current sales lines priced over ``factor`` times above or below the species-year median.

    A price exactly on a threshold is not flagged, regardless of floating-point rounding.
    """
    group_keys = ["species_code", "year"]
    amounts = struct("weight", "value")
    price = ratio(col("value"), col("weight")).alias("unit_price")
    prices = staged(
        current_sales_lines(ledger, "species_code")
        .filter(is_priced() & col("species_code").isNotNull())
        .select(*LINE_KEY, *group_keys, price, "weight", "value")
    )
    medians = exact_medians(prices, group_keys, "unit_price", details=amounts)
    medians = medians.filter(col("count") >= min_group_size)
    multiplier = Fraction(str(factor))
    direction = when(_compare_price_to_median(amounts, multiplier) > 0, "high")
    direction = direction.when(
        _compare_price_to_median(amounts, 1 / multiplier) < 0, "low"
    ).alias("direction")
    return (
        join_lookup(prices, medians, group_keys)
        .select(
            *LINE_KEY,
            *group_keys,
            "unit_price",
            col("median").alias("median_price"),
            direction,
        )
        .filter(col("direction").isNotNull())
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ledger lines whose price suggests a misplaced decimal separator or wrong unit."""
    return find_price_outliers(read_ledger(spark, data_dir))


def sample_lines_by_month(
    ledger: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` current sales lines from each landing month.

    The lines with the smallest key hashes are selected, so the sample is deterministic for a given
    ``seed``, regardless of row order, partitioning or task retries.
    """
    weight = col("weight").cast("double").alias("rundvekt_tonn")
    lines = staged(current_sales_lines(ledger).select(*PERIOD, *LINE_KEY, weight))
    key_hash = xxhash64(lit(seed), *LINE_KEY)
    sampled = top_per_key(lines, PERIOD, [key_hash, *LINE_KEY], sample_size, "draw_no")
    monthly_counts = lines.groupBy(*PERIOD).agg(count("*").alias("month_lines"))
    return sampled.join(monthly_counts, list(PERIOD)).select(
        *PERIOD, "draw_no", "month_lines", *LINE_KEY, "rundvekt_tonn"
    )


def audit_sample_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25 ledger lines per month to check against the original notes."""
    return sample_lines_by_month(read_ledger(spark, data_dir))


def _compare_price_to_median(line: Column, multiplier: Fraction) -> Column:
    """Return a number with the same sign as ``unit_price - multiplier * median``.

    Uses doubles unless the two sides are nearly equal. In that case, the amounts of the line and
    the group's median lines are scaled to integer millionths and cross-multiplied exactly.
    Overflow beyond 38 digits is treated as a tie.
    """

    def multiply_exact(constant: int, *amounts: Column) -> Column:
        scaled = [(amount * 1_000_000).cast("decimal(38,0)") for amount in amounts]
        return reduce(try_multiply, scaled, lit(constant))

    lower, upper = col("lower"), col("upper")
    price = multiply_exact(
        2 * multiplier.denominator, line["value"], lower["weight"], upper["weight"]
    )
    threshold = try_add(
        multiply_exact(
            multiplier.numerator, line["weight"], lower["value"], upper["weight"]
        ),
        multiply_exact(
            multiplier.numerator, line["weight"], upper["value"], lower["weight"]
        ),
    )
    rel_diff = col("unit_price") / col("median") / float(multiplier) - 1
    return when(F.abs(rel_diff) > 1e-14, rel_diff).otherwise(
        coalesce(price - threshold, lit(0))
    )
