"""Single-pass approximate profiling of the ledger using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    percentile_approx,
    when,
)

from quaybook.functions.text import null_if_missing
from quaybook.operators.ledger import sales_lines
from quaybook.sources.tables import read_ledger, read_table

TEXT_COLUMNS = (
    "dokumenttype",
    "landingsdato",
    "rundvekt",
    "forstehandsverdi",
    "species_code",
    "gear",
    "grade",
    "remark",
)

# These sketch sizes give about 1% standard error for distinct counts, at most 0.2% of the row
# count as frequency error, and at most 0.1% rank error for quantiles.
_DISTINCT_LOG_BUCKETS = 13
_FREQUENT_ITEMS = 1_500
_QUANTILE_ACCURACY = 1_000


def profile_columns(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Profile missing count, max length, and approximate cardinality and mode per ``by`` group."""
    text_cols = [null_if_missing(col(name)).alias(name) for name in columns]
    top_k_expr = (
        f"approx_top_k(text, 1, {_FREQUENT_ITEMS}) FILTER (WHERE text IS NOT NULL)"
    )
    sketches = (
        df.unpivot(by, text_cols, "column_name", "text")
        .groupBy(by, "column_name")
        .agg(
            count("*").alias("rows"),
            count_if(col("text").isNull()).alias("missing_cells"),
            F.max(length("text")).alias("max_length"),
            hll_sketch_agg("text", _DISTINCT_LOG_BUCKETS).alias("variety"),
            get(expr(top_k_expr), 0).alias("top"),
            F.min("text").alias("any_text"),
        )
    )
    # Top-k is empty when no frequency exceeds its error bound; any value then approximates the mode.
    fallback_count = when(col("any_text").isNotNull(), 1)
    return sketches.select(
        by,
        "column_name",
        "rows",
        "missing_cells",
        "max_length",
        hll_sketch_estimate("variety").alias("distinct_values"),
        coalesce("top.item", "any_text").alias("top_value"),
        coalesce("top.count", fallback_count).alias("top_count"),
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ledger's raw text columns for each extract."""
    raw_ledger = read_table(spark, data_dir, "landing_lines")
    return profile_columns(raw_ledger, TEXT_COLUMNS, by="extract_year")


def estimate_weight_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive line weights per species and year."""
    weight = col("weight").cast("double")
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(weight, list(levels.values()), _QUANTILE_ACCURACY)
    return (
        lines.filter(col("weight") > 0)
        .groupBy("species_code", "year")
        .agg(
            count("*").alias("rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(levels)),
            F.max(weight).alias("max_weight"),
        )
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weight quantiles to use as plausibility thresholds for ledger lines."""
    return estimate_weight_quantiles(sales_lines(read_ledger(spark, data_dir)))
