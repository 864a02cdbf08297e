"""Point-in-time views of the ledger: line version history and monthly vintages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lead,
    least,
    lit,
    month,
    sequence,
    when,
    year,
)

from quaybook.functions.dates import month_index
from quaybook.functions.numbers import sum_where
from quaybook.operators.groups import first_per_key, last_per_key
from quaybook.operators.ledger import (
    LINE_KEY,
    ROLE_COLUMNS,
    VERSION_ORDER,
    VERSIONS_PER_TASK,
    parse_amounts,
    sales_lines,
)
from quaybook.operators.monthly import PERIOD
from quaybook.operators.ordered import aggregate_preceding
from quaybook.sinks.files import write_parquet
from quaybook.sinks.scratch import create_scratch_folder
from quaybook.sources.tables import read_ledger


def line_history(
    ledger: DataFrame, versions_per_task: int = VERSIONS_PER_TASK
) -> DataFrame:
    """Return every version that took effect, with its validity interval (SCD Type 2).

    A version is valid from its first arrival until the earliest arrival of a higher version. If a
    higher version arrives earlier or at the same time, the lower one never takes effect.
    """
    version = col("version_no")
    versions_df = ledger.select(*LINE_KEY, *VERSION_ORDER, "weight_text", "value_text")
    first_arrivals_df = first_per_key(
        versions_df, [*LINE_KEY, "version_no"], ["received_at"]
    )
    # Parquet statistics answer this check without a scan, and it saves a pass on a typical ledger.
    versions_fit_one_task = ledger.filter(
        ~version.between(0, versions_per_task)
    ).isEmpty()
    intervals_df = aggregate_preceding(
        first_arrivals_df,
        "valid_to",
        F.min,
        col("received_at"),
        keys=LINE_KEY,
        order=[version.desc()],
        band=None if versions_fit_one_task else -floor(version / versions_per_task),
    )
    took_effect = col("valid_to").isNull() | (col("received_at") < col("valid_to"))
    return parse_amounts(intervals_df.filter(took_effect)).select(
        *LINE_KEY,
        "version_no",
        col("received_at").alias("valid_from"),
        "valid_to",
        col("weight").cast("double").alias("rundvekt_tonn"),
        col("value").cast("double").alias("forstehandsverdi_nok"),
    )


def store_line_history(ledger: DataFrame, output: str) -> DataFrame:
    """Write the ``line_history`` to ``<output>/line_history``."""
    return write_parquet(line_history(ledger), f"{output}/line_history")


def ledger_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every ledger line."""
    return store_line_history(
        read_ledger(spark, data_dir), create_scratch_folder(spark)
    )


def compute_vintages(ledger: DataFrame, max_age: int = 12) -> DataFrame:
    """Compute each landing month's weight and line count as of ``age`` months after month end.

    To avoid replaying the ledger for each age, every row that is current at some month end is
    assigned the range of ages for which it is current. Only the per-range sums are exploded by age.
    """
    received_at = col("received_at")
    versions_df = ledger.select(
        *LINE_KEY,
        *VERSION_ORDER,
        *ROLE_COLUMNS,
        month_index(year(received_at), month(received_at)).alias("known_from"),
    )
    # Only one row per line and arrival month remains, so the number of months bounds this window.
    arrival_window = Window.partitionBy(*LINE_KEY).orderBy("known_from")
    effective_df = (
        last_per_key(versions_df, [*LINE_KEY, "known_from"], VERSION_ORDER)
        .withColumn("highest", F.max("version_no").over(arrival_window))
        .filter(col("version_no") == col("highest"))
        .withColumn("known_until", lead("known_from").over(arrival_window))
    )
    landing_month = month_index(col("year"), col("month"))
    age_ranges_df = (
        sales_lines(effective_df)
        .groupBy(
            *PERIOD,
            (col("known_from") - landing_month).alias("first_age"),
            least(col("known_until") - landing_month - 1, lit(max_age)).alias(
                "last_age"
            ),
        )
        .agg(F.sum("weight").alias("weight"), count("*").alias("rows"))
    )
    all_months_df = sales_lines(ledger).select(*PERIOD).distinct()
    in_age_range = col("age").between(col("first_age"), col("last_age"))
    return (
        age_ranges_df.unionByName(all_months_df, allowMissingColumns=True)
        .withColumn("age", explode(sequence(lit(0), lit(max_age))))
        .groupBy(*PERIOD, "age")
        .agg(
            sum_where(in_age_range, col("weight"))
            .cast("double")
            .alias("rundvekt_tonn"),
            F.sum(when(in_age_range, col("rows")).otherwise(0)).alias("rows"),
        )
    )


def monthly_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger month's totals as revised over the following 12 months."""
    return compute_vintages(read_ledger(spark, data_dir))
