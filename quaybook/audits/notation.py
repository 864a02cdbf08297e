"""Audits of number and date formats and how they are parsed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_date,
    regexp_extract,
    split,
    when,
)

from quaybook.functions.dates import (
    utc_ntz_to_timestamp,
    parse_timestamp_utc,
    year_and_month,
)
from quaybook.functions.numbers import strict_number, tolerant_number
from quaybook.functions.text import strip
from quaybook.operators.columns import with_pinned_column
from quaybook.operators.crosstab import unpivot_years
from quaybook.sources.tables import read_ledger, read_sheets


def profile_number_parsing(ledger: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return each distinct amount string with its count and strict and tolerant parsed values."""
    amounts = [col("weight_text").alias("weight"), col("value_text").alias("value")]
    raw_amounts = ledger.unpivot([], amounts, "source", "raw_text").union(
        unpivot_years(sheets).select(lit("crosstab"), "cell")
    )
    text = col("raw_text")
    return (
        raw_amounts.groupBy("source", "raw_text")
        .agg(count("*").alias("occurrences"))
        .withColumn("strict_value", strict_number(text).cast("double"))
        .withColumn("tolerant_value", tolerant_number(text).cast("double"))
    )


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parsed values of all amounts in the ledger and the stored sheets."""
    return profile_number_parsing(
        read_ledger(spark, data_dir), read_sheets(spark, data_dir)
    )


def profile_date_parsing(ledger: DataFrame) -> DataFrame:
    """Return each distinct date string with its count and parsed UTC timestamp."""
    return (
        ledger.groupBy(col("date_text").alias("landingsdato"))
        .agg(count("*").alias("occurrences"))
        .withColumn("landed_at", parse_timestamp_utc(col("landingsdato")))
        .withColumns(year_and_month(col("landed_at")))
        .withColumn("landed_at", utc_ntz_to_timestamp(col("landed_at")))
    )


def parse_landing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parsed values of all landing dates in the ledger."""
    return profile_date_parsing(read_ledger(spark, data_dir))


def infer_date_orders(ledger: DataFrame) -> DataFrame:
    """Infer whether each receiver's dot-separated dates are day-first or month-first.

    Only dates valid in exactly one order count as evidence. For a month-first receiver, those rows
    are dropped from the monthly table and ``ambiguous`` rows are silently assigned the wrong date.
    """
    dotted_date = regexp_extract(
        strip(col("date_text")), r"^(\d\d?\.\d\d?\.\d{4})(?: |\z)", 1
    )
    first, second, year = (col("parts")[i] for i in range(3))
    dates = (
        with_pinned_column(ledger, "dotted", dotted_date)
        .filter(col("dotted") != "")
        .withColumn("parts", split("dotted", r"\.").cast("array<int>"))
        .withColumn("day_first", _is_valid_date(year, month=second, day=first))
        .withColumn("month_first", _is_valid_date(year, month=first, day=second))
    )
    day_first = col("day_first")
    month_first = col("month_first")
    format_counts = dates.groupBy("receiver_id").agg(
        count("*").alias("dotted_rows"),
        count_if(day_first & ~month_first).alias("day_first_only"),
        count_if(month_first & ~day_first).alias("month_first_only"),
        count_if(day_first & month_first & (first != second)).alias("ambiguous"),
    )
    margin = col("day_first_only") - col("month_first_only")
    date_order = (
        when(margin > 0, "day_first")
        .when(margin < 0, "month_first")
        .otherwise("unknown")
    )
    return format_counts.withColumn("verdict", date_order)


def date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred date order for every receiver in the ledger."""
    return infer_date_orders(read_ledger(spark, data_dir))


def _is_valid_date(year: Column, month: Column, day: Column) -> Column:
    last_day = F.day(F.last_day(make_date(year, month, lit(1))))
    return when((year > 0) & month.between(1, 12), day.between(1, last_day)).otherwise(
        False
    )
