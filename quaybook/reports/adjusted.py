"""Monthly tables adjusted for audit findings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    regexp_replace,
    when,
)

from quaybook.audits.documents import (
    get_document_lines,
    find_duplicate_documents,
    resolve_replacement_chains,
)
from quaybook.audits.notation import infer_date_orders
from quaybook.concurrency import run_concurrently
from quaybook.functions.numbers import sum_where
from quaybook.functions.text import strip
from quaybook.operators.joins import join_lookup
from quaybook.operators.ledger import sales_lines
from quaybook.operators.monthly import PERIOD, line_totals, published_totals
from quaybook.sinks.scratch import staged
from quaybook.sources.tables import read_ledger


def aggregate_net_months(ledger: DataFrame) -> DataFrame:
    """Aggregate deduplicated sales by month and report the excluded weight.

    Includes current sales lines, except those from superseded documents (``replaced_weight``) and
    from duplicates of an earlier document (``doubled_weight``). Documents in a replacement cycle
    are all retained, since the latest one cannot be determined.
    """
    lines, chains = run_concurrently(
        lambda: staged(get_document_lines(ledger)),
        lambda: resolve_replacement_chains(ledger),
    )
    superseded_id = when(col("in_force"), col("original_id")).otherwise(
        col("document_id")
    )
    replaced_df = chains.filter(col("status") != "loop").select(
        superseded_id.alias("document_id"), lit("replaced").alias("finding")
    )
    duplicates_df = find_duplicate_documents(lines).select(
        "document_id", lit("doubled")
    )
    findings = collect_set("finding").alias("findings")
    findings_df = replaced_df.union(duplicates_df).groupBy("document_id").agg(findings)
    line_status = (
        when(array_contains("findings", "replaced"), "replaced")
        .when(
            array_contains("findings", "doubled") & col("replaces_id").isNull(),
            "doubled",
        )
        .otherwise("counted")
    )
    weight = col("weight")
    is_counted = col("fate") == "counted"
    deductions = {
        f"{status}_weight": sum_where(col("fate") == status, weight).cast("double")
        for status in ("replaced", "doubled")
    }
    return (
        join_lookup(lines, findings_df, ["document_id"], "left")
        .withColumn("fate", line_status)
        .groupBy(*PERIOD)
        .agg(
            sum_where(is_counted, weight).alias("weight"),
            sum_where(is_counted, col("value")).alias("value"),
            count_if(is_counted).alias("rows"),
            *(total.alias(name) for name, total in deductions.items()),
        )
        .select(*PERIOD, *published_totals(), *deductions)
    )


def net_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly table excluding duplicate lines and superseded or duplicate documents."""
    return aggregate_net_months(read_ledger(spark, data_dir))


def aggregate_redated_months(ledger: DataFrame) -> DataFrame:
    """Aggregate sales by month, parsing dotted dates month-first for receivers that use that order.

    This recovers lines whose dates are invalid when parsed day-first and assigns the others to the
    correct month. ``redated_rows`` counts the lines whose day and month were swapped.
    """
    month_first_df = infer_date_orders(ledger).filter(col("verdict") == "month_first")
    raw_date = strip(col("date_text"))
    swapped_date = regexp_replace(raw_date, r"^(\d\d?)\.(\d\d?)\.", "$2.$1.")
    corrected_date = when(
        col("verdict").isNotNull() & (swapped_date != raw_date), swapped_date
    )
    return (
        join_lookup(
            ledger,
            month_first_df.select("receiver_id", "verdict"),
            ["receiver_id"],
            "left",
        )
        .withColumn("redated", corrected_date)
        .withColumn("date_text", coalesce("redated", "date_text"))
        .transform(sales_lines)
        .groupBy(*PERIOD)
        .agg(*line_totals(), count("redated").alias("redated_rows"))
        .select(*PERIOD, *published_totals(), "redated_rows")
    )


def redated_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's monthly table using each receiver's inferred day/month order."""
    return aggregate_redated_months(read_ledger(spark, data_dir))
