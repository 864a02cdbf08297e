"""Audits of ledger row outcomes, referential integrity and overcounting in the monthly table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from quaybook.functions.numbers import document_code, sum_where
from quaybook.functions.text import is_missing
from quaybook.operators.columns import with_pinned_column
from quaybook.operators.joins import join_lookup, split_hot_keys
from quaybook.operators.ledger import (
    LINE_KEY,
    ROLE_COLUMNS,
    VERSION_ORDER,
    VERSIONS_PER_TASK,
    parse_rows,
)
from quaybook.operators.monthly import PERIOD
from quaybook.sources.tables import read_ledger, read_table
from quaybook.vocabulary import SALES_NOTE_CODE


def count_row_outcomes(ledger: DataFrame) -> DataFrame:
    """Count kept and dropped rows by extract and reason, plus missing amounts defaulted to 0."""
    outcome = (
        when(col("code").isNull(), "bad_code")
        .when(col("code") != SALES_NOTE_CODE, "other_document")
        .when(col("landed_at").isNull(), "bad_date")
        .when(col("weight").isNull(), "bad_weight")
        .when(col("value").isNull(), "bad_value")
        .when(col("year") != col("extract_year"), "kept_other_year")
        .otherwise("kept")
    )
    rows = with_pinned_column(
        parse_rows(ledger), "code", document_code(col("code_text"))
    )
    return rows.groupBy("extract_year", outcome.alias("outcome")).agg(
        count("*").alias("rows"),
        count_distinct("document_id").alias("documents"),
        count_if(is_missing(col("weight_text"))).alias("missing_weights"),
        count_if(is_missing(col("value_text"))).alias("missing_values"),
    )


def ledger_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all ledger rows by extract and outcome."""
    return count_row_outcomes(read_ledger(spark, data_dir))


def find_unmatched_references(
    ledger: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Find ledger values missing from ``lookups``, a map of column name to single-column table.

    Only distinct values are compared, so frequent values cost no more to check than rare ones.
    """
    unmatched_dfs = [
        ledger.select(name)
        .dropna()
        .distinct()
        .join(lookup.toDF(name).distinct(), name, "left_anti")
        .select(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("unknown_value"),
        )
        for name, lookup in lookups.items()
    ]
    keys = ["column_name", "unknown_value"]
    string_cols = [col(name).cast("string").alias(name) for name in lookups]
    references = ledger.unpivot(["document_id", *ROLE_COLUMNS], string_cols, *keys)
    affected = join_lookup(
        references, reduce(DataFrame.union, unmatched_dfs), keys, "left_semi"
    )
    return (
        parse_rows(affected)
        .groupBy(*keys)
        .agg(
            count("*").alias("rows"),
            count_distinct("document_id").alias("documents"),
            sum_where(col("is_sale"), col("weight"))
            .cast("double")
            .alias("rundvekt_tonn"),
        )
    )


def ledger_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity for vessels, receivers, species and replaced documents."""
    ledger = read_ledger(spark, data_dir)
    lookups = {
        "vessel_id": read_table(spark, data_dir, "vessel_register").select("vessel_id"),
        "receiver_id": read_table(spark, data_dir, "receivers").select("receiver_id"),
        "species_code": read_table(spark, data_dir, "species").select("species_code"),
        "replaces_id": ledger.select("document_id"),
    }
    return find_unmatched_references(ledger, lookups)


def compute_overcounts(
    ledger: DataFrame, versions_per_task: int = VERSIONS_PER_TASK
) -> DataFrame:
    """Break down each month's sales lines into current rows, duplicates and outdated versions.

    Duplicates are aggregated before a line's versions are compared, and both steps share one
    shuffle by document. Only skewed documents too large for one task are aggregated map-side and
    shuffled by line. If such a line has many versions, they are compared in range buckets and the
    maximum version comes from a lookup join.
    """
    version = col("version_no")
    row_count = col("rows")
    weight = col("weight")
    period_cols = {name: when(col("is_sale"), col(name)) for name in PERIOD}
    bucket = greatest(floor(version / versions_per_task), lit(0))
    regular_rows, skewed_rows = split_hot_keys(ledger, ["document_id"])
    max_versions = (
        skewed_rows.filter(version >= versions_per_task)
        .groupBy(*LINE_KEY)
        .agg(F.max(version).alias("highest"))
    )
    parsed_skewed = (
        parse_rows(join_lookup(skewed_rows, max_versions, LINE_KEY, "left"))
        .withColumns(period_cols)
        .withColumn("band", bucket)
    )
    # Null keys never match the lookup, so keep their buckets separate regardless of document size.
    has_null_key = col("document_id").isNull() | col("line_no").isNull()
    parsed_regular = (
        parse_rows(regular_rows)
        .withColumns(period_cols)
        .repartition("document_id")
        .withColumns(
            {"highest": lit(None).cast("int"), "band": when(has_null_key, bucket)}
        )
    )
    version_totals = _aggregate_line_versions(parsed_regular).union(
        _aggregate_line_versions(parsed_skewed)
    )
    is_outdated = version < coalesce("highest", "newest.version_no")
    is_current = ~is_outdated & (col("received_at") == col("newest.received_at"))
    current_count = count_if(is_current)
    current_weight = sum_where(is_current, col("last_weight"))
    metrics = {
        "current_rows": current_count,
        "repeat_rows": F.sum(when(is_outdated, 0).otherwise(row_count)) - current_count,
        "outdated_rows": F.sum(when(is_outdated, row_count).otherwise(0)),
        "current_weight": current_weight.cast("double"),
        "repeat_weight": (sum_where(~is_outdated, weight) - current_weight).cast(
            "double"
        ),
        "outdated_weight": sum_where(is_outdated, weight).cast("double"),
    }
    return (
        version_totals.filter(col("month").isNotNull())
        .groupBy(*PERIOD)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


def monthly_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicates and outdated versions inflate the ledger's monthly rollup."""
    return compute_overcounts(read_ledger(spark, data_dir))


def _aggregate_line_versions(df: DataFrame) -> DataFrame:
    """Sum each line version by month; ``newest`` holds its bucket's latest version and arrival."""
    arrival = struct("received_at", col("weight").alias("last_weight"))
    latest_version = F.max(struct(*VERSION_ORDER)).over(
        Window.partitionBy(*LINE_KEY, "band")
    )
    # Structs force sort-based aggregation; putting the window keys first lets both share one sort.
    return (
        df.groupBy(*LINE_KEY, "band", "version_no", *PERIOD)
        .agg(
            F.max("highest").alias("highest"),
            count("*").alias("rows"),
            F.sum("weight").alias("weight"),
            max_by(arrival, "received_at").alias("last"),
        )
        .select("*", "last.*")
        .withColumn("newest", latest_version)
    )
