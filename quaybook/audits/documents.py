"""Audits of duplicate documents, replacement chains and landing note settlement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_date, when

from quaybook.functions.fingerprints import multiset_fingerprint
from quaybook.operators.chains import find_roots
from quaybook.operators.joins import find_duplicates, join_lookup, split_hot_keys
from quaybook.operators.ledger import (
    current_rows,
    current_sales_lines,
    is_document_type,
    parse_rows,
)
from quaybook.operators.monthly import PERIOD
from quaybook.sources.tables import read_ledger
from quaybook.vocabulary import LANDING_NOTE_CODE

_MATCH_KEY_COLUMNS = ("vessel_id", "receiver_id", "species_code")


def get_document_lines(ledger: DataFrame) -> DataFrame:
    """Return the current sales lines with the columns used to compare documents.

    One shuffle by document covers both version selection and later per-document aggregation. Only
    skewed documents too large for one task are shuffled by line, after map-side aggregation.
    """

    def select_lines(df: DataFrame) -> DataFrame:
        return current_sales_lines(df, *_MATCH_KEY_COLUMNS, "replaces_id").select(
            "document_id",
            "replaces_id",
            *_MATCH_KEY_COLUMNS,
            "landed_at",
            *PERIOD,
            "weight",
            "value"
        )

    regular_rows, skewed_rows = split_hot_keys(ledger, ["document_id"])
    return select_lines(regular_rows.repartition("document_id")).union(
        select_lines(skewed_rows)
    )


def find_duplicate_documents(lines: DataFrame) -> DataFrame:
    """Find documents whose ``get_document_lines`` rows exactly match a lower-numbered document's.

    Dates and amounts are compared by value, and line numbers are ignored. Lines that explicitly
    replace another document are excluded.
    """
    compare_cols = [
        *map(col, (*_MATCH_KEY_COLUMNS, "weight", "value")),
        to_date("landed_at"),
    ]
    documents = (
        lines.filter(col("replaces_id").isNull())
        .groupBy("document_id")
        .agg(
            multiset_fingerprint(*compare_cols).alias("content"),
            count("*").alias("line_count"),
            F.sum("weight").cast("double").alias("rundvekt_tonn"),
        )
    )
    return find_duplicates(documents, ["content"], ["document_id"]).select(
        "document_id",
        col("original.document_id").alias("original_id"),
        "line_count",
        "rundvekt_tonn",
    )


def double_reported_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales notes duplicated in the ledger under a new document ID."""
    return find_duplicate_documents(get_document_lines(read_ledger(spark, data_dir)))


def resolve_replacement_chains(ledger: DataFrame) -> DataFrame:
    """Resolve each replacement document to its original and flag whether it is in force.

    For each original, the deepest replacement is in force, with ties broken by highest document
    ID. ``status`` is ``dangling`` if the original is missing from the ledger and ``loop`` if the
    chain contains a cycle.
    """
    edges = (
        ledger.filter(col("replaces_id").isNotNull())
        .groupBy(col("document_id").alias("node"))
        .agg(F.min("replaces_id").alias("parent"))
    )
    node_roots = find_roots(edges)
    documents = ledger.select(col("document_id").alias("root")).distinct()
    originals = (
        node_roots.dropna()
        .groupBy("root")
        .agg(F.max(struct("depth", "node"))["node"].alias("last_node"))
        .join(documents.withColumn("status", lit("ok")), "root", "left")
        .fillna("dangling")
    )
    return join_lookup(node_roots, originals, ["root"], "left").select(
        col("node").alias("document_id"),
        col("root").alias("original_id"),
        col("depth").cast("int"),
        coalesce("status", lit("loop")).alias("status"),
        col("node").eqNullSafe(col("last_node")).alias("in_force"),
    )


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every replacement document in the ledger back to its original."""
    return resolve_replacement_chains(read_ledger(spark, data_dir))


def reconcile_landing_notes(ledger: DataFrame) -> DataFrame:
    """Compare noted and sold weight per vessel, receiver, day and species with a landing note."""
    rows = parse_rows(
        current_rows(ledger, *_MATCH_KEY_COLUMNS).dropna(subset=_MATCH_KEY_COLUMNS)
    )
    noted, sold = col("noted"), col("sold")
    daily_totals = (
        rows.filter(col("landed_at").isNotNull())
        .withColumn("landing_day", to_date("landed_at"))
        .groupBy("vessel_id", "receiver_id", "landing_day", "species_code")
        .agg(
            F.sum(when(is_document_type(LANDING_NOTE_CODE), col("weight"))).alias(
                "noted"
            ),
            F.sum(when(col("is_sale"), col("weight"))).alias("sold"),
        )
        .filter(noted.isNotNull())
    )
    status = (
        when(sold.isNull(), "unsold").when(sold == noted, "equal").otherwise("differs")
    )
    return daily_totals.withColumns(
        {
            "noted_weight": noted.cast("double"),
            "sold_weight": sold.cast("double"),
            "status": status,
        }
    ).drop("noted", "sold")


def landing_note_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger's landing note weights against its sales notes."""
    return reconcile_landing_notes(read_ledger(spark, data_dir))
