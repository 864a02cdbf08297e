"""Audits of standalone delimited files: dialects, column types, errors and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    md5,
    sequence,
    size,
    to_json,
    transform,
    unhex,
    when,
)

from quaybook.functions.faults import fault_name
from quaybook.functions.fields import field_at, separator_name
from quaybook.functions.fingerprints import multiset_fingerprint
from quaybook.functions.inference import inferred_type
from quaybook.functions.text import null_if_missing
from quaybook.operators.joins import find_duplicates
from quaybook.sources import unpack
from quaybook.sources.deliveries import Deliveries, load_deliveries
from quaybook.sources.exports import (
    parse_crosstab_files,
    filter_crosstab_files,
    read_export_blocks,
    sniff_separators,
)
from quaybook.sources.records import (
    explode_records_with_faults,
    explode_cells,
    explode_records,
    has_extra_fields,
)
from quaybook.sources.tables import read_table


def dialect_profiles(files: Deliveries) -> DataFrame:
    """Return each file's encoding, separator and counts of records with missing or extra fields."""
    has_missing_fields = col("record_no").isNotNull() & (size("fields") < col("width"))
    return (
        explode_records(read_export_blocks(load_deliveries(files, "file_id")))
        .groupBy(
            "file_id", "encoding", "separator", col("width").alias("header_fields")
        )
        .agg(
            count("record_no").alias("records"),
            count_if(has_missing_fields).alias("short_records"),
            count_if(has_extra_fields()).alias("surplus_records"),
        )
        .withColumn("separator", separator_name(col("separator")))
        .fillna({"header_fields": 0})
    )


def file_dialect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the CSV dialect of every delivered export."""
    return dialect_profiles(read_table(spark, data_dir, "export_files"))


def separator_sniffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each export's most consistent separator, even if its header suggests another."""
    files = load_deliveries(read_table(spark, data_dir, "export_files"), "file_id")
    separators = sniff_separators(read_export_blocks(files))
    return separators.withColumn("separator", separator_name(col("separator")))


def infer_column_types(files: Deliveries) -> DataFrame:
    """Infer a type that fits all values in each column, skipping files that fail to parse."""
    records = explode_records_with_faults(
        read_export_blocks(load_deliveries(files, "file_id"))
    )
    return (
        explode_cells(records, "file_id", "fault_rank")
        .groupBy("file_id", "column_no", "header")
        .agg(
            (count("record_no") - count("cell")).alias("missing_cells"),
            inferred_type(col("cell")).alias("inferred_type"),
            F.min("fault_rank").alias("fault_rank"),
        )
        .filter(col("fault_rank").isNull())
        .drop("fault_rank")
    )


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every delivered export."""
    return infer_column_types(read_table(spark, data_dir, "export_files"))


def validate_crosstab_files(files: Deliveries) -> DataFrame:
    """Return each crosstab's label column, year column count, retained cell count and any fault."""
    layout_cols = (
        col("label_no").alias("label_column_no"),
        coalesce(array_size("years"), lit(0)).alias("year_columns"),
    )
    min_fault_rank = F.min("fault_rank")
    return (
        parse_crosstab_files(filter_crosstab_files(files))
        .groupBy("file_id", "origin", *layout_cols)
        .agg(
            when(min_fault_rank.isNull(), count_if("is_kept")).alias("kept_cells"),
            fault_name(min_fault_rank).alias("fault"),
        )
    )


def crosstab_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered crosstab file to explain failures and empty results."""
    return validate_crosstab_files(read_table(spark, data_dir, "export_files"))


def equal_files(files: Deliveries) -> DataFrame:
    """Find files whose parsed content duplicates an earlier file, regardless of CSV dialect."""
    digest_unpacker = unpack.with_digest(unpack.export_blocks)
    blocks = read_export_blocks(
        load_deliveries(files, "file_id"), unpacker=digest_unpacker
    )
    blocks = blocks.withColumn("layout", unhex(md5(to_json("header"))))
    cells = transform(
        sequence(lit(1), col("width")),
        lambda pos: coalesce(null_if_missing(field_at(col("fields"), pos)), lit("")),
    )
    fingerprints = (
        explode_records(blocks)
        .filter(col("record_no").isNotNull())
        .withColumn("cells", cells)
        .groupBy("file_id", "delivered_at", "digest", "layout")
        .agg(
            multiset_fingerprint(col("record_no"), col("cells")).alias("content"),
            bool_or(has_extra_fields()).alias("has_surplus"),
        )
        .filter(~col("has_surplus"))
    )
    duplicates = find_duplicates(
        fingerprints, ["layout", "content"], ["delivered_at", "file_id"], "digest"
    )
    return duplicates.select(
        "file_id",
        col("original.file_id").alias("original_id"),
        (col("digest") == col("original.digest")).alias("same_bytes"),
    )


def equal_content_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered exports that duplicate an earlier export."""
    return equal_files(read_table(spark, data_dir, "export_files"))
