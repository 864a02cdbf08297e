"""Audits of zipped extracts: validation errors, header drift and redelivery diffs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    lag,
    lit,
    nullif,
    size,
    struct,
    to_date,
    when,
)

from quaybook.functions.dates import year_and_month
from quaybook.functions.faults import fault_name
from quaybook.functions.headers import find_alias_position, find_header_aliases
from quaybook.functions.paths import folder_name
from quaybook.operators.joins import join_lookup, filter_by_ids
from quaybook.operators.monthly import PERIOD
from quaybook.operators.ordered import aggregate_preceding
from quaybook.sinks.scratch import staged
from quaybook.sources.archives import (
    list_archives,
    read_archive_headers,
    archive_records,
    get_latest_extracts,
)
from quaybook.sources.deliveries import Deliveries, get_latest_delivery_ids
from quaybook.sources.tables import read_table
from quaybook.vocabulary import LEDGER_ALIASES


def validate_archives(archives: Deliveries) -> DataFrame:
    """Return the selected ZIP member, record count and any fault for each delivered archive."""
    archives_df = list_archives(archives)
    validation_results = (
        archive_records(archives_df)
        .groupBy("archive_id", "extract_year", "member_name", "read_fault")
        .agg(
            count("record_no").alias("records"), F.min("fault_rank").alias("fault_rank")
        )
        # A mid-file read error is grouped separately from the preceding records, so re-aggregate.
        .groupBy("archive_id", "extract_year")
        .agg(
            F.max("member_name").alias("member_name"),
            when(count("read_fault") == 0, F.sum("records")).alias("records"),
            fault_name(F.min("fault_rank")).alias("fault"),
        )
    )
    latest = get_latest_delivery_ids(archives_df, "archive_id").withColumn(
        "is_current", lit(True)
    )
    return validation_results.join(latest, "archive_id", "left").select(
        "archive_id",
        "extract_year",
        col("is_current").isNotNull().alias("is_current"),
        when(~col("fault").eqNullSafe("not_zip"), col("member_name")).alias(
            "member_name"
        ),
        "records",
        "fault",
    )


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered archive is usable and, if not, why."""
    return validate_archives(read_table(spark, data_dir, "extract_archives"))


def resolve_column_aliases(archives: Deliveries) -> DataFrame:
    """Map each ledger role to its source column, returning four rows per readable archive."""
    header = col("header")

    def build_binding(role: str, aliases: tuple[str, ...]) -> Column:
        matches = find_header_aliases(header, aliases)
        fallback_status = "default" if role == "value" else "absent"
        return struct(
            lit(role).alias("role"),
            get(matches, 0).alias("header"),
            find_alias_position(header, aliases).alias("column_no"),
            size(matches).alias("aliases_present"),
            when(size(matches) > 0, "bound").otherwise(fallback_status).alias("status"),
        )

    bindings = [
        build_binding(role, aliases)
        for role, aliases in LEDGER_ALIASES._asdict().items()
    ]
    headers = read_archive_headers(list_archives(archives))
    return headers.select("archive_id", inline(array(*bindings)))


def ledger_alias_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source column for each ledger role in every delivered archive."""
    return resolve_column_aliases(read_table(spark, data_dir, "extract_archives"))


def detect_header_drift(archives: Deliveries) -> DataFrame:
    """Return the columns added, removed or moved since the folder's previous readable extract."""
    # Each folder has one current extract per year, so window partitions stay small.
    year_window = Window.partitionBy("folder").orderBy("extract_year")
    header_pairs = (
        read_archive_headers(get_latest_extracts(archives))
        .select(folder_name(col("file_path")).alias("folder"), "extract_year", "header")
        .withColumnRenamed("header", "new")
        .withColumn("old", lag("new").over(year_window))
        .withColumn("previous_year", lag("extract_year").over(year_window))
    )
    old_pos, new_pos = (
        nullif(array_position(col_name, col("header")), lit(0)).cast("int")
        for col_name in ("old", "new")
    )
    drift = (
        when(old_pos.isNull(), "added")
        .when(new_pos.isNull(), "removed")
        .when(old_pos != new_pos, "moved")
    )
    return (
        header_pairs.withColumn("header", explode(array_union("old", "new")))
        .select(
            "folder",
            "extract_year",
            "header",
            "previous_year",
            drift.alias("drift"),
            old_pos.alias("old_column_no"),
            new_pos.alias("new_column_no"),
        )
        .filter(col("drift").isNotNull())
    )


def archive_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift between each office's consecutive yearly extracts."""
    return detect_header_drift(read_table(spark, data_dir, "extract_archives"))


def diff_redeliveries(archives: Deliveries) -> DataFrame:
    """Diff each valid archive's sales records against the previous valid delivery, by month.

    Records are compared by timestamp, weight and value. Identical records cancel out as signed
    counts, avoiding a record-level join. Paths delivered only once are never unpacked.
    """
    archives_df = list_archives(archives)
    redelivered = archives_df.groupBy("file_path").count().filter(col("count") > 1)
    deliveries = join_lookup(
        archives_df.drop("file_bytes"), redelivered, ["file_path"], "left_semi"
    )
    compare_cols = ["landed_at", "weight", "value"]
    records = staged(
        archive_records(filter_by_ids(archives_df, deliveries.select("archive_id")))
        .filter(col("is_sale") | col("fault_rank").isNotNull())
        .select("archive_id", *compare_cols, "fault_rank")
    )
    invalid_ids = (
        records.filter(col("fault_rank").isNotNull()).select("archive_id").distinct()
    )
    signed_deliveries = _build_signed_deliveries(
        deliveries.join(invalid_ids, "archive_id", "left_anti")
    )

    net_count = col("surplus")
    return (
        join_lookup(records, signed_deliveries, ["archive_id"])
        .groupBy("newer_id", "previous_id", *compare_cols)
        .agg(F.sum("sign").alias("surplus"))
        .filter(net_count != 0)
        .withColumns(year_and_month(col("landed_at")))
        .groupBy(col("newer_id").alias("archive_id"), *PERIOD, "previous_id")
        .agg(
            F.sum(greatest(net_count, lit(0))).alias("records_added"),
            F.sum(greatest(-net_count, lit(0))).alias("records_removed"),
            F.sum(net_count * col("weight")).cast("double").alias("weight_change"),
            F.sum(net_count * col("value")).cast("double").alias("value_change"),
        )
    )


def archive_redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly changes introduced by each redelivered extract."""
    return diff_redeliveries(read_table(spark, data_dir, "extract_archives"))


def _build_signed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return two rows per redelivery: sign 1 for itself and sign -1 for the previous delivery."""
    order_cols = ["delivered_at", "archive_id"]
    with_previous = aggregate_preceding(
        deliveries.select("file_path", *order_cols),
        "previous",
        F.max,
        struct(*order_cols),
        keys=["file_path"],
        order=order_cols,
        band=to_date("delivered_at"),
    )
    pairs = with_previous.filter(col("previous").isNotNull()).select(
        col("archive_id").alias("newer_id"),
        col("previous.archive_id").alias("previous_id"),
        explode(lit([1, -1])).alias("sign"),
    )
    archive_id = when(col("sign") > 0, col("newer_id")).otherwise(col("previous_id"))
    return pairs.withColumn("archive_id", archive_id)
