"""Load delivered files as a table of ID, ``file_path``, ``delivered_at`` and ``file_bytes``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when, xxhash64

from quaybook.functions.dates import timestamp_to_utc_ntz
from quaybook.functions.paths import file_name
from quaybook.operators.groups import last_per_key
from quaybook.operators.joins import filter_by_ids
from quaybook.sinks.filesystem import input_files

Deliveries = DataFrame | str

MAX_INLINE_FILE_BYTES = 256 << 20


def load_deliveries(files: Deliveries, id_col: str) -> DataFrame:
    """Load deliveries from a DataFrame, a ``.parquet`` path or a directory of files."""
    if not isinstance(files, DataFrame):
        spark, path = SparkSession.active(), str(files)
        is_parquet = path.rstrip("/").endswith(".parquet")
        files = (
            spark.read.parquet(path) if is_parquet else read_folder(spark, path, id_col)
        )
    return files.select(id_col, "file_path", "delivered_at", "file_bytes")


def read_folder(
    spark: SparkSession,
    folder: str,
    id_col: str,
    max_inline_bytes: int = MAX_INLINE_FILE_BYTES,
) -> DataFrame:
    """Recursively read files under ``folder`` as deliveries, timestamped by modification time.

    Files larger than ``max_inline_bytes`` have null ``file_bytes``. The unpacking task streams them
    from their paths, so their size is not limited by memory or Spark's 2 GB limit per value.
    """
    df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    path = col("_metadata.file_path").alias("file_path")
    delivered_at = timestamp_to_utc_ntz(col("modificationTime")).alias("delivered_at")
    is_small = col("length") <= max_inline_bytes
    inline_df = df.filter(is_small).select(
        path, delivered_at, col("content").alias("file_bytes")
    )
    large_df = df.filter(~is_small).select(path, delivered_at)

    # Spark lists empty files but returns no rows for them. Add them back so they are reported too.
    empty_df = (
        input_files(df)
        .select(regexp_replace("value", "^file:///", "file:/").alias("file_path"))
        .join(df.select(path), "file_path", "left_anti")
        .withColumn("delivered_at", lit("1970-01-01").cast("timestamp_ntz"))
        .withColumn("file_bytes", lit(b""))
    )
    files = inline_df.unionByName(empty_df).unionByName(
        large_df, allowMissingColumns=True
    )
    return files.select(xxhash64("file_path", "delivered_at").alias(id_col), "*")


def get_latest_deliveries(files: DataFrame, id_col: str) -> DataFrame:
    """Return the latest delivery of each path, valid or not, breaking ties by highest ID.

    Deduplication uses only paths, IDs and timestamps to avoid shuffling file contents.
    """
    return filter_by_ids(files, get_latest_delivery_ids(files, id_col))


def get_latest_delivery_ids(files: DataFrame, id_col: str) -> DataFrame:
    """Return the IDs of the deliveries selected by ``get_latest_deliveries``."""
    order = ["delivered_at", id_col]
    return last_per_key(files.select("file_path", *order), ["file_path"], order).select(
        id_col
    )


def with_origin(files: DataFrame, origins_by_file_name: Mapping[str, str]) -> DataFrame:
    """Filter to files named in ``origins_by_file_name`` and add the mapped ``origin`` column."""
    name = file_name(col("file_path"))
    origin = coalesce(
        *(when(name == n, origin) for n, origin in origins_by_file_name.items())
    )
    return files.filter(name.isin(*origins_by_file_name)).withColumn("origin", origin)
