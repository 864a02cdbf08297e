"""Select rows from potentially very large groups, reducing each partition before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by the ``order`` columns, breaking ties arbitrarily."""
    return _one_per_key(df, keys, order, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by the ``order`` columns, breaking ties arbitrarily."""
    return _one_per_key(df, keys, order, min_by)


def find_upserts(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest incoming row per key if it is newer than all of the key's existing rows.

    The ``previous`` struct holds the existing row being replaced, and is null for a new key.
    ``existing`` needs only the keys, the ``order`` columns and any columns wanted in ``previous``.
    """

    def get_latest_row(df: DataFrame, condition: Column) -> Column:
        row = struct(*(name for name in df.columns if name not in keys))
        return max_by(row, when(condition, struct(*order)))

    def get_sort_key(struct_col: str) -> Column:
        return struct(*(col(struct_col)[name].alias(name) for name in order))

    combined = incoming.withColumn("is_arriving", lit(True)).unionByName(
        existing.withColumn("is_arriving", lit(False)), allowMissingColumns=True
    )
    return (
        combined.groupBy(*keys)
        .agg(
            get_latest_row(incoming, col("is_arriving")).alias("latest"),
            get_latest_row(existing, ~col("is_arriving")).alias("previous"),
        )
        .filter(col("latest").isNotNull())
        .filter(
            col("previous").isNull()
            | (get_sort_key("latest") > get_sort_key("previous"))
        )
        .select(*keys, "latest.*", "previous")
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Above that, an extra pass first limits each
    key's rows per input partition.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *keys, spark_partition_id())
    return limit_per_group(df, *keys)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*value_cols), struct(*order))
    return df.groupBy(*keys).agg(selected_row.alias("picked")).select(*keys, "picked.*")
