"""As-of joins and running aggregates that avoid oversized window partitions on skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, last, struct


def join_as_of_day(
    daily: DataFrame, history: DataFrame, key: str, day_col: str, valid_from: str
) -> DataFrame:
    """Left-join each row to its key's latest ``history`` entry on or before the row's day.

    Both tables have at most one row per key and day, so the date range bounds each window
    partition. The tables are unioned and forward-filled in date order, avoiding a range join.
    """
    fields = [name for name in history.columns if name not in (key, valid_from)]
    changes = history.select(
        key, col(valid_from).alias(day_col), struct(*fields).alias("entry")
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(day_col, col("entry").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily.unionByName(changes, allowMissingColumns=True)
        .withColumn("in_force", last("entry", ignorenulls=True).over(running_window))
        .filter(col("entry").isNull())
        .select(*daily.columns, "in_force.*")
    )


def aggregate_preceding(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
    band: Column | None,
) -> DataFrame:
    """Add ``output_col``: ``F.min``, ``F.max`` or ``F.sum`` of ``value`` over a key's prior rows.

    ``band`` splits each key into ranges consistent with ``order``. Each band is a separate window
    partition, seeded with the aggregate of the preceding bands. Pass None if all groups are small.
    """

    def build_window(
        partition_cols: Sequence[str], *order_cols: Column | str
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    if band is None:
        return df.withColumn(
            output_col, agg_func(value).over(build_window(keys, *order))
        )

    band_keys = [*keys, "band"]
    banded = df.withColumn("band", band)
    seed_rows = (
        banded.groupBy(*band_keys)
        .agg(agg_func(value).alias("within"))
        .select(
            *band_keys,
            agg_func("within").over(build_window(keys, "band")).alias("carried")
        )
        .filter(col("carried").isNotNull())
    )
    is_input_row = col("carried").isNull()
    running_agg = agg_func(coalesce("carried", value)).over(
        build_window(band_keys, is_input_row, *order)
    )
    return (
        banded.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(output_col, running_agg)
        .filter(is_input_row)
        .drop("band", "carried")
    )
