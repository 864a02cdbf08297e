"""Run iterative fits on many small grids without launching a Spark job per iteration."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct


def fit_grids(
    cells: DataFrame,
    keys: Sequence[str],
    fit: Callable[[pd.DataFrame], pd.Series],
    output_col: str,
) -> DataFrame:
    """Apply ``fit`` to each key's grid and add the result as the double column ``output_col``.

    The caller must ensure that every grid has a small, bounded number of cells. ``fit`` receives
    thousands of complete grids per batch, identified by the ``grid`` column, so it can vectorize
    across them. With ``applyInPandas``, the call overhead would exceed the cost of fitting a grid.
    """
    fields = [column for column in cells.columns if column not in keys]
    grids = cells.groupBy(*keys).agg(
        sort_array(collect_list(struct(*fields))).alias("cells")
    )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid_ids = batch["cells"].value_parent_indices()
            flattened = pa.RecordBatch.from_struct_array(batch["cells"].flatten())
            fitted = fit(flattened.to_pandas().assign(grid=grid_ids.to_numpy()))
            columns = [*batch.select(keys).take(grid_ids).columns, *flattened.columns]
            yield pa.record_batch(
                [*columns, pa.array(fitted)], names=[*keys, *fields, output_col]
            )

    schema = cells.select(*keys, *fields).schema.toNullable().add(output_col, "double")
    return grids.mapInArrow(fit_batches, schema)
