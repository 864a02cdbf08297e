"""Run NumPy code over text in size-bounded slices inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Working arrays are several times the size of their text. At this size they stay in the CPU cache.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * SLICE_BYTES


def make_text_udf(
    func: Callable[..., Sequence], schema_ddl: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct matching ``schema_ddl``.

    ``func`` receives one Arrow array per argument, text first, and returns one array per field.
    """
    _limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    def process_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in _iter_slices(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [to_record_batch(result, schema).to_struct_array() for result in results]
        )

    return arrow_udf(process_slices, return_type)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of ``df`` to any number of rows matching ``schema_ddl``.

    ``df`` must have a ``text`` column.
    """
    _limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def process_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_slices(batch["text"], slice_bytes):
                yield to_record_batch(func(batch[row_slice]), schema)

    return df.mapInArrow(process_slices, schema_ddl)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with ``schema`` from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def to_list_array(
    values: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be ascending."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the session already configures it.

    The JVM and the Python worker each hold several batches off-heap, at 64 MB each by default.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, each exceeding ``slice_bytes`` by less than its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // slice_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))
