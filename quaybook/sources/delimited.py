"""Read delimited files with a header and a known dialect using Spark's splittable CSV reader."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from quaybook.functions.fields import has_surplus, split_fields
from quaybook.functions.inference import inferred_type, strip_ascii
from quaybook.functions.text import null_if_missing
from quaybook.operators.columns import column_named, deduplicate_names

_CORRUPT_RECORD_COLUMN = "_ragged_record"


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    separator: str = ";",
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """Read files that share a header as string columns, converting missing values to null.

    Short records are padded. Extra fields or mismatched headers fail the job. ``multi_line``
    allows quoted line breaks but limits reads to one task per file; UTF-16 implies it. For files
    with different headers or dialects, see ``quaybook.plans.exports.read_export_table``.
    """
    options = {
        "sep": separator,
        "encoding": encoding,
        "escape": '"',
        "multiLine": multi_line or encoding.upper().startswith("UTF-16"),
    }
    header = spark.read.csv(paths, **options).first()
    if header is None:
        raise ValueError(f"No header in {paths}")

    # By default, Spark would rename a duplicate "2023" column to "20231", which looks like a year.
    names = deduplicate_names(name or "" for name in header)
    is_renamed = names != list(header)
    if (
        is_renamed
        and len(headers := _read_headers(spark, paths, len(names), options).take(2)) > 1
    ):
        raise ValueError(
            f"Files with different headers in {paths}: {[row[0] for row in headers]}"
        )
    df = spark.read.option("columnPruning", False).csv(
        paths,
        StructType(
            [
                StructField(name, StringType())
                for name in (*names, _CORRUPT_RECORD_COLUMN)
            ]
        ),
        header=True,
        enforceSchema=is_renamed,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        **options,
    )
    corrupt_row = btrim(_CORRUPT_RECORD_COLUMN, lit("\r\n"))
    has_extra_fields = has_surplus(
        split_fields(corrupt_row, lit(separator)), lit(len(names))
    )
    error = raise_error(format_string("Surplus field in: %s", corrupt_row))
    return df.filter(when(has_extra_fields, error).otherwise(True)).select(
        *(null_if_missing(column_named(name)).alias(name) for name in names)
    )


def cast_inferred_types(df: DataFrame, keep_as_text: Collection[str] = ()) -> DataFrame:
    """Cast each string column to the narrowest type that fits; missing values become null.

    Digit strings are cast to numbers even if they have leading zeros, so list code columns in
    ``keep_as_text`` to leave them unchanged.
    """
    names = (
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in keep_as_text
    )
    string_columns = {name: column_named(name) for name in names}
    if not string_columns:
        return df
    dtypes = df.agg(*map(inferred_type, string_columns.values())).first()
    casts = {}
    for (name, column), dtype in zip(string_columns.items(), dtypes):
        value = null_if_missing(column)
        casts[name] = (
            value if dtype in ("string", "empty") else strip_ascii(value).cast(dtype)
        )
    return df.withColumns(casts)


def _read_headers(
    spark: SparkSession, paths: str | list[str], num_cols: int, options: dict
) -> DataFrame:
    """Return the distinct file headers, reading at most ``num_cols + 1`` fields of each.

    Spark validates headers itself only when they are usable as column names.
    """
    schema = ", ".join(f"field{i} string" for i in range(num_cols + 1))
    first_splits = spark.read.csv(paths, schema, **options).filter(
        "_metadata.file_block_start = 0"
    )
    indexed_df = first_splits.select(
        "_metadata.file_path",
        array(*first_splits.columns).alias("fields"),
        monotonically_increasing_id().alias("place"),
    )
    headers = indexed_df.groupBy("file_path").agg(
        min_by("fields", "place").alias("header")
    )
    return headers.select("header").distinct()
