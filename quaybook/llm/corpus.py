"""Document DataFrame transformations shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit

from quaybook.operators.columns import column_named
from quaybook.operators.joins import join_by_id, join_lookup
from quaybook.operators.ordered import aggregate_preceding
from quaybook.sinks.scratch import staged

_BAND_ROWS = 100


def drop_null_doc_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return documents.filter(col("doc_id").isNotNull())


def select_document_columns(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Project ``df`` to the columns of ``documents``, in the same order."""
    return df.select(*map(column_named, documents.columns))


def drop_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or in ``excluded_df``. Most text is not shuffled."""
    ids = staged(excluded_df.select("doc_id"))
    return select_document_columns(
        join_by_id(drop_null_doc_ids(documents), ids, "doc_id", "left_anti"), documents
    )


def bounded_sample(
    df: DataFrame, max_rows: int, sample_hash: Column, keys: Sequence[str]
) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows for each non-null value of ``keys``.

    Keeps the rows with the lowest 64-bit ``sample_hash``. A threshold based on each group's size
    prefilters to about twice ``max_rows`` candidates, which are ranked in buckets so that no task
    receives an entire group.
    """
    with_counts_df = join_lookup(
        df, df.groupBy(*keys).agg(count("*").alias("group_rows")), keys
    )
    expected_rank = (sample_hash.cast("double") / 2.0**64 + 0.5) * col("group_rows")
    candidates_df = with_counts_df.filter(expected_rank <= 2 * max_rows + 20)
    bucket = expected_rank / _BAND_ROWS
    ranked_df = aggregate_preceding(
        candidates_df, "ahead", F.sum, lit(1), keys, [sample_hash], floor(bucket)
    )
    return ranked_df.filter(coalesce("ahead", lit(0)) < max_rows).select(*df.columns)
