"""Exact top-k search by inner product over sharded vectors.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard's ball tree for one query block. Shards are searched in rounds of increasing
size. Each round uses every query's current kth result as a threshold, so later shards can prune
from their first node and return only results that beat it.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
)
from pyspark.sql.types import IntegralType

from quaybook.llm.ball_tree import NO_ID, TopKSearch
from quaybook.llm.batches import arrow_schema, to_record_batch
from quaybook.operators.columns import empty_dataframe
from quaybook.sinks.scratch import IterationStager, staged

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
_WAVE_GROWTH_FACTOR = 8


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    vectors_per_shard: int = SHARD_VECTORS,
    queries_per_block: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` top matches per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and an ``embedding``. A query never matches the vector
    with its own ID, and ties are broken by the smaller ID. If both inputs have integer embeddings,
    scores are exact integers.

    A row is skipped if its ID, vector or any component is null or non-finite, or if its norm is
    large enough to overflow a score. Vectors with fewer dimensions are zero-padded. Rows are
    deduplicated by ID, keeping the lexicographically greatest vector.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    vectors, shard_count = _assign_hash_buckets(
        _prepare_vectors(vectors, numeric_type), "shard", vectors_per_shard
    )
    queries, block_count = _assign_hash_buckets(
        _prepare_vectors(queries, numeric_type), "block", queries_per_block
    )
    vectors = vectors.withColumn("block", _explode_range(0, block_count))

    schema_ddl = f"query_id bigint, vec_id bigint, score {numeric_type}"
    schema = arrow_schema(schema_ddl)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k = empty_dataframe(vectors.sparkSession, f"{schema_ddl}, rank int")
    stager, shard_start = IterationStager(), 0
    while shard_start < shard_count:
        shard_stop = min(max(_WAVE_GROWTH_FACTOR * shard_start, 1), shard_count)
        thresholds = (
            top_k.filter(col("rank") == k)
            .drop("rank")
            .toDF("vec_id", "floor_id", "floor")
        )
        round_queries = queries.join(thresholds, "vec_id", "left").withColumn(
            "shard", _explode_range(shard_start, shard_stop)
        )
        round_vectors = vectors.filter(
            col("shard").between(shard_start, shard_stop - 1)
        )
        matches = (
            round_vectors.groupBy("shard", "block")
            .cogroup(round_queries.groupBy("shard", "block"))
            .applyInArrow(
                lambda shard, block: _search_shard(shard, block, k, schema), schema_ddl
            )
        )
        ranked = top_k.drop("rank").union(matches).withColumn("rank", rank)
        top_k = stager.staged(ranked.filter(col("rank") <= k))
        shard_start = shard_stop
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    # An inner product is bounded by the larger squared norm. The overflow check also rejects NaN.
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    is_in_range = squared_norm < (
        2.0**63 - 2.0**20 if numeric_type == "bigint" else 1e300
    )
    valid_df = df.filter(col("vec_id").isNotNull() & is_in_range)
    embedding = F.max(col("embedding").cast(f"array<{numeric_type}>")).alias(
        "embedding"
    )
    return staged(
        valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(embedding)
    )


def _assign_hash_buckets(
    df: DataFrame, column_name: str, bucket_size: int
) -> tuple[DataFrame, int]:
    bucket_count = max(math.ceil(df.count() / bucket_size), 1)
    return (
        df.withColumn(column_name, pmod(F.hash("vec_id"), lit(bucket_count))),
        bucket_count,
    )


def _explode_range(start: int, stop: int) -> Column:
    return explode(sequence(lit(start), lit(stop - 1)))


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, schema: pa.Schema
) -> pa.Table:
    if not len(shard) or not len(block):
        return schema.empty_table()
    lengths = [
        pc.list_value_length(table["embedding"]).to_numpy() for table in (shard, block)
    ]
    max_dim = max(dims.max() for dims in lengths)
    points, queries = (
        _to_embedding_matrix(table, dims, max_dim)
        for table, dims in zip((shard, block), lengths)
    )
    max_norms = [
        np.linalg.norm(matrix.astype(float), axis=1).max()
        for matrix in (points, queries)
    ]
    # Doubles multiply much faster and represent integers in this range exactly.
    if math.prod(max_norms) < 2**52:
        points, queries = points.astype(float), queries.astype(float)

    min_score = -np.inf if pa.types.is_floating(block["floor"].type) else -NO_ID
    thresholds = block["floor"].fill_null(min_score).to_numpy().astype(points.dtype)
    threshold_ids = block["floor_id"].fill_null(NO_ID).to_numpy()
    query_ids = block["vec_id"].to_numpy()
    search = TopKSearch(queries, query_ids, thresholds, threshold_ids, k)
    search.run(points, shard["vec_id"].to_numpy())

    is_new = (search.ids != threshold_ids[:, None]) | (
        search.scores != thresholds[:, None]
    )
    columns = [
        query_ids[np.nonzero(is_new)[0]],
        search.ids[is_new],
        search.scores[is_new],
    ]
    return pa.Table.from_batches([to_record_batch(columns, schema)])


def _to_embedding_matrix(
    table: pa.Table, lengths: np.ndarray, max_dim: int
) -> np.ndarray:
    values = pc.list_flatten(table["embedding"]).to_numpy()
    matrix = np.zeros((len(table), max_dim), values.dtype)
    matrix[np.arange(max_dim) < lengths[:, None]] = values
    return matrix
