"""Mix sources to target weights using balanced sampling.

A source's sampling rate is its target divided by its size. Each document gets ``floor(rate)``
copies, plus one more with probability equal to the fractional part. The cube method selects these
extra copies so that each source's total size and document count stay on target. The flight phase
runs on blocks of bounded size, and undecided documents are regrouped for the next round. Once a
source is down to a single block, the landing phase resolves the remainder.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from quaybook.llm import cube
from quaybook.llm.corpus import drop_null_doc_ids
from quaybook.llm.words import word_count
from quaybook.operators.columns import column_named, unused_column_name
from quaybook.operators.joins import join_stored, join_lookup, flag_by_ids
from quaybook.sinks.scratch import staged

MAX_COPIES = 3
BLOCK_DOCUMENTS = 2_000


def assign_cyclic_weights(documents: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight``, repeating ``cycle`` in code point order, nulls last."""
    order = asc_nulls_last("source")
    sources = documents.select("source").distinct().repartitionByRange(order)
    sources = staged(sources.withColumn("stretch", spark_partition_id()))
    preceding_window = Window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = coalesce(F.sum("count").over(preceding_window), lit(0)).alias("before")
    # There is only one offset per partition, so the table is small enough to broadcast.
    offsets = broadcast(sources.groupBy("stretch").count().select("stretch", offset))
    index = (
        col("before")
        + row_number().over(Window.partitionBy("stretch").orderBy(order))
        - 1
    )
    weight = get(lit(list(cycle)), (index % len(cycle)).cast("int"))
    return sources.join(offsets, "stretch").select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    size: Column | None = None,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    ``weights`` maps each ``source`` to a ``weight``. The total size times ``budget`` is allocated
    in proportion to these weights. Each target is capped at ``max_copies`` times the source's size,
    and the excess is redistributed to the other sources. ``size`` defaults to the word count; pass
    a column to use another measure, such as tokens.

    A null source is treated as its own source. Sources without a positive weight get no copies. A
    null text or size counts as 0. Duplicate rows all count and get the same number of copies. The
    result depends on ``seed``, but not on row order or partitioning.
    """
    df = _get_document_sizes(documents, size)
    targets = _compute_stratum_targets(df, weights, budget, max_copies)
    sampled_ids = _balanced_sample(df, targets, seed, block_documents).withColumn(
        "extra", lit(1)
    )
    copies = floor("rate") + coalesce("extra", lit(0))
    df = df.join(sampled_ids, ["stratum", "doc_id"], "left")
    return join_stored(df, targets, ["stratum"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row according to ``plan_mix`` and append a 1-based ``copy_no`` column.

    If ``copy_no`` already exists, the new column name gets a trailing underscore. Sampling uses
    only IDs and sizes to avoid shuffling the text.
    """
    sizes_df = _get_document_sizes(documents, size)
    targets = _compute_stratum_targets(sizes_df, weights, budget, max_copies)
    sampled_ids = staged(_balanced_sample(sizes_df, targets, seed, BLOCK_DOCUMENTS))

    stratum_col, rate_col, extra_col, copy_no_col = (
        unused_column_name(name, documents)
        for name in ("stratum", "rate", "extra", "copy_no")
    )
    df = drop_null_doc_ids(documents).withColumn(stratum_col, _stratum_key())
    df = flag_by_ids(df, sampled_ids.toDF(stratum_col, "doc_id"), extra_col)
    df = join_stored(
        df, targets.select("stratum", "rate").toDF(stratum_col, rate_col), [stratum_col]
    )
    copies = floor(rate_col).cast("int") + col(extra_col).cast("int")
    copy_numbers = explode(when(copies > 0, sequence(lit(1), copies))).alias(
        copy_no_col
    )
    return df.select(*map(column_named, documents.columns), copy_numbers)


def _get_document_sizes(documents: DataFrame, size: Column | None) -> DataFrame:
    size = (
        word_count(col("text"))
        if size is None
        else greatest(size.cast("bigint"), lit(0))
    )
    df = staged(
        drop_null_doc_ids(documents).select("doc_id", "source", size.alias("size"))
    )
    return df.withColumn("stratum", _stratum_key())


def _stratum_key() -> Column:
    """Return a non-null join key for ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _compute_stratum_targets(
    df: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``rate`` for each stratum."""
    weight = col("weight")
    size = col("source_size")
    stratum_weights = weights.groupBy(_stratum_key().alias("stratum")).agg(
        F.max("weight").alias("weight")
    )
    sizes = df.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    clamped_weight = greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
    sources = staged(
        sizes.join(stratum_weights, "stratum", "left").withColumn(
            "weight", clamped_weight
        )
    )

    # Water-filling: a higher size per unit of weight caps more sources, raising it for the rest.
    cap = size * max_copies
    size_per_weight = 0.0
    prev_capped_count = -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * size_per_weight)
        remaining_budget = budget * F.sum(size) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        remaining_per_weight = try_divide(
            remaining_budget, F.sum(when(~is_capped, weight))
        )
        capped_count, next_size_per_weight = sources.agg(
            count_if(is_capped), remaining_per_weight
        ).first()
        if capped_count == prev_capped_count or next_size_per_weight is None:
            break
        prev_capped_count = capped_count
        size_per_weight = max(size_per_weight, next_size_per_weight)

    target = least(cap.cast("double"), weight * size_per_weight)
    rate = coalesce(try_divide(target, size), lit(0.0))
    return sources.select("stratum", size, target.alias("target"), rate.alias("rate"))


def _balanced_sample(
    df: DataFrame, targets: DataFrame, seed: int, block_documents: int
) -> DataFrame:
    """Return the ``stratum`` and ``doc_id`` of the documents sampled for an extra copy."""
    if block_documents < 4 * cube.LANDING_UNITS:
        raise ValueError(
            f"Blocks must hold at least {4 * cube.LANDING_UNITS} documents"
        )

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("seed")
        sizes = block["size"].to_numpy()
        probs = cube.run_flight_phase(
            block["chance"].to_numpy(), sizes, block["seed"].to_numpy()
        )
        if block["blocks"][0].as_py() == 1:
            probs = cube.run_landing_phase(probs, sizes)
        return block.select(["stratum", "doc_id", "size"]).append_column(
            "chance", [probs]
        )

    prob, selected_dfs = col("chance"), []
    units = df.groupBy("stratum", "doc_id").agg(F.sum("size").alias("size"))
    units = join_stored(units, targets.select("stratum", "rate"), ["stratum"])
    units = units.select("stratum", "doc_id", "size", (col("rate") % 1).alias("chance"))
    undecided = staged(units.filter(prob > 0))
    while not undecided.isEmpty():
        block_count = ceil(count("*") / block_documents).alias("blocks")
        blocks_df = (
            join_lookup(
                undecided, undecided.groupBy("stratum").agg(block_count), ["stratum"]
            )
            .withColumn("seed", xxhash64("doc_id", lit(seed), lit(len(selected_dfs))))
            .withColumn("block", pmod("seed", "blocks"))
        )
        updated_df = staged(
            blocks_df.groupBy("stratum", "block").applyInArrow(
                sample_block, undecided.schema
            )
        )
        selected_dfs.append(updated_df.filter(prob == 1))
        undecided = updated_df.filter((prob > 0) & (prob < 1))
    return reduce(DataFrame.union, selected_dfs, undecided).select("stratum", "doc_id")
