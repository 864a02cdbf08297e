"""Near-duplicate detection using locality-sensitive hashing (LSH) on SetSketch registers.

Documents with identical shingle sets are deduplicated first. The rest become candidates if they
share an LSH bucket (the registers of one band) with another document. Candidate pairs are never
materialized. Instead, candidates are partitioned into bounded-size blocks, where
``ShingleSets.link`` estimates and verifies their similarity, in two passes:

1. Candidates are grouped by anchor, the smallest ``doc_id`` in any of their buckets. A group too
   large for one block is split into overlapping blocks, so even a huge one connects at linear cost.
2. If a bucket still spans several components, each member is compared against the blocks of the
   members it is not connected to. No candidate is missed, regardless of bucket size.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from quaybook.llm.batches import make_text_udf
from quaybook.llm.components import connected_components
from quaybook.llm.corpus import (
    drop_documents,
    drop_null_doc_ids,
    select_document_columns,
)
from quaybook.llm.shingles import ShingleSets, SimilarityConfig
from quaybook.operators.joins import join_by_id, join_few, join_stored
from quaybook.sinks.scratch import staged, staged_result

BLOCK_BYTES = 2 << 20
# Per-row overhead added to the text size. It also limits the number of documents per block.
_ROW_BYTES = 1024


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. Documents are linked if their similarity is at least the threshold.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    kept. Null or blank texts have no shingles and are never linked. Duplicate rows each get the
    same result.
    """
    texts = drop_null_doc_ids(documents).select(col("doc_id").cast("bigint"), "text")
    sketches = staged(
        texts.select("doc_id", inline(array(_compute_sketch(similarity))))
    )
    components = staged_result(
        texts.sparkSession,
        lambda: connected_components(
            _find_duplicate_edges(texts, sketches, similarity, block_bytes)
        ),
    )
    return _with_component(sketches, components).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        (col("component") == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row per ``group_near_duplicates`` group, even if that row repeats."""
    groups = (
        group_near_duplicates(documents, similarity).groupBy("doc_id", "kept").count()
    )
    duplicates = staged(groups.filter(~col("kept") | (col("count") > 1)))
    unique_docs = drop_documents(documents, duplicates)
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    deduplicated = join_by_id(
        documents, repeated_ids, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return unique_docs.union(select_document_columns(deduplicated, documents))


def _compute_sketch(similarity: SimilarityConfig) -> Column:
    def sketch_batch(texts: pa.Array) -> list:
        sets = ShingleSets(texts, similarity)
        hashes_per_text = (
            sets.hashes[start:stop] for start, stop in pairwise(sets.bounds)
        )
        digests = [hashlib.sha256(hashes).digest()[:16] for hashes in hashes_per_text]
        return [sets.sizes, digests, [row.tobytes() for row in sets.sketches]]

    return make_text_udf(
        sketch_batch, "n_shingles bigint, digest binary, registers binary"
    )("text")


def _find_duplicate_edges(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return enough verified edges to connect each group of near duplicates."""
    sketches = sketches.filter(col("n_shingles") > 0)
    exact_matches = _filter_shared_keys(
        sketches.select("digest", "doc_id"), "digest"
    ).select("doc_id", "anchor")
    exact_matches = staged(exact_matches.filter(col("doc_id") != col("anchor")))

    band_bytes = 2 * similarity.band_registers
    band_hashes = transform(
        sequence(lit(0), lit(similarity.bands - 1)),
        lambda band: xxhash64(
            band, substring("registers", band * band_bytes + 1, lit(band_bytes))
        ),
    )
    unique_sketches = join_by_id(
        sketches.select("doc_id", "registers"), exact_matches, "doc_id", "left_anti"
    )
    members = _filter_shared_keys(
        unique_sketches.select(explode(band_hashes).alias("bucket"), "doc_id"), "bucket"
    )
    candidates = members.groupBy("doc_id").agg(
        F.min("anchor").alias("anchor"), collect_set("bucket").alias("buckets")
    )
    candidates = join_by_id(
        texts.filter(col("text").isNotNull()), staged(candidates), "doc_id"
    )
    candidates = staged(
        candidates.withColumn("weight", octet_length("text") + _ROW_BYTES)
    )

    partitioned = _assign_blocks(candidates, col("anchor"), block_bytes // 2)
    tile = explode(array_distinct(array("block", "second_block")))
    singletons = partitioned.withColumns(
        {"component": col("doc_id"), "side": col("doc_id")}
    )
    anchor_components = connected_components(
        _link_components_in_tiles(singletons.withColumn("tile", tile), similarity)
    )
    edges = exact_matches.union(anchor_components)

    unresolved = _filter_unresolved_candidates(
        _with_component(partitioned.drop("text"), anchor_components)
    )
    if unresolved.isEmpty():
        return edges
    unresolved_texts = join_by_id(
        candidates.select("doc_id", "text"), unresolved.select("doc_id"), "doc_id"
    )
    tile_rows = join_stored(
        staged(_assign_tiles(unresolved, block_bytes)), unresolved_texts, ["doc_id"]
    )
    return edges.union(_link_components_in_tiles(tile_rows, similarity))


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is shared by several documents, with their minimum ID as ``anchor``."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("anchor"), F.max("doc_id").alias("last")
    )
    shared_keys = id_ranges.filter(col("anchor") < col("last")).drop("last")
    return join_few(df, staged(shared_keys), [key])


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _assign_blocks(df: DataFrame, group_key: Column, block_bytes: int) -> DataFrame:
    """Add ``block`` and ``second_block`` IDs, targeting a total ``weight`` of ``block_bytes`` each.

    Small groups stay intact and share blocks. A large group is salted across dedicated blocks
    twice, with independent hashes. For all other groups, ``second_block`` equals ``block``.
    """
    df = df.withColumn("crowd", group_key)
    weight = col("weight")
    is_large = weight > block_bytes / 4
    group_sizes = staged(df.groupBy("crowd").agg(F.sum(weight).alias("weight")))
    small_group_bytes = group_sizes.filter(~is_large).agg(F.sum(weight)).first()[0] or 0
    block_count = ceil(weight / block_bytes).alias("parts")
    large_groups = staged(group_sizes.filter(is_large).select("crowd", block_count))
    shared_block = pmod(xxhash64("crowd"), lit(small_group_bytes // block_bytes + 1))

    def compute_block_id(seed: int) -> Column:
        salted_block = xxhash64(
            "crowd", pmod(xxhash64("doc_id", lit(seed)), col("parts"))
        )
        return when(col("parts").isNull(), shared_block).otherwise(salted_block)

    joined = join_stored(df, large_groups, ["crowd"], "left")
    return joined.withColumns(
        {"block": compute_block_id(1), "second_block": compute_block_id(2)}
    ).drop("crowd", "parts")


def _filter_unresolved_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates with ``buckets`` that span both multiple components and multiple blocks."""
    doc_columns = ("doc_id", "component", "anchor", "weight")
    members = staged(
        candidates.select(*doc_columns, "block", explode("buckets").alias("bucket"))
    )
    is_unresolved = (F.min("component") < F.max("component")) & (
        F.min("block") < F.max("block")
    )
    buckets = (
        members.groupBy("bucket").agg(is_unresolved.alias("is_open")).filter("is_open")
    )
    members = join_stored(
        members, staged(buckets.select("bucket")), ["bucket"], "left_semi"
    )
    return staged(
        members.groupBy(*doc_columns).agg(collect_set("bucket").alias("buckets"))
    )


def _assign_tiles(unresolved: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each ``tile`` and ``side`` needed to compare documents across components in a bucket.

    A tile is a pair of blocks. A large component, identified by ``camp``, gets dedicated blocks
    that need not be compared with each other; these pairs are pruned before the block lookup.
    """
    large_components = unresolved.groupBy("component").agg(
        F.sum("weight").alias("weight")
    )
    large_components = large_components.filter(col("weight") > block_bytes / 4).select(
        "component", lit(True)
    )
    large_components = staged(large_components.toDF("component", "is_heavy"))
    df = join_stored(unresolved, large_components, ["component"], "left")
    df = df.withColumn("camp", array(when(col("is_heavy"), col("component"))))
    group_key = when(col("is_heavy"), xxhash64("camp")).otherwise(col("anchor"))
    members = staged(
        _assign_blocks(df, group_key, block_bytes).select(
            "doc_id", "component", "camp", "block", explode("buckets").alias("bucket")
        )
    )

    only_component = when(F.min("component") == F.max("component"), F.min("component"))
    target_blocks = members.groupBy("bucket", "camp", "block").agg(only_component)
    target_blocks = staged(
        target_blocks.toDF("bucket", "host_camp", "host", "only_component")
    )
    target_groups = staged(target_blocks.select("bucket", "host_camp").distinct())
    needs_comparison = col("camp")[0].isNull() | (col("camp") != col("host_camp"))
    probes = join_stored(members, target_groups, ["bucket"]).filter(needs_comparison)
    comparisons = join_stored(probes, target_blocks, ["bucket", "host_camp"])

    tile = xxhash64(least("block", "host"), greatest("block", "host"))
    side = when(col("block") == col("host"), col("doc_id")).otherwise(col("block"))
    cross_component = comparisons.filter(
        ~col("only_component").eqNullSafe(col("component"))
    )
    return cross_component.select(
        "doc_id", "component", tile.alias("tile"), side.alias("side")
    ).distinct()


def _link_components_in_tiles(df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Link each ``component`` to the smallest component ID connected to it within a ``tile``."""

    def link_tile(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        new_labels = ShingleSets(tile["text"], similarity).link(
            old_labels, tile["side"].to_numpy()
        )
        nodes, first_indices = np.unique(old_labels, return_index=True)
        changed = nodes != new_labels[first_indices]
        return pa.table(
            {"node": nodes[changed], "parent": new_labels[first_indices][changed]}
        )

    tiles = df.select("tile", "component", "side", "text").groupBy("tile")
    return tiles.applyInArrow(link_tile, "node bigint, parent bigint")
