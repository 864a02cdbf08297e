"""Report queries that run the corpus operators on the tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings``. Text and list
outputs are reported as digests, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from quaybook.llm.decontamination import find_contamination
from quaybook.llm.language import identify_languages, train_language_models
from quaybook.llm.licenses import scan_licenses
from quaybook.llm.mixing import assign_cyclic_weights, plan_mix
from quaybook.llm.near_duplicates import group_near_duplicates
from quaybook.llm.quality import score_quality
from quaybook.llm.search import top_k_by_inner_product
from quaybook.llm.shingles import SimilarityConfig
from quaybook.llm.substrings import find_repeated_passages
from quaybook.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, using source as host and language as path since there is no URL."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(documents, labels, host=col("source"), path=col("lang"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 matches for every 20th vector, quantizing components in steps of 1/64."""

    def quantize(component: Column) -> Column:
        scaled = 64 * component.cast("double")
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return top_k_by_inner_product(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the common licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% ``held_out`` from training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        documents, train_language_models(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates by word bigrams and flag the document kept from each group."""
    documents = read_table(spark, data_dir, "documents")
    return group_near_duplicates(documents, SimilarityConfig(shingle_words=2))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document for a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest."""
    deduplicated = find_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
