"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quaybook.llm.batches import arrow_schema

SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ra", "so", "ti", "vä", "en", "st", "or")

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "block chance component contaminated copies copy_no count cuts extra found hits kept label "
    "may_match quality rate revealing row_no salt size spans stratum value weight words a.b"
).split()


def words(count: int, seed, syllables=SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count: int, seed, syllables=SYLLABLES) -> str:
    return " ".join(words(word_count, seed, syllables))


def replace_random_words(text: str, num_replacements: int, seed) -> str:
    """Return the text with randomly chosen words replaced by new tokens."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"new{rng.getrandbits(40)}"
    return " ".join(tokens)


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = arrow_schema(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table, schema_ddl).coalesce(3)


def corpus(spark: SparkSession, rows: Iterable[tuple], *extra_fields: str) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, any extra fields and all conflicting columns."""
    rows = table(
        spark, rows, ", ".join(["doc_id bigint", "text string", *extra_fields])
    )
    return rows.select(
        *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES), "*"
    )


def check_passthrough_and_collect(
    result: DataFrame, documents: DataFrame
) -> list[tuple]:
    """Assert the schema and passthrough columns are unchanged; return sorted (id, text) pairs."""
    assert result.dtypes == documents.dtypes
    rows = result.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return sorted(((row.doc_id, row.text) for row in rows), key=lambda row: row[0])
