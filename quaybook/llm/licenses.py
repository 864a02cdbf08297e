"""Detect licenses by hashing canonicalized text, using only Spark SQL functions.

Canonicalization lowercases the text, normalizes spelling variants, and strips copyright lines, list
markers, punctuation and whitespace. Each document's digest is hash-joined to the digests of known
license texts. Paragraphs and lines are matched the same way, to detect license headers in source
files and notices in articles. Matching is exact: changing a single word prevents a match.
"""

import re
from collections.abc import Iterator
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    trim,
    unhex,
    when,
)

from quaybook.functions.literals import literal_array
from quaybook.llm.corpus import drop_null_doc_ids
from quaybook.llm.license_texts import (
    EQUIVALENT_SPELLINGS,
    LICENSES,
    NOTICE_SUBJECTS,
    NOTICE_VERBS,
    TERMS,
    License,
)
from quaybook.operators.columns import with_pinned_column
from quaybook.operators.joins import join_few
from quaybook.sinks.scratch import staged

# Minimum canonical length for a paragraph to identify a license. It must also be unique to it.
_MIN_PARAGRAPH_LETTERS = 100

# Line prefixes to strip: a copyright statement or list marker, after any comment characters.
_COPYRIGHT = r"(?:copyright *(?:\(c\)|©|[0-9]{4}|[<\[])|©|\(c\) *[0-9]{4}).*?(?=all rights res|$)"
_LIST_MARKER = r"[0-9]{1,2}[.)](?= )"
_LINE_PREFIX = rf"\n[^\n\p{{L}}\p{{N}}(©]*+(?md:{_COPYRIGHT}|\(?{_LIST_MARKER})"
_NON_ALPHANUMERIC = r"[^\n\p{L}\p{N}]+"
_RESERVED = "allrightsreserved"


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Build a ``scan_licenses`` catalog with ``license``, ``terms`` and ``text`` per variant."""
    rows = [
        {"license": spdx_id, "terms": license_info.terms, "text": text}
        for spdx_id, license_info in LICENSES.items()
        for text in _iter_license_variants(spdx_id, license_info)
    ]
    entries = literal_array(
        rows, "struct<license: string, terms: string, text: string>"
    )
    return spark.range(1, numPartitions=1).select(inline(entries))


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, highest-precedence ``terms``, and
    ``text_license``, which is set only when the entire text matches a license.

    ``catalog`` defaults to ``build_license_catalog`` and must have the same schema. Unmatched
    documents, including null or empty ones, get no licenses and null terms. Duplicate rows each get
    the same result. A text listed under several licenses matches all of them, and ``text_license``
    is the first by name. Catalog rows with no license or no text are ignored.
    """
    documents = drop_null_doc_ids(documents)
    catalog = (
        build_license_catalog(documents.sparkSession) if catalog is None else catalog
    )
    segments = _extract_canonical_segments(documents, "doc_id").select(
        "doc_id", "scope", _digest()
    )
    precedence = array_position(literal_array(TERMS), col("terms"))
    matches = (
        join_few(segments, staged(_build_license_digests(catalog)), ["digest"])
        .groupBy("doc_id")
        .agg(
            array_sort(collect_set("license")).alias("licenses"),
            F.max(struct(precedence, "terms"))["terms"].alias("terms"),
            F.min(when(col("scope") == "text", col("license"))).alias("text_license"),
        )
    )
    report = documents.select("doc_id").join(matches, "doc_id", "left")
    return report.withColumn("licenses", coalesce("licenses", array()))


def _iter_license_variants(spdx_id: str, license_info: License) -> Iterator[str]:
    yield f"SPDX-License-Identifier: {spdx_id}"
    names = [
        f"{article} {name}"
        for article, name in product(("", "a", "the"), license_info.names)
    ]
    for subject, verb, name in product(NOTICE_SUBJECTS, NOTICE_VERBS, names):
        yield f"{subject} {verb} under {name}"
    for title, text in product(["", *names], license_info.texts):
        yield f"{title}\n\n{text}"


def _build_license_digests(catalog: DataFrame) -> DataFrame:
    """Return ``digest``, ``license`` and ``terms`` for full texts and distinctive paragraphs."""
    is_full_text = col("scope") == "text"
    is_long_paragraph = (col("scope") == "paragraph") & (
        length("canonical") >= _MIN_PARAGRAPH_LETTERS
    )
    segments = _extract_canonical_segments(
        catalog.filter(col("license").isNotNull()), "license", "terms"
    )
    license_struct = struct("license", "terms")
    digest_licenses = when(size("any") == 1, col("any")).otherwise(col("whole"))
    return (
        segments.filter(is_full_text | is_long_paragraph)
        .groupBy(_digest())
        .agg(
            collect_set(license_struct), collect_set(when(is_full_text, license_struct))
        )
        .toDF("digest", "any", "whole")
        .select("digest", inline(digest_licenses))
        .coalesce(1)
    )


def _extract_canonical_segments(df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``canonical`` form and ``scope`` of each full text, paragraph and line."""
    text = col("text")
    df = with_pinned_column(df.select(*keys, text), "text", lower(text))
    normalized = text
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        normalized = regexp_replace(normalized, _spelling_pattern(variant), standard)
    has_variant = text.rlike("|".join(map(_spelling_pattern, EQUIVALENT_SPELLINGS)))
    lines = concat(lit("\n"), when(has_variant, normalized).otherwise(text))
    lines = regexp_replace(
        regexp_replace(lines, _LINE_PREFIX, "\n"), _NON_ALPHANUMERIC, ""
    )
    df = with_pinned_column(df, "text", lines)

    # "All rights reserved" is a notice on its own, but just a copyright line suffix in longer text.
    body = replace(replace(text, lit(_RESERVED)), lit("\n\n"), lit(" "))
    df = with_pinned_column(df, "paragraphs", replace(body, lit("\n")))
    full_text = when(trim("paragraphs") == "", replace(text, lit("\n")))
    scopes = {
        "text": array(full_text.otherwise(replace("paragraphs", lit(" ")))),
        "paragraph": split("paragraphs", " "),
        "line": split(text, "\n"),
    }
    segments_by_scope = map_from_arrays(literal_array(scopes), array(*scopes.values()))
    return (
        df.select(*keys, explode(segments_by_scope).alias("scope", "units"))
        .select(*keys, "scope", explode("units").alias("canonical"))
        .filter(col("canonical") != "")
    )


def _spelling_pattern(variant: str) -> str:
    """Build a regex that matches a spelling variant, even when wrapped across comment lines."""
    return r"\W+".join(map(re.escape, variant.split()))


def _digest() -> Column:
    return unhex(sha2("canonical", 256)).alias("digest")
