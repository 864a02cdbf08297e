"""Repair malformed files by detecting the header row and realigning fields.

Each input row holds one ``record`` of a file and its ``record_no``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    max_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    try_add,
    try_element_at,
    when,
    zip_with,
)

from quaybook.functions.cells import month_number
from quaybook.functions.dates import STANDARD_DATES, parse_timestamp_utc
from quaybook.functions.fields import (
    has_surplus,
    detect_header_separator,
    split_fields,
    unquote,
)
from quaybook.functions.headers import parse_header_names, year_columns
from quaybook.functions.literals import literal_array
from quaybook.functions.numbers import tolerant_number
from quaybook.functions.text import is_missing
from quaybook.operators.columns import with_pinned_column
from quaybook.operators.groups import first_per_key
from quaybook.operators.joins import join_lookup
from quaybook.vocabulary import FALLBACK_DATE_FORMATS, ORIGINS, SNIFFED_SEPARATORS

ALL_DATE_FORMATS = (STANDARD_DATES, *FALLBACK_DATE_FORMATS)

_PUNCTUATION = "[ _()-]"
_YEAR_IN_NAME = r"^\D{0,5}((?:19|20)\d\d)\D{0,2}\z"
_DATE_START = r"^\d+([-./])\d+\1\d"
_ALIASES = sorted(
    {alias for origin in ORIGINS for role in origin.aliases for alias in role}
)
_DATE_ALIASES = sorted({alias for origin in ORIGINS for alias in origin.aliases.date})
_ALIAS_BY_NORMALIZED_NAME = {
    re.sub(_PUNCTUATION, "", alias): alias for alias in _ALIASES
}


def split_by_detected_header(records: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Detect each file's header and split the records after it by the header's separator.

    The header is the record with the most known column names. Adds ``fields``, ``separator``,
    ``width``, ``header_no`` and ``header``. Name variants like ``rund vekt`` and ``år 2024``
    are normalized, which sets ``is_respelt``.
    """
    raw_header = col("written")
    header = col("header")
    years = F.filter(header, lambda name: name.rlike(_YEAR_IN_NAME))
    known_count = size(
        array_union(array_intersect(header, literal_array(_ALIASES)), years)
    )
    separator = detect_header_separator(col("record"), SNIFFED_SEPARATORS.values())
    candidates = (
        with_pinned_column(records, "separator", separator)
        .filter(col("separator").isNotNull())
        .transform(
            with_pinned_column,
            "written",
            parse_header_names(col("record"), col("separator")),
        )
        .filter(~exists(raw_header, _is_month_or_date))
        .transform(with_pinned_column, "header", _canonicalize_header(raw_header))
        .select(
            *file_key,
            (-known_count).alias("rank"),
            col("record_no").alias("header_no"),
            "separator",
            "header",
            (header != raw_header).alias("is_respelt"),
        )
        .filter(col("rank") < 0)
    )
    headers = first_per_key(candidates, file_key, ["rank", "header_no"])
    return (
        join_lookup(records, headers, file_key)
        .filter(col("record_no") > col("header_no"))
        .withColumn("fields", split_fields(col("record"), col("separator")))
        .withColumn("width", size(header))
        .drop("record", "rank")
    )


def realign_fields(records: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Realign records with extra fields to the header width; ``fields`` is null if ambiguous.

    Extra fields are either trailing data or caused by an unescaped separator inside one field.
    Candidate alignments are ranked by how well they match the header, then the file's well-formed
    records. If there are no such records, an unnamed trailing column is the most likely cause.
    Adds ``is_realigned`` and the month and date column positions, ``month_no`` and ``dated_no``.
    """
    flagged = records.withColumn(
        "is_realigned", has_surplus(col("fields"), col("width"))
    )
    profiles = _profile_columns(flagged.filter(~col("is_realigned")), file_key)
    scored = when(
        col("is_realigned"), transform(_candidate_alignments(), _score_alignment)
    )
    top_score = array_max("readings")["score"]
    best = array_distinct(
        F.filter("readings", lambda reading: reading["score"] == top_score)
    )
    fields = when(~col("is_realigned"), col("fields")).when(
        size(best) == 1, best[0].cells
    )
    return (
        join_lookup(flagged, profiles, file_key, "left")
        .transform(with_pinned_column, "readings", scored)
        .transform(with_pinned_column, "fields", fields)
        .drop("readings", "shape")
    )


def _is_month_or_date(text: Column) -> Column:
    return month_number(text).isNotNull() | text.rlike(_DATE_START)


def _canonicalize_header(header: Column) -> Column:
    alias_map = map_from_arrays(
        literal_array(_ALIAS_BY_NORMALIZED_NAME),
        literal_array(_ALIAS_BY_NORMALIZED_NAME.values()),
    )
    lacks_years = size(year_columns(header)) == 0

    def canonicalize_name(name: Column) -> Column:
        alias = try_element_at(alias_map, regexp_replace(name, _PUNCTUATION, ""))
        year = regexp_extract(name, _YEAR_IN_NAME, 1)
        return (
            when(name.isin(_ALIASES), name)
            .when((year != "") & lacks_years, year)
            .otherwise(coalesce(alias, name))
        )

    return transform(header, canonicalize_name)


def _profile_columns(aligned_records: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Count the cell types in each column per file, returning the counts in the ``shape`` map."""
    kind = col("kind")
    column_no = col("position") + 1
    date_column_no = when(kind == "date", column_no)
    return (
        aligned_records.select(
            *file_key, posexplode("fields").alias("position", "field")
        )
        .transform(with_pinned_column, "cell", unquote(col("field")))
        .groupBy(*file_key, "position", _classify_cell(col("cell")).alias("kind"))
        .count()
        .groupBy(*file_key)
        .agg(
            map_from_entries(
                collect_list(struct(concat_ws(":", "position", "kind"), "count"))
            ).alias("shape"),
            max_by(column_no, when(kind == "month", struct("count", -column_no))).alias(
                "month_no"
            ),
            when(count(date_column_no) == 1, F.max(date_column_no)).alias("dated_no"),
        )
    )


def _candidate_alignments() -> Column:
    """Build candidates by truncating the record or merging extra fields into each field in turn."""
    fields, width = col("fields"), col("width")
    nonempty_positions = transform(
        fields, lambda field, i: when(~field.isin("", '""'), i + 1)
    )
    extra_count = array_max(nonempty_positions) - width

    def merge_fields_at(column_no: Column) -> Column:
        parts = F.slice(fields, column_no, extra_count + 1)
        return concat(
            F.slice(fields, 1, column_no - 1),
            array(call_function("array_join", parts, col("separator"))),
            F.slice(fields, column_no + extra_count + 1, width - column_no),
        )

    merged = transform(sequence(lit(1), width), merge_fields_at)
    return concat(array(F.slice(fields, 1, width)), merged)


def _score_alignment(reading: Column, number: Column) -> Column:
    """Score an alignment and mask its irrelevant cells so equivalent candidates compare equal."""
    kinds = transform(reading, lambda field: _classify_cell(unquote(field)))

    def score_cell(cell: Column, position: Column) -> Column:
        name = get("header", position)
        kind = cell["kind"]
        is_amount = name.isin(_ALIASES) | name.rlike(r"^\d+\z")
        expected = when(name.isin(_DATE_ALIASES), "date").when(is_amount, "number")
        is_relevant = when(expected.isNull(), kind.isin("date", "month")).otherwise(
            kind != "text"
        )
        frequency = try_element_at("shape", concat_ws(":", position, kind))
        return struct(
            when((kind != expected) & (kind != "missing"), -1)
            .otherwise(0)
            .alias("fit"),
            coalesce(frequency, kind.isin("date", "month").cast("bigint")).alias(
                "likeness"
            ),
            when(is_relevant, cell["text"]).otherwise("?").alias("text"),
        )

    def sum_scores(cells: Column) -> Column:
        zero = lit(0).cast("bigint")
        totals = [aggregate(cells[name], zero, try_add) for name in ("fit", "likeness")]
        totals.append(((number == 0) & col("shape").isNull()).cast("bigint"))
        return struct(array(*totals).alias("score"), cells["text"].alias("cells"))

    cells = zip_with(
        reading, kinds, lambda a, b: struct(a.alias("text"), b.alias("kind"))
    )
    # Wrap the scored cells in a one-element array so they are evaluated once for all three uses.
    return transform(array(transform(cells, score_cell)), sum_scores)[0]


def _classify_cell(cell: Column) -> Column:
    return (
        when(is_missing(cell), "missing")
        .when(tolerant_number(cell).isNotNull(), "number")
        .when(parse_timestamp_utc(cell, ALL_DATE_FORMATS).isNotNull(), "date")
        .when(month_number(cell).isNotNull(), "month")
        .otherwise("text")
    )
