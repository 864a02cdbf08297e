"""Helpers for resolving columns by name. None of them triggers a Spark job."""

from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import StructType

from quaybook.functions.text import WHITE_SPACE


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or only digits."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Suffix duplicate names with ``.1``, ``.2``, etc., leaving the first occurrence unchanged."""
    seen: dict[str, str] = {}
    for name in names:
        candidates = (f"{name}.{suffix}" if suffix else name for suffix in count())
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen[unique_name.lower()] = unique_name
    return list(seen.values())


def unused_column_name(prefix: str, *tables: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``tables``."""
    existing = {name.lower() for table in tables for name in table.columns}
    return next(name for i in count() if (name := prefix + "_" * i) not in existing)


def normalize_headers(table: DataFrame) -> DataFrame:
    """Trim and lowercase column names, preserving inner spaces, brackets and non-ASCII letters."""
    return table.toDF(
        *deduplicate_names(name.strip(WHITE_SPACE).lower() for name in table.columns)
    )


def find_alias(table: DataFrame, aliases: Sequence[str]) -> Column | None:
    """Return the column for the first matching alias, regardless of column order, or None."""
    names = table.columns
    return next((column_named(alias) for alias in aliases if alias in names), None)


def resolve_required_column(
    table: DataFrame, role: str, aliases: Sequence[str]
) -> Column:
    """Return the column for the first matching alias, or raise an error naming ``role``."""
    column = find_alias(table, aliases)
    if column is None:
        raise MissingColumnError(
            f"No {role} column: expected one of {list(aliases)} among {table.columns}"
        )
    return column


def resolve_optional_column(
    table: DataFrame, aliases: Sequence[str], default: Column
) -> Column:
    """Return the column for the first matching alias, or ``default``."""
    column = find_alias(table, aliases)
    return default if column is None else column


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from the plan."""
    return spark.createDataFrame([], schema).limit(0)


def with_pinned_column(table: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but block predicate pushdown on it.

    The optimizer pushes a filter below a projection by inlining the projected expression, which
    parses every string twice. It does not push such filters past a generator.
    """
    return table.withColumn(name, explode(array(value)))
