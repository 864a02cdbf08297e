"""Encode errors as priority ranks, so that a file's error is the ``min`` over its records."""

from pyspark.sql import Column
from pyspark.sql.functions import get, least, lit, when

from quaybook.functions.literals import literal_array
from quaybook.vocabulary import ERROR_CODES


def fault_rank(**conditions: Column) -> Column:
    """Return the rank of the highest-priority error whose condition is true, or null."""
    ranks = [
        when(condition, ERROR_CODES.index(code))
        for code, condition in conditions.items()
    ]
    return least(*ranks, lit(None))


def fault_name(rank: Column) -> Column:
    """Return the error code for a rank, or null for a null rank."""
    return get(literal_array(ERROR_CODES), rank)
