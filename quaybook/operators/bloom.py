"""Bloom filter for identifying, without a shuffle, rows that cannot match a large table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from quaybook.operators.columns import unused_column_name

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_WORDS_PER_ROW = 16
# Cap the broadcast filter at this many rows (about 50 MB), regardless of the key count.
_MAX_ROWS = 1 << 18
# Above this key count, the filter saturates and most rows would pass it.
MAX_KEYS = 24 * _WORDS_PER_ROW * _MAX_ROWS


def split_by_membership(
    probe_df: DataFrame, build_df: DataFrame, key_hash: Column, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible ``key_hash`` matches in ``build_df`` and definite non-matches."""
    flag_col = unused_column_name("may_match", probe_df)
    probed = probe(probe_df, build_df, key_hash, key_count, flag_col)
    return probed.filter(flag_col).drop(flag_col), probed.filter(~col(flag_col)).drop(
        flag_col
    )


def probe(
    probe_df: DataFrame,
    build_df: DataFrame,
    key_hash: Column,
    key_count: int,
    flag_col: str,
) -> DataFrame:
    """Add ``flag_col``, which is false only if the row's ``key_hash`` is not in ``build_df``.

    Each of the ``key_count`` build-side keys sets a few bits in one word of a blocked Bloom filter.
    """
    block_count = min(key_count // (_KEYS_PER_WORD * _WORDS_PER_ROW) + 1, _MAX_ROWS)
    block_index = pmod(xxhash64(key_hash), lit(block_count))
    word_index = pmod(key_hash, lit(_WORDS_PER_ROW)).cast("int")
    bit_positions = [
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    ]
    one = lit(1).cast("bigint")
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions),
    )

    word_exprs = [f"bit_or(if(word = {i}, bits, 0))" for i in range(_WORDS_PER_ROW)]
    block_col = unused_column_name("row_no", probe_df)
    words_col = unused_column_name("words", probe_df)
    bitmap = (
        build_df.select(
            block_index.alias(block_col), word_index.alias("word"), mask.alias("bits")
        )
        .groupBy(block_col)
        .agg(expr(f"array({', '.join(word_exprs)})").alias(words_col))
    )
    probed = probe_df.join(
        broadcast(bitmap), block_index == col(block_col), "left"
    ).drop(block_col)
    return probed.withColumn(
        flag_col, get(words_col, word_index).bitwiseAND(mask).eqNullSafe(mask)
    ).drop(words_col)
