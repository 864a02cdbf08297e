"""Joins for large tables with potentially skewed keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from quaybook.functions.literals import literal_array
from quaybook.operators import bloom
from quaybook.operators.columns import column_named, unused_column_name
from quaybook.operators.ranges import build_range_filter
from quaybook.session import shuffle_partitions
from quaybook.sinks.scratch import staged

# A key is hot once it has a quarter of an average task's rows; a salt bucket is a quarter of that.
_HOT_KEYS_PER_TASK = 4
_MIN_SALT_BUCKETS = 4
_MIN_HOT_KEY_ROWS = 1_000
_SAMPLE_FRACTION = 0.02

# Key-only tables compress so well that millions of rows look small, so cap the row count as well.
MAX_BROADCAST_KEYS = 100_000


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    bare_keys: bool = False,
) -> DataFrame:
    """Join ``rows`` to a computed lookup ``table`` using ``join_stored``.

    Spark estimates an aggregate to be as large as its input. If that rules out a broadcast, the
    table is staged first to get its actual size, which often avoids shuffling ``rows``.
    A key-only table (``bare_keys``) is never broadcast above ``MAX_BROADCAST_KEYS`` rows.
    """
    table = _stage_if_large(table)
    if bare_keys:
        return _join_keys(join_stored, rows, table, keys, how)
    return join_stored(rows, table, keys, how)


def join_stored(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows`` to a ``table`` with one or a few rows per key.

    The table is broadcast only if its size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise ``rows`` is sampled for hot keys and both sides are shuffled. Hot keys are salted to
    spread them across tasks, and their table rows are replicated for each salt value.
    """
    if _fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    return _salted_join(rows, table, keys, how)


def join_few(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_stored``, for wide ``rows`` (such as files or texts) that rarely match.

    If the table is too large to broadcast, a Bloom filter on its keys selects the candidate rows.
    Only those are shuffled and joined exactly; the rest skip the shuffle.
    """
    return _join_candidates(join_stored, rows, table, list(keys), how)


def join_by_id(
    rows: DataFrame, table: DataFrame, id_col: str, how: str = "inner"
) -> DataFrame:
    """Join like ``join_few`` on a unique ID of ``rows``, which needs no skew handling."""
    return _join_candidates(type(rows).join, rows, table, [id_col], how)


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join wide ``rows`` on all columns of ``ids``, whether few or most rows match."""
    ids = _stage_if_large(ids)
    if _fits_broadcast(ids):
        return join_stored(rows, ids, ids.columns, "left_semi")
    flag_col = unused_column_name("is_wanted", rows)
    return flag_by_ids(rows, ids, flag_col).filter(flag_col).drop(flag_col)


def flag_by_ids(rows: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col`` to wide ``rows``, true if their ID is in the materialized ``members``.

    If ``members`` is too large to broadcast, one Bloom filter identifies definite non-members and
    another identifies definite members. Only the few rows that match both filters are shuffled.
    """
    keys = members.columns
    flagged = members.distinct().withColumn(flag_col, lit(True))

    def flag_by_join(df: DataFrame, table: DataFrame) -> DataFrame:
        return df.join(table, keys, "left").withColumn(
            flag_col, col(flag_col).isNotNull()
        )

    if _fits_broadcast(members):
        return flag_by_join(rows, broadcast(flagged))
    non_members = staged(rows.select(*keys).join(members, keys, "left_anti"))
    member_count = members.count()
    non_member_count = non_members.count()
    if min(member_count, non_member_count) > bloom.MAX_KEYS:
        return flag_by_join(rows, flagged)

    key_hash = _key_hash(rows, keys)
    non_member_col = unused_column_name("may_be_other", rows)
    probed = bloom.probe(rows, members, key_hash, member_count, flag_col)
    probed = bloom.probe(
        probed, non_members, key_hash, non_member_count, non_member_col
    )
    is_ambiguous = col(flag_col) & col(non_member_col)
    resolved = flag_by_join(probed.filter(is_ambiguous).drop(flag_col), flagged)
    return resolved.unionByName(probed.filter(~is_ambiguous)).drop(non_member_col)


def prefilter_by_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune ``existing``, keeping at least the rows matching non-null ``keys`` in ``incoming``.

    Only ranges of the first key that cover incoming rows are read, which helps when the table is
    stored sorted by that key. A large table is then semi-joined to keep only the matching rows.
    Up to ``MAX_BROADCAST_KEYS`` incoming keys go through the driver; larger sets are shuffled.
    """
    if not _size(existing):
        return existing
    pruned = existing.filter(build_range_filter(incoming, keys[0]))
    if _fits_broadcast(existing):
        return pruned
    incoming_keys = staged(incoming.select(*keys).distinct())
    return _join_keys(join_few, pruned, incoming_keys, keys, "left_semi")


def find_duplicates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *detail_cols: str
) -> DataFrame:
    """Return all but the first row by ``order`` in each group of rows with equal ``keys``.

    The ``original`` struct holds the ``order`` and ``detail_cols`` columns of that first row.
    Duplicates are joined only to their original, never to each other, regardless of group size.
    """
    rows = staged(rows)
    row_id = struct(*order, *detail_cols)
    originals = (
        rows.groupBy(*keys)
        .agg(F.min(row_id).alias("original"), count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    return join_lookup(rows, originals, keys).filter(row_id != col("original"))


def split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key fits in a single task and those with a hot key.

    Hot keys are estimated from a sample, but all rows of a key always end up on the same side.
    If there are no hot keys, the optimizer knows the second DataFrame is empty and prunes it.
    """
    key_hash = _key_hash(rows, keys)
    is_hot = key_hash.isin(list(_find_hot_keys(rows, key_hash)))
    return rows.filter(~is_hot), rows.filter(is_hot)


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = _key_hash(rows, keys)
    hot_keys = _find_hot_keys(rows, key_hash)
    if not hot_keys:
        return rows.join(table, list(keys), how)

    # Use a deterministic salt so that a retried task sends each row to the same partition.
    salt = unused_column_name("salt", rows, table)
    n_salts = _salt_bucket_count(hot_keys, key_hash)
    numeric_cols = [
        column_named(f.name) for f in rows.schema if isinstance(f.dataType, NumericType)
    ]
    salted = rows.withColumn(
        salt, pmod(F.hash(spark_partition_id(), *numeric_cols), n_salts)
    )
    replicated = table.withColumn(salt, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, salt], how).drop(salt)


def _join_keys(
    join: Callable[..., DataFrame],
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Use ``join`` for a small key set; otherwise hint a sort-merge join to prevent a broadcast."""
    if table.count() <= MAX_BROADCAST_KEYS:
        return join(rows, table, keys, how)
    return _salted_join(rows, table.hint("merge"), keys, how)


def _join_candidates(
    join: Callable[..., DataFrame],
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
) -> DataFrame:
    if _fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    if (key_count := table.count()) > bloom.MAX_KEYS:
        return join(rows, table, keys, how)
    candidates, unmatched = bloom.split_by_membership(
        rows, table, _key_hash(rows, keys), key_count
    )
    joined = join(candidates, table, keys, how)
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def _stage_if_large(table: DataFrame) -> DataFrame:
    return table if _fits_broadcast(table) else staged(table)


def _size(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _fits_broadcast(table: DataFrame) -> bool:
    conf = table.sparkSession._jsparkSession.sessionState().conf()
    return _size(table) <= conf.autoBroadcastJoinThreshold()


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys consistently on both sides of a join, even if their types differ."""
    return xxhash64(*(col(name).cast(rows.schema[name].dataType) for name in keys))


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets, estimated from a sample."""
    max_hot_keys = _HOT_KEYS_PER_TASK * shuffle_partitions(rows.sparkSession)
    sample = rows.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    min_sample_rows = _MIN_HOT_KEY_ROWS * _SAMPLE_FRACTION
    counts_df = sample.rollup("key").count().filter(col("count") >= min_sample_rows)
    counts = dict(counts_df.orderBy(desc("count")).take(max_hot_keys + 1))
    threshold = max(min_sample_rows, counts.pop(None, 0) / max_hot_keys)
    return {
        key_hash: math.ceil(_MIN_SALT_BUCKETS * n / threshold)
        for key_hash, n in counts.items()
        if n >= threshold
    }


def _salt_bucket_count(hot_keys: dict[int, int], key_hash: Column) -> Column:
    """Look up a key's salt bucket count in a literal hash table; 1 if the key is not hot."""
    buckets: list[list[int]] = [[] for _ in range(len(hot_keys) // 8 + 1)]
    for hot_key in hot_keys:
        buckets[hot_key % len(buckets)].append(hot_key)
    counts = literal_array(
        ([1, *map(hot_keys.get, keys)] for keys in buckets), "array<int>"
    )
    bucket = pmod(key_hash, lit(len(buckets))).cast("int")
    position = array_position(
        get(literal_array(buckets, "array<bigint>"), bucket), key_hash
    )
    return get(get(counts, bucket), position.cast("int"))
