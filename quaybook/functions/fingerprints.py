"""Fingerprint groups of rows without collecting a group into a single task."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, md5, unhex, xxhash64


def multiset_fingerprint(*columns: Column) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent hash.

    Sums two independent 64-bit hashes of each row, which allows partial aggregation before the
    shuffle and reduces a group of any size to 128 bits. Nulls compare equal.
    """
    # Hashing skips nulls, so add null flags to distinguish (null, 1) from (1, null).
    hash_inputs = [expr for column in columns for expr in (column.isNull(), column)]
    sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(19,0)"))
        for seed in (1, 2)
    ]
    return unhex(md5(concat_ws(":", count("*"), *sums)))
