"""Traverse graphs of any depth in which every ``node`` has at most one ``parent``.

Both traversals use pointer jumping: each join doubles the path length, so a chain of a million
edges takes twenty iterations. Each iteration is staged until the next completes, which keeps query
plans short and limits recomputation after an executor failure to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from quaybook.operators.joins import join_stored
from quaybook.sinks.scratch import IterationStager


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node`` and its ``depth`` in edges.

    Both are null for a node that is part of a cycle or leads into one.
    """
    stager = IterationStager()
    paths = edges.select(
        "node",
        col("parent").alias("root"),
        lit(1).cast("bigint").alias("depth"),
        lit(False).alias("has_ended"),
    )
    # An unresolved acyclic chain has a node just past the current depth, which the next iteration
    # resolves. Once an iteration resolves no paths, only cycles remain.
    prev_unresolved_count = None
    while True:
        paths = stager.staged(paths)
        unresolved_count = paths.filter(~col("has_ended")).count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        paths = _extend_paths(paths)
        prev_unresolved_count = unresolved_count
    result_cols = [
        when(col("has_ended"), col(name)).alias(name) for name in ("root", "depth")
    ]
    return paths.select("node", *result_cols)


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return every (``node``, ``ancestor``) pair exactly once, even if the graph has cycles."""
    stager, max_depth = IterationStager(), 1
    pairs = edges.select(
        "node", col("parent").alias("ancestor"), lit(max_depth).alias("steps")
    )
    pairs = stager.staged(pairs)
    while not (frontier := pairs.filter(col("steps") == max_depth)).isEmpty():
        next_hops = pairs.toDF("ancestor", "beyond", "more_steps")
        extended = join_stored(frontier, next_hops, ["ancestor"]).select(
            "node", "beyond", col("steps") + col("more_steps")
        )
        min_steps = F.min("steps").alias("steps")
        pairs = stager.staged(
            pairs.union(extended).groupBy("node", "ancestor").agg(min_steps)
        )
        max_depth *= 2
    return pairs.drop("steps")


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with its end node's path, or mark it resolved if none exists."""
    next_hops = paths.toDF("root", "next_root", "next_depth", "next_has_ended")
    extended = join_stored(
        paths.filter(~col("has_ended")), next_hops, ["root"], "left"
    ).select(
        "node",
        coalesce("next_root", "root"),
        col("depth") + coalesce("next_depth", lit(0)),
        coalesce("next_has_ended", lit(True)),
    )
    return paths.filter("has_ended").union(extended)
