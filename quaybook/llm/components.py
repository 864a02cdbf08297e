"""Find connected components by contraction, for graphs with long chains and high-degree nodes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from quaybook.operators.chains import find_roots
from quaybook.operators.joins import join_stored
from quaybook.sinks.scratch import IterationStager, staged_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its smallest reachable node.

    That node identifies the ``component`` and has no row of its own. Each node is linked to its
    smallest neighbour, and the resulting trees are contracted to their roots until no edges remain
    between them. Every two contractions at least halve the number of nodes that still have edges.
    """
    return staged_result(
        edges.sparkSession, lambda: _contract_graph(edges).toDF("node", "component")
    )


def _contract_graph(input_edges: DataFrame) -> DataFrame:
    stager, forests = IterationStager(), []
    edges = stager.staged(_canonicalize_edges(input_edges))
    while not edges.isEmpty():
        roots = find_roots(edges.groupBy("node").agg(F.min("parent").alias("parent")))
        forests.append(roots.select("node", col("root").alias("parent")))
        for endpoint in edges.columns:
            joined_df = join_stored(
                edges, forests[-1].toDF(endpoint, "root"), [endpoint], "left"
            )
            edges = joined_df.withColumn(endpoint, coalesce("root", endpoint)).drop(
                "root"
            )
        edges = stager.staged(_canonicalize_edges(edges))
    parent_edges = reduce(DataFrame.union, forests, edges)
    return (
        find_roots(parent_edges).select("node", "root")
        if len(forests) > 1
        else parent_edges
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = edges.columns
    oriented_df = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    return oriented_df.filter(col("node") != col("parent")).distinct()
