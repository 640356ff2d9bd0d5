"""Connected components by alternating large-star and small-star contractions.

The algorithm follows Kiveris et al., "Connected components in MapReduce and beyond". It needs only each
node's minimum neighbour, so no task has to collect a whole component or adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from doseledger.operators.skew import build_hot_key_condition, salted_join
from doseledger.sources.workspace import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Reduce edges from ``id`` to a smaller ``root`` to one edge per id, pointing to its component's minimum id.

    The minimum id of a component has no row. Each iteration is written to a table to avoid recomputation.
    """
    edges = store(edges.distinct())
    while not _is_star_forest(edges):
        root_parents = _min_neighbours(edges).withColumnRenamed("id", "root")
        large_star = salted_join(
            edges,
            root_parents,
            ["root"],
            "left",
            build_hot_key_condition(edges, ["root"]),
        )
        large_star = large_star.select("id", coalesce("least", "root").alias("root"))
        # Small-star: a node keeps the edge to its minimum neighbour and reattaches its other smaller neighbours to it.
        source_id = when(col("root") == col("least"), col("id")).otherwise(col("root"))
        small_star = large_star.join(_min_neighbours(large_star), "id").select(
            source_id.alias("id"), col("least").alias("root")
        )
        edges = store(small_star.distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("root", "id")).alias("is_leaf", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("links")
    )
    return nodes.filter((col("is_leaf") == 1) & (col("links") > 1)).count() == 0
