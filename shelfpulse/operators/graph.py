"""Connected components and shortest-path distances, computed with iterative joins.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.joins import lookup_join
from shelfpulse.session import materialize_as_parquet

# Completed BFS levels are merged at this interval to keep the query plan small.
LEVELS_PER_MERGE = 16


def connected_components(df: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component, as ``component``.

    ``df`` is an edge list with two columns of the same type. The smallest node of each component
    has no output row. Large-star and small-star steps (Kiveris et al., 2014) flatten any chain in
    a logarithmic number of iterations, without collecting the neighbours of high-degree nodes.
    """
    edges_df = df.toDF("a", "b").where("a != b")
    edges_df = edges_df.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    ).distinct()
    while not _is_star_forest(edges_df := materialize_as_parquet(edges_df, "edges")):
        edges_df = _contract_edges(edges_df)
    return edges_df.toDF("node", "component")


def nearest_sources(groups_df: DataFrame, sources: Iterable[str]) -> DataFrame:
    """Find the nearest ``source`` (smallest on ties) and its ``distance`` for each ``node``.

    ``groups_df`` has one array column, and the nodes in each array form a clique. The
    breadth-first search alternates between nodes and groups to avoid generating pairwise edges.
    Both result columns are null for nodes that are unreachable from any source.
    """
    distinct_df = groups_df.select(
        F.sort_array(groups_df.columns[0]).alias("nodes")
    ).distinct()
    members_df = materialize_as_parquet(
        distinct_df.withColumn("group", F.unhex(F.md5(F.to_json("nodes"))))
        .select("group", F.explode("nodes").alias("node"))
        .withColumn("source", F.when(F.col("node").isin(*sources), F.col("node"))),
        "members",
    )
    frontier_df = members_df.select("node", "source").dropna().distinct()
    levels = []
    distance = 0
    # members_df keeps only unvisited groups; a non-null source marks their frontier nodes.
    while not frontier_df.isEmpty():
        levels.append(frontier_df.withColumn("distance", F.lit(distance)))
        if len(levels) == LEVELS_PER_MERGE:
            levels = [materialize_as_parquet(reduce(DataFrame.union, levels), "levels")]
        visited_df = (
            members_df.dropna().groupBy("group").agg(F.min("source").alias("via"))
        )
        joined_df = lookup_join(members_df.where("source IS NULL"), visited_df, "group")
        next_df = (
            joined_df.dropna(subset="via")
            .groupBy("node")
            .agg(F.min("via").alias("source"))
        )
        frontier_df = materialize_as_parquet(next_df, "frontier")
        distance = distance + 1
        unvisited_df = joined_df.where("via IS NULL").select("group", "node")
        members_df = materialize_as_parquet(
            lookup_join(unvisited_df, frontier_df, "node"), "members"
        )
    unreachable_df = members_df.selectExpr(
        "node", "source", "int(NULL) AS distance"
    ).distinct()
    return reduce(DataFrame.union, levels, unreachable_df)


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its low endpoint's smallest neighbour, then merge each node's edges."""

    def find_parents(df: DataFrame, node_col: str) -> DataFrame:
        return df.groupBy(F.col("high").alias(node_col)).agg(
            F.min("low").alias("parent")
        )

    large_star_df = lookup_join(edges_df, find_parents(edges_df, "low"), "low")
    large_star_df = large_star_df.selectExpr("high", "coalesce(parent, low) AS low")
    joined_df = lookup_join(large_star_df, find_parents(large_star_df, "high"), "high")
    return joined_df.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_leaf)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("any(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return nodes_df.where("unsettled").count() == 0
