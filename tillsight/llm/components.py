"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
Adjacency lists are never collected: each step is a per-node min aggregation and a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.joins import lookup
from tillsight.sources.scratch import stage


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = lookup(edges, _min_neighbours(edges, "low"), "low", spread_by="high")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges, "high"), "high", spread_by="low")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low"))


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).count() == 0


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for a two-column edge list, where root is the component's smallest node.

    Root nodes have no row. Each iteration is staged to shared storage to truncate the lineage.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = stage(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _has_converged(edges):
        edges = stage(_small_star_step(_large_star_step(edges)).distinct())
    return edges.toDF("node", "root")
