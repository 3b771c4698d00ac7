"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlex.llm.frames import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map every non-root node to its component's root (smallest node). Input and output are ``(node, root)`` rows.

    Alternates large-star and small-star steps (Kiveris et al., SoCC 2014) until every component is a star.
    The number of iterations grows logarithmically with component size. A node's neighbours are never
    collected in one place, and each iteration is materialized to shared storage.
    """
    oriented_df = edges_df.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    graph_df = materialize(oriented_df.filter("node != root").distinct(), "components")
    while not _has_converged(graph_df):
        graph_df = materialize(_small_star(_large_star(graph_df)), "components")
    return graph_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = edges_df.join(_min_neighbours(edges_df), "node")
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.select("node", F.lit(1).alias("down")).union(
        edges_df.select("root", F.lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("down").alias("down"), F.count("*").alias("degree")
    )
    return not degrees_df.filter("down > 0 and degree > 1").count()
