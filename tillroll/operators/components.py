"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never
grows, and in practice a chain of n nodes needs about log2(n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillroll.operators.joins import skew_join
from tillroll.storage import materialized


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined = skew_join(
        edges, min_neighbours.withColumnRenamed("node", "low"), "low", "left"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    other_endpoint = when(col("low") == col("smallest"), col("high")).otherwise(
        col("low")
    )
    joined = skew_join(edges, min_neighbours, "high")
    return joined.select(
        other_endpoint.alias("high"), col("smallest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.where((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for a two-column edge list, where the root is the component's smallest node.

    Root nodes have no row of their own.
    """
    src_col, dst_col = edge_list.columns
    edges = materialized(
        edge_list.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _has_converged(edges):
        edges = materialized(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))
