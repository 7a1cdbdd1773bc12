"""Connected components of a graph, using only joins and aggregations.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). In practice the number of iterations is logarithmic
in the graph's diameter, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tillwatch.operators.keyed import join_lookup
from tillwatch.sources.workspace import materialize


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per linked `node`, with its component's minimum node as `component`."""
    edges = links.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "edges")
    members = edges.select(col("high").alias("node"), col("low").alias("component"))
    roots = members.select(col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = join_lookup(edges, _get_min_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either is a root or has a single edge, leading to its root."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_unconverged = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
