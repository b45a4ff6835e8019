"""Connected components of a graph with node IDs of any orderable type.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). The edge count never grows, and a path of n nodes converges in about log n iterations. Both steps concentrate
edges on a component's minimum node, so that hot key is aggregated map-side and joined with ``skew_join``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.operators.skew import skew_join
from rankfolio.sources.scratch import materialize


def _with_min_neighbour(links: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the smallest lower neighbour of the node in ``endpoint_col``, or null if it has none."""
    min_neighbours = links.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("least")
    )
    return skew_join(links, min_neighbours, [endpoint_col], "left")


def large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    return (
        _with_min_neighbour(links, "low")
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct()
    )


def small_star(links: DataFrame) -> DataFrame:
    """Keep only each ``high`` node's edge to its minimum neighbour, and connect its other lower neighbours to that."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        _with_min_neighbour(links, "high")
        .select(high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every component is a star, meaning every node with a lower neighbour has degree 1."""
    endpoints = links.selectExpr(
        "stack(2, high, true, low, false) AS (node, links_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or("links_down").alias("links_down")
    )
    return degrees.filter("links_down AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum node of its component.

    Root nodes have no output row. Edges are undirected and may be duplicated; self-loops and edges with a null
    endpoint are ignored.
    """
    normalized_edges = (
        edges.toDF("a", "b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .filter("high > low")
    )
    links = materialize(normalized_edges.distinct(), "links")
    while not _has_converged(links):
        links = materialize(small_star(large_star(links)), "links")
    return links.toDF("node", "root")
