"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from visitcast.core.storage import materialize
from visitcast.llm.joins import salted_join


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of the edges ``(a, b)``; root is its component's smallest node.

    Each step uses an aggregation with a map-side combine and a salted join, so components of any size stay
    distributed across the cluster. Edges are materialized after each step, and their count never grows. Even a path
    graph converges in about log2(length) steps of each kind.
    """
    edges = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(edges.distinct(), "edges")
    step, next_step = _large_star, _small_star
    while not _is_star_forest(edges):
        edges = materialize(step(edges).distinct(), "edges")
        step, next_step = next_step, step
    return edges.toDF("node", "root")


def _with_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add a ``parent`` column with the endpoint's smallest neighbour, or null if none is smaller than the endpoint."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "parent")
    return salted_join(
        edges,
        parents,
        endpoint_col,
        "low" if endpoint_col == "high" else "high",
        "left",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_parent(edges, "low").selectExpr("high", "coalesce(parent, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _with_parent(edges, "high").selectExpr(
        "IF(low = parent, high, low) AS high", "parent AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND degree > 1").count() == 0
