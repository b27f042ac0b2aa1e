"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from perdure.operators.joins import lookup_join
from perdure.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each connected `node` with the minimum node of its component as `root`.

    Each step needs only the minimum neighbour of each node, which is an aggregation, so no task holds an adjacency
    list or a component in memory. The edge count never grows, and long chains converge in logarithmically many steps.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    ).filter("high > low")
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    leaves = edges.selectExpr("high AS node", "low AS root")
    return leaves.unionByName(edges.selectExpr("low AS node", "low AS root").distinct())


def _min_lower_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_lower_neighbours(edges, "low"), "low")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    joined = lookup_join(edges, _min_lower_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, lower)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("neighbours"), F.max("lower").alias("lower")
    )
    return degrees.filter("lower = 1 AND neighbours > 1").count() == 0
