"""Connected components of an edge list, using minimum-neighbour hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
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

from eddyline.llm.joins import salted_join
from eddyline.session import Materialiser


def connected_components(edge_list: DataFrame, checkpoint: Materialiser) -> DataFrame:
    """Label each ``id`` in a two-column edge list with its ``component``, the smallest reachable id.

    The root (smallest id) of each component is omitted. The edge count never grows, each iteration roughly halves
    every path, and edges to the root of a large component are spread across tasks to avoid skew.
    """
    edges = checkpoint(_canonicalize_edges(edge_list, *map(col, edge_list.columns)))
    while not _is_star_forest(edges):
        parents = edges.groupBy("id").agg(F.min("component").alias("lowest"))
        joined = salted_join(
            edges, parents.toDF("component", "beyond"), "component", "id"
        ).join(parents, "id")
        # Keep each node's edge to its smallest neighbour and reattach its other edges to that neighbour.
        src = when(col("component") == col("lowest"), col("id")).otherwise(
            col("lowest")
        )
        edges = checkpoint(
            _canonicalize_edges(joined, src, coalesce("beyond", "component"))
        )
    return edges


def with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each row's ``component`` from the output of ``connected_components``, defaulting to its own ``id``."""
    return df.join(labels, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("id"), least(src, dst).alias("component")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        posexplode(array("component", "id")).alias("points", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return nodes.filter("points = 1 AND links > 1").isEmpty()
