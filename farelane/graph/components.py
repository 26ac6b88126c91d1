"""Connected and strongly connected components. A component's ID is its smallest node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from farelane.graph.paths import get_edge_nodes, relax_edges
from farelane.operators.combine import join_aggregate, union_all
from farelane.session import Scratch, map_concurrently


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node except the smallest in each undirected component.

    Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014). Each iteration roughly
    halves the length of every chain, and a node's neighbours are never collected in one place.
    Nodes may be of any type that Spark can order.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")
    links = edges.select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("parent"),
    )
    scratch = Scratch(edges.sparkSession, "links")
    links = scratch.store(links.filter(node != parent))
    while not _is_star_forest(links):
        # Large-star: redirect each link to its parent's smallest neighbour.
        redirected = join_aggregate(
            links, _get_min_parents(links).toDF("parent", "lowest"), "parent", "left"
        )
        redirected = redirected.select(
            "node", coalesce(min_parent, parent).alias("parent")
        )
        # Small-star: link each node and its other parents to its smallest parent.
        links, _ = scratch.advance(
            join_aggregate(redirected, _get_min_parents(redirected), "node")
            .select(
                when(parent == min_parent, node).otherwise(parent).alias("node"),
                min_parent.alias("parent"),
            )
            .distinct()
        )
    return links.withColumnRenamed("parent", "component")


def strong_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, assigning every node to its strongly connected component.

    Each node is labelled with the smallest node that can reach it and the smallest node it can reach.
    If the two labels match, that is its component. Nodes that differ in either label cannot share a
    component, so edges between them are dropped and the process repeats on the unresolved subgraph.
    """
    components = []
    scratch = Scratch(edges.sparkSession, "open-edges")
    edges = edges.filter(col("source") != col("target")).select(
        "source", "target", lit(0).alias("cost")
    )
    while True:
        edges, metrics = scratch.advance(edges, edges=count("*"))
        if not metrics["edges"]:
            break
        labels = _propagate_min_labels(edges)
        is_resolved = col("upstream") == col("downstream")
        components.append(
            labels.filter(is_resolved).select(
                "node", col("upstream").alias("component")
            )
        )
        unresolved = labels.filter(~is_resolved)
        edges = (
            edges.join(unresolved.withColumnRenamed("node", "source"), "source")
            .join(
                unresolved.withColumnRenamed("node", "target"),
                ["target", "upstream", "downstream"],
                "left_semi",
            )
            .select(*edges.columns)
        )
    singletons = nodes.select("node", col("node").alias("component"))
    return (
        union_all([singletons, *components])
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Check that no node has two parents, or both a parent and a child.

    This convergence check takes one shuffle, whereas a full iteration takes several.
    """
    endpoints = links.select("node", lit(True).alias("is_child")).union(
        links.select("parent", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees.filter(col("is_child") & (col("links") > 1)).isEmpty()


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    labels = get_edge_nodes(edges).withColumn("value", col("node"))
    reversed_edges = edges.select(
        col("target").alias("source"), col("source").alias("target"), "cost"
    )
    upstream, downstream = map_concurrently(
        edges.sparkSession, lambda df: relax_edges(labels, df), [edges, reversed_edges]
    )
    return upstream.toDF("node", "upstream").join(
        downstream.toDF("node", "downstream"), "node"
    )
