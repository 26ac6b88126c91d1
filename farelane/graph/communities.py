"""Community detection on a weighted undirected graph by local modularity optimization."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, stack, struct, when

from farelane.session import Scratch, materialize

MIN_MODULARITY_GAIN = 1e-4


def refine_communities(
    edges: DataFrame,
    initial_communities: DataFrame,
    min_gain: float = MIN_MODULARITY_GAIN,
) -> DataFrame:
    """Return ``(node, degree, community)`` for each node with an edge. A community's ID is its smallest node.

    ``edges`` has columns ``(source, target, weight)``, in either direction and without self-loops.
    ``initial_communities`` gives each node's starting ``community``. Modularity never drops below its initial
    value. At convergence, no single node move or merge of two communities improves it by more than ``min_gain``.
    """
    both_directions = stack(lit(2), "source", "target", "target", "source").alias(
        "node", "neighbour"
    )
    with Scratch(edges.sparkSession, "divisions") as scratch:
        links, metrics = scratch.store_measuring(
            edges.select(both_directions, "weight"), total=F.sum("weight")
        )
        degrees = links.groupBy("node").agg(F.sum("weight").alias("degree"))
        nodes = _optimize_modularity(
            _Graph(links, float(metrics["total"] or 1), scratch),
            degrees.join(initial_communities, "node"),
            min_gain,
        )
        labels = nodes.groupBy("community").agg(F.min("node").alias("name"))
        communities = nodes.join(labels, "community").select(
            "node", "degree", col("name").alias("community")
        )
        return materialize(communities, "communities")


def _optimize_modularity(graph: _Graph, nodes: DataFrame, min_gain: float) -> DataFrame:
    assignment = graph.assess(nodes)
    while True:
        if assignment.best_move and assignment.best_move.gain > min_gain:
            # Simultaneous moves can conflict. The best single move is guaranteed to improve modularity.
            candidate = graph.assess(assignment.after_moves(col("gain") > min_gain))
            if candidate.modularity > assignment.modularity + min_gain:
                assignment = candidate
            else:
                assignment = graph.assess(
                    assignment.after_moves(col("node") == assignment.best_move.node)
                )
        elif (merge := graph.best_merge(assignment.nodes)) and merge.gain > min_gain:
            assignment = graph.assess(
                assignment.after_merge(merge.community, merge.other)
            )
        else:
            return assignment.nodes


@dataclass(frozen=True)
class _CommunityAssignment:
    """A scored assignment of nodes to communities.

    ``nodes`` holds each node's community, that community's ``volume`` (total degree), the best
    alternative community (``option``) and the modularity ``gain`` from moving to it.
    """

    nodes: DataFrame
    modularity: float
    best_move: Row | None

    def after_moves(self, should_move: Column) -> DataFrame:
        return self._reassigned(when(should_move, col("option")))

    def after_merge(
        self, target_community: object, source_community: object
    ) -> DataFrame:
        return self._reassigned(
            when(col("community") == source_community, target_community)
        )

    def _reassigned(self, new_community: Column) -> DataFrame:
        return self.nodes.select(
            "node",
            "degree",
            new_community.otherwise(col("community")).alias("community"),
        )


@dataclass(frozen=True)
class _Graph:
    """An undirected graph. ``links`` holds each edge in both directions, and ``total`` is the sum of their weights."""

    links: DataFrame
    total: float
    scratch: Scratch

    def assess(self, nodes: DataFrame) -> _CommunityAssignment:
        volumes = nodes.groupBy("community").agg(
            F.sum("degree").cast("double").alias("volume")
        )
        nodes_with_volume = nodes.join(volumes, "community")
        community_weights = (
            self.links.join(_as_neighbours(nodes_with_volume), "neighbour")
            .groupBy("node", "other", "other_volume")
            .agg(F.sum("weight").alias("weight"))
        )
        degree = col("degree")
        volume = col("volume")
        is_internal = col("other") == col("community")
        # A node's affinity to a community ("pull") is their actual edge weight minus the weight expected by chance.
        affinity = col("weight") - degree * col("other_volume") / self.total
        own_affinity = col("inside") - degree * (volume - degree) / self.total
        candidate_moves = (
            nodes_with_volume.join(community_weights, "node")
            .groupBy("node", "degree", "community", "volume")
            .agg(
                F.sum(when(is_internal, col("weight")).otherwise(0)).alias("inside"),
                F.max(
                    when(~is_internal, struct(affinity.alias("pull"), "other"))
                ).alias("best"),
            )
            .withColumns(
                {
                    "option": col("best.other"),
                    "gain": 2 * (col("best.pull") - own_affinity) / self.total,
                }
            )
        )
        candidate_moves, metrics = self.scratch.store_measuring(
            candidate_moves.drop("best"),
            modularity=F.sum(col("inside") - degree * volume / self.total) / self.total,
            best_move=F.max(when(col("gain").isNotNull(), struct("gain", "node"))),
        )
        return _CommunityAssignment(candidate_moves, **metrics)

    def best_merge(self, nodes: DataFrame) -> Row | None:
        gain = (
            2
            * (F.sum("weight") - col("volume") * col("other_volume") / self.total)
            / self.total
        )
        return (
            self.links.join(nodes.select("node", "community", "volume"), "node")
            .join(_as_neighbours(nodes), "neighbour")
            .filter(col("community") < col("other"))
            .groupBy("community", "volume", "other", "other_volume")
            .agg(gain.alias("gain"))
            .orderBy(desc("gain"), "community", "other")
            .first()
        )


def _as_neighbours(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", "community", "volume").toDF(
        "neighbour", "other", "other_volume"
    )
