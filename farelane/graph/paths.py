"""Shortest paths in a weighted directed graph with edges ``(source, target, cost)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    explode,
    lit,
    when,
)

from farelane.session import Scratch, materialize

STEPS_PER_CHECKPOINT = 3


def get_edge_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("source", "target")).alias("node")).distinct()


def relax_edges(
    initial_values: DataFrame, edges: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Run Bellman-Ford to find the minimum initial ``value`` plus path cost for each group and node.

    ``initial_values`` has ``node``, ``value`` and the group columns, for nodes that have an edge. Costs
    must be non-negative integers. Only values that improved in the previous step are propagated.
    """
    # Self-loops carry current values forward, so each step reads the state once and the query plan grows linearly.
    forward_edges = edges.select(
        "source", "target", "cost", lit(True).alias("fresh"), lit(False).alias("keeps")
    )
    self_loops = get_edge_nodes(edges).select(
        "node", "node", lit(0), explode(lit([True, False])), lit(True)
    )
    transitions = materialize(
        forward_edges.union(self_loops).withColumnRenamed("source", "node"), "moves"
    )

    min_value = F.min(col("value") + col("cost"))
    previous_value = F.min(when(col("keeps"), col("value")))
    state = initial_values.withColumn("fresh", lit(True))
    scratch = Scratch(edges.sparkSession, "relaxed")
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            candidates = state.join(transitions, ["node", "fresh"]).groupBy(
                *group_columns, col("target").alias("node")
            )
            state = candidates.agg(
                min_value.alias("value"),
                (~min_value.eqNullSafe(previous_value)).alias("fresh"),
            )
        state, metrics = scratch.advance(state, improved=count_if("fresh"))
        if not metrics["improved"]:
            return state.drop("fresh")


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``source`` to every other reachable ``target``.

    ``hops`` is the fewest edges on any path with that cost.
    """
    nodes = get_edge_nodes(edges)
    # A shortest path has fewer hops than there are nodes, so (cost, hops) can be packed into one sortable integer.
    base = lit(nodes.count() + 1)
    initial_values = nodes.select(
        col("node").alias("origin"), "node", lit(0).cast("long").alias("value")
    )
    distances = relax_edges(
        initial_values, edges.withColumn("cost", col("cost") * base + 1), ["origin"]
    )
    return distances.filter(col("origin") != col("node")).select(
        col("origin").alias("source"),
        col("node").alias("target"),
        call_function("div", col("value"), base).alias("cost"),
        (col("value") % base).alias("hops"),
    )
