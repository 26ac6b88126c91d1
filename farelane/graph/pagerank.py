"""Weighted PageRank.

Every node starts with a residual (``pending``) of 1. Each step adds the residual to the node's ``visits``
and propagates the damped share along its outgoing edges. Dangling nodes propagate nothing, which after
normalization is equivalent to uniform teleportation. The remaining residual bounds the error.

Plain iteration takes over a hundred steps to converge. To accelerate it, the results of each sweep of a
few steps are combined with the weights that minimize the residual (restarted GMRES). The weights come
from a small matrix of inner products, so only aggregates are collected to the driver.
"""

from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when

from farelane.session import Scratch, materialize

STEPS_PER_SWEEP = 8


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return PageRank scores as ``(node, score)`` for edges ``(source, target, weight)``.

    Scores sum to 1, and their total error is less than ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    damped_edges = edges.join(out_weights, "source").select(
        col("source").alias("node"),
        "target",
        (damping * col("weight") / col("outgoing")).alias("share"),
        lit(False).alias("keeps"),
    )
    transitions = materialize(
        damped_edges.union(nodes.select("node", "node", lit(0.0), lit(True))), "moves"
    )

    state = nodes.select("node", lit(0.0).alias("visits"), lit(1.0).alias("pending"))
    scratch = Scratch(edges.sparkSession, "sweeps")
    while True:
        state, total_visits, residual_norm = _run_sweep(state, transitions, scratch)
        if 2 * residual_norm <= tolerance * (1 - damping) * total_visits:
            return state.select("node", (col("visits") / total_visits).alias("score"))


def _run_sweep(
    state: DataFrame, transitions: DataFrame, scratch: Scratch
) -> tuple[DataFrame, float, float]:
    """Run one sweep and return the new state, its total visits and the L1 norm of its residual."""
    residual_columns = [f"pending_{step}" for step in range(STEPS_PER_SWEEP + 1)]
    state = state.withColumnRenamed("pending", residual_columns[0])
    for current_column, next_column in zip(residual_columns, residual_columns[1:]):
        passthrough = [
            F.sum(when(col("keeps"), col(name))).alias(name)
            for name in state.columns[1:]
        ]
        next_residual = F.sum(col(current_column) * col("share")).alias(next_column)
        state = (
            state.join(transitions, "node")
            .groupBy(col("target").alias("node"))
            .agg(*passthrough, next_residual)
        )

    # Applying a step with weight 1 reduces the residual by the difference between that step and the next.
    residuals = [col(name) for name in residual_columns]
    deltas = [before - after for before, after in zip(residuals, residuals[1:])]
    vectors = [*deltas, residuals[0]]
    pairs = list(combinations_with_replacement(range(len(vectors)), 2))
    state, metrics = scratch.advance(
        state,
        products=array(
            *(F.sum(vectors[row] * vectors[column]) for row, column in pairs)
        ),
    )
    gram_matrix = np.zeros((len(vectors), len(vectors)))
    for (row, column), product in zip(pairs, metrics["products"]):
        gram_matrix[row, column] = gram_matrix[column, row] = product or 0.0
    gmres_weights = np.linalg.lstsq(
        gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=None
    )[0]

    # Plain iteration always reduces the error, so choosing the better of the two updates prevents stagnation.
    candidates = [
        (
            col("visits") + _weighted_sum(weights, residuals),
            residuals[0] - _weighted_sum(weights, deltas),
        )
        for weights in (gmres_weights, np.ones(STEPS_PER_SWEEP))
    ]
    totals = state.agg(
        *(
            struct(F.sum(F.abs(residual)), F.sum(visits))
            for visits, residual in candidates
        )
    ).first()
    (residual_norm, total_visits), (visits, residual) = min(
        zip(totals, candidates), key=lambda pair: pair[0][0] or 0.0
    )
    next_state = state.select("node", visits.alias("visits"), residual.alias("pending"))
    return next_state, total_visits or 0.0, residual_norm or 0.0


def _weighted_sum(weights: np.ndarray, columns: list[Column]) -> Column:
    return reduce(
        add, (float(weight) * column for weight, column in zip(weights, columns))
    )
