"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens 1995).

Each byte is decomposed into eight binary decisions. Each decision has a context tree over the preceding bytes, most
recent first. A node mixes its Krichevsky-Trofimov (KT) estimate with its child's prediction, weighted by how well each
fits the training text. This is equivalent to Bayesian model averaging over all prunings of the tree.

The weights depend only on counts, not on observation order, so training is a single aggregation of n-grams. An n-gram
is a byte and its context packed into a little-endian integer. The subtrees below the two most recent bytes are
independent and are evaluated in separate tasks. The top levels above them (``crown``) have at most 65,535 nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright

from farelane.llm.arrays import changes, lengths_to_offsets, concat_ranges
from farelane.llm.batches import count_keys, map_groups
from farelane.llm.texts import TextBatch, sliding_uint64
from farelane.session import materialize

# Terminates every text and pads the context before its first byte. Never occurs inside a word.
END_OF_TEXT = ord("\n")
_SUBTREE_DEPTH = 2
_LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *(math.lgamma(n / 2) for n in range(1, 512))]
)


class _Level(NamedTuple):
    """The nodes at one depth. An id packs a leading 1, the byte's earlier bits and the context. Counts have a row per bit."""

    ids: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray


class _TopLevels(NamedTuple):
    """Mixture terms per decision and most recent byte: ``P(bit) = own[bit] + rest * subtree_probability``."""

    own: np.ndarray
    rest: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """A fitted model. ``counts`` holds ``(key, count)`` per training n-gram and stays distributed at any size."""

    depth: int
    counts: DataFrame
    crown: _TopLevels

    @classmethod
    def fit(cls, texts: DataFrame, depth: int = 4) -> ContextTree:
        """Fit the model on the ``text`` column. A task's subtree has at most ``256 ** (depth - 1)`` n-grams."""
        if not _SUBTREE_DEPTH <= depth <= 6:
            raise ValueError("depth must be from 2 to 6")
        counts = materialize(count_keys(texts, partial(grams, depth)), "gram-counts")
        schema = "parent long, zeros double, ones double, log_weighted double"
        roots = map_groups(
            _with_subtree(counts, depth),
            partial(_compute_subtree_roots, depth),
            schema,
            "subtree",
        )
        return cls(
            depth,
            counts,
            _build_top_levels(
                roots.groupBy("parent").sum("zeros", "ones", "log_weighted").toArrow()
            ),
        )

    @property
    def keys_of(self) -> partial:
        return partial(grams, self.depth)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Score distinct n-grams: ``log10`` of the byte's conditional probability, and ``known`` if seen in training."""
        broadcast_top_levels = keys.sparkSession.sparkContext.broadcast(self.crown)
        rows = _with_subtree(self.counts.union(keys.select("key", lit(0))), self.depth)
        schema = "key long, log10 double, known boolean"
        return map_groups(
            rows,
            partial(_compute_log_probabilities, self.depth, broadcast_top_levels),
            schema,
            "subtree",
        )


def grams(depth: int, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram keys and offsets for texts normalized to lowercase, single-spaced words plus ``END_OF_TEXT``."""
    words = texts.lowered().words()
    spaced_lengths = np.diff(words.spaced.offsets[words.offsets])
    lengths = np.maximum(spaced_lengths, 1)
    padded_offsets = lengths_to_offsets(lengths + depth)
    padded_bytes = np.full(padded_offsets[-1], END_OF_TEXT, np.uint8)
    padded_bytes[concat_ranges(padded_offsets[:-1] + depth, spaced_lengths)] = (
        words.spaced.octets
    )
    padded_bytes[padded_offsets[1:] - 1] = END_OF_TEXT
    keys = sliding_uint64(padded_bytes.tobytes())[
        concat_ranges(padded_offsets[:-1], lengths)
    ].view(np.int64)
    keys &= (1 << 8 * (depth + 1)) - 1
    return keys, lengths_to_offsets(lengths)


def _with_subtree(rows: DataFrame, depth: int) -> DataFrame:
    return rows.withColumn(
        "subtree", shiftright("key", 8 * (depth - _SUBTREE_DEPTH)).bitwiseAND(0xFFFF)
    )


def _evaluate_subtrees(
    depth: int, rows: pa.RecordBatch, query_indices: np.ndarray
) -> Iterator[tuple]:
    """For each of the eight decisions, yield the subtree roots and each query row's root index, bit and probability."""
    keys = rows["key"].to_numpy()
    weights = rows["count"].to_numpy()
    prefixed_bytes = keys >> 8 * depth | 256
    contexts = keys & (1 << 8 * depth) - 1
    for shift in range(7, -1, -1):
        bits = prefixed_bytes >> shift & 1
        ids, nodes = np.unique(
            prefixed_bytes >> shift + 1 << 8 * depth | contexts, return_inverse=True
        )
        counts = np.bincount(bits * len(ids) + nodes, weights, 2 * len(ids)).reshape(
            2, -1
        )
        level = _Level(ids, counts, _log_kt_estimate(counts))
        nodes = nodes[query_indices]
        bits = bits[query_indices]
        probs = _next_bit_probability(counts[:, nodes], bits)
        for _ in range(depth - _SUBTREE_DEPTH):
            is_first_child = changes(level.ids >> 8)
            starts = np.flatnonzero(is_first_child)
            nodes = np.cumsum(is_first_child)[nodes] - 1
            counts = np.add.reduceat(level.counts, starts, axis=1)
            log_weighted, kt_weights = _compute_node_weights(
                counts, np.add.reduceat(level.log_weighted, starts)
            )
            level = _Level(level.ids[starts] >> 8, counts, log_weighted)
            probs += kt_weights[nodes] * (
                _next_bit_probability(counts[:, nodes], bits) - probs
            )
        yield level, nodes, bits, probs


def _compute_subtree_roots(depth: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    levels = [
        level for level, *_ in _evaluate_subtrees(depth, rows, np.zeros(0, np.int64))
    ]
    ids, (zeros, ones), log_weighted = (
        np.concatenate(parts, axis=-1) for parts in zip(*levels)
    )
    return pa.record_batch(
        {"parent": ids >> 8, "zeros": zeros, "ones": ones, "log_weighted": log_weighted}
    )


def _compute_log_probabilities(
    depth: int, crown: Broadcast, rows: pa.RecordBatch
) -> pa.RecordBatch:
    keys = rows["key"].to_numpy()
    is_training_row = rows["count"].to_numpy() > 0
    query_indices, (top_level_probs, subtree_weights) = (
        np.flatnonzero(~is_training_row),
        crown.value,
    )
    log10 = np.zeros(len(query_indices))
    for level, nodes, bits, probs in _evaluate_subtrees(depth, rows, query_indices):
        parents = level.ids[nodes] >> 8
        log10 += np.log10(
            top_level_probs[bits, parents] + subtree_weights[parents] * probs
        )
    return pa.record_batch(
        {
            "key": keys[query_indices],
            "log10": log10,
            "known": np.isin(keys[query_indices], keys[is_training_row]),
        }
    )


def _build_top_levels(child_totals: pa.Table) -> _TopLevels:
    """Compute the mixture terms for depths 1 and 0 from the sums over each depth-1 node's children."""
    totals = np.zeros((3, 256 * 256))
    totals[:, child_totals["parent"].to_numpy()] = [
        column.to_numpy() for column in child_totals.columns[1:]
    ]
    counts = totals[:2].reshape(2, 256, 256)
    log_children = totals[2].reshape(256, 256)
    log_weighted, kt_weights = _compute_node_weights(counts, log_children)
    root_counts = counts.sum(axis=-1, keepdims=True)
    _, root_kt_weights = _compute_node_weights(
        root_counts, log_weighted.sum(axis=-1, keepdims=True)
    )
    bits = np.arange(2)[:, None, None]
    top_level_probs = root_kt_weights * _next_bit_probability(root_counts, bits) + (
        1 - root_kt_weights
    ) * kt_weights * _next_bit_probability(counts, bits)
    return _TopLevels(
        top_level_probs.reshape(2, -1),
        ((1 - root_kt_weights) * (1 - kt_weights)).ravel(),
    )


def _compute_node_weights(
    counts: np.ndarray, log_children: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's log weighted probability and the mixture weight of its own KT estimate."""
    log_kt = _log_kt_estimate(counts)
    log_sum = np.logaddexp(log_kt, log_children)
    return log_sum - math.log(2), np.exp(log_kt - log_sum)


def _next_bit_probability(counts: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (np.where(bits, counts[1], counts[0]) + 0.5) / (counts[0] + counts[1] + 1)


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    zeros, ones = counts
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for multiples of 0.5 from a lookup table, using Stirling's series for larger values."""
    indices = (2 * values).astype(np.int64)
    result = _LOG_GAMMA_OF_HALVES.take(indices, mode="clip")
    out_of_range = indices >= len(_LOG_GAMMA_OF_HALVES)
    x = values[out_of_range]
    result[out_of_range] = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return result
