"""Range-partition documents into shards of nearly equal byte size using histogram sort (Kale and Krishnan 1993).

Splitters are computed from exact counts rather than a sample: each pass sums the bytes between probe keys across all
partitions, then refines the probes wherever a splitter is still out of tolerance. These passes read only keys and
sizes. The documents themselves are shuffled once.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from farelane.llm.arrays import to_struct_array, lengths_to_offsets
from farelane.llm.batches import configure_python_workers
from farelane.llm.rows import document_key, unique_column_name
from farelane.session import materialized_briefly

PROBES_PER_SPLITTER = 16
# Caps the histogram size. A corpus that would need more pieces gets larger pieces instead.
MAX_PIECES = 1 << 16


def stored_size(text: Column | str) -> Column:
    """Return the text's UTF-8 byte length (zero for null) plus one byte for the trailing separator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def grouped_sort_key(group: Column | str, member: Column | str) -> Column:
    """Build a pseudorandom sort key that keeps a group's members adjacent but allows a splitter between them."""
    return shiftleft(xxhash64(group), 32).bitwiseOR(
        shiftrightunsigned(xxhash64(member), 32)
    )


def assign_shards(
    documents: DataFrame,
    shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
    piece_bytes: int = 256 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sort documents by ``key`` and add ``shard``, ``piece`` and a contiguous, zero-based ``slot`` within the shard.

    ``key`` is a long, with null treated as 0. It defaults to a hash of id and text, which randomises the corpus order.
    Shard byte sizes are within a relative ``tolerance`` of the mean, unless a single key's bytes exceed that margin:
    rows with equal keys stay together, ordered by id, and the boundary moves to the nearer end of the group. With very
    few rows, some shards are empty. Shards are split into pieces of about ``piece_bytes`` so that no task has to sort
    an entire shard.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    spark = configure_python_workers(documents).sparkSession
    key = coalesce(
        (xxhash64(id_column, text_column) if key is None else key).cast("long"), lit(0)
    )
    key_sizes = documents.select(
        key.alias("key"), stored_size(text_column).alias("bytes")
    )
    with materialized_briefly(key_sizes, "shard-keys", total=F.sum("bytes")) as (
        key_sizes,
        metrics,
    ):
        total_bytes = metrics["total"] or 0
        target_pieces = max(
            total_bytes / piece_bytes,
            4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        pieces_per_shard = math.ceil(min(target_pieces, MAX_PIECES) / shards)
        split_indices = np.arange(1, shards * pieces_per_shard)
        mean_bytes = total_bytes / (shards * pieces_per_shard)
        tolerance_bytes = np.where(
            split_indices % pieces_per_shard,
            mean_bytes / 4,
            tolerance * mean_bytes * pieces_per_shard / 2,
        )
        splitters, row_offsets = find_splitters(
            key_sizes, split_indices * mean_bytes, tolerance_bytes
        )

    assignment_column = unique_column_name(documents, "place")
    assignment = col(assignment_column)
    assigned_df = documents.withColumn(
        assignment_column,
        _assign_shard(
            spark, key, splitters, np.append(0, row_offsets), pieces_per_shard
        ),
    )
    piece_window = Window.partitionBy(assignment["shard"], assignment["piece"])
    ordered_window = piece_window.orderBy(
        assignment["key"], document_key(id_column, text_column)
    )
    slot = assignment["first_slot"] + row_number().over(ordered_window) - 1
    return assigned_df.withColumns(
        {"shard": assignment["shard"], "piece": assignment["piece"], "slot": slot}
    ).drop(assignment_column)


def write_shards(documents: DataFrame, path: str, shards: int, **options) -> DataFrame:
    """Write :func:`assign_shards` output to the new directory ``path``, one sorted file per piece, and read it back."""
    sharded_df = assign_shards(documents, shards, **options)
    sharded_df.sortWithinPartitions("shard", "piece", "slot").write.partitionBy(
        "shard", "piece"
    ).parquet(path)
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(path)


def find_splitters(
    key_sizes: DataFrame, targets: np.ndarray, tolerance_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return splitter keys within ``tolerance_bytes`` of ``targets``, and the number of rows before each splitter.

    ``targets`` are cumulative byte counts in ascending order. ``key_sizes`` has ``key`` and ``bytes`` columns. Targets
    whose nearest boundary is the end of the data get no splitter.
    """
    probes = np.zeros(0, np.int64)
    while True:
        min_keys, max_keys, byte_counts, row_counts = _build_key_histogram(
            key_sizes, probes
        )
        if not len(min_keys):
            return min_keys, row_counts
        byte_offsets = lengths_to_offsets(byte_counts)
        buckets = np.searchsorted(byte_offsets, targets, "right") - 1
        nearest = buckets + (
            byte_offsets[buckets + 1] - targets < targets - byte_offsets[buckets]
        )
        needs_refinement = (
            np.abs(byte_offsets[nearest] - targets) > tolerance_bytes
        ) & (min_keys[buckets] < max_keys[buckets])
        if not needs_refinement.any():
            nearest = nearest[nearest < len(min_keys)]
            return min_keys[nearest], lengths_to_offsets(row_counts)[nearest]
        refined_probes = [
            _evenly_spaced_keys(
                int(min_keys[bucket]),
                int(max_keys[bucket]),
                PROBES_PER_SPLITTER * int(count),
            )
            for bucket, count in zip(
                *np.unique(buckets[needs_refinement], return_counts=True)
            )
        ]
        probes = np.unique(
            np.concatenate(
                [
                    min_keys[buckets],
                    min_keys[np.minimum(buckets + 1, len(min_keys) - 1)],
                    *refined_probes,
                ]
            )
        )


def _evenly_spaced_keys(low: int, high: int, count: int) -> np.ndarray:
    """Return ``count`` evenly spaced keys in the range ``(low, high]``."""
    return np.array(
        [low + 1 + (high - low) * step // (count + 1) for step in range(1, count + 1)],
        np.int64,
    )


def _build_key_histogram(key_sizes: DataFrame, probes: np.ndarray) -> list[np.ndarray]:
    """Return the min key, max key, byte count and row count of each non-empty bucket between probes, in key order."""
    broadcast_probes = key_sizes.sparkSession.sparkContext.broadcast(probes)

    @arrow_udf("long")
    def assign_bucket(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(broadcast_probes.value, keys.to_numpy(), "right")
        )

    buckets = key_sizes.groupBy(
        (assign_bucket("key") if len(probes) else lit(0)).alias("cell")
    )
    buckets = (
        buckets.agg(F.min("key"), F.max("key"), F.sum("bytes"), F.count("*"))
        .toArrow()
        .sort_by("cell")
    )
    return [column.to_numpy() for column in buckets.columns[1:]]


def _assign_shard(
    spark: SparkSession,
    key: Column,
    splitters: np.ndarray,
    row_offsets: np.ndarray,
    pieces_per_shard: int,
) -> Column:
    broadcast_bounds = spark.sparkContext.broadcast((splitters, row_offsets))

    @arrow_udf("key long, shard int, piece int, first_slot long")
    def assign_partition(keys: pa.Array) -> pa.Array:
        bounds, offsets = broadcast_bounds.value
        index = np.searchsorted(bounds, keys.to_numpy(), "right").astype(np.int32)
        shard, piece = np.divmod(index, np.int32(pieces_per_shard))
        return to_struct_array(
            key=keys,
            shard=shard,
            piece=piece,
            first_slot=offsets[index] - offsets[index - piece],
        )

    return assign_partition(key)
