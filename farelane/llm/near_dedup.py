"""Near-duplicate clustering using MinHash LSH with tensored banding (Andoni and Indyk 2006, Christiani 2019).

Each document gets two collections of *half keys*, and each (left, right) pair forms its key in one hash table, so
``2 m`` half keys cover ``m * m`` tables. Documents that share a key are a candidate pair, which becomes an edge only if
their full shingle sets meet the similarity threshold.

Only the connected components are needed, so most candidate pairs are never compared:

1. Documents with identical shingle sets collapse into one node, and half keys unique to one node are dropped.
2. Each node is compared with a pivot, the most central node in its buckets. This resolves a cluster of near duplicates
   in linear time.
3. Some buckets still hold nodes not known to be connected. Instead of enumerating their pairs, an exact prefix filter
   (Xiao et al. 2008) finds the few that can still be edges. It skips nodes that share only boilerplate, and tests just
   one representative of the cluster members that have the same overlap with other clusters.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from farelane.graph.components import connected_components
from farelane.llm.arrays import (
    to_list_array,
    to_struct_array,
    changes,
    splitmix64,
    lengths_to_offsets,
)
from farelane.llm.batches import with_udf_columns
from farelane.llm.rows import document_key, apply_dedup_decisions, join_document_texts
from farelane.llm.texts import TextBatch
from farelane.operators.combine import join_aggregate
from farelane.session import Scratch, materialize


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive words each) is at
    least ``similarity``. ``miss_probability`` is the LSH false negative rate at that threshold; it is far lower for more
    similar pairs. The last three settings affect only performance.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-5
    hashes_per_half: int = 4
    crowded_bucket: int = 16
    pivots_per_bucket: int = 8
    block_size: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @property
    def halves(self) -> int:
        """Number of half keys per side. A pair is missed unless it shares both a left and a right half key."""
        mismatch_probability = 1 - self.similarity**self.hashes_per_half
        return (
            math.ceil(math.log(self.miss_probability / 2, mismatch_probability))
            if mismatch_probability
            else 1
        )

    def linked(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check, in exact arithmetic, whether sets of these sizes sharing ``overlap`` items meet the Jaccard threshold."""
        threshold = Fraction(self.similarity).limit_denominator(1_000_000)
        return (
            overlap.cast("long") * threshold.denominator
            >= (size + other_size - overlap) * threshold.numerator
        )


def find_near_duplicates(
    documents: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` flag.

    Words are split on ASCII whitespace and ASCII-lowercased; shingles are compared by 64-bit hash. A text shorter than
    one shingle counts as a single shingle. Null or blank texts have no shingles and match nothing. A null id is kept
    only if its cluster has no other ids. Rows with the same id and text get the same decision.
    """
    with Scratch(documents.sparkSession, "near-duplicates") as scratch:
        clusters = materialize(
            _cluster_documents(documents, rule, scratch, id_column, text_column),
            "near-duplicate-groups",
        )
    return clusters.select(
        col("doc.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("keeper.id").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by :func:`find_near_duplicates`."""
    with Scratch(documents.sparkSession, "near-duplicates") as scratch:
        clusters = _cluster_documents(documents, rule, scratch, id_column, text_column)
        return apply_dedup_decisions(documents, clusters, id_column, text_column)


def _cluster_documents(
    documents: DataFrame,
    rule: NearDuplicateConfig,
    scratch: Scratch,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``(doc, size, keeper, kept)`` for every row. The result is readable only while ``scratch`` is open."""
    keyed_docs = documents.select(
        document_key(id_column, text_column).alias("doc"),
        col(text_column).alias("text"),
    )
    sketch_schema = "digest binary, size long, halves array<long>"
    sketches = scratch.store(
        with_udf_columns(
            keyed_docs, partial(_compute_sketches, rule), sketch_schema, "text"
        ).drop("text")
    )
    nodes = scratch.store(
        sketches.filter(col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc").alias("doc"), first("halves").alias("halves"))
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = scratch.store(
        _filter_by_shared_halves(nodes, 1).join(nodes.select("node", "doc"), "node")
    )
    texts = join_document_texts(
        candidates.select("doc", "node"), documents, id_column, text_column
    )
    shingle_sets = with_udf_columns(
        texts, partial(_compute_shingle_structs, rule), "shingles array<long>", "text"
    ).select("node", "doc", "shingles")
    edges = _LinkSearch(rule, scratch.store(shingle_sets), scratch).links(candidates)

    canonical_doc = coalesce("keeper", "doc").alias("keeper")
    canonical_by_digest = nodes.join(
        connected_components(edges).toDF("doc", "keeper"), "doc", "left"
    ).select("digest", canonical_doc)
    assignments = sketches.join(canonical_by_digest, "digest", "left").select(
        "doc", "size", canonical_doc
    )
    return assignments.withColumn("kept", col("doc") == col("keeper"))


def _filter_by_shared_halves(nodes: DataFrame, count_threshold: int) -> DataFrame:
    """Keep nodes with a left and a right half key that each occur in more than ``count_threshold`` nodes.

    ``centrality`` measures how widely a node's half keys are shared.
    """
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_keys = (
        half_keys.groupBy("half").count().filter(col("count") > count_threshold)
    )
    is_left = col("half") % 2 == 0
    return (
        join_aggregate(half_keys, shared_keys, "half")
        .groupBy("node")
        .agg(
            collect_list(when(is_left, col("half"))).alias("lefts"),
            collect_list(when(~is_left, col("half"))).alias("rights"),
            # Break ties with a fractional hash. Unlike a second column, it lets Spark find the maximum without sorting.
            (F.sum("count") + xxhash64("node") / 2.0**64).alias("centrality"),
        )
        .filter((F.size("lefts") > 0) & (F.size("rights") > 0))
    )


def _assign_lsh_buckets(candidates: DataFrame) -> DataFrame:
    """Explode to one row per node and hash table, hashing a left and a right half key into ``bucket``."""
    key_pairs = candidates.withColumn("left", explode("lefts")).withColumn(
        "right", explode("rights")
    )
    return key_pairs.withColumn("bucket", xxhash64("left", "right")).drop(
        "lefts", "rights", "left", "right"
    )


@dataclass(frozen=True)
class _LinkSearch:
    """Finds enough edges to produce the same connected components as comparing every candidate pair."""

    rule: NearDuplicateConfig
    sets: DataFrame
    scratch: Scratch

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return ``(source, target)`` edges as document keys, so each component is identified by its retained document."""
        comparisons, _ = self._try_pivots(candidates)
        # A large bucket may hold several near-duplicate clusters, each of which needs its own pivot.
        for _ in range(1, self.rule.pivots_per_bucket):
            processed = (
                comparisons.filter("linked")
                .select("source")
                .union(comparisons.select("target"))
                .toDF("node")
                .distinct()
            )
            unmatched = candidates.join(processed, "node", "left_anti").withColumn(
                "halves", concat("lefts", "rights")
            )
            new_comparisons, new_edge_count = self._try_pivots(
                self.scratch.store(
                    _filter_by_shared_halves(unmatched, self.rule.crowded_bucket)
                )
            )
            comparisons = comparisons.union(new_comparisons)
            if new_edge_count < self.rule.crowded_bucket:
                break
        remaining_pairs = self._pairs_across_groups(
            self._in_blocks(self._prefixes(self._unsettled(candidates, comparisons)))
        )
        return (
            comparisons.union(self._compare(remaining_pairs))
            .filter("linked")
            .select("docs.*")
        )

    def _try_pivots(self, candidates: DataFrame) -> tuple[DataFrame, int]:
        """Compare each node with the most central node across its buckets. Return the comparisons and the edge count."""
        bucketed = _assign_lsh_buckets(candidates)
        pivots = bucketed.groupBy("bucket").agg(
            max_by("node", "centrality").alias("target"),
            F.max("centrality").alias("best"),
        )
        pairs = (
            join_aggregate(
                bucketed.select("bucket", col("node").alias("source")), pivots, "bucket"
            )
            .groupBy("source")
            .agg(max_by("target", "best").alias("target"))
            .filter(col("source") != col("target"))
        )
        comparisons, metrics = self.scratch.store_measuring(
            self._compare(pairs), links=count_if("linked")
        )
        return comparisons, metrics["links"]

    def _unsettled(self, candidates: DataFrame, comparisons: DataFrame) -> DataFrame:
        """Return the shingle sets of nodes in buckets with multiple labels.

        A node's label is its matched pivot, or the node itself if it has none.
        """
        pivot_labels = comparisons.filter("linked").select(
            col("source").alias("node"), col("target").alias("label")
        )
        bucketed = _assign_lsh_buckets(
            candidates.join(pivot_labels, "node", "left").withColumn(
                "label", coalesce("label", "node")
            )
        )
        mixed_buckets = (
            bucketed.groupBy("bucket").agg(_has_several_labels()).filter("mixed")
        )
        unresolved_nodes = (
            join_aggregate(bucketed, mixed_buckets, "bucket")
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        return self.scratch.store(self.sets.drop("doc").join(unresolved_nodes, "node"))

    def _prefixes(self, shingle_sets: DataFrame) -> DataFrame:
        """Return each node's prefix: the shingles that could be the rarest it shares with a match of another label.

        Given their rarest shared shingle, two nodes can have at most its *tail* in common: that shingle and the more
        frequent ones, ``overlap`` in total. Among nodes with the same label and tail, only the one with the smallest
        set is kept, since it has the highest similarity.
        """
        size = F.size("shingles").cast("long").alias("size")
        shingles = shingle_sets.select("*", size).select(
            "node", "label", "size", explode("shingles").alias("shingle")
        )
        shared_shingles = (
            shingles.groupBy("shingle")
            .agg(count("*").alias("nodes"), _has_several_labels())
            .filter("mixed")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("nodes"), "shingle")
        tail_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self.scratch.store(
            join_aggregate(shingles, shared_shingles.drop("mixed"), "shingle")
            .withColumns(
                {
                    "overlap": row_number().over(tail_window),
                    "tail": bit_xor("shingle").over(tail_window),
                }
            )
            .filter(self.rule.linked(col("overlap"), col("size"), col("overlap")))
            .groupBy("shingle", "label", "overlap", "tail")
            .agg(F.min(struct("size", "node")).alias("smallest"))
            .select("shingle", "label", "overlap", "smallest.*")
        )

    def _in_blocks(self, prefixes: DataFrame) -> DataFrame:
        """Hash-partition each shingle's nodes into blocks. A node is in ``block``, and its matches in the first ``blocks``.

        The smaller node of a matching pair is always *strong*: its overlap meets the threshold against a set of its own
        size. Strong nodes get the first blocks, so weak nodes, such as pages built from one template, are never paired
        with each other.
        """
        is_strong = self.rule.linked(col("overlap"), col("size"), col("size"))
        label_counts = prefixes.groupBy("shingle", "label").agg(
            count("*").alias("all"), count_if(is_strong).alias("strong")
        )
        shingle_stats = label_counts.groupBy("shingle").agg(
            F.max(struct("all", "label"))["label"].alias("largest"),
            ceil(F.sum("strong") / self.rule.block_size).alias("strong_blocks"),
            ceil(F.sum(col("all") - col("strong")) / self.rule.block_size).alias(
                "weak_blocks"
            ),
            _has_several_labels(),
        )
        node_hash = xxhash64("node")
        strong_blocks = col("strong_blocks")
        weak_blocks = col("weak_blocks")
        return join_aggregate(
            prefixes,
            shingle_stats.filter(col("mixed") & (strong_blocks > 0)),
            "shingle",
        ).withColumns(
            {
                "block": when(is_strong, pmod(node_hash, strong_blocks)).otherwise(
                    strong_blocks + pmod(node_hash, weak_blocks)
                ),
                "blocks": when(is_strong, strong_blocks + weak_blocks).otherwise(
                    strong_blocks
                ),
            }
        )

    def _pairs_across_groups(self, blocked_prefixes: DataFrame) -> DataFrame:
        """Pair nodes outside each shingle's largest cluster with nodes of other clusters, where set sizes allow a match."""
        other_nodes = blocked_prefixes.select(
            "shingle",
            "block",
            struct("node", "label", "size", "overlap").alias("other"),
        )
        return (
            blocked_prefixes.filter(col("label") != col("largest"))
            .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
            .join(other_nodes, ["shingle", "block"])
            .filter(col("label") != col("other.label"))
            .filter(
                self.rule.linked(
                    least("overlap", "other.overlap"), col("size"), col("other.size")
                )
            )
            .select(
                least("node", "other.node").alias("source"),
                greatest("node", "other.node").alias("target"),
            )
            .distinct()
        )

    def _compare(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs against their full shingle sets and return ``(source, target, docs, linked)``."""
        source_sets = self.sets.toDF("source", "our_doc", "ours")
        target_sets = self.sets.toDF("target", "their_doc", "theirs")
        doc_pair = struct(
            col("our_doc").alias("source"), col("their_doc").alias("target")
        ).alias("docs")
        overlap = F.size(array_intersect("ours", "theirs"))
        is_linked = self.rule.linked(
            overlap, F.size("ours").cast("long"), F.size("theirs")
        ).alias("linked")
        return (
            pairs.join(source_sets, "source")
            .join(target_sets, "target")
            .select("source", "target", doc_pair, is_linked)
        )


def _has_several_labels() -> Column:
    return (F.min("label") < F.max("label")).alias("mixed")


def _compute_shingle_sets(
    rule: NearDuplicateConfig, texts: TextBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes as a flat array with per-text offsets."""
    words = texts.lowered().words()
    starts, lengths, offsets = words.shingles(rule.shingle_words)
    hashes = words.phrase_hashes(starts, lengths)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_distinct = changes(hashes)
    is_distinct[offsets[offsets < len(hashes)]] = True
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def _compute_shingle_structs(rule: NearDuplicateConfig, texts: TextBatch) -> pa.Array:
    hashes, offsets = _compute_shingle_sets(rule, texts)
    return to_struct_array(shingles=to_list_array(hashes.view(np.int64), offsets))


def _compute_sketches(rule: NearDuplicateConfig, texts: TextBatch) -> pa.Array:
    hashes, offsets = _compute_shingle_sets(rule, texts)
    sizes = np.diff(offsets)
    key_count = 2 * rule.halves
    starts = offsets[:-1][sizes > 0]
    hashes32 = hashes.astype(np.uint32)
    # The shingle hashes are already random, so multiplying by an odd number is a good enough permutation.
    multipliers = (
        splitmix64(
            np.arange(1, rule.hashes_per_half * key_count + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    minhashes = np.array(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in multipliers
        ],
        np.uint64,
    )
    half_keys = np.arange(key_count, dtype=np.uint64)[:, None] << np.uint64(32)
    for band_row in minhashes.reshape(rule.hashes_per_half, key_count, len(starts)):
        half_keys = splitmix64(half_keys ^ band_row)
    # Encode the side in the lowest bit: left half keys are even, right half keys are odd.
    half_keys = (
        half_keys << np.uint64(1) | np.arange(key_count, dtype=np.uint64)[:, None] % 2
    )
    return to_struct_array(
        digest=pa.array(
            [
                xxh3_128_digest(text_hashes)
                for text_hashes in np.split(hashes, offsets[1:-1])
            ],
            pa.binary(),
        ),
        size=sizes,
        halves=to_list_array(
            half_keys.T.ravel().view(np.int64),
            lengths_to_offsets(key_count * (sizes > 0)),
        ),
    )
