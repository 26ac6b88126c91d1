"""Detect benchmark contamination in training documents using a broadcast hash set of the benchmark's n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from farelane.llm.arrays import (
    KeyIndex,
    to_list_array,
    to_struct_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from farelane.llm.batches import map_text_chunks, with_udf_columns
from farelane.llm.rows import unique_column_name
from farelane.llm.spans import replace_spans
from farelane.llm.texts import TEXT_SPANS_TYPE, TextBatch
from farelane.session import Scratch, materialize

# Lookup table of word bytes: ASCII letters, ASCII digits and all non-ASCII bytes.
IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_BYTES_PER_ENTRY = 48


@dataclass(frozen=True)
class _WindowSet:
    """Inverted index from distinct benchmark windows, sorted by hash, to the items that contain them."""

    hashes: KeyIndex
    phrases: pa.Array
    lengths: list[int]
    item_names: pa.Array
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(cls, windows: pa.Table) -> _WindowSet:
        windows = windows.sort_by([("hash", "ascending"), ("phrase", "ascending")])
        phrases, items = (
            windows[name].combine_chunks().dictionary_encode()
            for name in ("phrase", "item")
        )
        offsets = lengths_to_offsets(np.bincount(phrases.indices.to_numpy()))
        hashes = KeyIndex(windows["hash"].to_numpy()[offsets[:-1]])
        lengths = windows["words"].unique().to_pylist()
        return cls(
            hashes,
            phrases.dictionary,
            lengths,
            items.dictionary,
            items.indices.to_numpy(),
            offsets,
        )

    def items_by_text(
        self, text_indices: np.ndarray, window_indices: np.ndarray, num_texts: int
    ) -> pa.Array:
        text_indices, window_indices = np.unique([text_indices, window_indices], axis=1)
        item_counts = (
            self.item_offsets[window_indices + 1] - self.item_offsets[window_indices]
        )
        text_indices, item_indices = np.unique(
            [
                text_indices.repeat(item_counts),
                self.items[
                    concat_ranges(self.item_offsets[window_indices], item_counts)
                ],
            ],
            axis=1,
        )
        return to_list_array(
            self.item_names.take(item_indices),
            np.searchsorted(text_indices, np.arange(num_texts + 1)),
        )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words covered by a benchmark window), ``hit_spans`` and the sorted ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is an n-gram of ``window_words`` (default 10)
    words from an item, or the whole item if it is shorter. Words are split on ASCII punctuation and whitespace, and
    matching ignores ASCII case. Null texts have no words. Item ids are cast to strings and deduplicated, and a null id
    becomes the empty string.

    Documents are not shuffled. If the benchmark's windows exceed ``max_broadcast_bytes`` (default 64 MB), they are
    split into partitions of at most that size, and the documents are scanned once per partition.
    """
    annotated, hits_column = _with_hits(documents, benchmark, text_column, **options)
    fields = ("n_words", "n_hit", "hit_spans", "item_ids")
    return annotated.withColumns(
        {field: col(hits_column)[field] for field in fields}
    ).drop(hits_column)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    annotated, hits_column = _with_hits(documents, benchmark, text_column, **options)
    return annotated.filter(col(hits_column)["n_hit"] == 0).drop(hits_column)


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Remove the spans matched by :func:`find_contamination` from each text, keeping all rows."""
    annotated, hits_column = _with_hits(documents, benchmark, text_column, **options)
    return replace_spans(
        annotated, f"{hits_column}.hit_spans", text_column=text_column
    ).drop(hits_column)


def _with_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str,
    window_words: int = 10,
    max_broadcast_bytes: int = 64 << 20,
) -> tuple[DataFrame, str]:
    """Add a struct column of benchmark hits, and return the DataFrame and that column's name."""
    spark = documents.sparkSession
    hits_column = unique_column_name(documents, "hits")
    runs_type = "array<struct<first: long, words: long>>"
    hits_type = f"struct<n_words: long, n_hit: long, hit_spans: {TEXT_SPANS_TYPE}, item_ids: array<string>, runs: {runs_type}>"
    annotated = documents.withColumn(hits_column, lit(None).cast(hits_type))
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item"), "text"
    )
    windows = map_text_chunks(
        items,
        partial(_extract_windows, window_words),
        "hash long, phrase binary, words long, item string",
    )
    with Scratch(spark, "benchmark-windows") as scratch:
        for partition_id, partition in enumerate(
            _split_for_broadcast(scratch.store(windows.distinct()), max_broadcast_bytes)
        ):
            if partition_id:
                annotated = materialize(annotated, "partly-decontaminated")
            broadcast_windows = spark.sparkContext.broadcast(
                _WindowSet.of(partition.toArrow())
            )
            annotated = with_udf_columns(
                annotated,
                partial(_scan, broadcast_windows, hits_column),
                f"{hits_column} {hits_type}",
                text_column,
                hits_column,
            )
    return annotated, hits_column


def _split_for_broadcast(
    windows: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Hash-partition recursively until each partition's measured size fits ``max_bytes`` or it has a single row."""
    size_expr = F.sum(octet_length("phrase") + octet_length("item") + _BYTES_PER_ENTRY)
    row_count, total_bytes = windows.agg(count("*"), size_expr).first()
    if row_count <= 1 or total_bytes <= max_bytes:
        yield windows
        return
    num_partitions = math.ceil(1.1 * total_bytes / max_bytes)
    for partition_id in range(num_partitions):
        partition = windows.filter(
            pmod(xxhash64(lit(depth), "phrase", "item"), lit(num_partitions))
            == partition_id
        )
        yield from _split_for_broadcast(partition, max_bytes, depth + 1)


def _extract_windows(
    length: int, texts: TextBatch, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = texts.lowered().words(IS_WORD_BYTE)
    starts, lengths, offsets = words.shingles(length)
    yield pa.record_batch(
        {
            "hash": words.phrase_hashes(starts, lengths).view(np.int64),
            "phrase": words.phrases(starts, lengths),
            "words": lengths,
            "item": rows["item"].take(offsets_to_parent_indices(offsets)),
        }
    )


def _scan(
    shared: Broadcast, name: str, texts: TextBatch, earlier: pa.Array
) -> pa.Array:
    """Look up windows by hash, verify hits byte for byte, and merge them with hits from earlier benchmark partitions."""
    window_set: _WindowSet = shared.value
    words = texts.lowered().words(IS_WORD_BYTE)
    hits = [np.zeros((3, 0), np.int64)]
    for length in window_set.lengths:
        starts = words.windows(length)
        probe_indices, candidates = window_set.hashes.find_all(
            words.phrase_hashes(starts, length)
        )
        if len(probe_indices):
            is_match = np.asarray(
                pc.equal(
                    words.phrases(starts[probe_indices], length),
                    window_set.phrases.take(candidates),
                )
            )
            hits.append(
                np.stack(
                    [
                        starts[probe_indices],
                        np.full(len(probe_indices), length),
                        candidates,
                    ]
                )[:, is_match]
            )
    starts, lengths, window_indices = np.concatenate(hits, axis=1)
    item_ids = window_set.items_by_text(
        words.text_of(starts), window_indices, len(texts)
    ).to_pylist()
    item_ids = [
        sorted({*new, *(old or ())})
        for new, old in zip(item_ids, pc.struct_field(earlier, "item_ids").to_pylist())
    ]

    runs, offsets = flatten_lists(pc.struct_field(earlier, "runs"))
    coverage = words.cover(
        np.concatenate(
            [
                starts,
                words.offsets[offsets_to_parent_indices(offsets)]
                + runs.field("first").to_numpy(),
            ]
        ),
        np.concatenate([lengths, runs.field("words").to_numpy()]),
    )
    runs = to_struct_array(
        first=coverage.first
        - words.offsets[offsets_to_parent_indices(coverage.offsets)],
        words=coverage.end - coverage.first,
    )
    result = to_struct_array(
        n_words=words.counts,
        n_hit=coverage.word_counts(),
        hit_spans=coverage.text_spans(),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
        runs=to_list_array(runs, coverage.offsets),
    )
    return to_struct_array(**{name: result})
