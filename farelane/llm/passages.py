"""Detection of repeated passages in a corpus using a sparse suffix array.

Each sliding window of ``min_words`` words selects a *minimiser*: the position of its short seed phrase with the smallest
hash. Identical windows select the same position, and only about one word in eighteen is selected. Only suffixes starting
at a minimiser are kept, each with the left and right context that its windows cover. They are sorted, adjacent suffixes
are compared, and matches are extended in both directions. The result is identical to comparing all windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bit_or,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    isnotnull,
    lit,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from farelane.llm.arrays import (
    to_list_array,
    to_struct_array,
    changes,
    flatten_lists,
    offsets_to_parent_indices,
    concat_ranges,
)
from farelane.llm.batches import map_groups, map_text_chunks, with_udf_columns
from farelane.llm.rows import (
    attach,
    document_key,
    unique_column_name,
    join_document_texts,
)
from farelane.llm.spans import replace_spans
from farelane.llm.texts import SPACE, TEXT_SPANS_TYPE, TextBatch, WordSpans
from farelane.operators.combine import join_aggregate
from farelane.session import Scratch, materialize

SUFFIXES_PER_BATCH = 8192
_LOW_32_BITS_MASK = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class _MinimiserSampler:
    min_words: int

    @property
    def reach(self) -> int:
        """Number of candidate positions per window, capped so that a minimiser's window bitmask fits in a long."""
        return min(2 * self.min_words // 3 + 1, 63)

    @property
    def seed_words(self) -> int:
        return self.min_words - self.reach + 1

    def minimisers(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each minimiser's word position, its first window and the number of consecutive windows that select it."""
        positions = np.arange(max(len(words.starts) - self.seed_words + 1, 0))
        rolling_min = words.phrase_hashes(
            positions, self.seed_words
        ) & ~_LOW_32_BITS_MASK | positions.view(np.uint64)
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_starts = words.windows(self.min_words)
        seed_starts = (rolling_min[window_starts] & _LOW_32_BITS_MASK).view(np.int64)
        run_starts = np.flatnonzero(changes(seed_starts))
        return (
            seed_starts[run_starts],
            window_starts[run_starts],
            np.diff(run_starts, append=len(window_starts)),
        )


def find_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_group: int = 2048,
) -> DataFrame:
    """Add the spans of each text that belong to a repeated passage of at least ``min_words`` words.

    ``repeated_spans`` and ``n_repeated_words`` cover all occurrences, within or across documents. ``copied_spans`` and
    ``n_copied_words`` exclude the first occurrence, ordered by id and then position. Words are split on ASCII whitespace
    and compared exactly. Null and short texts have no spans. Rows with the same id and text count as repeats of each
    other and tie in that ordering.

    Suffixes with the same seed phrase are sorted together. To avoid skew, a seed with more than ``max_group`` distinct
    contexts is partitioned by full window instead, which costs more but spreads the work across all tasks.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    sampling = _MinimiserSampler(min_words)
    with Scratch(documents.sparkSession, "suffixes") as scratch:
        shared_seeds = scratch.store(
            _find_shared_seeds(documents, sampling, scratch, id_column, text_column)
        )
        position_type = f"struct<doc: {shared_seeds.schema['doc'].dataType.simpleString()}, word: long>"
        suffixes = map_text_chunks(
            join_document_texts(shared_seeds, documents, id_column, text_column),
            partial(_extract_suffixes, sampling),
            f"seed long, suffix binary, before binary, place {position_type}, first_window long",
        )
        suffixes = scratch.store(
            suffixes.withColumn("context", xxhash64("before", "suffix"))
        )
        skew_flags = suffixes.groupBy("seed").agg(
            (count_distinct("context") > max_group).alias("crowded")
        )
        sort_groups = _assign_sort_groups(
            suffixes, scratch.store(skew_flags.filter("crowded")), sampling
        )
        repeated_windows = materialize(
            _mark_repeated_windows(suffixes, sort_groups, sampling), "repeated-windows"
        )

    windows_column = unique_column_name(documents, "windows")
    annotated_docs = attach(
        documents, repeated_windows, windows_column, id_column, text_column
    )
    output_schema = f"n_repeated_words long, repeated_spans {TEXT_SPANS_TYPE}, n_copied_words long, copied_spans {TEXT_SPANS_TYPE}"
    affected_text = when(isnotnull(windows_column), col(text_column))
    return with_udf_columns(
        annotated_docs,
        partial(_merge_windows_into_passages, sampling),
        output_schema,
        affected_text,
        windows_column,
    ).drop(windows_column)


def remove_repeated_passages(
    documents: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Run :func:`find_repeated_passages` and remove the copied spans. Span offsets refer to the original text."""
    annotated_docs = find_repeated_passages(
        documents, text_column=text_column, **options
    )
    return replace_spans(annotated_docs, "copied_spans", text_column=text_column)


def _find_shared_seeds(
    documents: DataFrame,
    sampling: _MinimiserSampler,
    scratch: Scratch,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return, per ``doc``, the seed hashes selected more than once in the corpus. Only their suffixes can match."""
    keyed_docs = documents.select(
        document_key(id_column, text_column).alias("doc"),
        col(text_column).alias("text"),
    )
    doc_seeds = with_udf_columns(
        keyed_docs, partial(_extract_seeds, sampling), "seeds array<long>", "text"
    )
    doc_seeds = scratch.store(
        doc_seeds.select("doc", xxhash64("doc").alias("owner"), "seeds")
    )
    seeds = doc_seeds.select("owner", explode("seeds").alias("seed"))
    shared_seeds = join_aggregate(
        seeds, seeds.groupBy("seed").count().filter(col("count") > 1), "seed"
    )
    seeds_by_doc_hash = shared_seeds.groupBy("owner").agg(
        collect_set("seed").alias("seeds")
    )
    return seeds_by_doc_hash.join(
        doc_seeds.select("owner", "doc").distinct(), "owner"
    ).drop("owner")


def _assign_sort_groups(
    suffixes: DataFrame, skewed_seeds: DataFrame, sampling: _MinimiserSampler
) -> DataFrame:
    """Deduplicate the suffixes and assign each a ``group`` key shared by all its possible matches.

    A suffix with a skewed seed is exploded into its windows, where ``shift`` is the word offset from its first window.
    """
    distinct_suffixes = suffixes.groupBy("seed", "context", "suffix", "before").agg(
        count("*").alias("copies"), F.min("place").alias("earliest")
    )
    is_skewed = col("crowded")
    words = col("words")
    window_text = concat(
        array_join(F.slice(words, col("shift") + 1, sampling.min_words), " "), lit(" ")
    )
    return (
        distinct_suffixes.join(skewed_seeds, "seed", "left")
        .withColumn(
            "words",
            when(is_skewed, split(concat("before", "suffix").cast("string"), " ")),
        )
        .withColumn(
            "shift",
            explode_outer(sequence(lit(0), array_size(words) - 1 - sampling.min_words)),
        )
        .withColumn(
            "suffix",
            when(is_skewed, window_text.cast("binary")).otherwise(col("suffix")),
        )
        .withColumn("before", when(is_skewed, lit(b"")).otherwise(col("before")))
        .withColumn("group", when(is_skewed, xxhash64("suffix")).otherwise(col("seed")))
        .withColumn("shift", zeroifnull("shift"))
        .drop("crowded", "words")
    )


def _mark_repeated_windows(
    suffixes: DataFrame, sort_groups: DataFrame, sampling: _MinimiserSampler
) -> DataFrame:
    """Return runs of windows per ``doc``, with one bitmask of all repeats and one that excludes first occurrences."""
    position_type = suffixes.schema["place"].dataType.simpleString()
    schema = f"seed long, context long, earliest {position_type}, repeated long, original long"
    matches = (
        map_groups(
            sort_groups,
            partial(_match_adjacent_suffixes, sampling),
            schema,
            "group",
            "suffix",
        )
        .groupBy("seed", "context", "earliest")
        .agg(bit_or("repeated").alias("repeated"), bit_or("original").alias("original"))
    )
    original_mask = when(col("place") == col("earliest"), col("original")).otherwise(0)
    window_run = struct(
        "first_window",
        "repeated",
        col("repeated").bitwiseXOR(original_mask).alias("copied"),
    )
    matched_suffixes = suffixes.join(matches, ["seed", "context"])
    return matched_suffixes.groupBy(col("place.doc").alias("doc")).agg(
        collect_set(window_run).alias("fact")
    )


def _extract_seeds(sampling: _MinimiserSampler, texts: TextBatch) -> pa.Array:
    words = texts.words()
    seed_starts, _, _ = sampling.minimisers(words)
    seeds = words.phrase_hashes(seed_starts, sampling.seed_words).view(np.int64)
    return to_struct_array(
        seeds=to_list_array(seeds, np.searchsorted(seed_starts, words.offsets))
    )


def _extract_suffixes(
    sampling: _MinimiserSampler, texts: TextBatch, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = texts.words()
    seed_starts, first_windows, window_counts = sampling.minimisers(words)
    seeds = words.phrase_hashes(seed_starts, sampling.seed_words).view(np.int64)
    shared_indices = np.flatnonzero(np.isin(seeds, rows["seeds"].flatten().to_numpy()))
    suffix_ends = first_windows + window_counts - 1 + sampling.min_words
    for start in range(0, len(shared_indices), SUFFIXES_PER_BATCH):
        batch = shared_indices[start : start + SUFFIXES_PER_BATCH]
        text_indices = words.text_of(seed_starts[batch])
        yield pa.record_batch(
            {
                "seed": seeds[batch],
                "suffix": words.phrases(
                    seed_starts[batch], suffix_ends[batch] - seed_starts[batch]
                ),
                "before": words.phrases(
                    first_windows[batch], seed_starts[batch] - first_windows[batch]
                ),
                "place": to_struct_array(
                    doc=rows["doc"].take(text_indices),
                    word=seed_starts[batch] - words.offsets[text_indices],
                ),
                "first_window": first_windows[batch] - words.offsets[text_indices],
            }
        )


def _match_adjacent_suffixes(
    sampling: _MinimiserSampler, suffixes: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute bitmasks of the repeated windows in sorted suffixes, and of those that are first occurrences.

    Matches are first extended to the right only. All suffixes are then extended left one word at a time. A stable sort
    on that word restores their order, so suffixes that match for ``min_words`` words are always adjacent.
    """
    word_matrix, prefix_lengths = _build_word_matrix(sampling, suffixes)
    prefix_lengths += suffixes["shift"].to_numpy()
    copy_counts = suffixes["copies"].to_numpy()
    position_ranks = _rank_positions(suffixes["earliest"])
    repeated_mask, original_mask = np.zeros((2, len(word_matrix)), np.int64)
    order = np.arange(len(word_matrix))
    for left_offset in range(sampling.reach):
        window = word_matrix[:, sampling.reach - 1 - left_offset :][
            :, : sampling.min_words
        ]
        order = order[window[order, 0] >= 0]
        order = order[np.argsort(window[order, 0], kind="stable")]
        valid_rows = order[window[order, -1] >= 0]
        word_ids = window[valid_rows]
        is_group_start = np.ones(len(valid_rows), bool)
        is_group_start[1:] = (word_ids[1:] != word_ids[:-1]).any(axis=1)
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        window_bit = (
            np.add.reduceat(copy_counts[valid_rows], group_starts)[group_ids] > 1
        ) << (prefix_lengths[valid_rows] - left_offset)
        repeated_mask[valid_rows] |= window_bit
        original_mask[valid_rows] |= window_bit * (
            np.minimum.reduceat(position_ranks[valid_rows], group_starts)[group_ids]
            == position_ranks[valid_rows]
        )
    key_columns = {name: suffixes[name] for name in ("seed", "context", "earliest")}
    return pa.record_batch(
        key_columns | {"repeated": repeated_mask, "original": original_mask}
    ).filter(repeated_mask != 0)


def _build_word_matrix(
    sampling: _MinimiserSampler, suffixes: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of word ids and the number of context words before each suffix.

    The matrix has one row per suffix, aligned on the suffix start and padded with -1.
    """
    contexts = TextBatch.of(
        pc.binary_join_element_wise(suffixes["before"], suffixes["suffix"], b"")
    )
    word_bounds = np.concatenate([[0], np.flatnonzero(contexts.octets == SPACE) + 1])
    word_ids = (
        TextBatch(contexts.data, word_bounds)
        .to_arrow()
        .dictionary_encode()
        .indices.to_numpy()
    )
    offsets = np.searchsorted(word_bounds, contexts.offsets)
    prefix_lengths = (
        np.searchsorted(
            word_bounds, contexts.offsets[:-1] + pc.binary_length(suffixes["before"])
        )
        - offsets[:-1]
    )
    word_matrix = np.full(
        (len(contexts), sampling.reach - 1 + sampling.min_words), -1, np.int32
    )
    word_matrix[
        offsets_to_parent_indices(offsets),
        concat_ranges(sampling.reach - 1 - prefix_lengths, np.diff(offsets)),
    ] = word_ids
    return word_matrix, prefix_lengths


def _rank_positions(positions: pa.Array) -> np.ndarray:
    table = pa.Table.from_struct_array(positions).flatten()
    return np.argsort(
        pc.sort_indices(table, [(name, "ascending") for name in table.column_names])
    )


def _merge_windows_into_passages(
    sampling: _MinimiserSampler, texts: TextBatch, marks: pa.Array
) -> pa.Array:
    """Merge each text's overlapping marked windows into contiguous passages."""
    words, (window_runs, offsets) = texts.words(), flatten_lists(marks)
    run_starts = (
        words.offsets[offsets_to_parent_indices(offsets)]
        + window_runs.field("first_window").to_numpy()
    )
    fields = {}
    for name in ("repeated", "copied"):
        run_indices, window_offsets = np.nonzero(
            window_runs.field(name).to_numpy()[:, None] >> np.arange(sampling.reach) & 1
        )
        coverage = words.cover(
            run_starts[run_indices] + window_offsets, sampling.min_words
        )
        fields |= {
            f"n_{name}_words": coverage.word_counts(),
            f"{name}_spans": coverage.text_spans(),
        }
    return to_struct_array(**fields)
