"""Score documents against a training corpus using a byte-level context tree and a unigram word model.

Both models are tables that grow with the corpus. Only their most frequent keys are broadcast, which resolves nearly
all lookups map-side. The remaining keys are joined to the full table, so the broadcast limit does not affect scores.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    rint,
    struct,
    zeroifnull,
)

from farelane.llm.arrays import KeyIndex, to_list_array, to_struct_array, sum_segments
from farelane.llm.batches import count_keys, with_udf_columns
from farelane.llm.context_tree import ContextTree
from farelane.llm.rows import top_k_by_weight, unique_column_name
from farelane.llm.texts import TextBatch
from farelane.operators.combine import join_aggregate
from farelane.session import materialize, materialize_with_metrics

_END_TOKEN = -1
_PARTIAL_SUMS_SCHEMA = (
    "struct<total: long, known: long, log10: double, rare: array<long>>"
)


def tokens(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's lowercased words followed by an end token, and the per-text offsets."""
    words = texts.lowered().words()
    keys = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN)
    return keys, words.offsets + np.arange(len(texts) + 1)


@dataclass(frozen=True)
class WordFrequencies:
    """Unigram model over words and the end token, with add-one smoothing and one out-of-vocabulary bucket."""

    counts: DataFrame
    total: int
    distinct: int
    keys_of = staticmethod(tokens)

    @classmethod
    def fit(cls, texts: DataFrame) -> WordFrequencies:
        metric_exprs = {"total": F.sum("count"), "distinct": count("*")}
        counts, metrics = materialize_with_metrics(
            count_keys(texts, tokens), "word-counts", **metric_exprs
        )
        return cls(counts, metrics["total"] or 0, metrics["distinct"])

    def look_up(self, keys: DataFrame) -> DataFrame:
        probability = (coalesce("count", lit(0)) + 1) / (self.total + self.distinct + 1)
        key_counts = keys.select("key").join(self.counts, "key", "left")
        return key_counts.select(
            "key",
            F.log10(probability).alias("log10"),
            isnotnull("count").alias("known"),
        )


@dataclass(frozen=True)
class CorpusModel:
    tree: ContextTree
    words: WordFrequencies


@dataclass(frozen=True)
class _FrequentKeys:
    """Lookup table for a model's most frequent keys. Missing keys map to a zero sentinel at the end of ``log10``."""

    keys_of: Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]
    index: KeyIndex
    log10: np.ndarray

    @classmethod
    def of(cls, model: ContextTree | WordFrequencies, limit: int) -> _FrequentKeys:
        table = (
            model.look_up(top_k_by_weight(model.counts, "count", limit))
            .drop("known")
            .toArrow()
            .sort_by("key")
        )
        return cls(
            model.keys_of,
            KeyIndex(table["key"].to_numpy()),
            np.append(table["log10"].to_numpy(), 0),
        )

    def partial_sums(self, texts: TextBatch) -> pa.Array:
        keys, offsets = self.keys_of(texts)
        indices = self.index.find(keys)
        rare_positions = np.flatnonzero(indices < 0)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        return to_struct_array(
            total=np.diff(offsets),
            known=np.diff(offsets - rare_offsets),
            log10=sum_segments(self.log10[indices], offsets),
            rare=to_list_array(keys[rare_positions], rare_offsets),
        )


def fit_corpus_model(
    train_df: DataFrame, depth: int = 4, text_column: str = "text"
) -> CorpusModel:
    """Fit word frequencies and a context tree with ``depth`` bytes of context. Input rows are not deduplicated."""
    texts = train_df.select(col(text_column).alias("text"))
    return CorpusModel(ContextTree.fit(texts, depth), WordFrequencies.fit(texts))


def score_documents(
    documents: DataFrame,
    model: CorpusModel,
    max_broadcast_keys: int = 1_000_000,
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with score columns. Words are split on ASCII whitespace, and only A-Z is lowercased.

    - ``score``: log10 probability of the words, joined by single spaces, and the end token under the context tree.
    - ``n_bytes`` and ``bits_per_byte``: the length of that sequence and its code length per byte.
    - ``base_score``: log10 probability under the unigram model.
    - ``n_tokens`` and ``n_known``: the token count, including the end token, and how many were seen in training.

    Null or blank text is scored as just the end token. A model trained on no data gives eight bits per byte.
    """
    models = {
        unique_column_name(documents, "byte_sums"): model.tree,
        unique_column_name(documents, "word_sums"): model.words,
    }
    lookups = {
        name: _FrequentKeys.of(submodel, max_broadcast_keys)
        for name, submodel in models.items()
    }
    broadcast_lookups = documents.sparkSession.sparkContext.broadcast(lookups)

    def compute_partial_sums(texts: TextBatch) -> pa.Array:
        return to_struct_array(
            **{
                name: lookup.partial_sums(texts)
                for name, lookup in broadcast_lookups.value.items()
            }
        )

    row_id_column = unique_column_name(documents, "row_number")
    sums_df = with_udf_columns(
        documents,
        compute_partial_sums,
        ", ".join(f"{name} {_PARTIAL_SUMS_SCHEMA}" for name in models),
        text_column,
    )
    sums_df = materialized_df = materialize(
        sums_df.drop(text_column).withColumn(
            row_id_column, monotonically_increasing_id()
        ),
        "scores",
    )
    rare_sums_column = unique_column_name(sums_df, "rest")
    for name, submodel in models.items():
        rare_keys = materialized_df.select(
            col(row_id_column).alias("row"), explode(f"{name}.rare").alias("key")
        )
        sums_df = sums_df.join(
            _sum_rare_key_scores(rare_keys, submodel).toDF(
                row_id_column, rare_sums_column
            ),
            row_id_column,
            "left",
        )
        totals = [
            (col(name)[field] + zeroifnull(col(rare_sums_column)[field])).alias(field)
            for field in ("known", "log10")
        ]
        sums_df = sums_df.withColumn(name, struct(f"{name}.total", *totals)).drop(
            rare_sums_column
        )
    byte_sums, word_sums = map(col, models)
    scores = {
        "n_tokens": word_sums["total"],
        "n_known": word_sums["known"],
        "base_score": word_sums["log10"],
        "score": byte_sums["log10"],
        "n_bytes": byte_sums["total"],
        "bits_per_byte": -byte_sums["log10"] * log2(lit(10)) / byte_sums["total"],
    }
    return sums_df.withColumns(scores).drop(row_id_column, *models)


def _sum_rare_key_scores(
    rare_keys: DataFrame, model: ContextTree | WordFrequencies
) -> DataFrame:
    """Return a struct of sums per ``row``, using fixed-point arithmetic (1e-9) so the result is order-independent."""
    scored_keys = join_aggregate(
        rare_keys, model.look_up(rare_keys.select("key").distinct()), "key"
    )
    log10 = F.sum(rint(col("log10") * 1e9).cast("long")) / 1e9
    return scored_keys.groupBy("row").agg(
        struct(count_if("known").alias("known"), log10.alias("log10"))
    )
