"""Word-based language identification with character n-gram backoff (the HeLI method, Jauhiainen et al. 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its longest known n-grams. The predicted language of a text is the one with the highest total word score.
"""

from dataclasses import dataclass
from functools import cache, partial
from unicodedata import category

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farelane.llm.arrays import (
    KeyIndex,
    to_struct_array,
    changes,
    offsets_to_parent_indices,
    concat_ranges,
    sum_segments,
)
from farelane.llm.batches import (
    LARGE_CHUNK_BYTES,
    SMALL_CHUNK_BYTES,
    aggregate_text_counts,
    with_udf_columns,
)
from farelane.llm.rows import top_k_by_weight, unique_column_name
from farelane.llm.texts import TextBatch, WordSpans, hash_slices, extract_slices
from farelane.operators.combine import join_aggregate
from farelane.session import Scratch

UNDETERMINED = "und"
# Smoothing floor: the relative frequency assigned to a word or n-gram not seen in a language.
UNSEEN_FREQUENCY = 1e-8
_WHOLE_WORD = 0
_LETTER, _MARK = 1, 2


@dataclass(frozen=True)
class _Frequencies:
    """Sparse table of ``log10(frequency / UNSEEN_FREQUENCY)`` for each observed (feature, language) pair."""

    features: KeyIndex
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Per-language frequencies: ``tables[0]`` holds whole words, and ``tables[n]`` the n-grams of space-padded words."""

    languages: list[str]
    tables: list[_Frequencies]

    def predict(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        char_classes = texts.classify(_classify_character)
        words = texts.runs(char_classes > 0)
        vocabulary, word_ids = _build_vocabulary(words)
        totals = np.array(
            [
                sum_segments(scores[word_ids], words.offsets)
                for scores in self._word_scores(TextBatch.of(vocabulary))
            ]
        )
        max_totals = totals.max(axis=0)
        # Words are not independent, so scale the scores down by the square root of the word count.
        confidence = (max_totals > 0) / (
            10 ** ((totals - max_totals) / np.sqrt(np.maximum(words.counts, 1)))
        ).sum(axis=0)
        has_letter = texts.runs(char_classes == _LETTER).counts > 0
        language_ids = np.where(has_letter, totals.argmax(axis=0), len(self.languages))
        return (
            pa.array([*self.languages, UNDETERMINED]).take(language_ids),
            confidence * has_letter,
        )

    def _word_scores(self, words: TextBatch) -> np.ndarray:
        """Return a score matrix with one row per language and one column per word."""
        scores = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for ngram_size in (_WHOLE_WORD, *range(len(self.tables) - 1, 0, -1)):
            table = self.tables[ngram_size]
            features, word_indices = _extract_features(
                TextBatch.of(words.to_arrow().take(unscored)), ngram_size
            )
            matched, entries = table.features.find_all(features)
            match_counts = np.bincount(
                word_indices[matched[changes(matched)]], minlength=len(unscored)
            )
            flat_indices = (
                table.languages[entries].astype(np.int64) * len(words)
                + unscored[word_indices[matched]]
            )
            np.add.at(
                scores.reshape(-1),
                flat_indices,
                table.gains[entries] / match_counts[word_indices[matched]],
            )
            unscored = unscored[match_counts == 0]
        return scores


def fit_language_model(
    labelled: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    max_ngram: int = 5,
    max_entries: int = 1_000_000,
) -> LanguageModel:
    """Fit a model by counting words and their n-grams per language, ignoring rows whose label is null or ``und``.

    The model is broadcast, so it keeps only the ``max_entries`` entries with the highest relative frequency, at 16 bytes
    each. Pruned words fall back to n-gram scoring, like unseen words.
    """
    training_df = labelled.select(
        col(label_column).cast("string").alias("language"),
        col(text_column).alias("text"),
    )
    with Scratch(labelled.sparkSession, "language-counts") as scratch:
        training_df = training_df.where(col("language") != UNDETERMINED)
        word_counts = aggregate_text_counts(
            training_df, _count_words, "language string, text string"
        )
        key_schema = "language string, length int, feature long"
        feature_counts = scratch.store(
            aggregate_text_counts(
                word_counts,
                partial(_count_features, max_ngram),
                key_schema,
                SMALL_CHUNK_BYTES,
            )
        )
        totals = feature_counts.groupBy("language", "length").agg(
            F.sum("count").alias("total")
        )
        frequencies = join_aggregate(feature_counts, totals, ["language", "length"])
        frequencies = frequencies.select(
            "language",
            "length",
            "feature",
            (col("count") / col("total")).alias("share"),
        )
        entries = (
            top_k_by_weight(frequencies, "share", max_entries)
            .toArrow()
            .sort_by("feature")
        )

    languages = entries["language"].unique().sort()
    tables = []
    for ngram_size in range(max_ngram + 1):
        ngram_entries = entries.filter(pc.field("length") == ngram_size)
        log_ratios = np.log10(
            np.maximum(ngram_entries["share"].to_numpy() / UNSEEN_FREQUENCY, 1)
        ).astype(np.float32)
        language_ids = pc.index_in(ngram_entries["language"], languages).to_numpy()
        tables.append(
            _Frequencies(
                KeyIndex(ngram_entries["feature"].to_numpy()), language_ids, log_ratios
            )
        )
    return LanguageModel(languages.to_pylist(), tables)


def identify_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` (0 to 1), using only the text and without a shuffle.

    Texts with no letters get ``und`` and score 0, as do all texts if the model is empty. Ties go to the language that
    sorts first. The score is 0 if none of the text's letters are in the model.
    """
    return _with_prediction(documents, model, text_column, "lang_pred", "score")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, predicted as one of ``languages`` (default: all in the model) with at least ``min_score``."""
    language_column = unique_column_name(documents, "language")
    score_column = unique_column_name(documents, "score")
    is_accepted = col(language_column).isin(
        model.languages if languages is None else languages
    ) & (col(score_column) >= min_score)
    return (
        _with_prediction(documents, model, text_column, language_column, score_column)
        .where(is_accepted)
        .drop(language_column, score_column)
    )


def _with_prediction(
    rows: DataFrame,
    model: LanguageModel,
    text_column: str,
    language_column: str,
    score_column: str,
) -> DataFrame:
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)

    def predict(texts: TextBatch) -> pa.Array:
        return to_struct_array(
            **dict(
                zip(
                    (language_column, score_column),
                    broadcast_model.value.predict(texts),
                )
            )
        )

    return with_udf_columns(
        rows,
        predict,
        f"{language_column} string, {score_column} double",
        text_column,
        chunk_bytes=LARGE_CHUNK_BYTES,
    )


@cache
def _classify_character(character: str) -> int:
    return {"L": _LETTER, "M": _MARK}.get(category(character)[0], 0)


def _build_vocabulary(words: WordSpans) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words, lowercased and space-padded, and each input word's index in that vocabulary."""
    word_ids, unique_hashes = pd.factorize(words.hashes())
    example_indices = np.empty(len(unique_hashes), np.int64)
    example_indices[word_ids] = np.arange(len(word_ids))
    lowercased = pc.utf8_lower(
        extract_slices(
            words.texts.data, words.starts[example_indices], words.ends[example_indices]
        ).cast(pa.string())
    )
    return pc.binary_join_element_wise(" ", lowercased, " ", ""), word_ids


def _extract_features(
    words: TextBatch, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word or n-gram hashes and the word index of each. Padding spaces are not counted as unigrams."""
    if ngram_size == _WHOLE_WORD:
        return hash_slices(
            words.data, words.offsets[:-1], words.offsets[1:]
        ), np.arange(len(words))
    char_starts = np.append(np.flatnonzero(words.starts_character), len(words.data))
    offsets = np.searchsorted(char_starts, words.offsets)
    padding = int(ngram_size == 1)
    counts = np.maximum(np.diff(offsets) - ngram_size + 1 - 2 * padding, 0)
    ngram_starts = concat_ranges(offsets[:-1] + padding, counts)
    return hash_slices(
        words.data, char_starts[ngram_starts], char_starts[ngram_starts + ngram_size]
    ), np.arange(len(words)).repeat(counts)


def _count_words(texts: TextBatch, rows: pa.RecordBatch) -> pa.Table:
    words = texts.runs(texts.classify(_classify_character) > 0)
    vocabulary, word_ids = _build_vocabulary(words)
    labels = rows["language"].dictionary_encode()
    label_ids = labels.indices.to_numpy()[offsets_to_parent_indices(words.offsets)]
    pair_keys, counts = np.unique(
        word_ids * len(labels.dictionary) + label_ids, return_counts=True
    )
    pair_word_ids, pair_label_ids = np.divmod(pair_keys, len(labels.dictionary))
    return pa.table(
        {
            "language": labels.dictionary.take(pair_label_ids),
            "text": vocabulary.take(pair_word_ids),
            "count": counts,
        }
    )


def _count_features(max_ngram: int, words: TextBatch, rows: pa.RecordBatch) -> pa.Table:
    tables = []
    for ngram_size in range(max_ngram + 1):
        features, word_indices = _extract_features(words, ngram_size)
        ngram_sizes = np.full(len(word_indices), ngram_size, np.int32)
        columns = [
            rows["language"].take(word_indices),
            ngram_sizes,
            features.view(np.int64),
            rows["count"].take(word_indices),
        ]
        tables.append(pa.table(columns, ["language", "length", "feature", "count"]))
    return pa.concat_tables(tables)
