"""PII detection with weak supervision (data programming, Ratner et al. 2016). No manual labels are required.

Well-formed emails, IP addresses, card numbers and phone numbers are treated as certain matches. Looser patterns
generate candidate spans, which regex, gazetteer and context labelers vote on. Expectation-maximisation estimates each
labeler's accuracy from labeler agreement across the corpus. The resulting soft labels train the final span classifier.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from farelane.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sum_segments,
)
from farelane.llm.batches import map_text_chunks, with_udf_columns
from farelane.llm.optimize import minimise, sigmoid
from farelane.llm.pii_labelers import LABELERS, Candidate
from farelane.llm.pii_patterns import KINDS, SpanCoverage, find_spans
from farelane.llm.rows import unique_column_name
from farelane.llm.spans import replace_spans
from farelane.llm.texts import TextBatch
from farelane.session import Scratch

# The prior is 85% accuracy over 20 pseudo-votes. Estimates are clipped so that no labeler is worse than chance.
PRIOR_ACCURACY, PRIOR_VOTES = 0.85, 20
ACCURACY_RANGE = (0.55, 0.99)
# Baseline soft label for a candidate with no positive votes.
NO_SUPPORT_PROBABILITY = 0.02
HASHED_FEATURE_SLOTS = 1 << 14
_VOTE_SLOTS = len(KINDS) * (len(LABELERS) + 1)
# L2 penalties that regularise the classifier's vote and trait weights towards the label model.
_VOTE_PENALTY, _TRAIT_PENALTY = 0.5, 5.0
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "certain": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SpanModel:
    """PII span classifier with labeler ``accuracies`` (kinds x labelers) and logistic regression ``weights``."""

    accuracies: np.ndarray
    weights: np.ndarray

    def score(self, candidate: Candidate) -> float:
        indices, values = _build_sparse_features(*_extract_evidence(candidate))
        return float(sigmoid(self.weights[indices] @ values))

    def spans(self, text: str, min_score: float) -> list[tuple]:
        """Return ``(kind, start, end, score, certain)`` tuples sorted by kind and start.

        When candidates overlap, only the highest-scoring one is kept.
        """
        certain_spans, candidates = find_spans(text)
        results = [(*span, 1.0, True) for span in certain_spans]
        coverage = SpanCoverage(text, [])
        for score, span in sorted(
            ((self.score(Candidate.of(text, span)), span) for span in candidates),
            reverse=True,
        ):
            if score >= min_score and coverage.is_free(span):
                coverage.take(span)
                results.append((*span, score, False))
        return sorted(results, key=lambda span: (KINDS.index(span[0]), span[1]))


def fit_span_model(
    documents: DataFrame, max_examples: int = 50_000, text_column: str = "text"
) -> SpanModel:
    """Estimate labeler accuracies from all candidates and train the classifier on at most ``max_examples``.

    Only vote pattern counts and sampled examples are collected to the driver. The sample is stratified with an equal
    quota per pattern, so rare patterns are represented. With no candidates, the model is an equally weighted vote.
    """
    texts = documents.select(col(text_column).alias("text"))
    evidence = map_text_chunks(
        texts,
        _extract_evidence_batches,
        "kind int, votes array<int>, traits array<int>",
    )
    with Scratch(documents.sparkSession, "span-votes") as scratch:
        examples = scratch.store(evidence.groupBy("kind", "votes", "traits").count())
        patterns = examples.groupBy("kind", "votes").agg(
            F.sum("count").alias("spans"), count("*").alias("examples")
        )
        patterns = scratch.store(patterns)
        counts = sorted(patterns.collect())
        row_hash = xxhash64("kind", "votes", "traits")
        in_sample = (row_hash / 2.0**64 + 0.5) * col(
            "examples"
        ) <= max_examples / max(len(counts), 1)
        sample = (
            examples.join(patterns, ["kind", "votes"])
            .filter(in_sample)
            .orderBy(row_hash)
            .limit(max_examples)
            .collect()
        )
    kinds, votes = _build_vote_matrix(counts)
    accuracies = estimate_accuracies(
        kinds, votes, np.array([row.spans for row in counts])
    )
    return SpanModel(accuracies, _train_classifier(sample, accuracies))


def find_pii(
    documents: DataFrame,
    model: SpanModel,
    min_score: float = 0.65,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``pii_spans`` array of ``(kind, start, end, score, certain)``, sorted by kind and then start.

    Offsets are in code points. Certain spans are always included, regardless of the model. Null or empty text yields
    no spans. This does not trigger a shuffle.
    """
    return _with_spans(documents, model, min_score, text_column, "pii_spans")


def redact(
    documents: DataFrame,
    model: SpanModel,
    min_score: float = 0.65,
    text_column: str = "text",
) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder for its kind, such as ``<email>``."""
    spans_column = unique_column_name(documents, "spans")
    spans_df = _with_spans(documents, model, min_score, text_column, spans_column)
    return replace_spans(spans_df, spans_column, "<{kind}>", text_column).drop(
        spans_column
    )


def estimate_accuracies(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> np.ndarray:
    """Estimate labeler accuracies by expectation-maximisation over vote patterns.

    Assumes that labelers are conditionally independent given the true label.
    """
    accuracies = np.full((len(KINDS), len(LABELERS)), PRIOR_ACCURACY)
    weights = (kinds == np.arange(len(KINDS))[:, None]) * counts
    for _ in range(max_steps):
        posterior = sigmoid(
            (votes * _log_odds(accuracies)[kinds]).sum(axis=1, keepdims=True)
        )
        expected_correct = weights @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimate = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            weights @ np.abs(votes) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = estimate.clip(*ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < 1e-7:
            break
    return accuracies


def _train_classifier(examples: Sequence[Row], accuracies: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to the label model's soft labels.

    Each example is duplicated with its vote features removed. This makes shape and context features predictive on
    their own, so they can decide spans where the labelers abstain or disagree.
    """
    kind_weights = np.column_stack(
        [_log_odds(accuracies), np.full(len(KINDS), _log_odds(NO_SUPPORT_PROBABILITY))]
    )
    label_model = np.concatenate([kind_weights.ravel(), np.zeros(HASHED_FEATURE_SLOTS)])
    if not examples:
        return label_model
    features = [
        _build_sparse_features(row.kind, row.votes, row.traits) for row in examples
    ]
    targets = np.tile(
        [sigmoid(label_model[indices] @ values) for indices, values in features], 2
    )
    features += [
        (indices[indices >= _VOTE_SLOTS], values[indices >= _VOTE_SLOTS])
        for indices, values in features
    ]
    offsets = lengths_to_offsets(np.array([len(indices) for indices, _ in features]))
    (indices, values), row_ids = map(
        np.concatenate, zip(*features)
    ), offsets_to_parent_indices(offsets)
    penalty = np.where(
        np.arange(len(label_model)) < _VOTE_SLOTS, _VOTE_PENALTY, _TRAIT_PENALTY
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = sum_segments(weights[indices] * values, offsets)
        delta = weights - label_model
        gradient = (
            np.bincount(
                indices, (sigmoid(log_odds) - targets)[row_ids] * values, len(weights)
            )
            + penalty * delta
        )
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + penalty @ delta**2 / 2, gradient

    return minimise(loss_and_gradient, label_model)


def _with_spans(
    documents: DataFrame,
    model: SpanModel,
    min_score: float,
    text_column: str,
    output_column: str,
) -> DataFrame:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def detect_spans(texts: TextBatch) -> pa.Array:
        spans = [
            broadcast_model.value.spans(text, min_score) for text in texts.strings()
        ]
        return to_struct_array(**{output_column: pa.array(spans, pa.list_(_SPAN_TYPE))})

    data_type = "array<struct<kind: string, start: long, end: long, score: double, certain: boolean>>"
    return with_udf_columns(
        documents, detect_spans, f"{output_column} {data_type}", text_column
    )


def _extract_evidence(candidate: Candidate) -> tuple[int, list[int], list[int]]:
    hashed_traits = [
        crc32(f"{candidate.kind}:{trait}".encode()) % HASHED_FEATURE_SLOTS
        for trait in candidate.traits()
    ]
    return (
        KINDS.index(candidate.kind),
        [labeler(candidate) for labeler in LABELERS],
        hashed_traits,
    )


def _extract_evidence_batches(
    texts: TextBatch, _rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    evidence = [
        _extract_evidence(Candidate.of(text, span))
        for text in texts.strings()
        for span in find_spans(text)[1]
    ]
    data_type = pa.struct(
        {
            "kind": pa.int32(),
            "votes": pa.list_(pa.int32()),
            "traits": pa.list_(pa.int32()),
        }
    )
    yield pa.RecordBatch.from_struct_array(pa.array(evidence, data_type))


def _build_sparse_features(
    kind: int, votes: list[int], traits: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse vector indices and values for the votes, a no-positive-vote indicator and the hashed traits."""
    offset = kind * (len(LABELERS) + 1)
    indices = [
        *range(offset, offset + len(LABELERS) + 1),
        *(_VOTE_SLOTS + trait for trait in traits),
    ]
    return np.array(indices), np.array(
        [*votes, max(votes) < 1, *[1] * len(traits)], float
    )


def _build_vote_matrix(rows: Sequence[Row]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([row.kind for row in rows], int), np.array(
        [row.votes for row in rows]
    ).reshape(-1, len(LABELERS))


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
