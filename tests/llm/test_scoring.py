import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from farelane.llm.context_tree import ContextTree, _log_gamma
from farelane.llm.scoring import fit_corpus_model, score_documents
from tests.llm.corpus import make_documents, collect_sorted_by_id, prose, split_words

TRAINING_TEXTS = [
    "the cat sat on the mat",
    "The  CAT\nate the rat",
    "",
    None,
    "é é\0",
    "ab" * 150,
    "the cat sat on the mat",
]
UNSEEN_TEXTS = ["the hat", "Zebra É 🙂", " \n "]


class ReferenceContextTree:
    """Reference context-tree weighting using exact fractions. Each prediction is a ratio of weighted probabilities."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for prefix, context, bit in (
            event for text in texts for event in self.events(text)
        ):
            for length in range(depth + 1):
                self.counts[prefix, context[:length]][bit] += 1
                self.children[prefix, context[:length]].add(context[: length + 1])
        self.weighted = cache(self.weighted)

    def events(self, text):
        data = b"\n" * self.depth + b" ".join(split_words(text)) + b"\n"
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            yield from (
                (bits[:i], data[pos - self.depth : pos][::-1], int(bits[i]))
                for i in range(8)
            )

    def weighted(self, prefix, node, context=None, bit=None):
        """Return a node's weighted probability, optionally after observing one more ``bit`` in ``context``."""
        zeros, ones = self.counts[prefix, node]
        zeros = zeros + (bit == 0)
        ones = ones + (bit == 1)
        numerator = math.prod(range(1, 2 * zeros, 2)) * math.prod(range(1, 2 * ones, 2))
        kt_estimate = Fraction(
            numerator, 2 ** (zeros + ones) * math.factorial(zeros + ones)
        )
        if len(node) == self.depth:
            return kt_estimate
        updated_child = context and context[: len(node) + 1]
        child_product = math.prod(
            self.weighted(prefix, child)
            for child in self.children[prefix, node] - {updated_child}
        )
        return (
            kt_estimate
            + child_product
            * (
                self.weighted(prefix, updated_child, context, bit)
                if updated_child
                else 1
            )
        ) / 2

    def score(self, text):
        events = self.events(text)
        ratios = (
            self.weighted(prefix, b"", *event) / self.weighted(prefix, b"")
            for prefix, *event in events
        )
        return sum(map(math.log10, ratios))


@pytest.mark.parametrize(
    ("depth", "max_broadcast_keys"), [(4, 1_000_000), (2, 5), (6, 0)]
)
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, depth, max_broadcast_keys
):
    model = fit_corpus_model(make_documents(spark, TRAINING_TEXTS), depth)
    rows = collect_sorted_by_id(
        score_documents(
            make_documents(spark, TRAINING_TEXTS + UNSEEN_TEXTS),
            model,
            max_broadcast_keys,
        )
    )
    tree = ReferenceContextTree(TRAINING_TEXTS, depth)
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*split_words(text), None]
    )
    assert (model.words.total, model.words.distinct) == (counts.total(), len(counts))
    for row, text in zip(rows, TRAINING_TEXTS + UNSEEN_TEXTS, strict=True):
        tokens = [*split_words(text), None]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        probabilities = [
            (counts[token] + 1) / (counts.total() + len(counts) + 1) for token in tokens
        ]
        assert row.base_score == pytest.approx(
            sum(map(math.log10, probabilities)), abs=1e-6
        )
        assert row.score == pytest.approx(tree.score(text), abs=1e-6)


def test_next_byte_probabilities_sum_to_one(spark):
    tree = ContextTree.fit(
        make_documents(spark, [prose(seed, 500) for seed in range(20)])
    )
    contexts = explode(
        lit(
            [
                int.from_bytes(context, "little")
                for context in (b"1 w2", b"zz w", b"none")
            ]
        )
    )
    ngrams = (
        spark.range(256)
        .withColumn("context", contexts)
        .selectExpr("shiftleft(id, 32) + context AS key")
    )
    totals = (
        tree.look_up(ngrams).groupBy(col("key") % 2**32).agg(F.sum(F.pow(10, "log10")))
    )
    assert [row[1] for row in totals.collect()] == pytest.approx([1, 1, 1])


def test_untrained_model_scores_eight_bits_per_byte(spark):
    row = score_documents(
        make_documents(spark, ["a b"]), fit_corpus_model(make_documents(spark, []))
    ).first()
    assert (row.n_bytes, row.bits_per_byte, row.n_known, row.base_score) == (
        4,
        pytest.approx(8),
        0,
        0,
    )


def test_log_gamma_is_accurate_within_and_beyond_lookup_table():
    points = [0.5, 1, 255, 255.5, 256, 256.5, 1e6, 1e13]
    np.testing.assert_allclose(
        _log_gamma(np.array(points)), list(map(math.lgamma, points)), rtol=1e-14
    )
