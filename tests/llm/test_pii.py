"""All names, numbers, addresses and keys in these tests are synthetic."""

import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm.pii import estimate_accuracies, find_pii, fit_span_model, redact
from farelane.llm.pii_labelers import LABELERS
from farelane.llm.pii_patterns import find_spans
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, collect_sorted_by_id

PII_CASES = [
    ("email", "write to {} today", "ann [at] example [dot] org"),
    ("ip", "seen from {} twice", "2001:db8::8a2e:370:7334"),
    ("card", "paid with amex {}.", "3782 822463 10005"),
    ("card", "my card is {}", "4111 1111 1111 1112"),
    ("phone", "please call {} now", "(202) 555-0143"),
    ("iban", "send it to {} soon", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "SSN: {}", "078-05-1120"),
    ("secret", 'token = "{}"', "0123456789abcdef0123456789abcdef"),
    ("birthdate", "was born on {} in town", "1984-02-29"),
    ("address", "lives at {}, upstairs", "12 Invented Street"),
    ("name", "we met {} there", "Maria Schmidt"),
    ("name", "ask {} first", "Dr. Quuxly"),
]
NON_PII_TEXTS = [
    "Released under the General Public License, version 3.",
    "order 7025883203433324 shipped on 2020-01-05",
    "commit 0123456789abcdef0123456789abcdef01234567",
    "version 1.2.3.400 starts at 12:30:45",
    "the Thanea Eriner of ISBN 978-3-16-148410-0",
]


def is_luhn_valid(digits):
    doubled = [
        int(digit) * (2 if index % 2 else 1) for index, digit in enumerate(digits[::-1])
    ]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def reference_regex_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    phone_texts = [
        f"call hotline ({rng.randint(200, 999)}) 555-01{index:02}"
        for index in range(99)
    ]
    suffixes = [chr(97 + index % 26) * (1 + index // 26) for index in range(99)]
    invoice_texts = [
        f"invoice lot {rng.randrange(10**9, 10**10)} {suffix}" for suffix in suffixes
    ]
    phone_texts = [f"{line} {suffix}" for line, suffix in zip(phone_texts, suffixes)]
    pii_texts = [template.format(value) for _, template, value in PII_CASES]
    return make_documents(
        spark,
        [*pii_texts, *NON_PII_TEXTS, *EDGE_CASE_TEXTS, *phone_texts, *invoice_texts],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_span_model(corpus)


@given(
    st.lists(
        st.sampled_from(
            [*"@.-+_ \n(aé1", "a@b.c", "1.2.", "0255", "256", "4111", "1111 ", "1" * 16]
        )
    )
)
@settings(deadline=None, max_examples=1500)
def test_strict_spans_match_reference_regexes(fragments):
    text = "".join(fragments) + " 🙂 4111-1111-1111-1111, +1 (202) 555-0143"
    assert find_spans(text)[0] == reference_regex_spans(text)


def test_find_spans_runs_in_linear_time_on_repetitive_input():
    start_time = time.process_time()
    for text in (
        "a" * 200_000 + "@",
        "1" * 200_000 + ".1.1.1",
        "1 " * 100_000,
        "+1" + " " * 200_000,
        "a@" * 100_000,
    ):
        assert find_spans(text)[0] == []
    assert time.process_time() - start_time < 10


def test_em_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.linspace(0.6, 0.95, len(LABELERS))
    labels = rng.choice([-1, 1], (40_000, 1))
    accuracy_draws, vote_draws = rng.random((2, len(labels), len(LABELERS)))
    votes, counts = np.unique(
        np.where(accuracy_draws < accuracies, labels, -labels) * (vote_draws < 0.5),
        axis=0,
        return_counts=True,
    )
    np.testing.assert_allclose(
        estimate_accuracies(np.zeros(len(votes), int), votes, counts)[0],
        accuracies,
        atol=0.02,
    )


def test_model_detects_loosely_formatted_pii_and_ignores_non_pii(corpus, model):
    rows = collect_sorted_by_id(find_pii(corpus, model))
    actual = [
        [(span.kind, row.text[span.start : span.end]) for span in row.pii_spans]
        for row in rows
    ]
    expected = [[(kind, value)] for kind, _, value in PII_CASES] + [[]] * len(
        NON_PII_TEXTS + EDGE_CASE_TEXTS
    )
    assert actual[: len(expected)] == expected


def test_classifier_learns_context_words_not_covered_by_labelers(model):
    def score(word):
        return model.spans(f"{word} 202-555-0143", 0)[0][3]

    assert score("hotline") > score("unheard") > score("lot")


def test_strict_spans_are_redacted_regardless_of_model_score(spark):
    docs = make_documents(spark, ["é version 1.2.3.4, order a@b.example", None])
    untrained_model = fit_span_model(make_documents(spark, []))
    assert values(redact(docs, untrained_model, min_score=2)) == [
        (0, "é version <ip>, order <email>"),
        (1, None),
    ]
