import math
import re
from collections import Counter, defaultdict

import pytest

from farelane.llm.language import (
    UNSEEN_FREQUENCY,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.compare import values
from tests.llm.corpus import make_documents, collect_sorted_by_id

TRAINING_SAMPLES = [
    ("en", "The weather is fine and the children are walking through the woods."),
    ("en", "Nothing in the evening was worth watching"),
    (
        "de",
        "Das Wetter ist schön, und die Kinder gehen in den Wald. Übung macht glücklich!",
    ),
    ("ru", "Погода хорошая, и дети гуляют в лесу"),
    (None, "unlabelled schön schön"),
    ("und", "undetermined"),
    ("en", None),
]
UNSEEN_TEXTS = [
    "THE woods",
    "thinking wealth",
    "Schönheit überglücklich",
    "in",
    "хорошо",
    "zzzö",
    "the Wald 12 die q",
]


@pytest.fixture(scope="module")
def training(spark):
    labels, texts = zip(*TRAINING_SAMPLES)
    return make_documents(spark, texts, lang=labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def brute_force(text):
    def tokenize(text):
        return [f" {word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())]

    def extract_features(word, n):
        return (
            [
                word[i : i + n]
                for i in range(len(word) - n + 1)
                if word[i : i + n] != " "
            ]
            if n
            else [word]
        )

    counts = defaultdict(Counter)
    scores = dict.fromkeys(["de", "en", "ru"], 0.0)
    for language, sample_text in TRAINING_SAMPLES:
        for n in range(6):
            counts[language, n].update(
                feature
                for word in tokenize(sample_text)
                for feature in extract_features(word, n)
            )
    for word in tokenize(text):
        for n in (0, 5, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in extract_features(word, n)
                if any(counts[language, n][feature] for language in scores)
            ]:
                for language in scores:
                    frequencies = [
                        counts[language, n][feature] / counts[language, n].total()
                        for feature in known_features
                    ]
                    scores[language] += sum(
                        math.log10(freq or UNSEEN_FREQUENCY) for freq in frequencies
                    ) / len(known_features)
                break
    best_language = max(scores, key=scores.get)
    temperature = math.sqrt(len(tokenize(text)))
    return best_language, pytest.approx(
        1
        / sum(
            10 ** ((score - scores[best_language]) / temperature)
            for score in scores.values()
        ),
        abs=1e-5,
    )


def predict_languages(spark, model, texts):
    return [
        (row.lang_pred, row.score)
        for row in collect_sorted_by_id(
            identify_language(make_documents(spark, texts), model)
        )
    ]


def test_word_and_ngram_backoff_scores_match_brute_force(spark, model):
    predictions = predict_languages(spark, model, UNSEEN_TEXTS)
    assert predictions == list(map(brute_force, UNSEEN_TEXTS))
    assert [language for language, _ in predictions] == [
        "en",
        "en",
        "de",
        "de",
        "ru",
        "de",
        "de",
    ]


def test_texts_without_known_letters_score_zero(spark, model):
    texts = [None, "", "12 !? …🙂", "́", "漢字"]
    assert predict_languages(spark, model, texts) == [("und", 0)] * 4 + [("de", 0)]
    docs_df = make_documents(spark, [*texts, "the woods", "der Wald"])
    assert values(filter_by_language(docs_df, model), "text") == [
        "der Wald",
        "the woods",
    ]
    assert values(filter_by_language(docs_df, model, ["en"]), "text") == ["the woods"]


def test_long_text_is_scored_without_truncation(spark, model):
    assert predict_languages(
        spark, model, ["the woods " * 50_000 + "das Wetter " * 80_000]
    ) == [("de", 1)]


def test_model_size_respects_max_entries(training):
    assert (
        0
        < sum(
            len(table.gains)
            for table in fit_language_model(training, max_entries=150).tables
        )
        <= 150
    )


def test_model_trained_without_labels_predicts_undetermined(spark, training):
    assert predict_languages(
        spark, fit_language_model(training.filter("lang IS NULL")), ["text"]
    ) == [("und", 0)]
