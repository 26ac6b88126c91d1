import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from farelane.llm.passages import (
    _MinimiserSampler,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_documents,
    collect_sorted_by_id,
    prose,
    random_words,
)


def brute_force_passages(texts, min_words):
    """Compare all word windows and return each text's word counts and spans for repeated and copied passages."""
    words_by_doc = [
        list(re.finditer(r"[^\x20\x09-\x0D]+", text or "")) for text in texts
    ]
    occurrences_by_ngram = defaultdict(list)
    for doc_id, words in enumerate(words_by_doc):
        for start in range(len(words) - min_words + 1):
            occurrences_by_ngram[
                tuple(word[0] for word in words[start : start + min_words])
            ].append((doc_id, start))
    results = [[] for _ in texts]
    for skip_count in (0, 1):
        positions_by_doc = [set() for _ in texts]
        for occurrences in occurrences_by_ngram.values():
            for doc_id, start in (
                occurrences[skip_count:] if len(occurrences) > 1 else ()
            ):
                positions_by_doc[doc_id].update(range(start, start + min_words))
        for result, words, positions in zip(results, words_by_doc, positions_by_doc):
            runs = [
                list(run)
                for is_match, run in groupby(range(len(words)), positions.__contains__)
                if is_match
            ]
            result += len(positions), [
                (words[run[0]].start(), words[run[-1]].end()) for run in runs
            ]
    return results


def collect_passages(spark, texts, **options):
    rows = collect_sorted_by_id(
        find_repeated_passages(make_documents(spark, texts), **options)
    )
    return [
        [row.n_repeated_words, row.repeated_spans, row.n_copied_words, row.copied_spans]
        for row in rows
    ]


@pytest.mark.parametrize("max_group", [2048, 2])
def test_spliced_passages_match_brute_force(spark, max_group):
    rng = random.Random(1)
    source_words = [f"é{word}" for word in random_words(0, 1500)]
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(50):
        starts = [rng.randrange(1400) for _ in range(rng.randrange(3))]
        passages = [
            rng.choice([" ", "\n", "  "]).join(
                source_words[start : start + rng.randint(45, 90)]
            )
            for start in starts
        ]
        texts.append(f" {prose(seed + 1, rng.randrange(20))} ".join(["", *passages]))
    expected = brute_force_passages(texts, 50)
    assert sum(bool(result[0]) for result in expected) > 10
    assert collect_passages(spark, texts, max_group=max_group) == expected


@pytest.mark.parametrize(("min_words", "max_group"), [(1, 2048), (13, 2048), (13, 1)])
def test_interleaved_passages_with_small_vocabulary_match_brute_force(
    spark, min_words, max_group
):
    texts = [" ".join(random_words(seed, seed, vocabulary=2)) for seed in range(45)]
    assert collect_passages(
        spark, texts, min_words=min_words, max_group=max_group
    ) == brute_force_passages(texts, min_words)


def test_removes_only_later_occurrences_of_passages_meeting_min_length(spark):
    long_passage = prose(1, 50)
    short_passage = prose(2, 49)
    texts = [
        f"c {long_passage} d",
        f"a {long_passage} b {short_passage}",
        f"{short_passage} e",
        long_passage,
        None,
    ]
    cleaned_df = remove_repeated_passages(
        make_documents(spark, texts, [2, 1, 3, None, 4])
    )
    assert values(cleaned_df, "doc_id", "text") == [
        (1, texts[1]),
        (2, "c  d"),
        (3, texts[2]),
        (4, None),
        (None, ""),
    ]


def test_minimiser_sampling_covers_all_windows_at_expected_density():
    minimisers, _, window_counts = _MinimiserSampler(50).minimisers(
        make_text_batch([prose(3, 20_000)]).words()
    )
    assert window_counts.sum() == 20_000 - 49
    assert len(minimisers) == pytest.approx(20_000 / 18, rel=0.1)
