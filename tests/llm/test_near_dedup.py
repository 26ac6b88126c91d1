import random
from itertools import combinations

import numpy as np
import pytest

from farelane.llm import near_dedup
from farelane.llm.near_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from farelane.session import Scratch
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_documents,
    prose,
    random_words,
    split_words,
)


def brute_force_near_dedup(texts, threshold_percent):
    shingle_sets = []
    for words in map(split_words, texts):
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        )
    component_labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_percent * len(shingle_sets[a] | shingle_sets[b]):
            min_label, max_label = sorted((component_labels[a], component_labels[b]))
            component_labels = [
                min_label if label == max_label else label for label in component_labels
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_labels)
    ]


def apply_random_edits(words, num_edits, seed):
    words, rng = list(words), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def make_mixed_corpus():
    base_words = random_words(1, 150)
    sliding_window_words = random_words(2, 400)
    template = prose(3, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        "A b  C",
        "a B\nc",
        "Éa b c",
        "éa b c",
    ]
    texts += [apply_random_edits(base_words, 1 + seed % 4, seed) for seed in range(70)]
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [f"{template} {prose(100 + seed, seed % 5)}" for seed in range(60)]
    # Pairs sharing 17 and 16 of 20 shingles fall exactly on the Jaccard thresholds of 0.85 and 0.8.
    texts += [
        prose(seed, count)
        for seed, counts in ((4, (24, 21)), (5, (24, 20)), (6, (24, 19)))
        for count in counts
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "rule",
    [
        NearDuplicateConfig(0.85),
        NearDuplicateConfig(0.8, crowded_bucket=2, block_size=3),
    ],
)
def test_connected_components_match_brute_force(spark, rule):
    texts = make_mixed_corpus()
    expected = brute_force_near_dedup(texts, round(100 * rule.similarity))
    assert values(find_near_duplicates(make_documents(spark, texts), rule)) == expected


def test_components_connected_by_single_edges_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for cluster in range(150):
        base_words = random_words(f"family{cluster}", rng.randint(20, 70))
        for variant in range(8):
            trimmed_words = base_words[
                rng.randrange(5) : len(base_words) - rng.randrange(5)
            ]
            texts.append(
                f"{apply_random_edits(trimmed_words, rng.randrange(2), variant % 3)} {prose(rng.randrange(4), rng.randrange(7))}"
            )
    config = NearDuplicateConfig(0.8, pivots_per_bucket=1, block_size=2)
    assert values(
        find_near_duplicates(make_documents(spark, texts), config)
    ) == brute_force_near_dedup(texts, 80)


def spy_on_input_row_counts(monkeypatch, method_name):
    """Patch a ``_LinkSearch`` method and return a list that records the input row count of each call."""
    original_method = getattr(near_dedup._LinkSearch, method_name)
    row_counts = []

    def record_row_count(search, df):
        row_counts.append(df.count())
        return original_method(search, df)

    monkeypatch.setattr(near_dedup._LinkSearch, method_name, record_row_count)
    return row_counts


def test_comparison_count_is_linear_for_large_clusters_and_shared_boilerplate(
    spark, monkeypatch
):
    first_base = random_words(7, 200)
    second_base = apply_random_edits(first_base, 7, "cousin").split()
    texts = [
        apply_random_edits(base, seed and 1, f"{base is first_base}{seed}")
        for base in (first_base, second_base)
        for seed in range(300)
    ]
    texts += [f"{prose(8, 20)} {prose(1000 + seed, 6)}" for seed in range(300)]
    comparison_counts = spy_on_input_row_counts(monkeypatch, "_compare")
    assert values(drop_near_duplicates(make_documents(spark, texts)), "doc_id") == [
        0,
        300,
        *range(600, 900),
    ]
    assert sum(comparison_counts) < 4 * len(texts)


def test_templated_pages_just_below_threshold_are_pruned_before_pair_join(
    spark, monkeypatch
):
    # Every pair of documents shares 85 of 115 shingles.
    texts = [f"{prose(11, 89)} {prose(2000 + seed, 15)}" for seed in range(300)]
    join_input_counts = spy_on_input_row_counts(monkeypatch, "_pairs_across_groups")
    assert drop_near_duplicates(make_documents(spark, texts)).count() == len(texts)
    assert join_input_counts == [0]


def test_prefixes_keep_only_smallest_member_with_same_cross_group_shingles(spark):
    shared_shingles = list(range(1, 21))
    members = [
        (node, 0, [*shared_shingles, -2 * node, -2 * node - 1])
        for node in range(2, 200)
    ]
    shingles_df = spark.createDataFrame(
        [(0, 0, [*shared_shingles, -1]), (1, 1, shared_shingles), *members],
        ["node", "label", "shingles"],
    )
    with Scratch(spark, "prefixes") as scratch:
        prefixes_df = near_dedup._LinkSearch(
            NearDuplicateConfig(), shingles_df, scratch
        )._prefixes(shingles_df)
        assert set(values(prefixes_df, "node")) == {0, 1}


def test_half_key_collision_rate_matches_theoretical_probability():
    config = NearDuplicateConfig(0.85)
    texts = [prose(seed, count) for seed in range(400) for count in (104, 89)]
    half_keys = np.array(
        near_dedup._compute_sketches(config, make_text_batch(texts))
        .field("halves")
        .to_pylist()
    )
    collisions = half_keys[::2] == half_keys[1::2]
    probability = 0.85**config.hashes_per_half
    assert collisions.mean() == pytest.approx(probability, abs=0.02)
    assert collisions.sum(axis=1).var() == pytest.approx(
        2 * config.halves * probability * (1 - probability), rel=0.25
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text, other_text = prose(9, 80), prose(10, 80)
    docs_df = make_documents(
        spark,
        [text, text, f"{text} more", f"{text} less", other_text],
        [4, 4, None, 7, None],
    )
    assert values(drop_near_duplicates(docs_df)) == [(4, text), (None, other_text)]
