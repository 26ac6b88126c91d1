import re
from dataclasses import replace
from types import SimpleNamespace

import pyarrow as pa
import pytest

from farelane.llm import decontamination
from farelane.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_benchmark,
    make_documents,
    collect_sorted_by_id,
    get_executed_plan,
    prose,
    random_words,
)

QUESTION_WORDS = random_words(1, 30)
BENCHMARK_ITEMS = {
    10: " ".join(QUESTION_WORDS),
    9: " ".join(QUESTION_WORDS[15:]),
    100: "Short, ítem!",
    7: "again",
    1: None,
    2: "?!",
    None: "no id here",
}
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(QUESTION_WORDS[:9]),
    " ".join(QUESTION_WORDS[9:19]),
    "é " + ", ".join(QUESTION_WORDS).upper() + " and a SHORT ítem, no id here",
    "short Ítem",
    prose(2, 200),
]


def brute_force(text):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in zip(
        BENCHMARK_ITEMS, map(tokenize, BENCHMARK_ITEMS.values())
    ):
        n = min(len(item_words), 10)
        for ngram in (
            item_words[i : i + n] for i in range(len(item_words) - n + 1) if item_words
        ):
            for start in (i for i in range(len(words)) if words[i : i + n] == ngram):
                matched_positions.update(range(start, start + n))
                item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(item_ids)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 1500])
def test_contamination_matches_brute_force_with_one_or_multiple_broadcasts(
    spark, max_broadcast_bytes
):
    benchmark_df = make_benchmark(
        spark, [*BENCHMARK_ITEMS.values()] * 2, [*BENCHMARK_ITEMS] * 2
    )
    result_df = find_contamination(
        make_documents(spark, TEXTS),
        benchmark_df,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids)
        for row in collect_sorted_by_id(result_df)
    ] == list(map(brute_force, TEXTS))


def test_removes_contaminated_spans_or_documents_in_one_scan(spark):
    docs_df = make_documents(spark, ["é a Short  ítem. b", "clean", None])
    benchmark_df = make_benchmark(spark, BENCHMARK_ITEMS.values())
    assert values(remove_contaminated_spans(docs_df, benchmark_df)) == [
        (0, "é a . b"),
        (1, "clean"),
        (2, None),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    assert values(clean_df) == [(1, "clean"), (2, None)]


def test_empty_benchmark_keeps_all_documents(spark):
    assert drop_contaminated(
        make_documents(spark, TEXTS), make_benchmark(spark, [])
    ).count() == len(TEXTS)


def test_hash_collision_is_not_a_match():
    windows = decontamination._extract_windows(
        10, make_text_batch(["a b"]), pa.record_batch({"item": ["x"]})
    )
    benchmark_windows = decontamination._WindowSet.of(pa.Table.from_batches(windows))
    runs_type = pa.list_(pa.struct({"first": pa.int64(), "words": pa.int64()}))
    null_hits = pa.nulls(
        1, pa.struct({"item_ids": pa.list_(pa.string()), "runs": runs_type})
    )

    def find_hits(window_set):
        return decontamination._scan(
            SimpleNamespace(value=window_set),
            "hits",
            make_text_batch(["a b"]),
            null_hits,
        )[0]["hits"]

    assert find_hits(benchmark_windows)["n_hit"].as_py() == 2
    assert (
        find_hits(replace(benchmark_windows, phrases=pa.array([b"c d "])))[
            "n_hit"
        ].as_py()
        == 0
    )
