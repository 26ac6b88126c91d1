import hashlib
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from farelane.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicates_incrementally,
)
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, get_executed_plan

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "a\tb",
    "a \r\n b",
    "a b ",
    "a b\n\n",
    " a b",
    "A b",
    "a b",
    "\n",
    *["hot"] * 40,
]
DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def by_length(text):
    return length(text).cast("string").cast("binary")


def brute_force_dedup(texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_duplicate_groups_match_brute_force_without_python_udfs(spark):
    result_df = find_exact_duplicates(make_documents(spark, TEXTS))
    assert values(result_df) == brute_force_dedup(TEXTS)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_resolves_digest_collisions_by_comparing_bytes(spark):
    result_df = find_exact_duplicates(make_documents(spark, TEXTS), digest=by_length)
    assert values(result_df, *DECISION_COLUMNS) == [
        row[:4] for row in brute_force_dedup(TEXTS)
    ]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs_df = make_documents(
        spark,
        ["a", "a", "a", "b", "b", "c", "c", "d"],
        [5, 5, 6, None, 9, None, None, 5],
    )
    assert values(drop_exact_duplicates(docs_df)) == [
        (5, "a"),
        (5, "d"),
        (9, "b"),
        (None, "c"),
    ]


def test_incremental_dedup_recovers_state_and_verifies_against_earlier_files(
    spark, tmp_path, monkeypatch
):
    landing_dir = str(tmp_path / "landing zone")
    state_dir = str(tmp_path / "state")

    def run_incremental_dedup():
        return values(
            find_duplicates_incrementally(
                spark, landing_dir, state_dir, digest=by_length
            ),
            *DECISION_COLUMNS
        )

    make_documents(spark, ["first", "abc"], [10, 11]).write.parquet(landing_dir)
    assert run_incremental_dedup() == [(10, 10, 1, True), (11, 11, 1, True)]

    original_check_hits = DigestIndex._check_hits

    def fail_before_commit(*args):
        original_check_hits(*args)
        raise OSError("stopped")

    make_documents(spark, ["first", "xyz"], [3, 12]).write.parquet(
        landing_dir, "append"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DigestIndex, "_check_hits", fail_before_commit)
        run_incremental_dedup()
    assert run_incremental_dedup() == [
        (3, 3, 2, True),
        (10, 3, 2, False),
        (11, 11, 1, True),
        (12, 12, 1, True),
    ]
    assert (
        "RocksDBStateStoreProvider"
        in Path(state_dir, "state", "offsets", "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
